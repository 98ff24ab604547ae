"""Packing: fill fixed-length training sequences by shortest-pack-first over the length histogram.

A document's token ids are cut into full sequences and one shorter tail.  Only
the histogram of tail lengths, at most `capacity` numbers, reaches the driver.
There lengths are placed longest first, each into the pack with the most room,
and equal packs are kept as one pattern with a count.  The patterns then meet
the tails by rank within their length, so every tail finds its sequence.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from repopulse.llm.words import give_back_memory
from repopulse.session import checkpoint_root, table_path

CAPACITY = 2048
#: The id that ends each document.
END_ID = 1
#: Bytes of text whose different words are encoded once.
BLOCK_BYTES = 8_000_000
#: Words that the tokenizer gets at a time, which bounds the memory of its results.
LEARNED_TOGETHER = 10_000
#: Lower-case Latin letters, perhaps with a comma or full stop.
PLAIN_WORD = "^[a-zß-öø-ÿ]+[,.]?$"
#: Tails that one task ranks together at most, on average.
RANK_GROUP = 1 << 16


class WordIds:
    """Token ids of texts, through the ids of their words.

    The vocabulary knows no capitals, drops white space and never joins text across
    it, so a text's ids are those of its words in a row.  It also parts letters from
    marks.  Each different word of a block of texts is encoded once; nothing is kept
    from one block to the next.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        # the same vocabulary for words that need no preparation
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary_ids = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary_ids.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary_ids.items() if token.endswith("</w>")]] = True

    def _plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that match `PLAIN_WORD`, and how many each has; long rows are encoded at once."""
        spaced = pc.replace_substring_regex(words, "([,.])$", r" \1")
        parts = 1 + pc.not_equal(pc.binary_length(spaced), pc.binary_length(words)).to_numpy(zero_copy_only=False)
        rows = [" ".join(spaced.slice(at, 1000).to_pylist()) for at in range(0, len(spaced), 1000)]
        ids = np.concatenate([np.array(row.ids, np.uint32) for row in self.plain.encode_batch_fast(rows)])
        ends = np.flatnonzero(self.closes[ids]) + 1  # each part ends with its only closing token
        if len(ends) != parts.sum():
            raise ValueError("the vocabulary does not close every word")
        return ids, np.diff(ends[np.cumsum(parts) - 1], prepend=0)

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        plain_words, others = words.filter(plain), words.filter(pc.invert(plain))
        for at in range(0, len(plain_words), LEARNED_TOGETHER):
            found, size = self._plain_words(plain_words.slice(at, LEARNED_TOGETHER))
            ids.append(found)
            sizes.append(size)
        for at in range(0, len(others), LEARNED_TOGETHER):
            encoded = [word.ids for word in self.tokenizer.encode_batch_fast(others.slice(at, LEARNED_TOGETHER).to_pylist(), add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            sizes.append(np.fromiter(map(len, encoded), np.int64))
        offsets = np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int32)
        places = np.empty(len(words), np.int64)
        places[order] = np.arange(len(words))
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids)).take(pa.array(places))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        # special tokens are told by their case, and start with "<|"
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = self._learn(words.dictionary).take(words.indices)
        ends = ids.offsets.to_numpy()[split.offsets.to_numpy() - split.offsets[0].as_py()]
        data = ids.values.to_numpy().astype("<u4", copy=False)
        return [data[start:end].tobytes() for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into blocks of about equal bytes, each with the row that it starts at."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // block_bytes, prepend=0)).tolist()
    for start, end in pairwise(sorted({0, *cuts, len(texts)})):
        yield start, texts.slice(start, end - start)


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> WordIds:
    """One per worker process, as reading the vocabulary takes a while."""
    return WordIds(vocabulary)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Encode every document and cut it at multiples of `capacity`: one row per piece.

    Columns: the id, `start` (ids of the document before the piece), `length`,
    `ids_crc32` and `doc_tokens`.  A null text counts as empty; every document ends
    with one closing id, so each has at least one piece.  `tokenizer` is the path of a
    vocabulary file, which the driver reads and sends along.
    """
    vocabulary = Path(tokenizer).read_text("utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(vocabulary)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at, texts in text_blocks(batch["text"].fill_null("")):
                ids = batch["id"].slice(at, len(texts))
                rows: list[tuple[int, int, int, int, int]] = []
                for i, data in enumerate(words.encode(texts)):
                    data = memoryview(data + end)
                    total = len(data) // 4
                    for start in range(0, total, capacity):
                        piece = data[4 * start : 4 * (start + capacity)]
                        rows.append((i, start, len(piece) // 4, zlib.crc32(piece), total))
                columns = np.array(rows, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(columns[0])), *map(pa.array, columns[1:])], schema.names)
        give_back_memory()

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)])
    for column in ("start", "length", "ids_crc32", "doc_tokens"):
        schema = schema.add(column, "long")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def shortest_pack_first(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Patterns of lengths that fill packs of `capacity`, each with the number of packs that follow it.

    Lengths are placed longest first, each into the packs with the most room left;
    where none has room, new packs open.  A step handles all equal packs at once, so
    the work depends on the number of different lengths and not on their counts.
    """
    open_packs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(open_packs, default=0)
            if room < length:
                open_packs[capacity - length].append((left, [length]))
                break
            count, pattern = open_packs[room].pop()
            used = min(count, left)
            if used < count:
                open_packs[room].append((count - used, pattern))
            elif not open_packs[room]:
                del open_packs[room]
            open_packs[room - length].append((used, [*pattern, length]))
            left -= used
    return [pack for room in sorted(open_packs) for pack in open_packs[room]]


def pattern_slots(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, rank after the last, first sequence, offset)."""
    slots, ranks, sequence = [], defaultdict(int), 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, ranks[length], ranks[length] + count, sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return slots


def rank_within_length(pieces: DataFrame, total: int, order: list[str]) -> DataFrame:
    """Number the pieces of each length from 0 in column `rank`.

    Any length may hold most pieces, so each is split into groups by a hash; groups
    are numbered inside and start where the groups before them end.
    """
    groups = max(1, total // RANK_GROUP)
    pieces = pieces.withColumn("rank_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        pieces.groupBy("length", "rank_group")
        .agg(F.count("*").alias("size"))
        .select("length", "rank_group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("group_start"))
    )
    inside = Window.partitionBy("length", "rank_group").orderBy(*order)
    numbered = pieces.withColumn("rank_inside", F.row_number().over(inside) - 1)
    return (
        numbered.join(starts, ["length", "rank_group"])
        .withColumn("rank", F.col("group_start") + F.col("rank_inside"))
        .drop("rank_group", "group_start", "rank_inside")
    )


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Assign every piece of every document to a place in a training sequence.

    One row per piece: those of `token_pieces`, with `sequence_id` (from 0, without
    gaps) and `offset` in that sequence.  Repeated rows are packed as often as they
    occur, an empty table gives no sequences, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, id_col, text_col, capacity).checkpoint()
    histogram = {length: count for length, count in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.createDataFrame(
        pattern_slots(shortest_pack_first(histogram, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    ranked = rank_within_length(pieces, sum(histogram.values()), [id_col, "start", "ids_crc32"])
    placed = ranked.alias("p").join(
        F.broadcast(slots).alias("s"),  # its size depends on `capacity` alone
        F.expr("p.length = s.length and p.rank >= s.first_rank and p.rank < s.end_rank"),
    )
    return placed.select(
        *(F.col(f"p.{c}") for c in (id_col, "start", "length", "ids_crc32", "doc_tokens")),
        F.expr("s.first_sequence + p.rank - s.first_rank").alias("sequence_id"),
        F.col("s.offset"),
    )


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents with the 49k-word vocabulary in the folder of tokenizers."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
