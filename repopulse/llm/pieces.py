"""Encode texts as vocabulary pieces and decode them, exactly and in bounded memory.

The best way to cut a text into pieces is found by a streaming Viterbi search.  It
looks ahead no further than the longest piece and gives out ids as soon as all
paths that can still win agree on a boundary, so a text may have any length.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from repopulse.session import table_path

#: How the vocabulary writes a space.
SPACE = "▁"
#: Words whose pieces a worker remembers, and the longest such word.
KNOWN_WORDS, KNOWN_LENGTH = 1_000_000, 40
#: How much less likely a character without a piece is than the least likely piece, as a difference of logarithms.
UNLIKELY = 10
#: Characters between two looks for a boundary that all paths share.
LOOK = 64

_WORD = re.compile(r" *[^ \n]+|\n| +")


class Pieces:
    """A vocabulary with a log probability per piece, and the search for a text's most likely pieces.

    Vocabularies made by merging store the order of merges instead of probabilities.
    Frequent pieces are merged first, so a piece of rank r is taken to be as likely as
    the r-th most frequent word of a language: in proportion to 1 / r.  Vocabularies
    that hold probabilities are used with them, and a character without a piece is
    then far less likely than the least likely piece.
    """

    def __init__(self, model: bytes) -> None:
        vocabulary = SentencePieceProcessor(model_proto=model)
        #: Log probability and id of each piece; beginnings of pieces that are none themselves can't win.
        self.pieces: dict[str, tuple[float, int]] = {}
        self.bytes = [0] * 256
        self.spelled = [b""] * vocabulary.vocab_size()
        usable = []
        for i in range(vocabulary.vocab_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                self.spelled[i] = bytes([int(piece[3:-1], 16)])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                usable.append((-vocabulary.get_score(i), i, piece))
                self.spelled[i] = piece.replace(SPACE, " ").encode()
        merged = all(cost.is_integer() for cost, *_ in usable)
        for rank, (cost, i, piece) in enumerate(sorted(usable), 1):
            self.pieces[piece] = (-math.log(rank) if merged else -cost, i)
            for end in range(1, len(piece)):
                self.pieces.setdefault(piece[:end], (-math.inf, 0))
        self.spelled_out = -2 * math.log(len(usable) + 1)  # per byte of a character without a piece
        #: Log probability of a character without a piece, by its number of bytes.
        self.missing = [self.spelled_out * n if merged else -max(usable)[0] - UNLIKELY for n in range(5)]
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece, re.S) for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that go on into the next word or line")
        self.longest = max(map(len, self.pieces), default=1)
        self.known: dict[str, bytes] = {}

    def search(self, text: str) -> Iterator[int]:
        """Ids of the most likely pieces of a text, given out as soon as they are certain."""
        get, nothing, lowest = self.pieces.get, (None, 0), -math.inf
        base, best, back = 0, [0.0], [(0, 0)]  # scores and last steps of paths that end at base, base + 1, ...
        for at in range(len(text)):
            start = at - base
            if start >= LOOK and not start % LOOK:
                ends = {end for end in range(start, len(best)) if best[end] > lowest}
                while len(ends) > 1:  # go back from the last end until all paths meet
                    last = max(ends)
                    ends = ends - {last} | {back[last][0]}
                shared = ends.pop()
                if shared:
                    yield from self._ids(text, base, shared, back)
                    base, start, best = base + shared, start - shared, best[shared:]
                    back = [(begin - shared, i) for begin, i in back[shared:]]
            if len(best) <= start + self.longest:
                best += [lowest] * (LOOK + self.longest)
                back += [(0, 0)] * (LOOK + self.longest)
            here = best[start]
            score, i = get(text[at], nothing)
            if i < 1:
                score, i = self.missing[len(text[at].encode())], -1
            end = start + 1
            while score is not None:
                if here + score > best[end]:
                    best[end], back[end] = here + score, (start, i)
                if at - start + end >= len(text):
                    break
                end += 1
                score, i = get(text[at : at - start + end], nothing)
        yield from self._ids(text, base, len(text) - base, back)

    def _ids(self, text: str, base: int, end: int, back: list[tuple[int, int]]) -> list[int]:
        out: list[int] = []
        while end:
            start, i = back[end]
            if i < 0:
                out.extend(self.bytes[b] for b in reversed(text[base + start].replace(SPACE, " ").encode()))
            else:
                out.append(i)
            end = start
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers; no piece spans the start of a word."""
        out = []
        for word in _WORD.findall(" " + text) if text else ():
            ids = self.known.get(word)
            if ids is None:
                ids = self._encode_word(word)
                if len(word) <= KNOWN_LENGTH:
                    if len(self.known) >= KNOWN_WORDS:
                        self.known.clear()
                    self.known[word] = ids
            out.append(ids)
        return b"".join(out)

    def _encode_word(self, word: str) -> bytes:
        """A word's ids.  The character that stands for a space in the vocabulary is spelled in bytes where a text has it."""
        ids: list[int] = []
        for k, part in enumerate(word.split(SPACE)):
            if k:
                ids.extend(self.bytes[b] for b in SPACE.encode())
            ids.extend(self.search(part.replace(" ", SPACE)))
        return np.array(ids, "<i4").tobytes()

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.spelled[i] for i in ids])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """One per worker process, so that what it has learned outlives a task."""
    return Pieces(model)


def encode_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of every text: the id and `ids`.

    `vocabulary` is the path of a model file, which the driver reads and sends along.
    An empty text has no ids and a null one null; every row is encoded by itself.
    """
    model = Path(vocabulary).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [None if text is None else pieces.encode(text) for text in part["text"].to_pylist()]
                ends = np.cumsum([0] + [len(x or b"") // 4 for x in ids]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(x or b"" for x in ids), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([x is None for x in ids]))
                yield pa.RecordBatch.from_arrays([part["id"], lists], schema.names)

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add `text`, spelled by `ids`, to the rows of `encode_pieces`; null ids give a null text."""
    model = Path(vocabulary).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids, ends = part["ids"].flatten().to_numpy(), np.cumsum(part["ids"].value_lengths().fill_null(0).to_numpy())
                texts = [pieces.decode(x.tolist()) if valid.as_py() else None for x, valid in zip(np.split(ids, ends[:-1]), part["ids"].is_valid())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.names)

    schema = T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())])
    return encoded.mapInArrow(decode, schema)


def run_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with the 32k-piece vocabulary and decode them again: ids, and characters and checksum of the decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    decoded = decode_pieces(encode_pieces(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "ids", F.length("text").cast("long").alias("n_chars"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
