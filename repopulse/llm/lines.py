"""Line dedup: drop lines that many documents share, such as menus, notices and licence lines.

The distinct lines of the collection are dealt to shards by their hashes.  Each shard
gets a minimal perfect hash, which numbers its lines without storing them, and two
compact arrays by that number: a fingerprint and the count of documents that hold
the line.  Documents send their hashes to the shards in packets and get back the places
to drop, so lines are never joined with lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import mix
from repopulse.session import checkpoint_root, table_path

#: A line found in so many documents is dropped everywhere.
MIN_DOCS = 10
#: Lines per shard, on average and with repetitions.
SHARD_LINES = 50_000
#: At most so many lines can each make up more than this fraction of all lines; they are known to every task.
HOT_LINES = 100_000
BLOCK_BYTES = 8_000_000

_SPACE = b" \t\n\x0b\x0c\r"
_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


@dataclass
class LineBlock:
    """Lines of the texts `row` to `row + len(first) - 2` of a column: text i's are `first[i]` to `first[i + 1] - 1`.

    `hashes` stand for the lines' keys; `keyed` tells which keys are long enough to count.
    """

    row: int
    lines: list[bytes]
    first: np.ndarray
    hashes: np.ndarray
    keyed: np.ndarray

    def distinct(self) -> np.ndarray:
        """Indexes of lines with a key, repetitions within a text left out."""
        at = np.flatnonzero(self.keyed)
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))[at]
        order = np.lexsort((self.hashes[at], text))
        at, text = at[order], text[order]
        new = np.ones(len(at), bool)
        new[1:] = (self.hashes[at][1:] != self.hashes[at][:-1]) | (text[1:] != text[:-1])
        return at[new]


def _is_keyed(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode("utf-8", "replace")) >= min_chars)


def line_blocks(texts: pa.Array, min_chars: int = 1) -> Iterator[LineBlock]:
    """Cut a column of texts (null: empty) into blocks of whole texts and hash their lines.

    A line's key is the line without white space (ASCII) at its ends and with A to Z as a to z.
    """
    row, size, lines, first = 0, 0, [], [0]

    def block(row: int) -> LineBlock:
        keys = [line.strip(_SPACE).translate(_TO_LOWER) for line in lines]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
        keyed = np.fromiter((_is_keyed(key, min_chars) for key in keys), bool, len(keys))
        return LineBlock(row, lines, np.array(first), hashes, keyed)

    for text in texts.cast(pa.binary()):
        data = text.as_py() or b""
        lines += data.split(b"\n")
        first.append(len(lines))
        size += len(data)
        if size >= BLOCK_BYTES:
            yield block(row)
            row, size, lines, first = row + len(first) - 1, 0, [], [0]
    if len(first) > 1:
        yield block(row)


class PerfectHash:
    """Numbers 0 to n - 1 for n distinct hashes, kept in a few bits per hash.

    Each round spreads the hashes that are left over twice as many places and marks the
    places hit once.  A hash's number is the count of marks before its own.
    """

    def __init__(self, rounds: list[np.ndarray]) -> None:
        self.rounds = rounds
        self.starts = np.concatenate([[0], np.cumsum([int(marks.sum()) for marks in rounds])]).astype(np.int64)
        self.ranks = [np.cumsum(marks) - 1 for marks in rounds]

    @staticmethod
    def _place(hashes: np.ndarray, turn: int, places: int) -> np.ndarray:
        return (mix(hashes + np.uint64(turn + 1)) % np.uint64(places)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        rounds = []
        while len(hashes):
            places = 2 * len(hashes)
            at = cls._place(hashes, len(rounds), places)
            marks = np.bincount(at, minlength=places) == 1
            rounds.append(marks)
            hashes = hashes[~marks[at]]
        return cls(rounds)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash; hashes that were not built in get any number or -1."""
        out, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        for turn, marks in enumerate(self.rounds):
            at = self._place(hashes[left], turn, len(marks))
            hit = marks[at]
            out[left[hit]] = self.starts[turn] + self.ranks[turn][at[hit]]
            left = left[~hit]
        return out

    def to_bytes(self) -> tuple[list[int], bytes]:
        return [len(marks) for marks in self.rounds], b"".join(np.packbits(marks).tobytes() for marks in self.rounds)

    @classmethod
    def from_bytes(cls, sizes: list[int], data: bytes) -> PerfectHash:
        rounds, at = [], 0
        for size in sizes:
            held = -(-size // 8)
            rounds.append(np.unpackbits(np.frombuffer(data, np.uint8, held, at), count=size).astype(bool))
            at += held
        return cls(rounds)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _packets(shard: np.ndarray, *columns: np.ndarray) -> Iterator[list]:
    """The shards in use, then the bytes of each column's part for each of them."""
    order = np.argsort(shard, kind="stable")
    used, begins = np.unique(shard[order], return_index=True)
    ends = np.append(begins[1:], len(shard))
    yield used.tolist()
    for column in columns:
        column = column[order]
        yield [column[a:b].tobytes() for a, b in zip(begins, ends)]


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)


def line_index(docs: DataFrame, text_col: str = "text", min_chars: int = 1) -> DataFrame:
    """Index the distinct lines of all texts: one row per shard.

    Columns: `shard`, `sizes` and `marks` (the perfect hash), `fingerprints` (32 bits a line),
    `docs` (32 bits a line: how many texts hold it), `hot` (hashes of lines that make up
    more than one in HOT_LINES of all lines, each counted once per text) and `shards`.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    total = docs.agg(F.sum(F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1)).first()[0] or 0
    shards, hot = 1 + total // SHARD_LINES, total / HOT_LINES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in line_blocks(batch["text"], min_chars):
                lines, held = np.unique(block.hashes[block.distinct()], return_counts=True)
                columns = _packets(_shard_of(lines, shards), lines, held.astype(np.uint32))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["shard", "lines", "docs"])

    def build(key: tuple, packets: pa.Table) -> pa.Table:
        lines = np.frombuffer(b"".join(packets["lines"].to_pylist()), np.uint64)
        held = np.frombuffer(b"".join(packets["docs"].to_pylist()), np.uint32)
        lines, at = np.unique(lines, return_inverse=True)
        held = np.bincount(at, held, len(lines))
        perfect = PerfectHash.build(lines)
        order = np.argsort(perfect.number(lines))
        sizes, marks = perfect.to_bytes()
        counts = np.minimum(held, 2**32 - 1).astype(np.uint32)
        row = {"shard": key[0].as_py(), "sizes": sizes, "marks": marks, "fingerprints": _fingerprints(lines[order]).tobytes(), "docs": counts[order].tobytes()}
        often = held > hot
        row |= {"hot": lines[often].view(np.int64).tolist(), "hot_docs": held[often].astype(np.int64).tolist(), "shards": shards}
        return pa.Table.from_pylist([row], pa.schema(_INDEX_TYPES))

    packets = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "shard int, lines binary, docs binary")
    return packets.groupBy("shard").applyInArrow(build, _INDEX)


_INDEX = "shard int, sizes array<int>, marks binary, fingerprints binary, docs binary, hot array<long>, hot_docs array<long>, shards long"
_INDEX_TYPES = [
    ("shard", pa.int32()), ("sizes", pa.list_(pa.int32())), ("marks", pa.binary()), ("fingerprints", pa.binary()),
    ("docs", pa.binary()), ("hot", pa.list_(pa.int64())), ("hot_docs", pa.list_(pa.int64())), ("shards", pa.int64()),
]


def _probe(min_docs: int):
    def probe(key: tuple, index: pa.Table, packets: pa.Table) -> pa.Table:
        """Places of the packets' lines that at least `min_docs` texts hold."""
        found = {"key": pa.array([], pa.int64()), "place": pa.array([], pa.int32())}
        if len(index) and len(packets):
            shard = index.to_pylist()[0]
            lines, keys, places = (np.frombuffer(b"".join(packets[c].to_pylist()), t) for c, t in (("lines", np.uint64), ("keys", np.int64), ("places", np.int32)))
            number = PerfectHash.from_bytes(shard["sizes"], shard["marks"]).number(lines)
            known = np.frombuffer(shard["fingerprints"], np.uint32)[number] == _fingerprints(lines)
            shared = (number >= 0) & known & (np.frombuffer(shard["docs"], np.uint32)[number] >= min_docs)
            found = {"key": pa.array(keys[shared]), "place": pa.array(places[shared])}
        return pa.table(found)

    return probe


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS, min_chars: int = 1) -> DataFrame:
    """Drop every line whose key is found in at least `min_docs` documents; the others stay, joined by line feeds.

    Keys are compared without white space at their ends and without regard to the case of
    A to Z; keys of fewer than `min_chars` characters are never dropped.  All columns of
    `docs` are kept, with the shortened text in its place; `n_lines` (before) and `n_dropped`
    are added (and replace columns of those names).  A null or empty text has one empty
    line, and a null stays null.  Repeated rows count as documents of their own.
    """
    index = line_index(docs, text_col, min_chars).checkpoint()
    total = index.select("shards").first()
    shards = total[0] if total else 1
    # fewer than HOT_LINES lines by definition, so every task can know them
    hot_rows = index.select(F.inline(F.arrays_zip("hot", "hot_docs"))).collect()
    hot = np.sort(np.array([row.hot for row in hot_rows], np.int64).view(np.uint64))
    dropped_hot = np.sort(np.array([row.hot for row in hot_rows if row.hot_docs >= min_docs], np.int64).view(np.uint64))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in line_blocks(batch["text"], min_chars):
                counts = np.diff(block.first)
                keys = np.repeat(batch["key"].to_numpy()[block.row : block.row + len(counts)], counts)
                places = (np.arange(len(keys)) - np.repeat(block.first[:-1], counts)).astype(np.int32)
                at = np.flatnonzero(block.keyed & ~np.isin(block.hashes, hot))
                columns = _packets(_shard_of(block.hashes[at], shards), block.hashes[at], keys[at], places[at])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.binary()] * 3))], ["shard", "lines", "keys", "places"])

    key = F.xxhash64(F.col(id_col), F.col(text_col)).alias("key")
    packets = docs.select(key, F.col(text_col).alias("text")).mapInArrow(send, "shard int, lines binary, keys binary, places binary")
    found = index.groupBy("shard").cogroup(packets.groupBy("shard")).applyInArrow(_probe(min_docs), "key long, place int")
    places = found.groupBy("key").agg(F.collect_set("place").alias("places"))
    kept = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    full = docs.select(key, F.col(text_col).alias("text"), F.struct(*kept).alias("rest")).join(places, "key", "left").select("rest", "text", "places")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in line_blocks(batch["text"], min_chars):
                texts = len(block.first) - 1
                places = batch["places"].slice(block.row, texts)
                drop = block.keyed & np.isin(block.hashes, dropped_hot)
                drop[np.repeat(block.first[:-1], np.diff(places.offsets.to_numpy())) + places.flatten().to_numpy()] = True
                n_dropped = np.add.reduceat(drop.astype(np.int64), block.first[:-1])
                out = batch["text"].slice(block.row, texts)
                if n_dropped.any():
                    out = out.to_pylist()
                    for text in np.flatnonzero(n_dropped).tolist():
                        own = range(block.first[text], block.first[text + 1])
                        out[text] = b"\n".join(block.lines[i] for i in own if not drop[i]).decode()
                    out = pa.array(out, pa.string())
                yield pa.RecordBatch.from_arrays([batch["rest"].slice(block.row, texts), out, pa.array(np.diff(block.first)), pa.array(n_dropped)], ["rest", "text", "n_lines", "n_dropped"])

    schema = full.select("rest", "text").schema.add("n_lines", "long").add("n_dropped", "long")
    order = [F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return full.mapInArrow(shorten, schema).select(*order, "n_lines", "n_dropped")


def run_drop_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share; the text that stays is given as a digest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    short = drop_shared_lines(docs)
    return short.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS place
  FROM documents
),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
  FROM lines
),
shared AS (SELECT line_key FROM keyed WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(s.line_key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE s.line_key IS NULL), '')) AS kept_sha256
FROM keyed k LEFT JOIN shared s USING (line_key)
GROUP BY doc_id
"""
