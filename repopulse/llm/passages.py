"""Substring dedup: cut passages that occur more than once, by compacting a graph of word runs.

Every text is walked through anchors: short word runs picked by their content, so
that equal passages have equal anchors.  Anchors are the nodes of a de Bruijn
graph, and the words from one to the next are its edges.  One aggregation tells
which nodes repeat and which have a single way in or out; joined back to their
places, they compact into long paths that are repeated as a whole.  Near forks, and
at the ends of paths, the windows themselves are compared at their source places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm.words import WordBlock, mix, window_fits, window_hashes, word_blocks
from repopulse.session import table_path

#: Words of a passage that count as repeated when they occur again.
WINDOW = 35
#: Words of an anchor.  Every window holds WINDOW - ANCHOR + 1 runs of so many words, one of them an anchor.
ANCHOR = 8

_HIGHEST = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """`best` (np.minimum or np.maximum) of each `size` neighbours, by doubling."""
    reach, out = 1, values
    while 2 * reach <= size:
        out = best(out[: len(out) - reach], out[reach:])
        reach *= 2
    return best(out[: len(values) - size + 1], out[size - reach : size - reach + len(values) - size + 1])


class Walk:
    """Anchors of a block of texts: `at` holds their first words, `runs` the hashes of all word runs."""

    def __init__(self, block: WordBlock, window: int) -> None:
        self.window, self.span = window, window - ANCHOR + 1
        self.text = block.text_of_word()
        self.runs = window_hashes(block.hashes, ANCHOR)
        self.fits = window_fits(block.first, window)
        self.at = np.zeros(0, np.int64)
        if not self.fits.any():
            return
        self.lowest = _sliding(self.runs, self.span, np.minimum)
        offered = np.where(self.fits, self.lowest, 0)
        edge = np.zeros(self.span - 1, np.uint64)
        anchor = _sliding(np.concatenate([edge, offered, edge]), self.span, np.maximum) == self.runs
        long = np.flatnonzero(np.diff(block.first) >= window)
        anchor[block.first[long]] = True  # the ends of a text are nodes too, so paths reach them
        anchor[block.first[long + 1] - ANCHOR] = True
        self.at = np.flatnonzero(anchor)

    def edges(self, block: WordBlock) -> np.ndarray:
        """One hash for the words from each anchor to the end of the next; 0 after a text's last."""
        if len(self.at) < 2:
            return np.zeros(len(self.at), np.uint64)
        here, following = self.at[:-1], self.at[1:]
        steps = following - here
        # between anchors lie fewer than WINDOW words, so the runs at both ends and halfway spell all of them
        out = mix(self.runs[here] + np.uint64(3) * self.runs[following] + steps.astype(np.uint64))
        far = steps > ANCHOR
        for part in range(ANCHOR, self.window, ANCHOR):
            inner = far & (steps > part)
            out[inner] = mix(out[inner] + self.runs[here[inner] + part])
        return np.append(np.where(self.text[here] == self.text[following], out, 0), np.uint64(0))


def _anchor_rows(window: int, edges: bool):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"]):
                walk = Walk(block, window)
                anchors = pa.array(walk.runs[walk.at].view(np.int64))
                if edges:
                    out = walk.edges(block)
                    into = np.concatenate([np.zeros(min(1, len(out)), np.uint64), out[:-1]])
                    yield pa.RecordBatch.from_arrays([anchors, pa.array(into.view(np.int64)), pa.array(out.view(np.int64))], ["anchor", "way_in", "way_out"])
                else:
                    text = walk.text[walk.at]
                    keys = batch["key"].take(pa.array(block.row + text))
                    yield pa.RecordBatch.from_arrays([anchors, keys, pa.array((walk.at - block.first[text]).astype(np.int32))], ["anchor", "key", "place"])

    return emit


def repeated_nodes(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Anchors that occur more than once, by the texts they are in.

    Per text `key`: `nodes`, a list of numbers, each the anchor's place times four plus
    two if it has a single way in and one if it has a single way out.
    """
    nodes = (
        texts.select("text")
        .mapInArrow(_anchor_rows(window, True), "anchor long, way_in long, way_out long")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            (F.min("way_in") == F.max("way_in")).alias("one_in"),
            (F.min("way_out") == F.max("way_out")).alias("one_out"),
        )
        .where("uses > 1")
        .select("anchor", F.expr("cast(one_in as int) * 2 + cast(one_out as int)").alias("ways"))
    )
    places = texts.mapInArrow(_anchor_rows(window, False), "anchor long, key long, place int")
    return places.join(nodes, "anchor").groupBy("key").agg(F.collect_list(F.expr("place * 4 + ways")).alias("nodes"))


def _compact(block: WordBlock, walk: Walk, nodes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Windows, by their first words, that lie on repeated paths; and those still to be compared."""
    sure = np.zeros(len(walk.fits), bool)
    if not len(walk.at) or not len(nodes.values):
        return sure, sure
    sizes = np.diff(nodes.offsets.to_numpy())
    marks = nodes.flatten().to_numpy()
    place = np.repeat(block.first[:-1], sizes) + (marks >> 2)
    ways = np.full(len(walk.runs), -1)
    ways[place] = marks & 3
    ways = ways[walk.at]
    joined = (ways[:-1] >= 0) & (ways[:-1] & 1 == 1) & (ways[1:] >= 2) & (walk.text[walk.at[:-1]] == walk.text[walk.at[1:]])
    # a path from anchor i to anchor j holds the windows from i's first word to those that end with j
    turns = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
    first, last = walk.at[turns[::2]], walk.at[turns[1::2]] + ANCHOR - walk.window
    long = last >= first
    change = np.zeros(len(sure) + 1, np.int64)
    np.add.at(change, first[long], 1)
    np.add.at(change, last[long] + 1, -1)
    sure = (np.cumsum(change)[:-1] > 0) & walk.fits
    again = np.full(len(walk.runs), _HIGHEST)
    again[place] = walk.runs[place]
    return sure, walk.fits & ~sure & (_sliding(again, walk.span, np.minimum) == walk.lowest)


def _window_rows(window: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"]):
                walk = Walk(block, window)
                _, rest = _compact(block, walk, batch["nodes"].slice(block.row, block.texts))
                at = np.flatnonzero(rest)
                if len(at):
                    text = walk.text[at]
                    hashes = window_hashes(block.hashes, window)[at].view(np.int64)
                    keys = batch["key"].take(pa.array(block.row + text))
                    yield pa.RecordBatch.from_arrays([pa.array(hashes), keys, pa.array((at - block.first[text]).astype(np.int32))], ["window", "key", "place"])

    return emit


def _cut(words: WordBlock, text: int, removed: np.ndarray) -> str:
    """A text without its removed words and the white space that follows them."""
    first, last = words.first[text], words.first[text + 1]
    begins = np.concatenate([[words.offsets[text]], words.starts[first + 1 : last], [words.offsets[text + 1]]])
    turns = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]]).astype(np.int8)))
    data = words.data
    return b"".join(data[begins[a] : begins[b]].tobytes() for a, b in zip(turns[::2], turns[1::2])).decode()


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every word covered by a window of words that also occurs elsewhere in the collection.

    All columns of `docs` are kept, with the shortened text in its place; `n_words`
    and `n_removed` are added (and replace columns of those names).  Windows are judged
    on the input.  A null text stays null and has no words; texts shorter than a
    window are unchanged.  Repeated rows count as copies of each other.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    kept = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    nodes = repeated_nodes(texts, window)
    # the other columns go along unused, so that one shuffle of the texts serves both joins
    full = docs.select(key.alias("key"), F.col(text_col).alias("text"), F.struct(*kept).alias("rest"))
    windows = full.join(nodes, "key").mapInArrow(_window_rows(window), "window long, key long, place int")
    again = windows.groupBy("window").count().where("count > 1").select("window")
    found = windows.join(again, "window").groupBy("key").agg(F.collect_list("place").alias("places"))
    marked = full.join(nodes, "key", "left").join(found, "key", "left").select("rest", "text", "nodes", "places")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"]):
                walk = Walk(block, window)
                sure, _ = _compact(block, walk, batch["nodes"].slice(block.row, block.texts))
                places = batch["places"].slice(block.row, block.texts)
                starts = np.repeat(block.first[:-1], np.diff(places.offsets.to_numpy())) + places.flatten().to_numpy()
                change = np.zeros(int(block.first[-1]) + 1, np.int64)
                for at in (np.flatnonzero(sure), np.unique(starts)):
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                removed = np.cumsum(change)[:-1] > 0
                counts = np.bincount(walk.text[removed], minlength=block.texts)
                out = batch["text"].slice(block.row, block.texts)
                if counts.any():
                    out = out.to_pylist()
                    for text in np.flatnonzero(counts).tolist():
                        out[text] = _cut(block, text, removed[block.first[text] : block.first[text + 1]])
                    out = pa.array(out, pa.string())
                yield pa.RecordBatch.from_arrays([batch["rest"].slice(block.row, block.texts), out, pa.array(block.counts()), pa.array(counts)], ["rest", "text", "n_words", "n_removed"])

    schema = T.StructType([marked.schema["rest"], T.StructField("text", T.StringType())])
    short = marked.mapInArrow(shorten, schema.add("n_words", "long").add("n_removed", "long"))
    order = [F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return short.select(*order, "n_words", "n_removed")


def _word_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].fill_null("").cast(pa.binary())
        digests = [hashlib.sha256(b" ".join(text.as_py().split())).hexdigest() for text in texts]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "n_words", "n_removed")), pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def run_drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut repeated passages from all documents; the words that stay are given as a digest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return drop_repeated_passages(docs).mapInArrow(_word_digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")
