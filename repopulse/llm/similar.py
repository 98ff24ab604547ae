"""N-gram Jaccard join: link texts whose sets of word shingles overlap almost wholly.

Two sets that differ in at most H shingles, split by a hash into more than H
segments, agree in at least one segment.  So each set is indexed under its
segments: only as many as are needed, the largest first, because large segments
are rarely shared by chance.  Very small sets are indexed under few segments and
their neighbourhoods, the segments with one shingle left out, where that costs less.
Sets that share an entry are compared by a bitmap that never misses a link, and
what passes is verified on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm.links import components
from repopulse.llm.words import WordBlock, mix, window_hashes, word_blocks
from repopulse.session import checkpoint_root, table_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Sizes from one power of this to the next are split into the same number of segments.
BAND = 2.0
#: Segments beyond those needed, as a share, so that small ones can be passed over.
SPARE = 0.25
#: Words of the bitmap that stands for a set, 64 bits each.
BITMAP = 8
#: Sets compared at once; larger groups are compared part by part.
PART = 2000


def shingles(block: WordBlock, text: int, words: int) -> np.ndarray:
    """Distinct shingles of a text as sorted hashes; a shorter text is one shingle, none has none."""
    hashes = block.hashes[block.first[text] : block.first[text + 1]]
    return np.unique(window_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def most_different(first: np.ndarray | int, second: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many shingles two linked sets of these sizes may have that are not in both."""
    return (100 - percent) * (first + second) // (100 + percent)


@lru_cache(maxsize=256)
def allocation(band: int, percent: int) -> tuple[int, int, int]:
    """For pairs whose smaller set is in a size band: differences allowed, plain segments, segments with neighbourhoods.

    A plain segment rules out one difference for one entry; one with its
    neighbourhood rules out two, for as many entries as it has shingles.  The choice
    weighs entries against texts that match by chance, taken as ten times rarer with
    each shingle.
    """
    largest = int(np.ceil(BAND ** (band + 1))) - 1
    allowed = (100 - percent) * largest // percent
    costs = []
    for near in range((allowed + 1) // 2 + 1 if allowed < 8 else 1):
        plain = max(0, allowed + 1 - 2 * near)
        size = largest / (plain + near)
        costs.append((plain * (1 + 1000 * 0.1**size) + near * (size + 1) * (1 + 1000 * 0.1 ** (size - 1)), near, plain))
    _, near, plain = min(costs)
    return allowed, plain + (0 if near else int(SPARE * plain)), near


def _entries_in_band(found: np.ndarray, band: int, needed: int, percent: int) -> np.ndarray:
    _, plain, near = allocation(band, percent)
    segment = (mix(found + np.uint64(band)) % np.uint64(plain + near)).astype(np.int64)
    inner = mix(found)
    sums = np.zeros(plain + near, np.uint64)
    np.add.at(sums, segment, inner)
    place = mix(np.arange(plain + near, dtype=np.uint64) + np.uint64(1000003 * (band + 1)))
    whole = mix(sums + place)
    if near:
        close = segment >= plain
        return np.concatenate([whole, mix(sums[segment[close]] - inner[close] + place[segment[close]])])
    sizes = np.bincount(segment, minlength=plain)
    return whole[np.lexsort((whole, -sizes))[: needed + 1]]


def entries(found: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of a set: two sets that are linked but not equal share at least one.

    Pairs are filed under the band of the smaller set, so a set has entries for its
    own band and for the bands of all smaller partners.
    """
    size = len(found)
    own = int(np.log(size) / np.log(BAND) + 1e-9) if size else 0
    out = [np.zeros(0, np.uint64)]
    for band in range(own, -1, -1):
        largest = int(np.ceil(BAND ** (band + 1))) - 1
        if 100 * largest < percent * size or not size:
            break
        needed = (100 - percent) * size // percent if band == own else int(most_different(size, largest, percent))
        if needed:
            out.append(_entries_in_band(found, band, needed, percent))
    return np.unique(np.concatenate(out))


def _bitmap(found: np.ndarray) -> bytes:
    """The parity of shingles per bit: each shingle in one set only changes one bit at most."""
    bits = np.bincount((mix(found + np.uint64(77)) % np.uint64(64 * BITMAP)).astype(np.int64), minlength=64 * BITMAP)
    return np.packbits(bits & 1).tobytes()


def index_sets(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """One row per text: `id`, `n_shingles`, `set_hash`, `bitmap` and `entries`."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"], lower=True):
                sets = [shingles(block, text, words) for text in range(block.texts)]
                keys = [entries(found, percent).view(np.int64) for found in sets]
                offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                columns = [
                    batch["id"].slice(block.row, block.texts),
                    pa.array([len(found) for found in sets], pa.int64()),
                    pa.array(np.array([mix(found).sum(dtype=np.uint64) for found in sets], np.uint64).view(np.int64)),
                    pa.array([_bitmap(found) for found in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)])
    schema = schema.add("n_shingles", "long").add("set_hash", "long").add("bitmap", "binary").add("entries", T.ArrayType(T.LongType()))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(index, schema)


def _close_pairs(percent: int, every: bool):
    """For the sets of one group: pairs that pass the bitmap and are not yet in one component.

    Unless `every` pair is asked for, only a spanning forest of nearest pairs is given.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        label = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        sizes = table["n_shingles"].to_numpy()
        maps = np.frombuffer(b"".join(table["bitmap"].to_pylist()), np.uint64).reshape(-1, BITMAP)
        distance = np.zeros((len(ids), len(ids)), np.uint16)
        for part in maps.T:
            distance += np.bitwise_count(part[:, None] ^ part[None, :])
        close = distance <= most_different(sizes[:, None], sizes[None, :], percent)
        close &= 100 * np.minimum(sizes[:, None], sizes[None, :]) >= percent * np.maximum(sizes[:, None], sizes[None, :])
        pairs = [np.zeros((0, 2), np.int64)]
        if every:
            pairs.append(np.argwhere(np.triu(close & (label[:, None] != label[None, :]), 1)))
        else:
            distance = np.where(close, distance, 65535)
            while True:  # each component takes its nearest pair to another, until none is left
                apart = np.where(label[:, None] != label[None, :], distance, 65535)
                nearest = apart.argmin(axis=1)
                best = apart[np.arange(len(ids)), nearest]
                order = np.lexsort((np.arange(len(ids)), best, label))
                rows = order[np.unique(label[order], return_index=True)[1]]
                rows = rows[best[rows] < 65535]
                if not len(rows):
                    break
                pairs.append(np.stack([rows, nearest[rows]], axis=1))
                for a, b in pairs[-1]:
                    label = np.where(label == label[a], label[b], label)
        found = ids[np.concatenate(pairs)]
        return pa.table({"a": found.min(axis=1), "b": found.max(axis=1)}) if len(found) else pa.table({"a": ids[:0], "b": ids[:0]})

    return compare


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose exact sets overlap enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = []
                for column in ("text_a", "text_b"):
                    sets.append([shingles(block, text, words) for block in word_blocks(part[column], lower=True) for text in range(block.texts)])
                both = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)])
                union = np.array([len(a) + len(b) for a, b in zip(*sets)]) - both
                yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))

    first = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group texts connected by links: one row per document with `n_shingles` and `component_id`.

    Two texts are linked when they share at least `percent` of all shingles of both,
    A to Z counting as a to z.  `component_id` is the least id that a text reaches by
    links, itself included.  Ids are whole numbers.  Null and empty texts have no
    shingles and no links.  Repeated rows are copies of each other; a null id stays alone.

    Equal sets are joined first and compared once.  Within a group of similar sets
    only a forest of nearest pairs is verified; then the pairs that could still
    connect two components are.  So no link between components is lost, and groups
    of copies never give all their pairs.
    """
    checkpoint_root(docs.sparkSession)
    indexed = index_sets(docs, id_col, text_col, words, percent).checkpoint()
    held = indexed.where("n_shingles > 0 and id is not null")
    sets = held.groupBy("set_hash", "n_shingles").agg(F.min("id").cast("long").alias("set_id"), F.any_value("bitmap").alias("bitmap"), F.any_value("entries").alias("entries"))
    # entries of one set alone, which most are, go before anything else is done with them
    several = (
        sets.select("set_id", F.explode("entries").alias("entry"))
        .withColumn("size", F.count("*").over(Window.partitionBy("entry")))
        .where("size > 1")
        .checkpoint()
    )
    shared = several.groupBy("entry", "size").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"), F.sum(F.xxhash64("set_id").cast("decimal(20,0)")).alias("members"))
    # groups with the same members are compared once
    shared = shared.groupBy("size", "members").agg(F.min_by(F.struct("entry", "a", "b"), "entry").alias("g")).select("size", "g.*").checkpoint()
    grouped = several.join(shared.where("size > 2").select("entry"), "entry").checkpoint()
    couples = shared.where("size = 2").select("a", "b")

    involved = grouped.select("set_id").union(couples.select("a")).union(couples.select("b")).distinct()
    texts = docs.select(F.col(id_col).cast("long").alias("set_id"), F.col(text_col).alias("text")).join(involved, "set_id").dropDuplicates(["set_id"]).checkpoint()
    facts = sets.select("set_id", "n_shingles", "bitmap").join(involved, "set_id")
    parts = F.ceil(F.col("size") / PART).cast("int")
    own = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    cells = grouped.select("entry", "set_id", own.alias("own"), other.alias("other")).select("entry", "set_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def close(known: DataFrame | None) -> DataFrame:
        rows = cells.join(facts, "set_id")
        if known is None:
            rows = rows.withColumn("component", F.col("set_id"))
        else:
            rows = rows.join(known.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        return rows.groupBy("entry", "i", "j").applyInArrow(_close_pairs(percent, known is not None), "a long, b long").distinct()

    links = _verified(close(None).union(couples).distinct(), texts, words, percent).checkpoint()
    links = links.union(_verified(close(components(links)), texts, words, percent))
    groups = components(links).withColumnRenamed("node", "set_id")
    named = sets.select("set_hash", "n_shingles", "set_id").join(groups, "set_id", "left").select("set_hash", "n_shingles", F.coalesce("component", "set_id").alias("group"))
    return (
        indexed.select("id", "n_shingles", "set_hash")
        .join(named, ["set_hash", "n_shingles"], "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("group", F.col("id").cast("long"))).alias("component_id"))
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of `docs` without near copies: of each group of linked texts, that with the least id stays."""
    groups = similar_texts(docs, id_col, text_col, words, percent)
    spare = groups.where(F.col("component_id") != F.col(id_col)).select(id_col)
    return docs.join(spare, id_col, "left_anti").select(docs.columns).dropDuplicates([id_col, text_col])


def run_similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share at least 90 % of their three-word shingles."""
    return similar_texts(spark.read.parquet(table_path(tables_dir, "documents")), words=3, percent=90)
