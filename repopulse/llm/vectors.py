"""Embedding near-dedup: an index of pivot permutations, verified by exact cosines.

A vector is described by the reference points (pivots) nearest to it, in order.
Close vectors have mostly the same ones.  Inverted lists hold the vectors that share
a given set of nearest pivots, so members of a list share at least that many; all
pairs within a list are verified in double precision by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.links import components
from repopulse.session import checkpoint_root, table_path

#: The pivots are chosen from at most so many vectors, those whose ids have the smallest hashes.
PIVOT_SAMPLE = 5000
PIVOTS = 128
#: Pivots this close to one another would only split groups of near copies.
PIVOT_COSINE = 0.8
#: Nearest pivots that describe a vector, and how many of them two vectors must share.
NEAREST, SHARED = 6, 3
MIN_COSINE = 0.98
#: Members of a list compared at once; longer lists are compared part by part.
PART = 2000
#: Lists of up to SHORT members are compared together, about TOGETHER members at once:
#: most lists hold a few vectors, and a call for each would cost far more than comparing them.
SHORT, TOGETHER = 50, 250

_LISTS = list(combinations(range(NEAREST), SHARED))
_ROW_BITS = 10  # a pivot's number takes so many bits in the number of a list


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safely for very large and very small numbers."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(vectors: np.ndarray) -> np.ndarray:
    """Up to PIVOTS vectors, taken in order, none close to another taken before."""
    chosen = vectors[:0]
    for vector in vectors:
        if len(chosen) == PIVOTS:
            break
        if not len(chosen) or (chosen @ vector).max() < PIVOT_COSINE:
            chosen = np.vstack([chosen, vector])
    return chosen


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each vector in ascending order; pivots that do not exist come last."""
    cosines = np.full((len(vectors), max(PIVOTS, NEAREST)), -2.0)
    cosines[:, : len(pivots)] = vectors @ pivots.T
    return np.sort(np.argsort(-cosines, axis=1, kind="stable")[:, :NEAREST], axis=1)


def _list_numbers(nearest: np.ndarray) -> np.ndarray:
    """The lists a vector is in: one per choice of SHARED among its nearest pivots."""
    numbers = np.zeros((len(nearest), len(_LISTS)), np.int64)
    for column, choice in enumerate(_LISTS):
        for place in choice:
            numbers[:, column] = (numbers[:, column] << _ROW_BITS) | nearest[:, place]
    return numbers


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def index_vectors(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add `lists`, the inverted lists of each vector, to rows with `vec_id`, `label` and `embedding`."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest = nearest_pivots(unit(_matrix(batch["embedding"])), pivots)
                lists = pa.array(list(_list_numbers(nearest)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "lists"])

    return vectors.mapInArrow(index, ", ".join(f"{c} {t}" for c, t in vectors.dtypes) + ", lists array<long>")


def _linked(pivots: np.ndarray, least: float):
    """For a part of a list, or several short lists: how many vectors each member is linked to, and links that connect all linked members.

    Only members of the same list and label are linked.  Two vectors can meet in several lists.  Their link counts in one only: that of
    the first pivots they share.  Members of different parts meet in the part pair
    that holds both, and members of one part in the pair of that part with itself.
    """

    def link(key: tuple, table: pa.Table) -> pa.Table:
        _, i, j = (value.as_py() for value in key)
        vectors, own = unit(_matrix(table["embedding"].combine_chunks())), table["own"].to_numpy()
        numbers, labels = table["list"].to_numpy(), table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        close = vectors @ vectors.T >= least
        np.fill_diagonal(close, False)
        close &= (numbers[:, None] == numbers[None, :]) & (labels[:, None] == labels[None, :])
        if i != j:
            close &= own[:, None] != own[None, :]
        linked = np.flatnonzero(close.any(axis=1))  # few: most members share pivots by chance
        if not len(linked):
            return pa.table({name: pa.array([], pa.int64()) for name in ("a", "b", "links")})
        close, vectors, numbers = close[np.ix_(linked, linked)], vectors[linked], numbers[linked]
        ids, copies = table["vec_id"].to_numpy()[linked], table["copies"].to_numpy()[linked]
        held = np.zeros((len(ids), max(PIVOTS, NEAREST)), np.float32)
        np.put_along_axis(held, nearest_pivots(vectors, pivots), 1, axis=1)
        last = numbers & ((1 << _ROW_BITS) - 1)
        held[np.arange(held.shape[1]) > last[:, None]] = 0
        close &= held @ held.T == SHARED
        counts = close @ copies
        to = np.where(close, ids[None, :], np.iinfo(np.int64).max).min(axis=1)
        # every member names its least partner; members left apart by that name a partner in each other group
        label, extra = np.arange(len(ids)), [np.zeros((0, 2), np.int64)]
        while True:
            apart = close & (label[:, None] != label[None, :])
            rows = np.flatnonzero(apart.any(axis=1))
            if not len(rows):
                break
            rows = rows[np.unique(label[rows], return_index=True)[1]]
            partners = apart[rows].argmax(axis=1)
            extra.append(np.stack([ids[rows], ids[partners]], axis=1))
            for a, b in zip(rows, partners):
                label = np.where(label == label[a], label[b], label)
        some = counts > 0
        pairs = np.concatenate(extra)
        return pa.table(
            {
                "a": np.concatenate([ids[some], pairs[:, 0]]),
                "b": np.concatenate([to[some], pairs[:, 1]]),
                "links": np.concatenate([counts[some], np.zeros(len(pairs), np.int64)]).astype(np.int64),
            }
        )

    return link


def near_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Group vectors of the same label that are linked by a cosine of at least `least`.

    Takes `vec_id`, `label` and `embedding` and gives `vec_id`, `n_links`, `component_id`
    (the least id reached by links, itself included) and `kept`.  Vectors that are null,
    zero or hold null or non-finite numbers, and those without a label, have no links.
    Equal vectors are joined first and compared once.  All vectors must have one length.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable & F.col("vec_id").isNotNull(), F.lit(False)).alias("usable"))
    # adding zero makes -0.0 equal to 0.0
    rows = rows.withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0).cast("float")))
    distinct = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    sample = distinct.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    pivots = choose_pivots(unit(np.array([row.embedding for row in sample], np.float64))) if sample else np.zeros((0, 1))
    indexed = index_vectors(distinct.select("vec_id", "label", "embedding", "copies"), pivots).checkpoint()

    filed = indexed.select("vec_id", "label", F.explode("lists").alias("list"))
    shared = filed.groupBy("list", "label").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    # the number of calls grows with the vectors; lists that meet in one by chance are still told apart
    each, calls = F.xxhash64("list", "label"), indexed.count() * len(_LISTS) // TOGETHER + 1
    together = F.when(F.col("size") <= SHORT, F.pmod(each, F.lit(calls))).otherwise(each).alias("together")
    cells = filed.join(shared, ["list", "label"]).select("list", "label", "vec_id", together, F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    cells = cells.select("list", "label", "vec_id", "together", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    members = cells.join(indexed.select("vec_id", "embedding", "copies"), "vec_id")
    links = members.groupBy("together", "i", "j").applyInArrow(_linked(pivots, least), "a long, b long, links long").checkpoint()
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("others"))
    groups = components(links.select("a", "b")).withColumnRenamed("node", "vec_id")
    classes = indexed.select("vec_id", "label", "embedding", "copies").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    classes = classes.select("label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("group"))
    found = rows.where("usable").join(classes, ["label", "embedding"]).select("vec_id", "n_links", F.col("group").alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all embeddings."""
    return near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
