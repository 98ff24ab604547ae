"""Hard-negative mining: rows of other labels that score almost as high as an anchor's true matches.

Vectors are searched through a multiway tree.  Each node has some split points, and each
row belongs to the nearest of them.  For every split point the node stores the range of
distances to the rows of each of its siblings.  A search looks for scores within a window,
which is a ring of distances around the anchor; a subtree is left out when its ranges
show that none of its rows can lie in the ring.  Rows of the leaves that remain are
scored exactly.

Scores are inner products.  One more coordinate gives all rows the same length, so that
an anchor's score and its distance to a row determine each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import checkpoint_root

#: The split points are chosen from at most so many rows, those whose ids have the smallest hashes.
SAMPLE = 20_000
SPLITS = 8
#: Rows a leaf should hold.  A leaf of a tree that cannot grow further is searched in parts of this size.
LEAF_ROWS = 4000
#: Leaves hold at least so many rows of the sample, which bounds the tree.
LEAF_SAMPLE = 8

_VECTOR = "array<double>"


class SplitTree:
    """Split points per node and where their subtrees lead: to a node, or to leaf n when the entry is -1 - n."""

    def __init__(self, sample: np.ndarray, rows: int) -> None:
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.root = self._grow(sample, rows / max(1, len(sample)))
        self.near = [np.full((len(p), len(p)), np.inf) for p in self.points]
        self.far = [np.full((len(p), len(p)), -np.inf) for p in self.points]

    def _grow(self, own: np.ndarray, weight: float) -> int:
        points = own[:1]
        if len(own) * weight > LEAF_ROWS and len(own) >= SPLITS * LEAF_SAMPLE:
            gap = _distances(own, points)[:, 0]
            while len(points) < SPLITS and gap.max() > 0:  # the row farthest from those chosen
                points = np.vstack([points, own[gap.argmax()]])
                gap = np.minimum(gap, _distances(own, points[-1:])[:, 0])
        nearest = _distances(own, points).argmin(axis=1) if len(points) > 1 else np.zeros(len(own), int)
        if len(np.unique(nearest)) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(points)
        self.children.append([])
        self.children[node] = [self._grow(own[nearest == i], weight) for i in range(len(points))]
        return node

    def file(self, vectors: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Lead rows down the tree: per subtree entered, its node, its place there, the rows and their distances to the split points."""
        ways = [(self.root, np.arange(len(vectors)))]
        while ways:
            node, rows = ways.pop()
            if node >= 0 and len(rows):
                distances = _distances(vectors[rows], self.points[node])
                nearest = distances.argmin(axis=1)
                for place, child in enumerate(self.children[node]):
                    inside = nearest == place
                    if inside.any():
                        yield node, place, rows[inside], distances[inside]
                        ways.append((child, rows[inside]))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(vectors), np.int32)
        for node, place, rows, _ in self.file(vectors):
            leaf[rows] = -1 - self.children[node][place]
        return leaf

    def reached(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray, slack: float) -> list[np.ndarray]:
        """The leaves that may hold rows at a distance from `least` to `most` of each anchor, for any of its rings."""
        found = np.zeros((len(anchors), self.leaves), bool)
        ways = [(self.root, np.arange(len(anchors)))]
        while ways:
            node, rows = ways.pop()
            if node < 0:
                found[rows, -1 - node] = True
                continue
            to = _distances(anchors[rows], self.points[node])
            for place, child in enumerate(self.children[node]):
                near, far = self.near[node][:, place], self.far[node][:, place]
                low = np.maximum(np.maximum(to - far, near - to).max(axis=1), 0) - slack
                high = (to + far).min(axis=1) + slack
                meets = ((least[rows] <= high[:, None]) & (most[rows] >= low[:, None])).any(axis=1)
                if meets.any():
                    ways.append((child, rows[meets]))
        return [np.flatnonzero(row) for row in found]


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)[None, :]
    return np.sqrt(np.maximum(squares - 2 * vectors @ points.T, 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.zeros((0, 1))


def _even(vectors: np.ndarray, square: float) -> np.ndarray:
    """Rows with one more coordinate, which gives all of them the squared length `square`."""
    return np.column_stack([vectors, np.sqrt(np.maximum(square - (vectors**2).sum(axis=1), 0))])


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{c} {t}" for c, t in df.dtypes)


def _best(rows: pa.Table, anchors: pa.Table, same: bool, wanted: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per anchor and window, the first rows by score (ties by id): the anchor's place, the window, places of rows, scores."""
    rows = rows.sort_by("vec_id")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    scores = _matrix(anchors["vector"]) @ _matrix(rows["vector"]).T if len(rows) and len(anchors) else np.zeros((len(anchors), 0))
    for i, anchor in enumerate(anchors.drop_columns(["vector"]).to_pylist()):
        fits = labels == anchor["label"] if same else labels != anchor["label"]
        fits &= (ids != anchor["anchor_id"]) & (scores[i] >= min(anchor["lows"])) & (scores[i] <= max(anchor["highs"]))
        places = np.flatnonzero(fits)
        places = places[np.argsort(-scores[i][places], kind="stable")]
        own = scores[i][places]
        for window, (low, high) in enumerate(zip(anchor["lows"], anchor["highs"])):
            first = np.searchsorted(-own, -high)
            last = min(first + wanted, np.searchsorted(-own, -low, "right"))
            yield i, window, places[first:last], own[first:last]


class Searcher:
    """All rows, filed in a tree, and searches for the best scores within windows.

    `rows` has `vec_id`, `label` and `vector`; `square` is the greatest squared length of a vector.
    """

    def __init__(self, rows: DataFrame, count: int, square: float) -> None:
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()
        vectors = np.array([row.vector for row in sample]) if sample else np.zeros((0, 1))
        tree = SplitTree(_even(vectors, square), count)
        self.square = square

        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaf = tree.leaf_of(_even(_matrix(batch["vector"]), square))
                    yield batch.append_column("leaf", pa.array(leaf))

        self.rows = rows.mapInArrow(file, _fields(rows) + ", leaf int").checkpoint()

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for node, place, _, distances in tree.file(_even(_matrix(batch["vector"]), square)) if batch.num_rows else ():
                    k = distances.shape[1]
                    columns = [[node] * k, [place] * k, range(k), distances.min(axis=0), distances.max(axis=0)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32()] * 3 + [pa.float64()] * 2)], ["node", "place", "point", "near", "far"])

        ranges = self.rows.select("vector").mapInArrow(measure, "node int, place int, point int, near double, far double")
        # one row per node and pair of its subtrees: the sample bounds the tree
        for r in ranges.groupBy("node", "place", "point").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
            tree.near[r.node][r.point, r.place], tree.far[r.node][r.point, r.place] = r.near, r.far
        self.tree = tree

    def _meet(self, visits: DataFrame, everywhere: bool, work, schema: str) -> DataFrame:
        """Bring anchors together with the rows of the leaves they visit, in cells of bounded size."""
        size = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_ROWS).cast("int").alias(name))
        grid = F.broadcast(size(self.rows, "parts").join(size(visits, "groups"), "leaf"))  # one row per leaf of the tree
        share = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        rows = self.rows.join(grid, "leaf").select("leaf", share("vec_id", "parts").alias("part"), every("groups").alias("group"), "vec_id", "label", "vector")
        part = every("parts") if everywhere else share("anchor_id", "parts")
        anchors = visits.join(grid, "leaf").select(*visits.columns, part.alias("part"), share("anchor_id", "groups").alias("group"))
        anchors = anchors.toDF(*anchors.columns)  # columns of their own, though both sides come from the same rows
        cell = ["leaf", "part", "group"]
        return rows.groupBy(*cell).cogroup(anchors.groupBy(*cell)).applyInArrow(lambda key, r, a: work(r, a), schema)

    def search(self, anchors: DataFrame, same: bool, wanted: int) -> DataFrame:
        """The best `wanted` rows of the same label (or of others) within each window of each anchor.

        `anchors` has `anchor_id`, `label`, `vector`, `leaf`, and the arrays `lows` and `highs`, the
        bounds of its windows.  Result: `anchor_id`, `window`, `rank`, `vec_id` and `score`.
        """
        tree, square, names = self.tree, self.square, anchors.columns

        def raise_lows(rows: pa.Table, visitors: pa.Table) -> pa.Table:
            lows = visitors["lows"].to_pylist()
            for i, window, _, scores in _best(rows, visitors, same, wanted):
                if len(scores) == wanted:  # enough rows score so high, so lower ones need no look
                    lows[i][window] = float(scores[-1])
            numbers = pa.list_(pa.float64())
            columns = {name: visitors[name] for name in names} | {"lows": pa.array(lows, numbers)}
            return pa.table({name: c.cast(numbers) if pa.types.is_list(c.type) else c for name, c in columns.items()})

        def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    vectors = _matrix(batch["vector"])
                    reach = (vectors**2).sum(axis=1)[:, None] + square
                    least, most = (np.sqrt(np.maximum(reach - 2 * _matrix(batch[c]), 0)) for c in ("highs", "lows"))
                    leaves = tree.reached(np.column_stack([vectors, np.zeros(len(vectors))]), least, most, 1e-6 * square**0.5)
                    yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int32())))

        def score(rows: pa.Table, visitors: pa.Table) -> pa.Table:
            ids, anchor_ids, out = rows.sort_by("vec_id")["vec_id"].to_numpy(), visitors["anchor_id"].to_numpy(), []
            for i, window, places, scores in _best(rows, visitors, same, wanted):
                out += [(anchor_ids[i], window, vec_id, value) for vec_id, value in zip(ids[places], scores)]
            columns = zip(*out) if out else [[]] * 4
            return pa.table({name: np.array(c, t) for name, c, t in zip(("anchor_id", "window", "vec_id", "score"), columns, (np.int64, np.int32, np.int64, np.int64))})

        narrowed = self._meet(anchors, False, raise_lows, _fields(anchors))
        led = narrowed.mapInArrow(lead, _fields(anchors) + ", leaves array<int>").checkpoint()
        visits = led.withColumn("leaf", F.explode("leaves")).drop("leaves")
        found = self._meet(visits, True, score, "anchor_id long, window int, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100
) -> DataFrame:
    """For each anchor and each of its best matches of the same label, the best rows of other labels.

    Takes `vec_id`, `label` and `embedding`; each component x counts as floor(256 * x), and a
    row's score is its inner product with the anchor, exact below 2 ** 53.  Higher scores come
    first, ties by smaller id.  A negative's score must lie between `least_percent` and
    `most_percent` of the positive's.  Columns: `anchor_id`, `positive_id`, `rank`,
    `negative_id`, `positive_score`, `negative_score`.

    Rows without an id, label or vector, or with a null or non-finite component, take no
    part.  Shorter vectors count as filled up with zeros.  Of rows with one id, one counts.
    Anchors without positives or negatives, and empty tables, give no rows.
    """
    checkpoint_root(vectors.sparkSession)
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", number)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = vectors.where(usable).select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").checkpoint()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, size, square = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(max(1, size or 0)) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    searcher = Searcher(rows.drop("anchor"), count, square or 0.0)

    marks = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"))
    anchors = searcher.rows.withColumnRenamed("vec_id", "anchor_id").join(marks, "anchor_id")
    lowest, highest = F.lit(float("-inf")), F.lit(float("inf"))
    open_window = anchors.select("anchor_id", "label", "vector", "leaf", F.array(lowest).alias("lows"), F.array(highest).alias("highs"))
    matches = searcher.search(open_window, True, positives).select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    bound = lambda percent, to: to(F.col("positive_score") * percent / 100).cast("double")
    windows = F.array_sort(F.collect_list(F.struct("place", bound(least_percent, F.ceil).alias("low"), bound(most_percent, F.floor).alias("high"))))
    ringed = matches.groupBy("anchor_id").agg(windows.alias("windows"))
    ringed = anchors.join(ringed, "anchor_id").select("anchor_id", "label", "vector", "leaf", F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs"))
    found = searcher.search(ringed, False, negatives).withColumn("place", F.col("window") + 1)
    return found.join(matches, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
