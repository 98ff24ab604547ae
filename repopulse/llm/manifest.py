"""Merkle manifest of a dataset: one root digest for all rows, and a proof that each row is under it.

Every node of a tree is labelled with the interval of leaf ranks that it covers.
A node's ancestors are the nodes whose intervals contain its own, and its siblings
are what its parent covers besides it.  Levels are handled in buckets: a group holds
the nodes under one ancestor a bucket higher, so no task sees a whole tree.  A join by
tree, level bucket and interval hands each group the proof of that ancestor.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import checkpoint_root

#: Children of a node, and levels per bucket; a group holds at most FANOUT ** LEVELS nodes.
FANOUT, LEVELS = 2, 8

_PROOF = "array<struct<left:string,right:string>>"
_PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_PARTITION_BITS = 33  # monotonically_increasing_id counts rows of a partition in the low 33 bits

Node = tuple[int, int, str]  # the leaf ranks covered, end exclusive, and the digest


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row in lowercase hex: each value as its UTF-8 byte count, a colon and its text; `-` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to; it equals the published root if nothing was changed."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows of all trees as leaves: `lo` and `hi`, the leaf's interval of ranks, and `leaves`, the size of its tree.

    One sort deals out all trees at once, so a tree may be larger than any task.
    """
    tied = rows.withColumn("place", F.monotonically_increasing_id())
    placed = tied.orderBy("tree", *order, "digest", "place").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("part", F.shiftright("place", _PARTITION_BITS))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("leaves"))
    ranked = placed.join(parts, ["tree", "part"]).withColumn("lo", F.col("place") + F.col("shift"))
    return ranked.withColumn("hi", F.col("lo") + 1).drop("place", "part", "shift")


def _above(nodes: list[Node]) -> list[Node]:
    """The parents of consecutive nodes."""
    runs = (nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT))
    return [(run[0][0], run[-1][1], hashlib.sha256("".join(d for *_, d in run).encode()).hexdigest()) for run in runs]


def _height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FANOUT), height + 1
    return height


def _nodes(table: pa.Table, bucket: int) -> tuple[list[Node], int]:
    """A group's nodes in order, and how many levels of the bucket their tree has."""
    nodes = sorted(zip(*(table[c].to_pylist() for c in ("lo", "hi", "digest"))))
    return nodes, min(LEVELS, max(0, _height(table["leaves"][0].as_py()) - bucket * LEVELS))


def _bucket_roots(bucket: int):
    def climb(key: tuple, table: pa.Table) -> pa.Table:
        nodes, levels = _nodes(table, bucket)
        for _ in range(levels):
            nodes = _above(nodes)
        (lo, hi, digest), = nodes
        return pa.table({"tree": [key[0].as_py()], "leaves": table["leaves"][:1], "lo": [lo], "hi": [hi], "digest": [digest]})

    return climb


def _bucket_proofs(bucket: int):
    def prove(key: tuple, table: pa.Table, ancestor: pa.Table) -> pa.Table:
        if not len(table):
            return table
        nodes, levels = _nodes(table, bucket)
        steps: dict[int, list] = {lo: [] for lo, *_ in nodes}  # by first leaf rank
        inside = [[lo] for lo, *_ in nodes]  # the group's own nodes that each node of the level covers
        for _ in range(levels):
            parents, covered, i = _above(nodes), [], 0
            for lo, hi, _ in parents:
                children = []
                while i < len(nodes) and lo <= nodes[i][0] < hi:
                    children.append(i)
                    i += 1
                for child in children:  # siblings: the parent's interval less the child's
                    step = "".join(nodes[c][2] for c in children if c < child), "".join(nodes[c][2] for c in children if c > child)
                    for own in inside[child]:
                        steps[own].append(step)
                covered.append([own for child in children for own in inside[child]])
            nodes, inside = parents, covered
        further = [(step["left"], step["right"]) for step in ancestor["proof"][0].as_py()]
        proofs = [steps[lo] + further for lo in table["lo"].to_pylist()]
        flat = [step for proof in proofs for step in proof]
        offsets = [0]
        for proof in proofs:
            offsets.append(offsets[-1] + len(proof))
        sides = [pa.array([step[side] for step in flat], pa.string()) for side in (0, 1)]
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))
        for name in ("subroot", "root"):
            table = table.append_column(name, pa.array(ancestor[name].to_pylist() * len(table), pa.string()))
        return table.append_column("proof", lists.cast(_PROOF_TYPE))

    return prove


def _block(bucket: int, lo: str = "lo") -> Column:
    return F.expr(f"{lo} div {FANOUT ** (LEVELS * (bucket + 1))}").alias("block")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The nodes at the foot of each level bucket, from the leaves to one root per tree."""
    feet = [leaves]
    height = _height(leaves.agg(F.max("leaves")).first()[0] or 0)
    for bucket in range(-(-height // LEVELS)):
        groups = feet[-1].select("tree", "leaves", "lo", "hi", "digest").groupBy("tree", _block(bucket))
        feet.append(groups.applyInArrow(_bucket_roots(bucket), "tree string, leaves long, lo long, hi long, digest string").checkpoint())
    return feet


def _descend(feet: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Proofs of all leaves, bucket by bucket from the roots, whose own proofs are in `tops`."""
    for bucket in reversed(range(max(1, len(feet) - 1))):
        schema = ", ".join(f"`{c}` {t}" for c, t in feet[bucket].dtypes) + f", subroot string, root string, proof {_PROOF}"
        ancestors = tops.select("tree", "lo", "subroot", "root", "proof").toDF("above", "above_lo", "subroot", "root", "proof")
        tops = feet[bucket].groupBy("tree", _block(bucket)).cogroup(ancestors.groupBy("above", _block(bucket, "above_lo"))).applyInArrow(_bucket_proofs(bucket), schema)
    return tops


def merkle_proofs(rows: DataFrame, tree_col: str, order_col: str, leaf_col: str = "leaf") -> DataFrame:
    """Build one tree per value of `tree_col` and one over their roots, and prove every row.

    `leaf_col` holds the rows' digests (see `row_digest`).  Leaves ascend by `order_col`,
    ties by digest; subroots by `tree_col`, null first and then by UTF-8 bytes.  All
    columns stay, and these are added (and replace columns of those names): `subroot`,
    `root`, and `proof`, which lists per level the digests left and right of the row's
    branch.  Repeated rows are leaves of their own.  A null digest counts as that of an
    empty text.  An empty table gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.col(tree_col).cast("string")
    leaves = rows.select(
        F.when(tree.isNull(), "-").otherwise(F.concat(F.lit("="), tree)).alias("tree"),  # "-" comes before "="
        F.col(order_col).alias("rank_by"),
        F.coalesce(F.col(leaf_col), row_digest(F.lit(""))).alias("digest"),
        F.struct(*kept).alias("row"),
    )
    feet = _climb(_ranked(leaves, ["rank_by"]))
    roots = feet[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    over = _climb(_ranked(roots, ["name"]))
    top = over[-1].select("tree", "lo", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    subroots = _descend(over, top).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("lo"), F.col("digest").alias("subroot"), "root", "proof")
    return _descend(feet, subroots).select("row.*", "subroot", "root", "proof")
