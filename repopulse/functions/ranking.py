"""Consecutive 1..N ranks over a total order without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..N in the given total order.

    A window with no partition would pull every row into one task.  Instead the
    rows are range-partitioned and sorted (Spark's global sort), each row takes
    its index within its sorted partition, and a table with one count per
    partition (bounded by the partition count, so safe to broadcast) supplies
    the offset of each partition.  The sorted rows are checkpointed so both
    passes see the same partitioning.
    """
    pid, local = "__rank_pid", "__rank_local"
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("__rank_id", F.monotonically_increasing_id())
        .withColumn(pid, F.shiftright("__rank_id", _LOCAL_BITS))
        .withColumn(local, F.col("__rank_id") - F.shiftleft(F.col(pid), _LOCAL_BITS))
        .drop("__rank_id")
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy(pid).agg(F.count(F.lit(1)).alias("__rank_n"))
    offsets = sizes.select(
        pid,
        (
            F.sum("__rank_n").over(
                Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("__rank_offset"),
    ).fillna(0, subset=["__rank_offset"])
    ranked = sorted_rows.join(F.broadcast(offsets), pid).withColumn(
        rank_col, (F.col("__rank_offset") + F.col(local) + 1).cast("int")
    )
    return ranked.drop(pid, local, "__rank_offset")
