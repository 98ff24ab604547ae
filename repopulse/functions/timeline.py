"""Looking back along a key's timeline without gathering the whole key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of a slice for timelines in microseconds: six hours.
SLICE_MICROS = 6 * 3600 * 1_000_000


def with_previous(
    rows: DataFrame, key: str, at: str, order: list[str], value: Column, name: str, slice_length: int = SLICE_MICROS
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the key's earlier rows, or null if there is none.

    Rows are earlier or later by ``at`` (a whole number, in the unit of ``slice_length``)
    and then by ``order``.  A key's timeline is cut into slices of fixed length.  Each slice is
    searched by itself, so a key that holds a large share of all rows is spread
    over many tasks.  What an earlier slice leaves behind is its last value: one
    row per key and slice, found by a partial aggregate and carried forward over
    slices, whose number depends on the time span and not on the number of rows.

    ``rows`` is evaluated twice; checkpoint it when it is costly.  Rows without a
    key or a time have no place on a timeline and must be kept apart.
    """
    piece, carried, found = "__slice", "__carried", "__value"
    sliced = rows.withColumn(piece, F.floor(F.col(at) / slice_length)).withColumn(found, value)
    position = F.struct(at, *order)
    last = F.max_by(found, F.when(F.col(found).isNotNull(), position))
    ends = sliced.groupBy(key, piece).agg(last.alias(found))
    over_slices = Window.partitionBy(key).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(key, piece, F.last(found, ignorenulls=True).over(over_slices).alias(carried))
    within = Window.partitionBy(key, piece).orderBy(at, *order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.last(found, ignorenulls=True).over(within)
    joined = sliced.join(carry, [key, piece], "left")
    return joined.withColumn(name, F.coalesce(inside, F.col(carried))).drop(piece, carried, found)
