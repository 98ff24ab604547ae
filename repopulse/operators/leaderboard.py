"""The star leaderboard at each poll tick, evaluated over observation history.

The producer re-ran one search every ``interval``.  Here each tick
``start + k * interval`` (while not after ``end``) gets the board the search
would have answered at that moment:

* ``anchored``: the cutoff stays at ``start - lookback`` for every tick, as the
  producer behaves (it computes the cutoff once).
* ``rolling``: each tick counts only pushes in ``(tick - lookback, tick]``.

Plan, designed to avoid one task per repository holding its whole history:

1. Each observation goes to the first tick that can see it.  A partial
   ``max_by`` per (repository, tick) keeps only the newest observation there,
   so a repository observed very often is spread over many ticks and reduced
   map-side before the shuffle.
2. Per repository, ``lead`` over those per-tick states (at most one row per
   tick) gives the tick range each state stays current for.
3. Ticks are grouped in blocks of ``block`` ticks.  Within a block, the
   states current for the whole block are on every board of the block, so if
   ``n`` of them rank ahead of a state, that state cannot make any board of
   the block and is dropped.  This keeps the expansion near ``n`` rows per
   tick instead of one row per repository and tick, which would grow with
   repositories times ticks.  The per-block thresholds are one row per block,
   a count known before the job runs, so they are broadcast.
4. The remaining states are expanded over their ticks within the block
   (rolling: only those within the lookback after the push), and a per-tick
   ``row_number() <= n`` (a WindowGroupLimit) keeps the top ``n`` before the
   shuffle by tick.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.operators.search import OBSERVATION_COLUMNS, board_columns, star_order

DEFAULT_INTERVAL = dt.timedelta(minutes=2)
DEFAULT_LOOKBACK = dt.timedelta(minutes=2)
DEFAULT_BLOCK = 64


def _micros(delta: dt.timedelta) -> int:
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def _ceil_div(num: Column, den: int) -> Column:
    """Integer ceiling of num / den for den > 0 (num may be negative)."""
    return -F.floor(-num / F.lit(den)).cast("long")


def tick_states(
    observations: DataFrame, start: dt.datetime, end: dt.datetime, interval: dt.timedelta
) -> DataFrame:
    """Per repository, its state at the first tick of each run of ticks where it is current.

    Columns: the observation columns, ``first_tick`` and ``last_tick`` (tick
    indexes, inclusive).
    """
    step = _micros(interval)
    if step <= 0:
        raise ValueError("interval must be positive")
    last_index = _micros(end - start) // step
    if last_index < 0:
        raise ValueError("end is before start")
    obs_us = F.unix_micros("observed_at") - F.unix_micros(F.lit(start))
    rows = observations.select(*OBSERVATION_COLUMNS).where(F.col("observed_at") <= F.lit(end))
    rows = rows.withColumn("tick_index", F.greatest(F.lit(0).cast("long"), _ceil_div(obs_us, step)))
    per_tick = rows.groupBy("full_name", "tick_index").agg(
        F.max_by(F.struct(*OBSERVATION_COLUMNS), F.struct("observed_at", "seq")).alias("s")
    )
    nxt = F.lead("tick_index").over(Window.partitionBy("full_name").orderBy("tick_index"))
    return per_tick.select(
        *[F.col(f"s.{c}").alias(c) for c in OBSERVATION_COLUMNS],
        F.col("tick_index").alias("first_tick"),
        F.coalesce(nxt - 1, F.lit(last_index)).alias("last_tick"),
    )


def _order_key() -> Column:
    """A comparable form of the board order: smaller ranks higher (stars are positive here)."""
    return F.struct((-F.col("stargazers_count")).alias("neg_stars"), F.col("full_name").alias("name"))


def _prune_by_block(states: DataFrame, n: int, block: int, last_index: int) -> DataFrame:
    """Rows (state, tick_index) for the ticks each state is current at, less those
    that cannot reach the top ``n`` of their block; see step 3 above."""
    first, last = F.col("first_tick"), F.col("last_tick")
    blocked = states.withColumn(
        "block", F.explode(F.sequence(F.floor(first / block), F.floor(last / block)))
    )
    lo = F.col("block") * F.lit(block)
    hi = F.least(lo + F.lit(block - 1), F.lit(last_index))
    stable = blocked.where((first <= lo) & (last >= hi))
    w = Window.partitionBy("block").orderBy(*star_order())
    thresholds = (
        stable.withColumn("__r", F.row_number().over(w))
        .where(F.col("__r") == n)
        .select("block", _order_key().alias("__threshold"))
    )
    # one row per block: thousands for a year of two-minute ticks
    kept = blocked.join(F.broadcast(thresholds), "block", "left").where(
        F.col("__threshold").isNull() | (_order_key() <= F.col("__threshold"))
    )
    return kept.withColumn(
        "tick_index", F.explode(F.sequence(F.greatest(first, lo), F.least(last, hi)))
    ).drop("block", "__threshold")


def leaderboard(
    observations: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    interval: dt.timedelta = DEFAULT_INTERVAL,
    lookback: dt.timedelta = DEFAULT_LOOKBACK,
    n: int = 100,
    mode: str = "anchored",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Top ``n`` by stars at each tick: ``tick``, ``rank`` and the ten archive columns."""
    if mode not in ("anchored", "rolling"):
        raise ValueError("mode is 'anchored' or 'rolling'")
    if block < 1:
        raise ValueError("block must be at least 1")
    step = _micros(interval)
    start_us = F.unix_micros(F.lit(start))
    states = tick_states(observations, start, end, interval).where(
        F.col("stargazers_count") > 0
    )
    if mode == "anchored":
        states = states.where(F.col("pushed_at") > F.lit(start - lookback))
        last = F.col("last_tick")
    else:
        # Ticks t with t - lookback < pushed_at, i.e. k < (pushed - start + lookback) / step.
        push_rel = F.unix_micros("pushed_at") - start_us + F.lit(_micros(lookback))
        last = F.least(F.col("last_tick"), _ceil_div(push_rel, step) - 1)
        states = states.where(F.col("pushed_at").isNotNull())
    states = states.where(F.col("first_tick") <= last).withColumn("last_tick", last)
    expanded = _prune_by_block(states, n, block, _micros(end - start) // step)
    w = Window.partitionBy("tick_index").orderBy(*star_order())
    top = expanded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    tick = F.timestamp_micros(start_us + F.col("tick_index") * F.lit(step))
    return top.select(
        tick.alias("tick"), F.col("rank").cast("int").alias("rank"), *board_columns()
    )


def board_changes(
    board: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    interval: dt.timedelta = DEFAULT_INTERVAL,
) -> DataFrame:
    """For each tick after the first, the repositories that entered, left or moved.

    ``board`` is a ``leaderboard`` over the same ticks.  Columns: ``tick``,
    ``full_name``, ``change`` ('entered', 'left' or 'moved'),
    ``previous_rank`` (null when entered), ``rank`` (null when left) and
    ``rank_change`` (previous rank minus rank; positive means moved up).
    Repositories holding their rank are not listed.

    Each board row also appears one tick later as the previous board, and the
    two are merged by one aggregation keyed by (tick, repository): one
    shuffle, partially aggregated before it, and no join.
    """
    step = _micros(interval)
    last = start + interval * ((_micros(end - start)) // step)
    none = F.lit(None).cast("int")
    current = board.select("tick", "full_name", F.col("rank").alias("now"), none.alias("before"))
    shifted = board.select(
        F.timestamp_micros(F.unix_micros("tick") + F.lit(step)).alias("tick"),
        "full_name",
        none.alias("now"),
        F.col("rank").alias("before"),
    )
    pairs = (
        current.unionByName(shifted)
        .where((F.col("tick") > F.lit(start)) & (F.col("tick") <= F.lit(last)))
        .groupBy("tick", "full_name")
        .agg(F.max("now").alias("rank"), F.max("before").alias("previous_rank"))
    )
    change = (
        F.when(F.col("previous_rank").isNull(), F.lit("entered"))
        .when(F.col("rank").isNull(), F.lit("left"))
        .when(F.col("rank") != F.col("previous_rank"), F.lit("moved"))
    )
    return pairs.select(
        "tick",
        "full_name",
        change.alias("change"),
        "previous_rank",
        "rank",
        (F.col("previous_rank") - F.col("rank")).alias("rank_change"),
    ).where(F.col("change").isNotNull())
