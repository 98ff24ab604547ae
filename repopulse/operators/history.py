"""Repositories over time: periods of unchanged values, and each event with the state of its moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions.timeline import SLICE_MICROS, with_previous

# Observed values whose change starts a new period, with their names in the history.
TRACKED = {
    "description": "description",
    "stargazers_count": "stars",
    "forks_count": "forks",
    "language": "language",
    "open_issues_count": "open_issues",
}

# Observed values that an event is given, with their names there.
STATE = {"observed_at": "state_observed_at", "stargazers_count": "stars", "language": "language"}


def _one_per_time(observations: DataFrame, values: list[str]) -> DataFrame:
    """Per repository and time, the values of the observation with the greatest ``seq``.

    The partial aggregate also removes re-landed copies before the shuffle.
    """
    newest = F.max_by(F.struct(*values), "seq").alias("state")
    return observations.groupBy("full_name", "observed_at").agg(newest).withColumn("at", F.unix_micros("observed_at"))


def repo_history(observations: DataFrame, slice_length: int = SLICE_MICROS) -> DataFrame:
    """Each repository's history as periods in which the tracked values stayed the same.

    A period starts at the first observation with its values (``valid_from``) and
    lasts until the next period starts (``valid_to``, null for the last).  Values
    that return after a change start a new period.
    """
    states = _one_per_time(observations, list(TRACKED))
    compared = with_previous(states, "full_name", "at", [], F.col("state"), "before", slice_length)
    starts = compared.where(~F.col("before").eqNullSafe(F.col("state"))).drop("before")
    # The next start is the previous one when time runs backwards.
    backwards = starts.withColumn("at", -F.col("at"))
    periods = with_previous(backwards, "full_name", "at", [], F.col("observed_at"), "valid_to", slice_length)
    named = {new: F.col(f"state.{old}").alias(new) for old, new in TRACKED.items()}
    return periods.select(
        "full_name", F.col("observed_at").alias("valid_from"), "valid_to", *(named[c] for c in TRACKED.values())
    )


def with_repo_state(
    events: DataFrame,
    observations: DataFrame,
    event_time: str = "created_at",
    slice_length: int = SLICE_MICROS,
    values: dict[str, str] = STATE,
) -> DataFrame:
    """Add to each event its repository's state as observed at the event's time or last before it.

    ``events`` needs ``repo``; all its columns are kept, and the observed ``values``
    are added under their new names.  An observation at the very time of the
    event counts, a later one never does, and late-landed ones count as if they had
    been in time.  The values are those of one observation, nulls included.  Events
    without a time or without an earlier observation keep nulls.

    Events and observations share one timeline per repository, which is searched in
    slices, so a repository with a large share of all events burdens no single task.
    """
    # Both halves below and both passes over the timeline read the decoded events.
    events = events.checkpoint(eager=True)
    state = F.struct(*(F.col(old).alias(new) for old, new in values.items()))
    seen = observations.select(
        F.col("full_name").alias("repo"), F.unix_micros("observed_at").alias("at"), F.lit(0).alias("is_event"), "seq", state.alias("state")
    )
    placed = (F.col(event_time).isNotNull()) & F.col("repo").isNotNull()
    happened = events.where(placed).select(
        "repo", F.unix_micros(event_time).alias("at"), F.lit(1).alias("is_event"), F.struct(*events.columns).alias("event")
    )
    timeline = seen.unionByName(happened, allowMissingColumns=True)
    found = with_previous(timeline, "repo", "at", ["is_event", "seq"], F.col("state"), "found", slice_length)
    dated = found.where("is_event = 1").select("event.*", "found.*")
    undated = events.where(~placed)
    return dated.unionByName(undated, allowMissingColumns=True)
