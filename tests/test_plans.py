"""Physical plans of the batch jobs, and properties that hold whatever the data.

The plans are read from Spark's executed plan (before adaptive changes), so
they show what every run starts from: the scans, the partial aggregates and
the per-task top-k nodes.
"""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from repopulse.operators import events
from repopulse.plans import (
    event_jobs,
    leaderboard_jobs,
    search_jobs,
)

# Nodes that would mean rows travel to Python workers.
PYTHON_NODES = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "FlatMapCoGroupsInPandas",
    "MapInPandas",
    "PythonMapInArrow",
    "MapInArrow",
    "AggregateInPandas",
    "WindowInPandas",
)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_nodes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert "TakeOrderedAndProject" in plan_of(search_jobs.run_top_active_repos(spark, folder))
    for job in (event_jobs.run_top_n_per_window, leaderboard_jobs.run_leaderboard_anchored):
        plan = plan_of(job(spark, folder))
        # The limit runs before the shuffle by window (or tick) and again after
        # it; the leaderboard's per-block thresholds add another such pair.
        assert plan.count("WindowGroupLimit") >= 2, job.__name__


def test_scans_read_only_what_they_use(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = plan_of(event_jobs.run_sliding_event_counts(spark, folder))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(timestamp)]" in plan
    plan = plan_of(search_jobs.run_top_active_repos(spark, folder))
    assert "LessThanOrEqual(observed_at," in plan


def test_counts_aggregate_before_the_shuffle(spark, data_root):
    plan = plan_of(event_jobs.run_events_per_repo(spark, f"{data_root}/sf0.001"))
    exchange = plan.index("Exchange hashpartitioning")
    assert "partial_count" in plan[exchange:]


def test_every_event_lands_in_five_windows(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/sf0.01/event_messages.parquet")
    countable = events.countable(msgs)
    total = events.sliding_counts(countable).agg(F.sum("event_count")).first()[0]
    assert total == 5 * countable.count()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/sf0.01/event_messages.parquet")

    def top(df):
        ranked = events.top_n_per_window(events.sliding_counts(events.countable(df)))
        return sorted(ranked.collect())

    assert top(msgs) == top(msgs.repartition(13)) == top(msgs.coalesce(1))
