"""Hourly reports, slices and sketches on made-up events, and against SQL over stored ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from repopulse.operators import events, hourly
from repopulse.plans import event_jobs
from repopulse.session import checkpoint_root
from tests.oracle import assert_same, rows_of

START = dt.datetime(2024, 12, 1, tzinfo=dt.UTC)


def made_up(spark, counts):
    """Events as {(repo, hour): number}."""
    rows = [(repo, START + dt.timedelta(hours=hour, minutes=i % 60)) for (repo, hour), n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "repo string, timestamp timestamp")


def test_surges_rank_against_the_own_level(spark):
    checkpoint_root(spark)
    steady = {("steady", hour): 10 for hour in range(30)}
    rows = made_up(spark, steady | {("new", 24): 3, ("also", 24): 3, ("back", 0): 24, ("back", 24): 7})
    found = {(r.hour_start.astimezone(dt.UTC).hour, r.rank): r for r in hourly.surging_repos(rows).where("hour_start < '2024-12-02 02:00'").collect()}
    # ties of the exact ratio (back: 8 / 2, also and new: 4 / 1) go to the greater count, then to the name
    assert [found[0, rank].repo for rank in (1, 2, 3, 4)] == ["back", "also", "new", "steady"]
    assert found[0, 4].surge == 1.0 and found[0, 4].previous_count == 240
    assert (1, 2) not in found and min(hour for hour, _ in found) == 0


@pytest.mark.parametrize(("length", "slide"), [("10 minutes", "2 minutes"), ("10 minutes", "4 minutes"), ("1 hour", "1 hour")])
def test_slices_give_the_same_counts_as_windows(spark, length, slide):
    rows = made_up(spark, {("a", 0): 200, ("b", 0): 7, ("a", 1): 90})
    w = F.window("timestamp", length, slide)
    direct = rows.groupBy(w.alias("w"), "repo").count().select("w.start", "w.end", "repo", "count")
    assert sorted(rows_of(events.sliding_counts(rows, "timestamp", length, slide))) == sorted(rows_of(direct))


def test_sketches_stay_within_their_errors_on_many_names(spark):
    n = 60_000
    rows = spark.range(2 * n).select(
        F.when(F.col("id") < n, F.concat(F.lit("busy"), F.col("id") % 10)).otherwise(F.concat(F.lit("r"), F.col("id"))).alias("repo"),
        F.lit(START).alias("timestamp"),
    )
    top = events.approx_top_n_per_window(rows).collect()
    assert len(top) == 50 and {r.repo for r in top} == {f"busy{i}" for i in range(10)}
    assert all(abs(r.event_count - n / 10) <= 0.001 * 2 * n for r in top)
    for row in events.approx_active_repos_per_window(rows).collect():
        assert row.event_count == 2 * n and abs(row.active_repos - n - 10) < 0.05 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_events_match_the_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(event_jobs.run_surging_repos(spark, folder), folder, event_jobs.SURGING_REPOS_SQL)
    assert_same(event_jobs.run_event_feed_report(spark, folder), folder, event_jobs.EVENT_FEED_REPORT_SQL)
    assert_same(event_jobs.run_active_repo_count_approx(spark, folder), folder, event_jobs.ACTIVE_REPO_COUNT_SQL)
    assert_same(event_jobs.run_sliding_event_counts(spark, folder), folder, event_jobs.SLIDING_COUNTS_SQL)
