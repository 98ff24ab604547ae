"""Pages, forecasts, turnaround and board records: plain versions on made-up rows, and SQL over stored ones."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from statistics import median

import pytest
from repopulse.operators import board_record, forecast, trending, turnaround
from repopulse.plans import insight_jobs
from repopulse.schemas import REPO_OBSERVATION
from repopulse.session import checkpoint_root
from tests.oracle import assert_same

START = dt.datetime(2024, 12, 1, tzinfo=dt.UTC)


def hours(n):
    return START + dt.timedelta(hours=n)


def made_up_activity(seed, n_hours=60):
    """Made-up events as (repository, time, account): one busy repository, quiet ones, and one that falls silent."""
    rng = random.Random(seed)
    rows = [("busy", hours(rng.random() * n_hours), rng.choice(["a", "b", None])) for _ in range(900)]
    rows += [(f"quiet{rng.randrange(5)}", hours(rng.random() * n_hours), "c") for _ in range(60)]
    return [*rows, ("gone", hours(0.5), "a"), ("busy", hours(0.1), "a"), ("busy", hours(n_hours - 0.1), "a")]


EVENTS = "repo string, timestamp timestamp, actor string"


def forecasts(spark, rows):
    found = forecast.forecast_activity(spark.createDataFrame(rows, EVENTS)).collect()
    return {(r.repo, int((r.hour_start.astimezone(dt.UTC) - START).total_seconds() // 3600)): r for r in found}


def test_forecasts_cover_each_active_repository_and_hour(spark):
    checkpoint_root(spark)
    rows = made_up_activity(1)
    counts = Counter((repo, int((time - START).total_seconds() // 3600)) for repo, time, _ in rows)
    found, expected = forecasts(spark, rows), {}
    for repo in {repo for repo, _ in counts}:
        for hour in range(24, 61):
            before = [counts[repo, h] for h in range(hour - 24, hour)]
            if sum(before):
                expected[repo, hour] = (counts[repo, hour] if hour < 60 else None, before[-1], sum(before) / 24)
    assert {key: (r.event_count, r.last_hour, r.usual) for key, r in found.items()} == expected
    assert all(min(r.last_hour, r.usual) - 1e-9 <= r.forecast <= max(r.last_hour, r.usual) + 1e-9 for r in found.values())


def test_later_events_never_change_a_forecast(spark):
    checkpoint_root(spark)
    rows = made_up_activity(2)
    whole, early = forecasts(spark, rows), forecasts(spark, [row for row in rows if row[1] < hours(40)])
    assert max(hour for _, hour in early) == 40
    assert all(whole[key].forecast == r.forecast for key, r in early.items())


def test_no_events_give_no_forecast_and_no_page(spark):
    checkpoint_root(spark)
    none = spark.createDataFrame([], EVENTS)
    assert forecast.forecast_activity(none).count() == 0
    assert trending.trending_entries(none, spark.createDataFrame([], REPO_OBSERVATION)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecasts_beat_both_plain_guesses(spark, data_root, tables):
    found = insight_jobs.run_trending_forecast(spark, f"{data_root}/{tables}")
    assert found.columns == ["hour_start", "repo", "event_count", "forecast"]
    by_repo = {}
    for r in found.orderBy("repo", "hour_start").collect():
        by_repo.setdefault(r.repo, []).append(r)
    ours = last = 0.0
    for own in by_repo.values():
        for before, r in zip(own, own[1:]):
            if r.event_count is not None and r.hour_start - before.hour_start == dt.timedelta(hours=1):
                ours += (r.event_count - r.forecast) ** 2
                last += (r.event_count - before.event_count) ** 2
    assert 0 < ours < last


def test_turnaround_follows_each_item(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), "IssuesEvent", rng.randrange(6), hours(rng.randrange(30)), rng.random() < 0.5) for _ in range(150)]
    ended, still_open = {}, Counter()
    for item in {row[:3] for row in rows}:
        opened = None
        for *_, time, closes in sorted({row for row in rows if row[:3] == item}, key=lambda row: row[3:]):
            if closes and opened is not None:
                ended.setdefault(item[0], []).append((time - opened).total_seconds() / 3600)
                opened = None
            elif not closes and opened is None:
                opened = time
        still_open[item[0]] += opened is not None
    items = spark.createDataFrame(rows + rows[:40], "repo string, event_type string, number long, created_at timestamp, closes boolean")
    found = {r.repo: (r.closed_count, r.open_count, r.median_hours) for r in turnaround.turnaround(items).collect()}
    assert found == {repo: (len(ended[repo]), still_open[repo], pytest.approx(median(ended[repo]))) for repo in "ab"}


def test_board_record_passes_over_records_without_stars(spark):
    rows = [
        (0, 1, hours(0), 2, "a/x", None), (0, 1, hours(0), 4, "a/x", 10), (0, 1, hours(0), 5, None, 3),
        (1, 7, hours(1), 1, "a/x", 8), (0, 2, hours(2), 3, "a/x", None), (0, 2, hours(2), 9, "a/y", None),
    ]
    records = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, rank int, full_name string, stars long")
    found = {r.full_name: r for r in board_record.board_record(records).collect()}
    x, y = found["a/x"], found["a/y"]
    assert (x.snapshot_count, x.best_rank, x.first_stars, x.last_stars, x.stars_gained) == (3, 1, 10, 8, -2)
    assert (y.snapshot_count, y.first_stars, y.stars_gained) == (1, None, None) and len(found) == 2


def test_events_without_account_time_or_repository(spark):
    checkpoint_root(spark)
    rows = [("a", hours(1), None), ("a", None, "x"), (None, hours(1), "x"), ("b", hours(1), "y"), ("b", hours(1), "y"), ("b", hours(1), "x")]
    observations = spark.createDataFrame([], REPO_OBSERVATION)
    found = trending.trending_entries(spark.createDataFrame(rows, EVENTS), observations).collect()
    assert len(found) == 15
    assert {(r.rank, r.repo, r.event_count, tuple(r.most_active)) for r in found} == {(1, "b", 3, ("y", "x")), (2, None, 1, ()), (3, "a", 1, ())}


def test_pages_made_again_replace_the_stored_ones(spark, scratch):
    checkpoint_root(spark)
    seen = dict.fromkeys(REPO_OBSERVATION.names) | {"seq": 1, "full_name": "busy", "observed_at": hours(1), "stargazers_count": 5}
    observations = spark.createDataFrame([tuple(seen.values())], REPO_OBSERVATION)
    rows = spark.createDataFrame(made_up_activity(4, 2), EVENTS)
    for n in (3, 2):
        entries = trending.trending_entries(rows, observations, n=n)
        trending.store_pages(entries, f"{scratch}/pages")
    stored = trending.read_pages(spark, f"{scratch}/pages").collect()
    assert sorted(map(str, stored)) == sorted(map(str, entries.collect())) and max(r.rank for r in stored) == 2
    busy = [r for r in stored if r.repo == "busy"]
    assert {r.stars for r in busy if r.window_end.astimezone(dt.UTC) >= hours(1)} == {5}
    assert {r.stars for r in busy if r.window_end.astimezone(dt.UTC) < hours(1)} == {None}
    assert all(set(r.most_active) <= {"a", "b"} for r in busy)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_tables_match_the_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(insight_jobs.run_trending_page(spark, folder), folder, insight_jobs.TRENDING_PAGE_SQL)
    assert_same(insight_jobs.run_issue_turnaround(spark, folder), folder, insight_jobs.ISSUE_TURNAROUND_SQL)
    assert_same(insight_jobs.run_repo_board_record(spark, folder), folder, insight_jobs.REPO_BOARD_RECORD_SQL)
