"""Event jobs against their SQL statements and the hand-made window cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from repopulse.operators import events
from repopulse.plans import event_jobs
from repopulse.schemas import TOPIC_MESSAGE
from tests.oracle import assert_same

CASES = [
    (event_jobs.run_event_decode, event_jobs.EVENT_DECODE_SQL),
    (event_jobs.run_event_rejects, event_jobs.EVENT_REJECTS_SQL),
    (event_jobs.run_events_per_repo, event_jobs.EVENTS_PER_REPO_SQL),
    (event_jobs.run_sliding_event_counts, event_jobs.SLIDING_COUNTS_SQL),
    (event_jobs.run_top_n_per_window, event_jobs.TOP_N_PER_WINDOW_SQL),
    (event_jobs.run_active_repo_count_approx, event_jobs.ACTIVE_REPO_COUNT_SQL),
    (event_jobs.run_language_activity_share, event_jobs.LANGUAGE_ACTIVITY_SHARE_SQL),
    (event_jobs.run_event_type_mix, event_jobs.EVENT_TYPE_MIX_SQL),
    (event_jobs.run_bot_activity_share, event_jobs.BOT_ACTIVITY_SHARE_SQL),
    (event_jobs.run_trending_without_bots, event_jobs.TRENDING_WITHOUT_BOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def _events(spark, rows):
    msgs = []
    for i, (repo, ts) in enumerate(rows):
        value = json.dumps({"id": str(i), "repo": {"name": repo}}).encode()
        msgs.append((None, value, "repo-events", 0, i, dt.datetime.fromisoformat(ts), 1))
    return spark.createDataFrame(msgs, TOPIC_MESSAGE)


def test_window_edges_and_ranks(spark):
    msgs = _events(
        spark,
        [("a", "2024-12-01T00:00:00"), ("a", "2024-12-01T00:01:59"),
         ("b", "2024-12-01T00:02:00"), ("b", "2024-12-01T00:09:59"),
         ("c", "2024-12-01T00:10:00")],
    )
    counts = events.sliding_counts(events.countable(msgs))
    assert counts.agg(F.sum("event_count")).first()[0] == 25
    top = events.top_n_per_window(counts, 10)
    w0 = top.where(F.col("window_start") == dt.datetime(2024, 12, 1, 0, 0)).orderBy("rank").collect()
    assert [(r.repo, r.event_count, r.rank) for r in w0] == [("a", 2, 1), ("b", 2, 2)]
    w2 = top.where(F.col("window_start") == dt.datetime(2024, 12, 1, 0, 2)).orderBy("rank").collect()
    assert [(r.repo, r.event_count) for r in w2] == [("b", 2), ("c", 1)]


def test_top_n_cuts_and_breaks_ties_by_name(spark):
    rows = [(f"r{i:02d}", "2024-12-01T00:00:30") for i in range(15)] + [("r14", "2024-12-01T00:00:40")]
    top = events.top_n_per_window(events.sliding_counts(events.countable(_events(spark, rows))), 10)
    first = top.where(F.col("window_start") == dt.datetime(2024, 12, 1, 0, 0)).orderBy("rank").collect()
    assert [r.repo for r in first] == ["r14"] + [f"r{i:02d}" for i in range(9)]


def test_trending_messages_round_trip(spark, data_root):
    top = event_jobs.run_top_n_per_window(spark, f"{data_root}/sf0.001")
    msgs = events.trending_messages(top, "trending-repos")
    back = events.decode_trending(msgs.unionByName(msgs))
    assert sorted(back.collect()) == sorted(top.collect())


def test_language_share(spark):
    w0, w1 = dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 1, 0, 10)
    counts = spark.createDataFrame(
        [(w0, w1, "o/a", 6), (w0, w1, "o/b", 2), (w0, w1, "o/c", 1), (w0, w1, "o/d", 1)],
        "window_start timestamp, window_end timestamp, repo string, event_count bigint",
    )
    languages = spark.createDataFrame(
        # o/c has no language; o/d was never observed.
        [("o/a", "Rust"), ("o/b", "Go"), ("o/c", None), ("o/x", "C")],
        "full_name string, language string",
    )
    got = [
        (r.language, r.event_count, r.share, r.rank)
        for r in events.language_share(counts, languages).orderBy("rank").collect()
    ]
    assert got == [("Rust", 6, 0.6, 1), ("Go", 2, 0.2, 2), (None, 2, 0.2, 3)]


def test_types_and_bots(spark):
    t = dt.datetime(2024, 12, 1, 0, 1)
    docs = [
        {"type": "PushEvent", "repo": {"name": "o/a"}, "actor": {"login": "ci[bot]"}},
        {"type": "PushEvent", "repo": {"name": "o/a"}, "actor": {"login": "robot"}},
        {"type": "WatchEvent", "repo": {"name": "o/a"}, "actor": None},
        {"repo": {"name": "o/b"}, "actor": {"login": "BOT[bot]"}},
        {"type": 7, "repo": {"name": "o/b"}, "actor": {"login": "x"}},
    ]
    msgs = spark.createDataFrame(
        [(None, json.dumps(d).encode(), "repo-events", 0, i, t, 1) for i, d in enumerate(docs)],
        TOPIC_MESSAGE,
    )
    rows = events.countable(msgs, with_details=True)
    bots = {
        r.repo: (r.event_count, r.bot_event_count, r.bot_share)
        for r in events.bot_activity(rows).collect()
    }
    assert bots == {"o/a": (3, 1, 1 / 3), "o/b": (2, 1, 0.5)}
    people = sorted(r.offset for r in events.by_people(rows).collect())
    assert people == [1, 2, 4]
    mix = events.event_type_mix(rows).where(F.col("window_start") == dt.datetime(2024, 12, 1))
    got = sorted(((r.event_type or ""), r.event_count, r.share) for r in mix.collect())
    assert got == [("", 2, 0.4), ("PushEvent", 2, 0.4), ("WatchEvent", 1, 0.2)]
