"""Response jobs against their SQL statements, plus hand-made bodies."""

from __future__ import annotations

import datetime as dt

import pytest

from repopulse.operators import responses
from repopulse.plans import response_jobs
from repopulse.schemas import SEARCH_RESPONSE
from tests.oracle import assert_same

CASES = [
    (response_jobs.run_route_by_status, response_jobs.ROUTE_BY_STATUS_SQL, ()),
    (response_jobs.run_extract_items, response_jobs.EXTRACT_ITEMS_SQL, ("items",)),
    (response_jobs.run_response_rejects, response_jobs.RESPONSE_REJECTS_SQL, ()),
    (response_jobs.run_poll_item_counts, response_jobs.POLL_ITEM_COUNTS_SQL, ()),
    (response_jobs.run_modified_since, response_jobs.MODIFIED_SINCE_SQL, ()),
    (response_jobs.run_poll_gaps, response_jobs.POLL_GAPS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale, job, sql, json_cols):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql, json_cols)


def _resp(spark, rows):
    t = dt.datetime(2024, 12, 1)
    return spark.createDataFrame(
        [(i, t, status, body) for i, (status, body) in enumerate(rows)], SEARCH_RESPONSE
    )


def test_reasons_and_counts(spark):
    df = _resp(
        spark,
        [
            (200, '{"total_count": 1, "items": [{"id": 1, "x": null}]}'),
            (200, '{"total_count": 0, "items": []}'),
            (200, '{"total_count": 0, "message": "partial"}'),
            (200, '{"items": [{"id": 1'),  # cut off mid-text
            (304, ""),
            (403, '{"message": "rate limit"}'),
            (None, None),
            (200, "[1, 2]"),
        ],
    )
    reasons = {r.poll_id: r.reason for r in responses.response_rejects(df).collect()}
    assert reasons == {2: "no_items", 3: "not_json", 4: "not_modified", 5: "http_error",
                       6: "failed", 7: "no_items"}
    counts = {r.poll_id: (r.outcome, r.item_count) for r in responses.poll_item_counts(df).collect()}
    assert counts[0] == ("ok", 1) and counts[1] == ("ok", 0) and counts[2] == ("ok", None)
    assert counts[6] == ("error", None)
    items = {r.poll_id: r.items for r in responses.extract_items(df).collect()}
    assert items == {0: '[{"id":1,"x":null}]', 1: "[]"}


def test_modified_since_ignores_unreadable_times(spark):
    df = _resp(
        spark,
        [
            (200, '{"items": [{"updated_at": "2024-12-02T00:00:00Z"}]}'),
            (200, '{"items": [{"updated_at": "2024-12-02 00:00:00"}, {"updated_at": null}, {}]}'),
            (200, '{"items": []}'),
            (200, '{"items": [{"updated_at": "2024-12-01T00:00:00Z"}]}'),
        ],
    )
    kept = responses.modified_since(df, dt.datetime(2024, 12, 1)).collect()
    assert [(r.poll_id, r.latest_updated_at) for r in kept] == [(0, dt.datetime(2024, 12, 2))]


def test_cutoff_text_drops_zero_fraction(spark):
    t0 = dt.datetime(2024, 12, 1, 0, 2, 0)
    t1 = dt.datetime(2024, 12, 1, 0, 2, 0, 5)
    df = spark.createDataFrame([(1, t0, 200, ""), (2, t1, 200, "")], SEARCH_RESPONSE)
    got = {r.poll_id: r.cutoff_text for r in responses.lookback_cutoff(df).collect()}
    assert got == {1: "2024-12-01T00:00:00Z", 2: "2024-12-01T00:00:00.000005Z"}


def test_poll_gaps(spark):
    t = dt.datetime(2024, 12, 1)
    ok = '{"items": []}'
    rows = [
        (1, t, 200, ok),
        (1, t, 200, ok),                                   # stored twice
        (2, t + dt.timedelta(minutes=2), 304, ""),        # not usable
        (3, t + dt.timedelta(minutes=4), 200, ok),
        (4, t + dt.timedelta(minutes=4), 200, ok),        # same second as poll 3
        (5, t + dt.timedelta(minutes=9), 200, ok),        # two polls missed
        (6, t + dt.timedelta(minutes=10), 200, '{"items'),  # cut off
    ]
    df = spark.createDataFrame(rows, SEARCH_RESPONSE)
    got = sorted(
        (r.poll_id, r.gap_seconds, r.late) for r in responses.poll_gaps(df).collect()
    )
    assert got == [(1, None, None), (3, 240.0, False), (4, 0.0, False), (5, 300.0, True)]
