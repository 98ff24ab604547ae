"""Leaderboards against brute-force SQL and hand-made histories."""

from __future__ import annotations

import datetime as dt

import pytest

from repopulse.operators import leaderboard
from repopulse.plans import leaderboard_jobs
from repopulse.schemas import REPO_OBSERVATION
from tests.oracle import assert_same

CASES = [
    (leaderboard_jobs.run_leaderboard_anchored, leaderboard_jobs.LEADERBOARD_ANCHORED_SQL),
    (leaderboard_jobs.run_leaderboard_rolling, leaderboard_jobs.LEADERBOARD_ROLLING_SQL),
    (leaderboard_jobs.run_board_changes, leaderboard_jobs.BOARD_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def T(s):
    return dt.datetime.fromisoformat(s)


def _obs(spark, rows):
    full = [
        (i, T(o), i, n.split("/")[1], n, None, None, stars, 0, None, T("2020-01-01T00:00:00"),
         T("2020-01-01T00:00:00"), None if p is None else T(p), 0)
        for i, (n, o, p, stars) in enumerate(rows)
    ]
    return spark.createDataFrame(full, REPO_OBSERVATION)


def test_states_leave_and_enter_the_board(spark):
    obs = _obs(
        spark,
        [
            ("o/a", "2024-12-01T00:00:00", "2024-12-01T00:00:00", 5),
            ("o/a", "2024-12-01T00:03:00", "2024-12-01T00:03:00", 0),   # stars fall to 0
            ("o/b", "2024-12-01T00:01:00", "2024-12-01T00:01:00", 3),
            ("o/c", "2024-12-01T00:05:00", "2024-12-01T00:05:00", 9),   # seen from tick 00:06
        ],
    )
    start, end = T("2024-12-01T00:00:00"), T("2024-12-01T00:08:00")
    got = leaderboard.leaderboard(obs, start, end, lookback=dt.timedelta(minutes=2), n=2).collect()
    board = sorted((r.tick.strftime("%H:%M"), r.rank, r.full_name) for r in got)
    assert board == [
        ("00:00", 1, "o/a"),
        ("00:02", 1, "o/a"), ("00:02", 2, "o/b"),
        ("00:04", 1, "o/b"),
        ("00:06", 1, "o/c"), ("00:06", 2, "o/b"),
        ("00:08", 1, "o/c"), ("00:08", 2, "o/b"),
    ]
    rolling = leaderboard.leaderboard(obs, start, end, lookback=dt.timedelta(minutes=2),
                                      n=2, mode="rolling").collect()
    board = sorted((r.tick.strftime("%H:%M"), r.rank, r.full_name) for r in rolling)
    assert board == [("00:00", 1, "o/a"), ("00:02", 1, "o/b"), ("00:06", 1, "o/c")]


@pytest.mark.parametrize("mode", ["anchored", "rolling"])
def test_block_pruning_keeps_every_board(spark, mode):
    # Many repositories with tied star counts and states that change at
    # uneven intervals, so blocks mix long-lived and short-lived states.
    rows = []
    for r in range(40):
        for k in range(0, 120, 3 + r % 7):
            seen = dt.datetime(2024, 12, 1) + dt.timedelta(minutes=k + r % 2)
            pushed = seen - dt.timedelta(minutes=(r * k) % 5)
            rows.append((f"o/r{r:02d}", seen.isoformat(), pushed.isoformat(), (r * 7 + k) % 11))
    obs = _obs(spark, rows)
    start, end = T("2024-12-01T00:00:00"), T("2024-12-01T02:00:00")
    lookback = dt.timedelta(minutes=6)

    def board(block):
        got = leaderboard.leaderboard(obs, start, end, lookback=lookback, n=5, mode=mode, block=block)
        return sorted((r.tick, r.rank, r.full_name, r.stars) for r in got.collect())

    whole = board(10_000)
    assert whole
    for block in (1, 2, 5, 16):
        assert board(block) == whole


def test_board_changes(spark):
    obs = _obs(
        spark,
        [
            ("o/a", "2024-12-01T00:00:00", "2024-12-01T00:00:00", 5),
            ("o/b", "2024-12-01T00:01:00", "2024-12-01T00:01:00", 3),
            ("o/b", "2024-12-01T00:03:00", "2024-12-01T00:03:00", 8),   # overtakes o/a
            ("o/a", "2024-12-01T00:05:00", "2024-12-01T00:05:00", 0),   # falls off
            ("o/c", "2024-12-01T00:05:00", "2024-12-01T00:05:00", 1),
        ],
    )
    start, end = T("2024-12-01T00:00:00"), T("2024-12-01T00:09:00")
    board = leaderboard.leaderboard(obs, start, end, n=2)
    got = sorted(
        (r.tick.strftime("%H:%M"), r.full_name, r.change, r.previous_rank, r.rank, r.rank_change)
        for r in leaderboard.board_changes(board, start, end).collect()
    )
    assert got == [
        ("00:02", "o/b", "entered", None, 2, None),
        ("00:04", "o/a", "moved", 1, 2, -1),
        ("00:04", "o/b", "moved", 2, 1, 1),
        ("00:06", "o/a", "left", 2, None, None),
        ("00:06", "o/c", "entered", None, 2, None),
    ]
