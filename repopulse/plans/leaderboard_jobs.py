"""Leaderboard jobs over ``repo_observations``.

The registered runs tick every 2 minutes from the top of the hour of the
first observation until the last observation, with a 2-minute lookback and a
board of 100, the producer's own settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import leaderboard
from repopulse.session import use_utc
from repopulse.sources.tables import read_table, time_bounds


def tick_range(observations: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """From the top of the hour of the first observation to the last observation."""
    lo, hi = time_bounds(observations, "observed_at")
    return lo.replace(minute=0, second=0, microsecond=0), hi


def _board(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    use_utc(spark)
    obs = read_table(spark, tables_dir, "repo_observations")
    start, end = tick_range(obs)
    return leaderboard.leaderboard(obs, start, end, mode=mode)


def run_leaderboard_anchored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board at every tick with the cutoff frozen at start minus lookback."""
    return _board(spark, tables_dir, "anchored")


def run_board_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed on the anchored board from each tick to the next."""
    use_utc(spark)
    obs = read_table(spark, tables_dir, "repo_observations")
    start, end = tick_range(obs)
    board = leaderboard.leaderboard(obs, start, end, mode="anchored")
    return leaderboard.board_changes(board, start, end)


def run_leaderboard_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board at every tick counting pushes within the lookback before the tick."""
    return _board(spark, tables_dir, "rolling")


_LEADERBOARD_SQL = """
WITH bounds AS (
  SELECT date_trunc('hour', min(observed_at)) AS start, max(observed_at) AS stop FROM repo_observations
),
ticks AS (
  SELECT unnest(generate_series(start, stop, INTERVAL 2 MINUTE)) AS tick FROM bounds
),
current AS (
  SELECT * FROM (
    SELECT t.tick, o.*,
           row_number() OVER (PARTITION BY t.tick, o.full_name ORDER BY o.observed_at DESC, o.seq DESC) AS rn
    FROM ticks t JOIN repo_observations o ON o.observed_at <= t.tick
  ) WHERE rn = 1
),
ok AS (
  SELECT c.* FROM current c, bounds b
  WHERE c.stargazers_count > 0 AND c.pushed_at > {cutoff}
)
SELECT tick,
       CAST(row_number() OVER (PARTITION BY tick ORDER BY stargazers_count DESC, full_name) AS INTEGER) AS rank,
       name, full_name, CAST(NULL AS VARCHAR) AS html_url, description,
       stargazers_count AS stars, forks_count AS forks, language, created_at, updated_at,
       open_issues_count AS open_issues
FROM ok
QUALIFY rank <= 100
"""

LEADERBOARD_ANCHORED_SQL = _LEADERBOARD_SQL.format(cutoff="b.start - INTERVAL 2 MINUTE")
LEADERBOARD_ROLLING_SQL = _LEADERBOARD_SQL.format(cutoff="c.tick - INTERVAL 2 MINUTE")

BOARD_CHANGES_SQL = f"""
WITH board AS ({LEADERBOARD_ANCHORED_SQL}),
bounds AS (
  SELECT date_trunc('hour', min(observed_at)) AS start, max(observed_at) AS stop FROM repo_observations
),
last AS (
  SELECT max(tick) AS last_tick FROM (SELECT unnest(generate_series(start, stop, INTERVAL 2 MINUTE)) AS tick FROM bounds)
),
pairs AS (
  SELECT coalesce(c.tick, p.tick) AS tick, coalesce(c.full_name, p.full_name) AS full_name,
         p.rank AS previous_rank, c.rank AS rank
  FROM (SELECT tick, full_name, rank FROM board) c
  FULL OUTER JOIN (SELECT tick + INTERVAL 2 MINUTE AS tick, full_name, rank FROM board) p
    ON c.tick = p.tick AND c.full_name IS NOT DISTINCT FROM p.full_name
)
SELECT tick, full_name,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left' ELSE 'moved' END AS change,
       previous_rank, rank, previous_rank - rank AS rank_change
FROM pairs, bounds, last
WHERE tick > start AND tick <= last_tick
  AND (previous_rank IS NULL OR rank IS NULL OR previous_rank <> rank)
"""
