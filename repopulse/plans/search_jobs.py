"""Search jobs over ``repo_observations``.

The registered runs answer the search as of the newest observation in the
table with a one-day lookback (a daily report), so their result does not depend
on the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators import responses, search
from repopulse.session import use_utc
from repopulse.sources.tables import read_table, time_bounds

REPORT_LOOKBACK = dt.timedelta(days=1)


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "repo_observations")


def _newest(observations: DataFrame) -> dt.datetime:
    return time_bounds(observations, "observed_at")[1]


def run_top_active_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 by stars among repositories pushed in the day before the newest observation."""
    obs = _observations(spark, tables_dir)
    return search.top_active_repos(obs, _newest(obs), REPORT_LOOKBACK, 100)


TOP_ACTIVE_REPOS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY observed_at DESC, seq DESC) AS rn
    FROM repo_observations
    WHERE observed_at <= (SELECT max(observed_at) FROM repo_observations)
  ) WHERE rn = 1
), ok AS (
  SELECT * FROM latest
  WHERE pushed_at > (SELECT max(observed_at) FROM repo_observations) - INTERVAL 1 DAY
    AND stargazers_count > 0
)
SELECT CAST(row_number() OVER (ORDER BY stargazers_count DESC, full_name) AS INTEGER) AS rank,
       name, full_name, CAST(NULL AS VARCHAR) AS html_url, description,
       stargazers_count AS stars, forks_count AS forks, language, created_at, updated_at,
       open_issues_count AS open_issues
FROM ok
QUALIFY rank <= 100
"""

LATEST_STATE_SQL = """
SELECT seq, observed_at, repo_id, name, full_name, html_url, description, stargazers_count,
       forks_count, language, created_at, updated_at, pushed_at, open_issues_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY observed_at DESC, seq DESC) AS rn
  FROM repo_observations
) WHERE rn = 1
"""


def run_latest_repo_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every repository over all observations."""
    return search.latest_state(_observations(spark, tables_dir))


def run_pushed_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations pushed in the day before the newest observation."""
    obs = _observations(spark, tables_dir)
    return search.pushed_since(obs, _newest(obs) - REPORT_LOOKBACK)


PUSHED_SINCE_SQL = """
SELECT * FROM repo_observations
WHERE pushed_at > (SELECT max(observed_at) FROM repo_observations) - INTERVAL 1 DAY
"""


def run_min_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current states (over all observations) with at least one star."""
    return search.min_stars(_observations(spark, tables_dir))


MIN_STARS_SQL = f"""
SELECT * FROM ({LATEST_STATE_SQL}) WHERE stargazers_count > 0
"""


def run_sort_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repository's current state ranked by stars."""
    return search.sort_by_stars(_observations(spark, tables_dir))


SORT_BY_STARS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY stargazers_count DESC NULLS LAST, full_name) AS INTEGER) AS rank,
       full_name, stargazers_count AS stars
FROM ({LATEST_STATE_SQL})
"""


def run_page_of_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 2 of 50 of the one-day star ranking as of the newest observation."""
    obs = _observations(spark, tables_dir)
    return search.page_of_results(obs, _newest(obs), REPORT_LOOKBACK, page=2, per_page=50)


PAGE_OF_RESULTS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY observed_at DESC, seq DESC) AS rn
    FROM repo_observations
  ) WHERE rn = 1
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY stargazers_count DESC, full_name) AS INTEGER) AS rank,
         full_name, stargazers_count AS stars
  FROM latest
  WHERE pushed_at > (SELECT max(observed_at) FROM repo_observations) - INTERVAL 1 DAY
    AND stargazers_count > 0
)
SELECT * FROM ranked WHERE rank BETWEEN 51 AND 100
"""


def run_lookback_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-minute search cutoff of every landed poll."""
    use_utc(spark)
    return responses.lookback_cutoff(read_table(spark, tables_dir, "search_responses"))


LOOKBACK_CUTOFF_SQL = """
SELECT poll_id, fetched_at, fetched_at - INTERVAL 2 MINUTE AS cutoff,
       CASE WHEN microsecond(fetched_at - INTERVAL 2 MINUTE) % 1000000 = 0
            THEN strftime(fetched_at - INTERVAL 2 MINUTE, '%Y-%m-%dT%H:%M:%SZ')
            ELSE strftime(fetched_at - INTERVAL 2 MINUTE, '%Y-%m-%dT%H:%M:%S.%fZ') END AS cutoff_text
FROM (SELECT DISTINCT poll_id, fetched_at FROM search_responses)
"""


def run_daily_star_risers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 repositories that gained the most stars on each UTC day."""
    return search.daily_star_risers(_observations(spark, tables_dir), 10)


DAILY_STAR_RISERS_SQL = """
WITH per_day AS (
  SELECT full_name, CAST(observed_at AS DATE) AS day,
         arg_min(stargazers_count, (observed_at, seq)) AS first_stars,
         arg_max(stargazers_count, (observed_at, seq)) AS stars,
         count(*) AS observations
  FROM repo_observations WHERE stargazers_count IS NOT NULL
  GROUP BY full_name, CAST(observed_at AS DATE)
), gains AS (
  SELECT full_name, day, stars, observations,
         coalesce(lag(stars) OVER (PARTITION BY full_name ORDER BY day), first_stars) AS stars_before
  FROM per_day
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY stars - stars_before DESC, full_name) AS INTEGER)
         AS rank,
       full_name, stars_before, stars, stars - stars_before AS star_gain, observations
FROM gains WHERE stars - stars_before > 0
QUALIFY rank <= 10
"""


def run_top_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most starred repositories of each language over all observations."""
    return search.top_per_language(_observations(spark, tables_dir), None, 10)


TOP_PER_LANGUAGE_SQL = f"""
SELECT CAST(row_number() OVER (PARTITION BY language ORDER BY stargazers_count DESC, full_name) AS INTEGER)
         AS rank,
       name, full_name, CAST(NULL AS VARCHAR) AS html_url, description,
       stargazers_count AS stars, forks_count AS forks, language, created_at, updated_at,
       open_issues_count AS open_issues
FROM ({LATEST_STATE_SQL}) WHERE stargazers_count > 0
QUALIFY rank <= 10
"""
