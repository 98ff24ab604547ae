"""Jobs over the repositories' past: their history, and events joined to the state of their moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import events, history
from repopulse.plans.event_jobs import EVENT_DECODE_SQL
from repopulse.session import checkpoint_root, use_utc
from repopulse.sources.tables import read_table


def run_repo_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repository's history as periods of unchanged values, to look up its state at any past time."""
    use_utc(spark)
    return history.repo_history(read_table(spark, tables_dir, "repo_observations"))


REPO_HISTORY_SQL = """
WITH seen AS (
  SELECT full_name, observed_at, {'d': description, 's': stargazers_count, 'f': forks_count, 'l': language,
                                  'o': open_issues_count} AS v
  FROM repo_observations
  QUALIFY row_number() OVER (PARTITION BY full_name, observed_at ORDER BY seq DESC) = 1
),
compared AS (
  SELECT *, lag(v) OVER (PARTITION BY full_name ORDER BY observed_at) AS before,
         row_number() OVER (PARTITION BY full_name ORDER BY observed_at) = 1 AS first
  FROM seen
),
starts AS (SELECT * FROM compared WHERE first OR before IS DISTINCT FROM v)
SELECT full_name, observed_at AS valid_from,
       lead(observed_at) OVER (PARTITION BY full_name ORDER BY observed_at) AS valid_to,
       v.d AS description, v.s AS stars, v.f AS forks, v.l AS language, v.o AS open_issues
FROM starts
"""


def run_events_with_repo_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every activity event with its repository's stars and language as they stood when it happened.

    This lets activity be compared by project size and language without today's
    values colouring the past.
    """
    use_utc(spark)
    checkpoint_root(spark)
    messages = read_table(spark, tables_dir, "event_messages")
    decoded = events.countable(messages, with_created_at=True, with_details=True)
    rows = decoded.select("partition", "offset", "event_type", "repo", "created_at")
    return history.with_repo_state(rows, read_table(spark, tables_dir, "repo_observations"))


EVENTS_WITH_REPO_STATE_SQL = f"""
WITH seen AS (
  SELECT full_name, observed_at, stargazers_count, language FROM repo_observations
  QUALIFY row_number() OVER (PARTITION BY full_name, observed_at ORDER BY seq DESC) = 1
)
SELECT e.partition, e."offset", e.event_type, e.repo, e.ts AS created_at,
       s.observed_at AS state_observed_at, s.stargazers_count AS stars, s.language
FROM (SELECT * FROM ({EVENT_DECODE_SQL}) WHERE repo IS NOT NULL) e
ASOF LEFT JOIN seen s ON e.repo = s.full_name AND e.ts >= s.observed_at
"""
