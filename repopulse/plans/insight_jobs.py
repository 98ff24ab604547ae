"""Jobs that turn the feeds into what visitors and maintainers look at: pages, forecasts and records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import board_record, events, forecast, messages, trending, turnaround
from repopulse.plans.event_jobs import EVENT_DECODE_SQL, EVENTS_SQL, TOP_N_PER_WINDOW_SQL
from repopulse.plans.message_jobs import MESSAGE_RECORDS_SQL, PROJECTED_FIELDS_SQL
from repopulse.session import checkpoint_root, use_utc, work_folder
from repopulse.sources.tables import read_table

log = logging.getLogger(__name__)


def run_trending_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make and store the trending page of every window, and read the stored pages back."""
    use_utc(spark)
    path = work_folder(spark, "trending-pages")
    rows = events.countable(read_table(spark, tables_dir, "event_messages"), with_details=True)
    trending.store_pages(trending.trending_entries(rows, read_table(spark, tables_dir, "repo_observations")), path)
    return trending.read_pages(spark, path)


TRENDING_PAGE_SQL = f"""
WITH top AS ({TOP_N_PER_WINDOW_SQL}),
seen AS (
  SELECT * FROM repo_observations
  QUALIFY row_number() OVER (PARTITION BY full_name, observed_at ORDER BY seq DESC) = 1
),
shares AS (
  SELECT t.window_start, t.repo, e.actor, count(*) AS n
  FROM top t JOIN ({EVENT_DECODE_SQL}) e
    ON e.repo = t.repo AND e.msg_ts >= t.window_start AND e.msg_ts < t.window_end
  WHERE e.actor IS NOT NULL GROUP BY t.window_start, t.repo, e.actor
  QUALIFY row_number() OVER (PARTITION BY t.window_start, t.repo ORDER BY n DESC, e.actor) <= 5
),
active AS (SELECT window_start, repo, list(actor ORDER BY n DESC, actor) AS most_active FROM shares GROUP BY ALL)
SELECT t.window_start, t.window_end, t.rank, t.repo, t.event_count, s.description, s.language, s.html_url,
       s.stargazers_count AS stars, coalesce(a.most_active, []) AS most_active
FROM top t ASOF LEFT JOIN seen s ON t.repo = s.full_name AND t.window_end >= s.observed_at
LEFT JOIN active a ON a.window_start = t.window_start AND a.repo = t.repo
"""


def run_trending_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repository's expected events in every hour, the coming one included; logs how far off they were."""
    use_utc(spark)
    checkpoint_root(spark)
    rows = events.countable(read_table(spark, tables_dir, "event_messages"))
    found = forecast.forecast_activity(rows).checkpoint(eager=True)
    log.info("mean squared errors: %s", forecast.forecast_errors(found).first().asDict())
    return found.select("hour_start", "repo", "event_count", "forecast")


def run_issue_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many issues and pull requests each repository closed, left open and how long closing took."""
    use_utc(spark)
    return turnaround.turnaround(turnaround.item_events(read_table(spark, tables_dir, "event_messages")))


_ITEM_TIME = "try_strptime(doc->>'$.created_at', '%Y-%m-%dT%H:%M:%SZ')"

# Counts openings and closings as walks: a closing ends a period if the event before it was an opening.
ISSUE_TURNAROUND_SQL = f"""
WITH e AS (
  SELECT DISTINCT repo, doc->>'$.type' AS event_type, TRY_CAST(doc->>'$.payload.number' AS BIGINT) AS number,
         {_ITEM_TIME} AS ts, doc->>'$.payload.action' = 'closed' AS closes
  FROM ({EVENTS_SQL})
  WHERE json_type(doc, '$.type') = 'VARCHAR' AND doc->>'$.type' IN ('IssuesEvent', 'PullRequestEvent')
    AND json_type(doc, '$.payload.number') IN ('BIGINT', 'UBIGINT')
    AND json_type(doc, '$.payload.action') = 'VARCHAR' AND doc->>'$.payload.action' IN ('opened', 'reopened', 'closed')
    AND json_type(doc, '$.created_at') = 'VARCHAR' AND length(doc->>'$.created_at') = 20 AND {_ITEM_TIME} IS NOT NULL
),
runs AS (
  SELECT *, count(*) FILTER (WHERE closes) OVER (PARTITION BY repo, event_type, number ORDER BY ts, closes
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
  FROM e
),
periods AS (
  SELECT repo, event_type, min(ts) FILTER (WHERE NOT closes) AS opened, max(ts) FILTER (WHERE closes) AS closed
  FROM runs GROUP BY repo, event_type, number, run
)
SELECT repo, event_type, count(closed) AS closed_count, count(*) - count(closed) AS open_count,
       median(epoch(closed) - epoch(opened)) / 3600 AS median_hours
FROM periods WHERE opened IS NOT NULL GROUP BY repo, event_type
"""


def run_repo_board_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repository's record in the archived search results, from its first appearance to its last."""
    use_utc(spark)
    return board_record.board_record(messages.projected(read_table(spark, tables_dir, "repo_messages")))


REPO_BOARD_RECORD_SQL = f"""
WITH r AS (SELECT partition, "offset", "timestamp", rank, {PROJECTED_FIELDS_SQL} FROM ({MESSAGE_RECORDS_SQL})),
o AS (SELECT *, row_number() OVER (ORDER BY "timestamp", partition, "offset", rank) AS place FROM r WHERE full_name IS NOT NULL)
SELECT full_name, count(DISTINCT (partition, "offset")) AS snapshot_count, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen, CAST(min(rank) AS INTEGER) AS best_rank,
       arg_min(stars, place) FILTER (WHERE stars IS NOT NULL) AS first_stars,
       arg_max(stars, place) FILTER (WHERE stars IS NOT NULL) AS last_stars, last_stars - first_stars AS stars_gained
FROM o GROUP BY full_name
"""
