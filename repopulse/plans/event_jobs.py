"""Batch jobs over the event topic as stored (``event_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import events, hourly, search
from repopulse.plans.search_jobs import LATEST_STATE_SQL
from repopulse.session import checkpoint_root, use_utc
from repopulse.sources.tables import read_table

# Every event message with its first failing check and repository (DuckDB form).
EVENT_CHECKS_SQL = """
WITH m AS (
  SELECT partition, "offset", "timestamp", value, try(decode(value)) AS txt FROM event_messages
),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt::JSON END AS doc FROM m)
SELECT *,
  CASE WHEN json_type(doc, '$.repo.name') = 'VARCHAR' THEN doc->>'$.repo.name' END AS repo,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN txt IS NULL THEN 'invalid_utf8'
       WHEN doc IS NULL THEN 'not_json'
       WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
       WHEN coalesce(json_type(doc, '$.repo.name'), '') <> 'VARCHAR' THEN 'no_repo'
  END AS reason
FROM j
"""

EVENTS_SQL = f"SELECT * FROM ({EVENT_CHECKS_SQL}) WHERE reason IS NULL"

# Windows of 10 minutes sliding by 2 (epoch-aligned) holding each event: 5 per event.
SLIDING_COUNTS_SQL = f"""
WITH e AS (SELECT repo, epoch_us("timestamp") AS us FROM ({EVENTS_SQL})),
w AS (
  SELECT repo, (us // 120000000 - k) * 120000000 AS start_us
  FROM e, range(0, 5) AS r(k)
)
SELECT timezone('UTC', make_timestamp(start_us)) AS window_start,
       timezone('UTC', make_timestamp(start_us + 600000000)) AS window_end,
       repo, count(*) AS event_count
FROM w GROUP BY start_us, repo
"""

TOP_N_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, repo, event_count,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY event_count DESC, repo) AS INTEGER) AS rank
FROM ({SLIDING_COUNTS_SQL})
QUALIFY rank <= 10
"""


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "event_messages")


def run_event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable event message as a typed row."""
    return events.event_decode(_messages(spark, tables_dir))


_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"

EVENT_DECODE_SQL = f"""
SELECT partition, "offset", "timestamp" AS msg_ts,
  CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc->>'$.id' END AS event_id,
  CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc->>'$.type' END AS event_type,
  repo,
  CASE WHEN json_type(doc, '$.repo.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc->>'$.repo.id' AS BIGINT) END AS repo_id,
  CASE WHEN json_type(doc, '$.actor.login') = 'VARCHAR' THEN doc->>'$.actor.login' END AS actor,
  CASE WHEN json_type(doc, '$.created_at') = 'VARCHAR' AND regexp_full_match(doc->>'$.created_at', '{_TIME_RE}')
       THEN timezone('UTC', try_strptime(doc->>'$.created_at', '%Y-%m-%dT%H:%M:%SZ')) END AS ts
FROM ({EVENT_CHECKS_SQL})
WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
"""


def run_event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event messages that cannot be counted, with the reason."""
    return events.event_rejects(_messages(spark, tables_dir))


EVENT_REJECTS_SQL = f"""
SELECT partition, "offset", "timestamp", reason, value
FROM ({EVENT_CHECKS_SQL}) WHERE reason IS NOT NULL
"""


def run_events_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event count per repository over the whole topic."""
    return events.events_per_repo(events.countable(_messages(spark, tables_dir)))


EVENTS_PER_REPO_SQL = f"""
SELECT repo, count(*) AS event_count FROM ({EVENTS_SQL}) GROUP BY repo
"""


def run_sliding_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts per repository in 10-minute windows sliding by 2 minutes."""
    return events.sliding_counts(events.countable(_messages(spark, tables_dir)))


def run_language_activity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's share of the events in every sliding window.

    A repository's language is the one of its latest observation.
    """
    counts = run_sliding_event_counts(spark, tables_dir)
    states = search.latest_state(read_table(spark, tables_dir, "repo_observations"), columns=["language"])
    return events.language_share(counts, states)


def run_trending_without_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most active repositories of each sliding window, counting no ``[bot]`` events."""
    rows = events.by_people(events.countable(_messages(spark, tables_dir), with_details=True))
    return events.top_n_per_window(events.sliding_counts(rows), events.TOP_N)


def run_event_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event type's count and share in every sliding window."""
    return events.event_type_mix(events.countable(_messages(spark, tables_dir), with_details=True))


def run_bot_activity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and day, the share of events by automated accounts."""
    return events.bot_activity(events.countable(_messages(spark, tables_dir), with_details=True))


def run_top_n_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most active repositories of each sliding window."""
    counts = events.sliding_counts(events.countable(_messages(spark, tables_dir)))
    return events.top_n_per_window(counts, events.TOP_N)


def run_trending_top_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 10 most active repositories of each sliding window, from merged sketches."""
    return events.approx_top_n_per_window(events.countable(_messages(spark, tables_dir)))


def run_active_repo_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many repositories were active in each sliding window, from merged sketches."""
    return events.approx_active_repos_per_window(events.countable(_messages(spark, tables_dir)))


ACTIVE_REPO_COUNT_SQL = f"""
SELECT window_start, window_end, count(*) AS active_repos, CAST(sum(event_count) AS BIGINT) AS event_count
FROM ({SLIDING_COUNTS_SQL}) GROUP BY window_start, window_end
"""


LANGUAGE_ACTIVITY_SHARE_SQL = f"""
WITH counts AS ({SLIDING_COUNTS_SQL}),
langs AS (SELECT full_name, language FROM ({LATEST_STATE_SQL})),
per_language AS (
  SELECT window_start, window_end, language, sum(event_count) AS event_count
  FROM counts c LEFT JOIN langs l ON c.repo = l.full_name
  GROUP BY window_start, window_end, language
)
SELECT window_start, window_end, language, event_count,
       event_count / sum(event_count) OVER (PARTITION BY window_start) AS share,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY event_count DESC, language ASC NULLS LAST)
            AS INTEGER) AS rank
FROM per_language
"""


# Events with their type and actor as text (null unless a JSON string).
_DETAILED_EVENTS_SQL = f"""
SELECT "timestamp", repo,
       CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc->>'$.type' END AS event_type,
       CASE WHEN json_type(doc, '$.actor.login') = 'VARCHAR' THEN doc->>'$.actor.login' END AS actor
FROM ({EVENTS_SQL}) WHERE "timestamp" IS NOT NULL
"""

EVENT_TYPE_MIX_SQL = f"""
WITH w AS (
  SELECT event_type, (epoch_us("timestamp") // 120000000 - k) * 120000000 AS start_us
  FROM ({_DETAILED_EVENTS_SQL}), range(0, 5) AS r(k)
),
c AS (SELECT start_us, event_type, count(*) AS event_count FROM w GROUP BY start_us, event_type)
SELECT timezone('UTC', make_timestamp(start_us)) AS window_start,
       timezone('UTC', make_timestamp(start_us + 600000000)) AS window_end,
       event_type, event_count,
       event_count / sum(event_count) OVER (PARTITION BY start_us) AS share
FROM c
"""

BOT_ACTIVITY_SHARE_SQL = f"""
SELECT repo, CAST("timestamp" AS DATE) AS day, count(*) AS event_count,
       count(*) FILTER (WHERE ends_with(actor, '[bot]')) AS bot_event_count,
       count(*) FILTER (WHERE ends_with(actor, '[bot]')) / count(*) AS bot_share
FROM ({_DETAILED_EVENTS_SQL})
GROUP BY repo, CAST("timestamp" AS DATE)
"""

TRENDING_WITHOUT_BOTS_SQL = f"""
WITH w AS (
  SELECT repo, (epoch_us("timestamp") // 120000000 - k) * 120000000 AS start_us
  FROM ({_DETAILED_EVENTS_SQL}), range(0, 5) AS r(k)
  WHERE NOT coalesce(ends_with(actor, '[bot]'), false)
),
c AS (SELECT start_us, repo, count(*) AS event_count FROM w GROUP BY start_us, repo)
SELECT timezone('UTC', make_timestamp(start_us)) AS window_start,
       timezone('UTC', make_timestamp(start_us + 600000000)) AS window_end,
       repo, event_count,
       CAST(row_number() OVER (PARTITION BY start_us ORDER BY event_count DESC, repo) AS INTEGER) AS rank
FROM c
QUALIFY rank <= 10
"""


def run_surging_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's 10 repositories that rose most above their own usual activity, so that
    always-busy projects do not hide what is newly trending."""
    messages = _messages(spark, tables_dir)
    checkpoint_root(spark)
    return hourly.surging_repos(events.countable(messages))


SURGING_REPOS_SQL = f"""
WITH h AS (SELECT repo, date_trunc('hour', "timestamp") AS hour_start, count(*) AS n FROM ({EVENTS_SQL}) GROUP BY ALL),
p AS (
  SELECT *, CAST(coalesce(sum(n) OVER (PARTITION BY repo ORDER BY hour_start
           RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS BIGINT) AS previous_count
  FROM h
)
SELECT hour_start,
       CAST(row_number() OVER (PARTITION BY hour_start ORDER BY 24 * (n + 1) / (previous_count + 24) DESC, n DESC, repo)
            AS INTEGER) AS rank,
       repo, n AS event_count, previous_count, (n + 1) / (previous_count / 24 + 1) AS surge
FROM p
WHERE hour_start >= (SELECT min(hour_start) FROM h) + INTERVAL 24 HOURS
QUALIFY rank <= 10
"""


def run_event_feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages of each hour were unreadable, redelivered, undated or late, so that a
    failing feed and its effect on the trending counts are noticed."""
    return hourly.feed_report(_messages(spark, tables_dir))


EVENT_FEED_REPORT_SQL = f"""
WITH m AS (
  SELECT c.*, d.event_id, d.ts, c.reason IS NULL AS is_event
  FROM ({EVENT_CHECKS_SQL}) c LEFT JOIN ({EVENT_DECODE_SQL}) d USING (partition, "offset")
),
r AS (
  SELECT *, is_event AND event_id IS NOT NULL
            AND row_number() OVER (PARTITION BY is_event, event_id ORDER BY "timestamp", partition, "offset") > 1 AS again
  FROM m
)
SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS message_count,
       count(*) FILTER (WHERE NOT is_event) AS skipped_count,
       count(*) FILTER (WHERE again) AS redelivered_count,
       count(*) FILTER (WHERE is_event AND ts IS NULL) AS undated_count,
       count(*) FILTER (WHERE is_event AND ts < "timestamp" - INTERVAL 10 MINUTES) AS late_count
FROM r GROUP BY 1
"""
