"""Jobs over the landed search responses (``search_responses``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import responses
from repopulse.session import use_utc, work_folder
from repopulse.sources.tables import read_table, time_bounds

# Each poll once, with its body parsed when it is a 200 (DuckDB form of the checks).
RESPONSE_CHECKS_SQL = """
WITH polls AS (SELECT DISTINCT * FROM search_responses),
parsed AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS doc FROM polls
)
SELECT *,
       CASE WHEN doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.items') = 'ARRAY'
            THEN json_extract(doc, '$.items') END AS items
FROM parsed
"""


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "search_responses")


def run_route_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every poll's outcome by HTTP status."""
    return responses.route_by_status(_responses(spark, tables_dir))


ROUTE_BY_STATUS_SQL = """
SELECT DISTINCT poll_id, fetched_at, status,
       CASE WHEN status = 200 THEN 'ok' WHEN status = 304 THEN 'not_modified' ELSE 'error' END AS outcome
FROM search_responses
"""


def run_extract_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items array of every usable poll."""
    return responses.extract_items(_responses(spark, tables_dir))


EXTRACT_ITEMS_SQL = f"""
SELECT poll_id, fetched_at, CAST(items AS VARCHAR) AS items,
       CAST(json_array_length(items) AS INTEGER) AS item_count
FROM ({RESPONSE_CHECKS_SQL}) WHERE items IS NOT NULL
"""


REJECT = "poll_id long, fetched_at timestamp, status int, reason string, body string"


def store_rejects(landed: DataFrame, folder: str) -> None:
    """Write the polls that yield no records where they can be inspected, apart from published messages."""
    responses.response_rejects(landed).write.mode("overwrite").partitionBy("reason").parquet(folder)


def stored_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Polls set aside by ``store_rejects``; a filter on the reason reads only those."""
    return spark.read.schema(REJECT).parquet(folder).select("poll_id", "fetched_at", "status", "reason", "body")


def run_response_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the polls that yield no records, with the reason, and read them back."""
    folder = work_folder(spark, "response-rejects")
    store_rejects(_responses(spark, tables_dir), folder)
    return stored_rejects(spark, folder)


RESPONSE_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT poll_id, fetched_at, status,
         CASE WHEN status IS NULL THEN 'failed'
              WHEN status = 304 THEN 'not_modified'
              WHEN status <> 200 THEN 'http_error'
              WHEN doc IS NULL THEN 'not_json'
              WHEN items IS NULL THEN 'no_items' END AS reason,
         body
  FROM ({RESPONSE_CHECKS_SQL})
) WHERE reason IS NOT NULL
"""


def run_poll_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every poll's outcome and number of records fetched."""
    return responses.poll_item_counts(_responses(spark, tables_dir))


POLL_ITEM_COUNTS_SQL = f"""
SELECT poll_id, fetched_at,
       CASE WHEN status = 200 THEN 'ok' WHEN status = 304 THEN 'not_modified' ELSE 'error' END AS outcome,
       CAST(json_array_length(items) AS INTEGER) AS item_count
FROM ({RESPONSE_CHECKS_SQL})
"""


def run_modified_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls with a record updated after the middle of the fetch period.

    The reference time is halfway between the first and the last fetch, so the
    result keeps some polls and suppresses others.
    """
    resp = _responses(spark, tables_dir)
    lo, hi = time_bounds(resp, "fetched_at")
    since = lo + (hi - lo) / 2
    since = since.replace(microsecond=0) if isinstance(since, dt.datetime) else since
    return responses.modified_since(resp, since)


MODIFIED_SINCE_SQL = f"""
WITH bounds AS (
  SELECT date_trunc('second', min(fetched_at) + (max(fetched_at) - min(fetched_at)) / 2) AS since
  FROM search_responses
),
recs AS (
  SELECT poll_id, fetched_at, unnest(json_extract(items, '$[*]')) AS rec
  FROM ({RESPONSE_CHECKS_SQL}) WHERE items IS NOT NULL
),
times AS (
  SELECT poll_id, fetched_at,
         CASE WHEN json_type(rec, '$.updated_at') = 'VARCHAR'
                   AND regexp_full_match(rec->>'$.updated_at', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
              THEN timezone('UTC', try_strptime(rec->>'$.updated_at', '%Y-%m-%dT%H:%M:%SZ')) END AS u
  FROM recs
)
SELECT poll_id, fetched_at, max(u) AS latest_updated_at
FROM times GROUP BY poll_id, fetched_at
HAVING max(u) > (SELECT since FROM bounds)
"""


def run_poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between consecutive usable polls, flagging gaps over twice the 2-minute schedule."""
    return responses.poll_gaps(_responses(spark, tables_dir))


POLL_GAPS_SQL = f"""
WITH usable AS (
  SELECT DISTINCT poll_id, fetched_at FROM ({RESPONSE_CHECKS_SQL}) WHERE items IS NOT NULL
),
paired AS (
  SELECT poll_id, fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at, poll_id) AS previous_fetched_at
  FROM usable
)
SELECT poll_id, fetched_at, previous_fetched_at,
       (epoch_us(fetched_at) - epoch_us(previous_fetched_at)) / 1000000.0 AS gap_seconds,
       (epoch_us(fetched_at) - epoch_us(previous_fetched_at)) / 1000000.0 > 240 AS late
FROM paired
"""
