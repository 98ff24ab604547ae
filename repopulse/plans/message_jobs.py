"""Jobs over the repository topic as stored (``repo_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import messages
from repopulse.session import use_utc
from repopulse.sources.tables import read_table

# Every message with its first failing check (DuckDB form), text decoded where valid.
MESSAGE_CHECKS_SQL = """
WITH m AS (
  SELECT partition, "offset", "timestamp", value, try(decode(value)) AS txt FROM repo_messages
),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt::JSON END AS doc FROM m)
SELECT *,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN txt IS NULL THEN 'invalid_utf8'
       WHEN doc IS NULL THEN 'not_json'
       WHEN json_type(doc) <> 'ARRAY' THEN 'not_array'
       WHEN NOT coalesce(list_bool_and(list_transform(json_extract(doc, '$[*]'),
                                                     lambda x: json_type(x) = 'OBJECT')), true)
            THEN 'bad_element'
  END AS reason
FROM j
"""

# One row per record of every valid message, with its 1-based rank.
MESSAGE_RECORDS_SQL = f"""
SELECT partition, "offset", "timestamp", generate_subscripts(recs, 1) AS rank, unnest(recs) AS rec
FROM (SELECT *, json_extract(doc, '$[*]') AS recs FROM ({MESSAGE_CHECKS_SQL}) WHERE reason IS NULL)
"""

_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def _text(key: str) -> str:
    return f"CASE WHEN json_type(rec, '$.{key}') = 'VARCHAR' THEN rec->>'$.{key}' END"


def _long(key: str) -> str:
    return (
        f"CASE WHEN json_type(rec, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(rec->>'$.{key}' AS BIGINT) END"
    )


def _time(key: str) -> str:
    return (
        f"CASE WHEN json_type(rec, '$.{key}') = 'VARCHAR' AND regexp_full_match(rec->>'$.{key}', '{_TIME_RE}') "
        f"THEN timezone('UTC', try_strptime(rec->>'$.{key}', '%Y-%m-%dT%H:%M:%SZ')) END"
    )


PROJECTED_FIELDS_SQL = ",\n       ".join(
    [
        f"{_text('name')} AS name",
        f"{_text('full_name')} AS full_name",
        f"{_text('description')} AS description",
        f"{_long('stargazers_count')} AS stars",
        f"{_long('forks_count')} AS forks",
        f"{_text('language')} AS language",
        f"{_time('created_at')} AS created_at",
        f"{_time('updated_at')} AS updated_at",
        f"{_long('open_issues_count')} AS open_issues",
    ]
)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "repo_messages")


def run_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not an array of records, with the reason."""
    return messages.message_rejects(_messages(spark, tables_dir))


MESSAGE_REJECTS_SQL = f"""
SELECT partition, "offset", "timestamp", reason, value
FROM ({MESSAGE_CHECKS_SQL}) WHERE reason IS NOT NULL
"""


def run_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per valid message."""
    return messages.batch_counts(_messages(spark, tables_dir))


BATCH_COUNTS_SQL = f"""
SELECT partition, "offset", "timestamp", CAST(json_array_length(doc) AS BIGINT) AS record_count
FROM ({MESSAGE_CHECKS_SQL}) WHERE reason IS NULL
"""


def run_flatten_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every valid message."""
    return messages.flatten_batch(_messages(spark, tables_dir))


FLATTEN_BATCH_SQL = f"""
SELECT partition, "offset", CAST(rank AS INTEGER) AS rank, CAST(rec AS VARCHAR) AS record
FROM ({MESSAGE_RECORDS_SQL})
"""


def run_project_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine projected fields of every record."""
    return messages.project_repo(_messages(spark, tables_dir))


PROJECT_REPO_SQL = f"""
SELECT partition, "offset", CAST(rank AS INTEGER) AS rank,
       {PROJECTED_FIELDS_SQL}
FROM ({MESSAGE_RECORDS_SQL})
"""


def run_conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record in the ten-column archive layout."""
    return messages.conform_columns(_messages(spark, tables_dir))


CONFORM_COLUMNS_SQL = f"""
SELECT partition, "offset", rank, name, full_name, CAST(NULL AS VARCHAR) AS html_url, description,
       stars, forks, language, created_at, updated_at, open_issues
FROM ({PROJECT_REPO_SQL})
"""


def run_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid message re-encoded from its projected records."""
    return messages.json_encode(_messages(spark, tables_dir))


def run_snapshot_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's snapshot file name and the time it encodes."""
    return messages.snapshot_name(_messages(spark, tables_dir))


SNAPSHOT_NAME_SQL = """
SELECT partition, "offset",
       'stream_' || strftime("timestamp", '%Y-%m-%d_%H-%M-%S') || '.csv' AS file_name,
       date_trunc('second', "timestamp") AS name_ts
FROM repo_messages
"""
