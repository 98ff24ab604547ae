"""Explicit schemas of the feed's inputs and outputs, and the archive CSV dialect."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns a topic reader sees for every message (the Kafka source's columns).
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One landed answer of the repository search service.
SEARCH_RESPONSE = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# One observation of a repository, as the search service's catalogue holds it.
REPO_OBSERVATION = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("html_url", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("stargazers_count", T.LongType()),
        T.StructField("forks_count", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("pushed_at", T.TimestampType()),
        T.StructField("open_issues_count", T.LongType()),
    ]
)

# The ten archive columns, in file order; the snapshot CSV header.
SNAPSHOT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("html_url", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("forks", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("open_issues", T.LongType()),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

# One temperature reading of the weather feed.
WEATHER_READING = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("measured_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Text form of feed times: whole seconds in UTC with a Z suffix.
ISO_SECONDS_UTC = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Archive CSV dialect: header, comma, double quote doubled inside quoted fields,
# quoting only where needed, null and empty text as an empty field, white space
# kept, times as whole seconds with a Z suffix, UTF-8 without BOM.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": ISO_SECONDS_UTC,
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": ISO_SECONDS_UTC,
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}
