"""Landed search responses: routing, unwrapping, quarantine and per-poll counts.

A usable response has status 200 and a body that parses as a JSON object whose
``items`` key holds an array.  Bodies are parsed once into a VARIANT; the
checks and the unwrapping read that value.  Stored copies of a poll (equal
``poll_id``) are collapsed after the per-row work, so the shuffle carries only
the narrowed columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions import json as J
from repopulse.functions.ranking import global_rank
from repopulse.functions.times import iso_z_text

DEFAULT_LOOKBACK = dt.timedelta(minutes=2)
DEFAULT_POLL_INTERVAL = dt.timedelta(minutes=2)


def outcome(status: Column) -> Column:
    """'ok' for 200, 'not_modified' for 304, 'error' for anything else or no status."""
    return (
        F.when(status == 200, F.lit("ok"))
        .when(status == 304, F.lit("not_modified"))
        .otherwise(F.lit("error"))
    )


def with_items(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``items`` (its items array, 200s only)."""
    body = F.when(F.col("status") == 200, F.col("body"))
    return J.with_parsed(responses, body).withColumn("items", J.as_array(F.col("doc"), "$.items"))


def reject_reason() -> Column:
    """Why a response yields no records; null for usable responses."""
    return (
        F.when(F.col("status").isNull(), F.lit("failed"))
        .when(F.col("status") == 304, F.lit("not_modified"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(F.col("items").isNull(), F.lit("no_items"))
    )


def route_by_status(responses: DataFrame) -> DataFrame:
    """One row per poll with its outcome; error rows keep their status."""
    return responses.select(
        "poll_id", "fetched_at", "status", outcome(F.col("status")).alias("outcome")
    ).dropDuplicates(["poll_id"])


def extract_items(responses: DataFrame) -> DataFrame:
    """Usable polls with their items array as JSON text and its length."""
    usable = with_items(responses).where(F.col("items").isNotNull())
    return usable.select(
        "poll_id",
        "fetched_at",
        J.to_text(J.node(F.col("doc"), "$.items")).alias("items"),
        F.size("items").cast("int").alias("item_count"),
    ).dropDuplicates(["poll_id"])


def response_rejects(responses: DataFrame) -> DataFrame:
    """Polls that yield no items array, with the first failing check as reason."""
    checked = with_items(responses).withColumn("reason", reject_reason())
    return checked.where(F.col("reason").isNotNull()).select(
        "poll_id", "fetched_at", "status", "reason", "body"
    ).dropDuplicates(["poll_id"])


def poll_item_counts(responses: DataFrame) -> DataFrame:
    """Every poll's outcome and record count (null when there is no items array)."""
    return with_items(responses).select(
        "poll_id",
        "fetched_at",
        outcome(F.col("status")).alias("outcome"),
        F.size("items").cast("int").alias("item_count"),
    ).dropDuplicates(["poll_id"])


def modified_since(responses: DataFrame, since: dt.datetime) -> DataFrame:
    """Usable polls holding at least one record updated strictly after ``since``.

    Unreadable or missing ``updated_at`` values never count as a change; a poll
    with ``items: []`` is suppressed.
    """
    usable = with_items(responses).where(F.col("items").isNotNull())
    latest = F.array_max(F.transform("items", lambda r: J.time_field(r, "$.updated_at")))
    return (
        usable.select("poll_id", "fetched_at", latest.alias("latest_updated_at"))
        .where(F.col("latest_updated_at") > F.lit(since))
        .dropDuplicates(["poll_id"])
    )


def lookback_cutoff(responses: DataFrame, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Per poll, the search cutoff ``fetched_at - lookback`` and its ISO text ending in Z."""
    polls = responses.select("poll_id", "fetched_at").dropDuplicates(["poll_id"])
    cutoff = F.col("fetched_at") - F.lit(lookback)
    return polls.select(
        "poll_id", "fetched_at", cutoff.alias("cutoff"), iso_z_text(cutoff).alias("cutoff_text")
    )


def to_messages(responses: DataFrame, topic: str) -> DataFrame:
    """One keyless topic message per usable poll: the items array as UTF-8 JSON."""
    items = extract_items(responses)
    return items.select(
        "poll_id",
        "fetched_at",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("items"), "UTF-8").alias("value"),
        F.col("item_count").alias("record_count"),
    )


def poll_gaps(responses: DataFrame, interval: dt.timedelta = DEFAULT_POLL_INTERVAL) -> DataFrame:
    """Each usable poll with the time since the previous usable poll.

    Columns: ``poll_id``, ``fetched_at``, ``previous_fetched_at`` (null for
    the first poll), ``gap_seconds`` and ``late`` (the gap is longer than
    twice ``interval``, so at least one scheduled poll brought nothing).
    Polls are ordered by (fetched_at, poll_id).  The predecessor comes from a
    global numbering (a range-partitioned sort, no single-task window) joined
    with itself shifted by one, so no task holds more than its share of polls.
    """
    usable = (
        with_items(responses)
        .where(F.col("items").isNotNull())
        .select("poll_id", "fetched_at")
        .dropDuplicates(["poll_id"])
    )
    numbered = global_rank(usable, [F.col("fetched_at"), F.col("poll_id")], "poll_number")
    previous = numbered.select(
        (F.col("poll_number") + 1).alias("poll_number"), F.col("fetched_at").alias("previous_fetched_at")
    )
    gap = (F.unix_micros("fetched_at") - F.unix_micros("previous_fetched_at")) / F.lit(1_000_000.0)
    limit = interval.total_seconds() * 2
    return numbered.join(previous, "poll_number", "left").select(
        "poll_id",
        "fetched_at",
        "previous_fetched_at",
        gap.alias("gap_seconds"),
        (gap > F.lit(limit)).alias("late"),
    )
