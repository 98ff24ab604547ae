"""Hourly reports on the activity feed: what surges, and how well the feed itself is doing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import json as J
from repopulse.operators import events

HOUR = 3600
#: Hours that make up a repository's usual level.
BASELINE_HOURS = 24
LATE_AFTER = "10 minutes"


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Events per repository and UTC clock hour; a busy repository is one row per task and hour before the shuffle."""
    return rows.groupBy("repo", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(F.count(F.lit(1)).alias("event_count"))


def surging_repos(rows: DataFrame, n: int = events.TOP_N, baseline_hours: int = BASELINE_HOURS) -> DataFrame:
    """Per hour, the ``n`` repositories whose activity rose most above their own usual level.

    The usual level is the mean over the hours before, silent ones included; one is
    added to both sides so that a first event is not an infinite rise.  A repository
    active at its usual rate has a ``surge`` of 1.  Hours without a whole baseline
    behind them have no rows.  Ties go to the greater count, then to the name.
    """
    counts = hourly_counts(rows).checkpoint(eager=True)  # small; its first hour is needed before its ranks
    first = counts.agg(F.min("hour_start").alias("first_hour"))
    second = F.col("hour_start").cast("long")
    before = Window.partitionBy("repo").orderBy(second).rangeBetween(-baseline_hours * HOUR, -HOUR)
    measured = counts.withColumn("previous_count", F.coalesce(F.sum("event_count").over(before), F.lit(0)))
    # One division of whole numbers, so equal ratios give equal results.
    surge = (F.col("event_count") + 1) * baseline_hours / (F.col("previous_count") + baseline_hours)
    whole = F.col("hour_start") >= F.lit(first.first()[0]) + F.expr(f"INTERVAL {baseline_hours} HOURS")
    order = Window.partitionBy("hour_start").orderBy(F.desc("surge"), F.desc("event_count"), "repo")
    ranked = measured.where(whole).withColumn("surge", surge).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "hour_start", F.col("rank").cast("int").alias("rank"), "repo", "event_count", "previous_count", "surge"
    )


def feed_report(messages: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """Per hour of arrival: all messages, and the unreadable, redelivered, undated and late ones.

    An event is redelivered when an earlier message carried its id, in this hour or
    any before.  Messages are first counted per hour and id.  An id's first hour then
    holds its first delivery, so one row per id and hour decides, and an id that is
    delivered over and over costs no more than the hours it appears in.
    """
    d, is_event = F.col("doc"), F.col("reason").isNull()
    created = J.time_field(d, "$.created_at")
    rows = events.checked(messages).select(
        F.date_trunc("hour", "timestamp").alias("hour_start"),
        F.when(is_event, J.text_field(d, "$.id")).alias("event_id"),
        is_event.alias("is_event"),
        (is_event & created.isNull()).alias("is_undated"),
        (is_event & (created < F.col("timestamp") - F.expr(f"INTERVAL {late_after}"))).alias("is_late"),
    )
    per_id = rows.groupBy("hour_start", "event_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("is_event")).alias("skipped"),
        F.count_if("is_undated").alias("undated"),
        F.count_if("is_late").alias("late"),
    )
    first_hour = F.row_number().over(Window.partitionBy("event_id").orderBy("hour_start")) == 1
    again = F.when(F.col("event_id").isNull(), 0).otherwise(F.col("messages") - first_hour.cast("long"))
    return per_id.withColumn("again", again).groupBy("hour_start").agg(
        F.sum("messages").alias("message_count"),
        F.sum("skipped").alias("skipped_count"),
        F.sum("again").alias("redelivered_count"),
        F.sum("undated").alias("undated_count"),
        F.sum("late").alias("late_count"),
    )
