"""How projects keep up with their issues and pull requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import json as J
from repopulse.operators import events

ITEM_TYPES = ["IssuesEvent", "PullRequestEvent"]
ITEM = ["repo", "event_type", "number"]


def item_events(messages: DataFrame) -> DataFrame:
    """Openings and closings of issues and pull requests: the item, ``created_at`` and ``closes``."""
    doc = F.col("doc")
    rows = events.checked(messages).where("reason is null").select(
        "repo",
        J.text_field(doc, "$.type").alias("event_type"),
        J.long_field(doc, "$.payload.number").alias("number"),
        J.text_field(doc, "$.payload.action").alias("action"),
        J.time_field(doc, "$.created_at").alias("created_at"),
    )
    usable = F.col("event_type").isin(ITEM_TYPES) & F.col("action").isin("opened", "reopened", "closed")
    rows = rows.where(usable & F.col("number").isNotNull() & F.col("created_at").isNotNull())
    return rows.select(*ITEM, "created_at", (F.col("action") == "closed").alias("closes"))


def turnaround(items: DataFrame) -> DataFrame:
    """Per repository and kind of item, how many were closed, how many stay open and how long closing took.

    An item is open from its opening to the next closing.  Openings while it is open
    and closings while it is not change nothing; of events at the same second,
    openings come first.  An item opened again counts again.  ``median_hours`` is null
    where nothing was closed.

    Repeated events are removed before they are shuffled, and each item is followed by
    itself, so a busy repository is spread over its items.
    """
    by_item = Window.partitionBy(*ITEM).orderBy("created_at", "closes")
    was_open = ~F.coalesce(F.lag("closes").over(by_item), F.lit(True))
    turns = items.distinct().withColumn("was_open", was_open).where(F.col("was_open") == F.col("closes"))
    # Openings and closings now alternate, so the next row closes what a row opens.
    ended = F.lead("created_at").over(by_item)
    periods = turns.withColumn("seconds", F.unix_seconds(ended) - F.unix_seconds("created_at")).where("not closes")
    return periods.groupBy("repo", "event_type").agg(
        F.count("seconds").alias("closed_count"),
        F.count_if(F.col("seconds").isNull()).alias("open_count"),
        (F.median("seconds") / 3600).alias("median_hours"),
    )
