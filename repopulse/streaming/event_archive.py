"""The archive of activity events: every event once, by arrival date, as the base for later analysis.

A topic delivers some events more than once.  The archive keeps the earliest delivery,
in whatever order and batches the messages are read, so reading the topic again or in
other pieces leaves equal rows.  Messages that cannot be archived are set aside with
the reason.  Both are keyed tables, so each micro-batch writes only its own rows and
takes effect as a whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse.functions import json as J
from repopulse.operators import events
from repopulse.sources import keyed_table
from repopulse.sources.topics import Topic, stream_messages

EVENT_COLUMNS = [
    "arrival_date", "event_id", "event_type", "repo", "repo_id", "actor", "created_at", "arrived_at", "event",
]
REJECT_COLUMNS = ["partition", "offset", "arrived_at", "reason", "value"]


def archive_events(batch: DataFrame, folder: str) -> None:
    """Merge a batch of messages into the archive; a batch merged again changes nothing."""
    tasks = keyed_table.tasks_for(batch)
    rows = events.archivable(batch).persist()  # parsed once for both tables
    try:
        good = rows.where("reason IS NULL").withColumn("event", J.utf8_text(F.col("value")))
        keyed_table.upsert_latest(
            good.select(*EVENT_COLUMNS, "partition", "offset"),
            f"{folder}/events",
            ["event_id"],
            ["arrived_at", "partition", "offset"],
            earliest=True,
            partition_by=["arrival_date"],
            tasks=tasks,
            may_repeat=True,  # after a restart, or when the topic is read again
        )
        bad = rows.where("reason IS NOT NULL").select(*REJECT_COLUMNS)
        keyed_table.upsert_latest(bad, f"{folder}/rejects", ["partition", "offset"], ["arrived_at"], tasks=tasks)
    finally:
        rows.unpersist()


def start_event_archive(
    spark: SparkSession, source: Topic, folder: str, checkpoint: str, trigger: dict, max_per_trigger: int | None = None
) -> StreamingQuery:
    """Archive the event topic under ``folder``: ``events`` by arrival date, and ``rejects``."""
    stream = stream_messages(spark, source, max_per_trigger=max_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda batch, _: archive_events(batch, folder))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def archived_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived event once, as its earliest delivery had it."""
    return keyed_table.read_current(spark, f"{folder}/events").select(*EVENT_COLUMNS)


def set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that could not be archived: position, arrival time, reason and raw value."""
    return keyed_table.read_current(spark, f"{folder}/rejects").select(*REJECT_COLUMNS)
