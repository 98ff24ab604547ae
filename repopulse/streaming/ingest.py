"""Consuming the repository and event topics: raw copies, per-message counts, the CSV archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse.functions.times import message_snapshot_name
from repopulse.operators import messages
from repopulse.sources import csv_archive, keyed_table
from repopulse.sources.topics import Topic, stream_messages

MESSAGE_KEY = ["partition", "offset"]
ROW_KEY = ["snapshot_partition", "snapshot_offset", "rank"]


def start_topic_copy(
    spark: SparkSession, source: Topic, folder: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Copy every message of a topic, from the earliest offset, into a Parquet folder.

    The file sink records each micro-batch in its log, so a restart neither
    loses nor repeats messages.
    """
    stream = stream_messages(spark, source)
    return (
        stream.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_resumable_ingest(
    spark: SparkSession,
    source: Topic,
    folder: str,
    checkpoint: str,
    trigger: dict,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per message: partition, offset, timestamp and its record count (null when invalid)."""
    stream = stream_messages(spark, source, max_per_trigger=max_per_trigger)
    counts = messages.record_count_or_null(stream)
    return (
        counts.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def archive_batch(batch: DataFrame, folder: str, crlf: bool = False) -> None:
    """Archive one micro-batch: rejects, one CSV snapshot per valid message, and the rows for queries.

    Everything is keyed by the message's position in the topic, so a message read
    again replaces what it left before, in whatever batch it comes.
    """
    tasks = keyed_table.tasks_for(batch)
    batch = batch.persist()
    try:
        keyed_table.upsert_latest(messages.message_rejects(batch), f"{folder}/rejects", MESSAGE_KEY, ["timestamp"], tasks=tasks)
        file_name = message_snapshot_name(F.col("snapshot_ts"), F.col("snapshot_partition"), F.col("snapshot_offset"))
        records = messages.snapshot_records(batch).withColumn("file_name", file_name).persist()
        csv_archive.write_snapshots(records, f"{folder}/snapshots", crlf=crlf)
        empty = messages.batch_counts(batch).where("record_count = 0")
        empty_names = empty.select(message_snapshot_name(F.col("timestamp"), F.col("partition"), F.col("offset")))
        csv_archive.write_empty_snapshots(empty_names, f"{folder}/snapshots", crlf=crlf)
        keyed_table.upsert_latest(records.drop("file_name"), f"{folder}/rows", ROW_KEY, ["snapshot_ts"], tasks=tasks)
        records.unpersist()
    finally:
        batch.unpersist()


def start_archive_stream(
    spark: SparkSession,
    source: Topic,
    folder: str,
    checkpoint: str,
    trigger: dict,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Archive the repository topic: quarantine bad messages, one ordered CSV file per message.

    Output under ``folder``: ``snapshots/stream_<time>_p<partition>-o<offset>.csv``
    (the header alone for a message without records), and the tables that
    ``archived_rejects`` and ``archived_rows`` read.
    """
    stream = stream_messages(spark, source, max_per_trigger=max_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, _: archive_batch(df, folder))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def archived_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows archived by ``start_archive_stream``, with message position and rank."""
    return keyed_table.read_current(spark, f"{folder}/rows")


def archived_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages quarantined by ``start_archive_stream``: position, time, reason and raw value."""
    return keyed_table.read_current(spark, f"{folder}/rejects")
