"""Windowed and running event counts over the event topic.

Every message moves event time forward, so undecodable messages (and
heartbeat messages without a value) still close windows; they are removed from
the results after the aggregation.  Windows are emitted once, in append mode,
when the watermark (greatest time read minus ``delay``) passes their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repopulse.functions import json as J
from repopulse.operators import events
from repopulse.sources import keyed_table
from repopulse.sources.topics import Topic, publish, stream_messages
from repopulse.streaming.common import write_batch_folder
from repopulse.streaming.reports import METRICS, watch

DEFAULT_DELAY = "10 minutes"


def _tagged(stream: DataFrame, time_col: str) -> DataFrame:
    """Every message with its event time and ``repo`` set only for countable events."""
    checked = events.checked(stream)
    if time_col == "created_at":
        time = J.time_field(F.col("doc"), "$.created_at")
    else:
        time = F.col(time_col)
    return checked.select(
        time.alias(time_col), F.when(F.col("reason").isNull(), F.col("repo")).alias("repo")
    )


def windowed_counts_stream(
    stream: DataFrame,
    time_col: str = "timestamp",
    length: str = events.WINDOW_LENGTH,
    slide: str = events.WINDOW_SLIDE,
    delay: str = DEFAULT_DELAY,
) -> DataFrame:
    """Streaming per-(window, repo) counts; rows with a null repo are non-events to drop later."""
    tagged = _tagged(stream, time_col).observe(
        METRICS,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("repo").isNull()).alias("skipped"),
        F.count_if(F.col(time_col).isNull()).alias("untimed"),
    )
    # A message without a readable time has no place in event time.
    watermarked = tagged.where(F.col(time_col).isNotNull()).withWatermark(time_col, delay)
    w = F.window(time_col, length, slide)
    return watermarked.groupBy(w.alias("w"), "repo").agg(F.count(F.lit(1)).alias("event_count")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "repo",
        "event_count",
    )


def start_sliding_counts(
    spark: SparkSession,
    source: Topic,
    folder: str,
    checkpoint: str,
    trigger: dict,
    length: str = events.WINDOW_LENGTH,
    slide: str = events.WINDOW_SLIDE,
    delay: str = DEFAULT_DELAY,
    time_col: str = "timestamp",
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emit each closed window's per-repository counts once into ``folder``."""
    watch(spark)
    stream = stream_messages(spark, source, max_per_trigger=max_per_trigger)
    counts = windowed_counts_stream(stream, time_col, length, slide, delay)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch.where(F.col("repo").isNotNull()), folder, batch_id)

    return (
        counts.writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_top_n_per_window(
    spark: SparkSession,
    source: Topic,
    folder: str,
    checkpoint: str,
    trigger: dict,
    n: int = events.TOP_N,
    length: str = events.WINDOW_LENGTH,
    slide: str = events.WINDOW_SLIDE,
    delay: str = DEFAULT_DELAY,
    sink_topic: Topic | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Rank each window's complete counts once it closes; keep the top ``n``.

    A window's counts all arrive in the micro-batch that closes it (append
    mode), so ranking inside ``foreachBatch`` never sees partial counts.  The
    ranked rows go to ``folder`` (replaced on replay) and, when given, to
    ``sink_topic`` as JSON messages keyed by window end.
    """
    watch(spark)
    stream = stream_messages(spark, source, max_per_trigger=max_per_trigger)
    counts = windowed_counts_stream(stream, "timestamp", length, slide, delay)

    def sink(batch: DataFrame, batch_id: int) -> None:
        top = events.top_n_per_window(batch.where(F.col("repo").isNotNull()), n).persist()
        try:
            write_batch_folder(top, folder, batch_id)
            if sink_topic is not None:
                publish(events.trending_messages(top, sink_topic.name), sink_topic)
        finally:
            top.unpersist()

    return (
        counts.writeStream.outputMode("append")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_running_counts(
    spark: SparkSession, source: Topic, table: str, checkpoint: str, trigger: dict,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running event count per repository, merged into a keyed table after each micro-batch.

    Counts live in the query's checkpointed state; update mode emits only the
    repositories whose count changed, and the table keeps the greatest count.
    """
    stream = stream_messages(spark, source, max_per_trigger=max_per_trigger)
    running = events.events_per_repo(events.countable(stream))

    def sink(batch: DataFrame, batch_id: int) -> None:
        keyed_table.upsert_latest(batch, table, ["repo"], ["event_count"])

    return (
        running.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


WINDOW_COUNT = "window_start timestamp, window_end timestamp, repo string, event_count bigint"
RANKED_WINDOW_COUNT = WINDOW_COUNT + ", rank int"


def batch_folder_rows(spark: SparkSession, folder: str, ranked: bool = False) -> DataFrame:
    """Window rows written by a counting sink (``ranked`` for top-n rows), without the batch column."""
    schema = RANKED_WINDOW_COUNT if ranked else WINDOW_COUNT
    return spark.read.schema(schema).parquet(folder).drop("batch")
