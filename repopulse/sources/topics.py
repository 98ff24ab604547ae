"""Message topics, read and written with the topic reader's fixed columns.

A topic is reached either through Kafka (``servers`` set) or, where no broker
is at hand, through a folder of Parquet files holding rows with the same
columns a Kafka reader returns.  Both transports give the same DataFrame shape,
in batch and in streaming form, so the jobs do not depend on the transport.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from repopulse.schemas import TOPIC_MESSAGE

TOPIC_COLUMNS = [f.name for f in TOPIC_MESSAGE.fields]


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``name``: the topic name.  ``servers``: Kafka bootstrap servers; when
    unset, ``folder`` holds the topic as Parquet files and ``file_glob``
    optionally narrows the files read.  ``options`` pass through to Kafka.
    """

    name: str
    servers: str | None = None
    folder: str | None = None
    file_glob: str | None = None
    options: tuple[tuple[str, str], ...] = ()

    def __post_init__(self):
        if (self.servers is None) == (self.folder is None):
            raise ValueError("a topic needs exactly one of servers or folder")


def _kafka_reader(reader, topic: Topic, starting: str):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", topic.servers)
        .option("subscribe", topic.name)
        .option("startingOffsets", starting)
    )
    for k, v in topic.options:
        reader = reader.option(k, v)
    return reader


def read_messages(spark: SparkSession, topic: Topic, starting: str = "earliest") -> DataFrame:
    """The whole topic as a batch DataFrame with the topic reader's columns."""
    if topic.servers is not None:
        return _kafka_reader(spark.read, topic, starting).load().select(*TOPIC_COLUMNS)
    reader = spark.read.schema(TOPIC_MESSAGE)
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    return reader.parquet(topic.folder).select(*TOPIC_COLUMNS)


def stream_messages(
    spark: SparkSession,
    topic: Topic,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame, from the earliest offset on first start.

    After a restart the query's checkpoint decides where reading resumes.
    ``max_per_trigger`` bounds a micro-batch (offsets for Kafka, files for a
    folder).
    """
    if topic.servers is not None:
        reader: DataStreamReader = _kafka_reader(spark.readStream, topic, starting)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*TOPIC_COLUMNS)
    reader = spark.readStream.schema(TOPIC_MESSAGE)
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(topic.folder).select(*TOPIC_COLUMNS)


def _outgoing_columns(messages: DataFrame, topic: Topic) -> list[Column]:
    key = F.col("key") if "key" in messages.columns else F.lit(None).cast("binary")
    return [
        key.cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
    ]


def _outgoing(messages: DataFrame, topic: Topic) -> DataFrame:
    return messages.select(*_outgoing_columns(messages, topic))


def publish(messages: DataFrame, topic: Topic) -> None:
    """Write ``key``/``value`` rows as messages and wait until they are stored.

    A Kafka write returns only after the producer flushed every record; a folder
    write returns after the job commit.  Rewriting after a failure may repeat a
    message (at-least-once), so consumers key their results.  Kafka gives messages new
    positions and times; a folder keeps those that ``messages`` has.
    """
    out = _outgoing(messages, topic)
    if topic.servers is not None:
        writer = out.write.format("kafka").option("kafka.bootstrap.servers", topic.servers)
        for k, v in topic.options:
            writer = writer.option(k, v)
        writer.option("topic", topic.name).save()
        return
    placed = [c for c in TOPIC_COLUMNS if c in messages.columns and c not in out.columns]
    messages.select(*_outgoing_columns(messages, topic), *placed).write.mode("append").parquet(topic.folder)


def publish_stream(messages: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None):
    """Start a streaming write of ``key``/``value`` rows to the topic."""
    out = _outgoing(messages, topic)
    writer = out.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if topic.servers is not None:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", topic.servers)
        for k, v in topic.options:
            writer = writer.option(k, v)
        return writer.option("topic", topic.name).start()
    return writer.format("parquet").option("path", topic.folder).start()
