"""What the archived search results say about each repository over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def board_record(records: DataFrame) -> DataFrame:
    """Each repository's record: when and how often it was found, its best rank and the stars it gained.

    ``records`` holds one row per record of a snapshot (``messages.projected``), a
    snapshot being one message.  A repository that a snapshot repeats was found once in
    it.  Stars are compared between its first and its last record with a whole number
    of stars; records without a name are skipped.

    The first step reduces a repository to one row per snapshot, keyed by both, so one
    that is in every snapshot is spread over all tasks; the second adds partial results.
    """
    counted = F.col("stars").isNotNull()
    at_rank = F.when(counted, F.col("rank"))
    found = records.where("full_name is not null").groupBy("full_name", "timestamp", "partition", "offset").agg(
        F.min("rank").alias("rank"), F.min_by("stars", at_rank).alias("first"), F.max_by("stars", at_rank).alias("last")
    )
    moment = F.when(F.col("first").isNotNull(), F.struct("timestamp", "partition", "offset"))
    whole = found.groupBy("full_name").agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min("rank").alias("best_rank"),
        F.min_by("first", moment).alias("first_stars"),
        F.max_by("last", moment).alias("last_stars"),
    )
    return whole.withColumn("stars_gained", F.col("last_stars") - F.col("first_stars"))
