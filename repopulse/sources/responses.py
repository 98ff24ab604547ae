"""Landed search responses: JSON-lines files, one object per answer, read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.json import is_object, with_parsed
from repopulse.schemas import SEARCH_RESPONSE

# fetched_at is ISO 8601 UTC text, with or without a six-digit fraction.
FETCHED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def scan_responses(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """Read landed responses with the fixed schema; nothing is inferred.

    Each line is one response and gives one row; blank lines are skipped.  A line
    that is not a JSON object yields a row of nulls instead of stopping the scan,
    and the files are split across tasks like any line-oriented input.
    """
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    lines = with_parsed(reader.text(folder).where(F.trim("value") != ""), F.col("value"))
    response = F.from_json("value", SEARCH_RESPONSE, {"timestampFormat": FETCHED_AT_FORMAT})
    return lines.select(F.when(is_object(F.col("doc")), response).alias("response")).select("response.*")


def read_stored_responses(spark: SparkSession, path: str) -> DataFrame:
    """Responses kept as a Parquet table, read with the same fixed schema."""
    return spark.read.schema(SEARCH_RESPONSE).parquet(path)
