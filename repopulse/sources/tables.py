"""Stored Parquet tables of the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table ``<tables_dir>/<name>.parquet``; filters and projections prune the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def time_bounds(df: DataFrame, column: str) -> tuple[dt.datetime, dt.datetime]:
    """The least and greatest value of a time column, in UTC (one small aggregate, two scalars)."""
    row = df.agg(F.unix_micros(F.min(column)).alias("lo"), F.unix_micros(F.max(column)).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError(f"{column} holds no values")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
    return epoch + dt.timedelta(microseconds=row["lo"]), epoch + dt.timedelta(microseconds=row["hi"])


def landing_place(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a stored table from, and the file name to watch for in it.

    A table may be a folder of part files or a single file beside other tables.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(tables_dir, name), None
    return tables_dir, f"{name}.parquet"


def stream_table(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in a folder, read as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
