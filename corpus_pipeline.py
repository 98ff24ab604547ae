"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept.  `run` writes every
stage's result and reads it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import packing, passages, quality, secrets, similar
from repopulse.session import table_path, work_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that the quality rules fail, trusting those labelled as good and not toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return quality.good_documents(docs, quality.trusted_ids(labels), toxic=quality.toxic_ids(labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that several documents share."""
    short = passages.drop_repeated_passages(docs)
    return short.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in the place of each secret."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign all token ids to training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of a folder of tables."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
