"""Declared schemas of the click-stream and message-log tables, and their readers.

Tables are read with a declared schema rather than an inferred one, so a file
whose columns drift fails loudly instead of silently changing types, and the
same schema serves both ``spark.read`` and ``spark.readStream``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLICK_LOG = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
])

PURCHASE_LOG = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("amount_cents", T.LongType()),
    T.StructField("currency", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ms", T.LongType()),
])

NUMBER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ms", T.LongType()),
])

COUNTDOWN_SEEDS = T.StructType([
    T.StructField("seed_id", T.LongType()),
    T.StructField("seed", T.LongType()),
])

# The column layout of a Kafka consumer record as Spark's Kafka source returns it.
KAFKA_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SCHEMAS = {
    "click_log": CLICK_LOG,
    "purchase_log": PURCHASE_LOG,
    "text_lines": TEXT_LINES,
    "number_lines": NUMBER_LINES,
    "countdown_seeds": COUNTDOWN_SEEDS,
    "kafka_records": KAFKA_RECORDS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir`` as a stream of its files.

    The table is one file or a folder of part files.  New files that land later are
    picked up by the next micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # a stream takes a single file only where its path is a pattern
    return reader.parquet(os.path.join(base_dir, f"{name}.parque[t]"))
