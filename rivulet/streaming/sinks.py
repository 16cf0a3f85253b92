"""Sinks for ``foreachBatch`` that a replayed micro-batch cannot duplicate.

After a failure Spark may run the last micro-batch again with the same batch
id.  Each writer here keys its output by that id and overwrites it, so a replay
replaces the first attempt instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import path_exists

BATCH_COLUMN = "batch_id"


def batch_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"{BATCH_COLUMN}={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under its batch id, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_path(table, batch_id))


def batch_table_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to ``table`` under its id."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)
    return write


def fanout_writer(sinks: Sequence[Callable[[DataFrame, int], None]]) -> Callable[[DataFrame, int], None]:
    """Send each micro-batch to several sinks, computing it once.

    The batch is persisted for the sinks and released afterwards, so the input
    is read once however many sinks there are.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for sink in sinks:
                sink(df, batch_id)
        finally:
            df.unpersist()
    return write


def latest_per_key(log: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The newest row of each key in an update log (largest ``order``)."""
    cols = [c for c in log.columns if c not in keys]
    newest = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_newest")
    return log.groupBy(*keys).agg(newest).select(*keys, "_newest.*")


def read_output(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The rows a stream wrote to ``path``, or none if it ran no micro-batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A table written under batch ids, with its ``batch_id`` column (empty if nothing was written)."""
    return read_output(spark, table, T.StructType(
        list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())]))
