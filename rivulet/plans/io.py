"""Writing job results to tables and reading them back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import run_folder


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a parquet table at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, job: str, name: str = "result") -> DataFrame:
    """Write ``df`` to a new table for this run of ``job`` and return the table.

    The returned frame reads the written files, so its lineage starts at the
    table rather than at the job's inputs.
    """
    path = os.path.join(run_folder(spark, job), name)
    write_table(df, path)
    return spark.read.parquet(path)


def write_split(checked: DataFrame, flag: str, folder: str, keep: list[str],
                rejected: list[str]) -> DataFrame:
    """Write ``checked`` in one pass to a table split by ``flag``; returns the rows where it holds.

    Those rows have the columns ``keep``.  The others are the quarantine, with the columns
    ``rejected``; columns that only they need are left empty in the good rows.
    """
    only_rejected = [F.when(~F.col(flag), F.col(c)).alias(c) for c in rejected if c not in keep]
    table = checked.select(flag, *keep, *only_rejected)
    path = os.path.join(folder, "checked")
    table.write.mode("overwrite").partitionBy(flag).parquet(path)
    return checked.sparkSession.read.schema(table.schema).parquet(path).where(F.col(flag)).select(*keep)
