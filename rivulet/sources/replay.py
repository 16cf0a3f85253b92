"""Replay a stored table as a stream whose micro-batches are periods of time.

The rows of each period are laid out as the same number of files, and the files' times follow the periods.  A stream that
takes that many files at once so reads one period per micro-batch, in order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import file_names, list_names, set_file_time

FILES_PER_PERIOD = 2
PERIOD, PLACE, FILLER = "_period", "_place", "_filler"


def lay_out_periods(rows: DataFrame, period: Column, folder: str, files: int = FILES_PER_PERIOD) -> list[int]:
    """Write ``rows`` to ``folder`` by ``period``, a whole number that is never null; returns the periods in order.

    A row without values in each file makes sure that every period has all of its files.  The folder must be on a file
    system that can set the time of a file.
    """
    spark = rows.sparkSession
    placed = rows.withColumn(PERIOD, period).withColumn(PLACE, F.pmod(F.monotonically_increasing_id(), F.lit(files)).cast("int"))
    fillers = placed.select(PERIOD).distinct().select(
        PERIOD, F.explode(F.sequence(F.lit(0), F.lit(files - 1))).alias(PLACE), F.lit(True).alias(FILLER))
    everything = placed.withColumn(FILLER, F.lit(False)).unionByName(fillers, allowMissingColumns=True)
    everything.repartition(PERIOD, PLACE).write.partitionBy(PERIOD, PLACE).parquet(folder)
    periods = sorted(int(name.split("=")[1]) for name in list_names(spark, folder) if name.startswith(f"{PERIOD}="))
    for at, number in enumerate(periods, 1):
        for place in range(files):
            part = os.path.join(folder, f"{PERIOD}={number}", f"{PLACE}={place}")
            for name in file_names(spark, part):
                set_file_time(spark, os.path.join(part, name), at * 1000)
    return periods


def replay_periods(spark: SparkSession, folder: str, schema: T.StructType, files: int = FILES_PER_PERIOD) -> DataFrame:
    """The rows laid out in ``folder`` as a stream with one period per micro-batch."""
    stored = T.StructType([*schema.fields, T.StructField(FILLER, T.BooleanType())])
    return (spark.readStream.schema(stored).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", str(files))
            .parquet(folder).where(~F.col(FILLER)).drop(FILLER))
