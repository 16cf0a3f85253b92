"""Window counts of a stream whose own watermark drops late clicks, with the number dropped by each micro-batch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.plans.io import write_table
from rivulet.session import run_folder
from rivulet.sources.replay import lay_out_periods, replay_periods
from rivulet.sources.tables import read_table
from rivulet.streaming.runner import run_available_now
from rivulet.streaming.sinks import batch_table_writer, latest_per_key, read_batches

PERIOD_MS = 7_200_000
WINDOW_KEY = ["user_name", "window_start"]
COUNTS = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("window_start", T.LongType()),
                       T.StructField("n", T.LongType())])


def follow_window_counts(clicks: DataFrame, folder: str, size_ms: int = 5000, delay_ms: int = 2000) -> None:
    """Count the clicks of a stream by user and window until the watermark passes the window.

    Each micro-batch writes the new counts of the windows that it changed, so windows that are still open at the end of
    the input have theirs too.
    """
    timed = clicks.select("user_name", F.timestamp_millis("event_ms").alias("event_time")).withWatermark(
        "event_time", f"{delay_ms} milliseconds")
    counts = timed.groupBy("user_name", F.window("event_time", f"{size_ms} milliseconds").alias("window")).agg(
        F.count(F.lit(1)).alias("n"))
    run_available_now(counts.select("user_name", F.unix_millis("window.start").alias("window_start"), "n"),
                      os.path.join(folder, "checkpoint"), mode="update",
                      foreach_batch=batch_table_writer(os.path.join(folder, "counts")))


def window_counts_so_far(spark: SparkSession, folder: str) -> DataFrame:
    counts = read_batches(spark, os.path.join(folder, "counts"), COUNTS)
    return latest_per_key(counts, WINDOW_KEY, F.col("batch_id")).select(*COUNTS.names)


def dropped_by_batch(spark: SparkSession, folder: str, read: DataFrame) -> DataFrame:
    """(batch_id, n_read, n_dropped) for every row of ``read`` (batch_id, n_read).

    A window's count rises by the clicks that a batch added to it; the others that the batch read were dropped.  The
    progress that Spark reports counts them by user and window instead, as it adds them up before it drops them.
    """
    changes = Window.partitionBy(*WINDOW_KEY).orderBy("batch_id")
    counts = read_batches(spark, os.path.join(folder, "counts"), COUNTS)
    kept = counts.select("batch_id", (F.col("n") - F.lag("n", 1, 0).over(changes)).alias("kept")).groupBy("batch_id").agg(
        F.sum("kept").alias("kept"))
    return read.join(kept, "batch_id", "left").select(
        "batch_id", "n_read", (F.col("n_read") - F.coalesce("kept", F.lit(0))).alias("n_dropped"))


def replay_late_clicks(spark: SparkSession, clicks: DataFrame, folder: str) -> None:
    """Replay clicks in periods of arrival and write the window counts, and a table ``drops`` by micro-batch."""
    timed = clicks.where("event_ms IS NOT NULL").select("user_name", "event_ms", "arrival_ms")
    period = F.floor(F.col("arrival_ms") / PERIOD_MS)
    periods = lay_out_periods(timed, period, os.path.join(folder, "clicks"))
    numbers = spark.createDataFrame(list(enumerate(periods)), "batch_id long, period long")
    read = timed.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("n_read")).join(
        F.broadcast(numbers), "period").select("batch_id", "n_read")
    if periods:
        follow_window_counts(replay_periods(spark, os.path.join(folder, "clicks"), timed.schema), folder)
    write_table(dropped_by_batch(spark, folder, read), os.path.join(folder, "drops"))


def late_data_drop_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user and 5-second window, read two hours of arrival at a time, without those that came too late.

    A batch drops the clicks of windows that ended 2 seconds or more before the latest click of the batches up to the last but one.
    """
    folder = run_folder(spark, "late_data_drop_stream")
    replay_late_clicks(spark, read_table(spark, base_dir, "click_log"), folder)
    return window_counts_so_far(spark, folder)


_JUDGED_SQL = """
WITH c AS (SELECT user_name, event_ms, event_ms - (((event_ms % 5000) + 5000) % 5000) AS window_start,
                  dense_rank() OVER (ORDER BY arrival_ms // 7200000) - 1 AS batch_id
           FROM click_log WHERE event_ms IS NOT NULL),
m AS (SELECT batch_id, greatest(0, coalesce(max(max(event_ms)) OVER (
                 ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - 2000, 0)) AS mark
      FROM c GROUP BY batch_id),
j AS (SELECT c.*, window_start + 5000 <= mark AS late FROM c JOIN m USING (batch_id))
"""
LATE_DATA_DROP_STREAM_SQL = _JUDGED_SQL + (
    "SELECT user_name, window_start, count(*) AS n FROM j WHERE NOT late GROUP BY user_name, window_start")
DROPPED_BY_BATCH_SQL = _JUDGED_SQL + (
    "SELECT batch_id, count(*) AS n_read, count(*) FILTER (WHERE late) AS n_dropped FROM j GROUP BY batch_id")
