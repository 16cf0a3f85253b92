"""Click jobs that run as Structured Streaming queries over the click table.

The table is read with ``readStream`` so the same plan serves a live source;
each job checkpoints its progress and state and stops when the input present at
its start is done.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import comma_tokens
from rivulet.operators.windows import stream_session_counts
from rivulet.session import run_folder
from rivulet.sources.tables import stream_table
from rivulet.streaming.runner import run_available_now
from rivulet.streaming.sinks import batch_table_writer, latest_per_key, read_batches, read_output


def dedupe_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redelivered clicks removed from the click stream, keeping each click id once.

    The ids seen so far live in the query's state store, spread over tasks by
    id, and survive restarts through the checkpoint; copies are dropped however
    far apart they arrive.
    """
    folder = run_folder(spark, "dedupe_clicks")
    table = os.path.join(folder, "clicks")
    unique = stream_table(spark, base_dir, "click_log").dropDuplicates(["click_id"])
    run_available_now(unique, os.path.join(folder, "checkpoint"), table)
    return read_output(spark, table, unique.schema)


DEDUPE_CLICKS_SQL = "SELECT DISTINCT ON (click_id) * FROM click_log"


def global_window_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user over the whole stream: one endless window per user, read to the end."""
    folder = run_folder(spark, "global_window_counts")
    table = os.path.join(folder, "counts")
    counts = stream_table(spark, base_dir, "click_log").groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n"))
    run_available_now(counts, os.path.join(folder, "checkpoint"), mode="update",
                      foreach_batch=batch_table_writer(table))
    return latest_per_key(read_batches(spark, table, counts.schema), ["user_name"],
                          F.col("batch_id")).select("user_name", "n")


def processing_time_live_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word totals per 5-second window of the wall clock at which each micro-batch runs.

    Processing time is stamped per micro-batch with ``current_timestamp()``; the
    totals are kept in state and each batch's changed windows are written under
    its batch id.  A watermark drops the state of windows that the clock has passed.
    """
    folder = run_folder(spark, "processing_time_live_windows")
    table = os.path.join(folder, "totals")
    words = (stream_table(spark, base_dir, "text_lines")
             .select(F.current_timestamp().alias("processed_at"),
                     F.explode(comma_tokens("value")).alias("word"))
             .withWatermark("processed_at", "5 seconds"))
    totals = words.groupBy(F.window("processed_at", "5 seconds").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    flat = totals.select(F.unix_millis("w.start").alias("window_start"),
                         F.unix_millis("w.end").alias("window_end"), "word", "count")
    run_available_now(flat, os.path.join(folder, "checkpoint"), mode="update",
                      foreach_batch=batch_table_writer(table))
    return latest_per_key(read_batches(spark, table, flat.schema), ["window_start", "word"],
                          F.col("batch_id")).select("window_start", "window_end", "word", "count")


def closed_click_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 1_800_000,
                          delay_ms: int = 21_600_000) -> DataFrame:
    """Clicks per user session, read from the click stream and written once a session is closed.

    A session ends ``gap_ms`` (30 minutes) after its last click.  It is closed, and leaves the state, when the
    latest event time seen is ``delay_ms`` (6 hours) beyond its end; sessions still open have no row yet.
    """
    folder = run_folder(spark, "closed_click_sessions")
    table = os.path.join(folder, "sessions")
    sessions = stream_session_counts(stream_table(spark, base_dir, "click_log"), ["user_name"], "event_ms",
                                     gap_ms, delay_ms)
    run_available_now(sessions, os.path.join(folder, "checkpoint"), table)
    return read_output(spark, table, sessions.schema)
