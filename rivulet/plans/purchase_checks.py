"""Confirm purchases by clicks while both stream in, and forget rows that can no longer matter.

A row is timely if it arrives within ``TIMELY_MS`` of its event time, either way.  Rows come in order of arrival, so once a
stream has reached some time of arrival, none of its timely rows to come happened more than ``TIMELY_MS`` before it.  That
decides when a purchase has all its clicks and is reported, and when a click has no purchase left to confirm.
What is still open lies in a small table by micro-batch, so a restart or a replayed batch goes on from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import interval_join
from rivulet.session import run_folder
from rivulet.sources.tables import stream_table
from rivulet.streaming.runner import run_available_now
from rivulet.streaming.sinks import batch_path, read_batches, write_batch

TIMELY_MS = 2000
NEAR_MS = 3000
PURCHASE, CLICK = 1, 2
EVENTS = "side int, id bigint, user_name string, event_ms bigint, arrival_ms bigint"
CHECKED = "purchase_id bigint, user_name string, event_ms bigint, n_clicks bigint"


def purchases_and_clicks(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    """Both inputs in one, a row's ``side`` telling which it is from."""
    rest = ["user_name", "event_ms", "arrival_ms"]
    return purchases.select(F.lit(PURCHASE).alias("side"), F.col("purchase_id").alias("id"), *rest).unionByName(
        clicks.select(F.lit(CLICK).alias("side"), F.col("click_id").alias("id"), *rest))


def count_near_clicks(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every purchase with the number of its user's clicks from ``NEAR_MS`` before to ``NEAR_MS`` after it."""
    pairs = interval_join(purchases, clicks, "user_name", "user_name", "event_ms", "event_ms", -NEAR_MS, NEAR_MS)
    found = pairs.groupBy(F.col("l.id").alias("id")).agg(F.count(F.lit(1)).alias("n_clicks"))
    return purchases.join(found, "id", "left").select(
        F.col("id").alias("purchase_id"), "user_name", "event_ms", F.coalesce("n_clicks", F.lit(0).cast("bigint")).alias("n_clicks"))


def follow_purchases(events: DataFrame, folder: str) -> None:
    """Report in ``folder`` the purchases of a stream of both inputs as soon as no click to come can confirm them."""
    spark = events.sparkSession
    opened, reached, checked, untimely = (os.path.join(folder, name) for name in ("open", "reached", "checked", "untimely"))

    def check(batch: DataFrame, batch_id: int) -> None:
        timely = F.coalesce(F.abs(F.col("arrival_ms") - F.col("event_ms")) <= TIMELY_MS, F.lit(False))
        write_batch(batch.where(~timely).dropDuplicates(["side", "id"]), untimely, batch_id)
        now, waiting = batch.groupBy("side").agg(F.max("arrival_ms").alias("at")), batch.where(timely)
        if batch_id:
            now = now.unionByName(spark.read.parquet(batch_path(reached, batch_id - 1)))
            waiting = waiting.unionByName(spark.read.parquet(batch_path(opened, batch_id - 1)))
        write_batch(now.groupBy("side").agg(F.max("at").alias("at")), reached, batch_id)
        at = {r.side: r.at for r in spark.read.parquet(batch_path(reached, batch_id)).collect()}
        waiting = waiting.dropDuplicates(["side", "id"]).persist()
        try:
            # without rows of both inputs yet, nothing is decided
            both = len(at) == 2
            no_click_left = at[CLICK] - TIMELY_MS - NEAR_MS if both else None
            no_copy_left = at[PURCHASE] - TIMELY_MS if both else None
            decided_before = min(no_click_left, no_copy_left) if both else None
            purchases, clicks = waiting.where(F.col("side") == PURCHASE), waiting.where(F.col("side") == CLICK)
            decided = F.coalesce(F.col("event_ms") < F.lit(decided_before).cast("bigint"), F.lit(False))
            write_batch(count_near_clicks(purchases.where(decided), clicks), checked, batch_id)
            needless = F.coalesce(F.col("event_ms") < F.lit(decided_before).cast("bigint") - NEAR_MS, F.lit(False))
            write_batch(purchases.where(~decided).unionByName(clicks.where(~needless)), opened, batch_id)
        finally:
            waiting.unpersist()

    run_available_now(events, os.path.join(folder, "checkpoint"), foreach_batch=check)


def open_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases not reported yet, and clicks that may still confirm one."""
    rows = read_batches(spark, os.path.join(folder, "open"), spark.createDataFrame([], EVENTS).schema)
    newest = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(F.broadcast(newest), "batch_id").drop("batch_id")


def untimely_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of both inputs without an event time, or with one too far from their arrival; each id once."""
    return read_batches(spark, os.path.join(folder, "untimely"), spark.createDataFrame([], EVENTS).schema).drop(
        "batch_id").dropDuplicates(["side", "id"])


def checked_purchases(spark: SparkSession, folder: str, at_end: bool = False) -> DataFrame:
    """The purchases reported so far; at the end of the input also the open ones, which get no more clicks."""
    schema = spark.createDataFrame([], CHECKED).schema
    reported = read_batches(spark, os.path.join(folder, "checked"), schema).drop("batch_id")
    if not at_end:
        return reported
    rows = open_rows(spark, folder)
    return reported.unionByName(count_near_clicks(rows.where(F.col("side") == PURCHASE), rows.where(F.col("side") == CLICK)))


def live_purchase_click_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every timely purchase with the number of timely clicks that confirm it, each reported once."""
    folder = run_folder(spark, "live_purchase_click_check")
    follow_purchases(purchases_and_clicks(stream_table(spark, base_dir, "purchase_log"),
                                          stream_table(spark, base_dir, "click_log")), folder)
    return checked_purchases(spark, folder, at_end=True)


LIVE_PURCHASE_CLICK_CHECK_SQL = """
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchase_log WHERE abs(arrival_ms - event_ms) <= 2000),
c AS (SELECT DISTINCT ON (click_id) * FROM click_log WHERE abs(arrival_ms - event_ms) <= 2000)
SELECT p.purchase_id, p.user_name, p.event_ms, count(c.click_id) AS n_clicks
FROM p LEFT JOIN c ON p.user_name = c.user_name AND c.event_ms BETWEEN p.event_ms - 3000 AND p.event_ms + 3000
GROUP BY ALL
"""
