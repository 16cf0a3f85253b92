"""Revenue by hour, published when the hour is over and again whenever late purchases change it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.events import bucket_start
from rivulet.session import run_folder
from rivulet.sources.tables import stream_table
from rivulet.streaming.runner import run_available_now
from rivulet.streaming.sinks import read_batches, write_batch

HOUR_MS = 3_600_000
FIGURE = ["hour_start", "currency", "published_ms"]
ADDED = "hour_start bigint, currency string, published_ms bigint, n_purchases bigint, amount_cents bigint"


def follow_revenue(purchases: DataFrame, folder: str) -> None:
    """Add the purchases of a stream to the figures that they join; each purchase id counts once.

    A purchase joins at the end of the hour in which it arrives, or at the end of its own hour if that is later.
    Each micro-batch writes what it adds to each figure, so batches can be cut anywhere.
    """
    def hour_end(ms: str):
        return bucket_start(ms, HOUR_MS) + HOUR_MS

    def add(batch: DataFrame, batch_id: int) -> None:
        joined = batch.groupBy(bucket_start("event_ms", HOUR_MS).alias("hour_start"), F.upper("currency").alias("currency"),
                               F.greatest(hour_end("event_ms"), hour_end("arrival_ms")).alias("published_ms"))
        write_batch(joined.agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("amount_cents").alias("amount_cents")),
                    os.path.join(folder, "added"), batch_id)

    counted = purchases.where("amount_cents IS NOT NULL AND event_ms IS NOT NULL").dropDuplicates(["purchase_id"])
    run_available_now(counted, os.path.join(folder, "checkpoint"), foreach_batch=add)


def revenue_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every published figure of an hour and currency, numbered by ``revision`` from 0."""
    added = read_batches(spark, os.path.join(folder, "added"), spark.createDataFrame([], ADDED).schema)
    figures = added.groupBy(*FIGURE).agg(F.sum("n_purchases").alias("n"), F.sum("amount_cents").alias("amount"))
    revisions = Window.partitionBy("hour_start", "currency").orderBy("published_ms")
    return figures.select(*FIGURE, (F.row_number().over(revisions) - 1).alias("revision"),
                          F.sum("n").over(revisions).alias("n_purchases"), F.sum("amount").over(revisions).alias("amount_cents"))


def hourly_revenue_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per hour and currency with every revision that late purchases made."""
    folder = run_folder(spark, "hourly_revenue_revisions")
    follow_revenue(stream_table(spark, base_dir, "purchase_log"), folder)
    return revenue_revisions(spark, folder)


HOURLY_REVENUE_REVISIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchase_log WHERE amount_cents IS NOT NULL AND event_ms IS NOT NULL),
g AS (SELECT event_ms - event_ms % 3600000 AS hour_start, upper(currency) AS currency,
             greatest(event_ms - event_ms % 3600000, arrival_ms - arrival_ms % 3600000) + 3600000 AS published_ms,
             count(*) AS n, sum(amount_cents) AS amount
      FROM p GROUP BY ALL)
SELECT hour_start, currency, published_ms, CAST(row_number() OVER w - 1 AS INTEGER) AS revision,
       CAST(sum(n) OVER w AS BIGINT) AS n_purchases, CAST(sum(amount) OVER w AS BIGINT) AS amount_cents
FROM g WINDOW w AS (PARTITION BY hour_start, currency ORDER BY published_ms)
"""
