"""Row-level and rolling jobs over ``click_log``: rendering, buckets, running counts,
count triggers, late data, validation, de-duplication and approximate statistics.

Order-dependent jobs order each user's rows by arrival time, then click id;
identical redelivered rows are interchangeable in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.functions.events import bucket_start, event_text
from rivulet.operators.running import (
    collapse_copies,
    prefix_aggregate,
    running_count_of_copies,
    time_buckets,
)
from rivulet.operators.transforms import union_self
from rivulet.plans.io import materialize, write_split
from rivulet.session import run_folder
from rivulet.sources.tables import read_table

USER = ["user_name"]
ARRIVAL_ORDER = ["arrival_ms", "click_id"]
# Bucket width of running scans over all rows, with no key to spread them, and buckets carried together.
GLOBAL_BUCKET_MS = 1_000
GLOBAL_CARRY_SPAN = 3_600


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_log")


# --- rendering and buckets -----------------------------------------------------------------

def format_events_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every timed click rendered as an event text line, its time shown in UTC."""
    clicks = _clicks(spark, base_dir).where(F.col("event_ms").isNotNull())
    return clicks.select("click_id", event_text("user_name", "url", "event_ms").alias("line"))


FORMAT_EVENTS_TEXT_SQL = """
SELECT click_id,
       'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null')
       || ''', timestamp=' || event_ms || ' 日期='
       || strftime(make_timestamp(event_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') || '+0000}' AS line
FROM click_log WHERE event_ms IS NOT NULL
"""


def bucket_timestamps(spark: SparkSession, base_dir: str, size_ms: int = 6000,
                      offset_ms: int = 0) -> DataFrame:
    """Each click time with the start of the tumbling window (size, offset) that holds it."""
    return _clicks(spark, base_dir).select(
        "click_id", "event_ms", bucket_start("event_ms", size_ms, offset_ms).alias("window_start"))


BUCKET_TIMESTAMPS_SQL = """
SELECT click_id, event_ms, event_ms - (((event_ms % 6000) + 6000) % 6000) AS window_start
FROM click_log
"""


def union_self_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click input united with itself: every row twice."""
    return union_self(_clicks(spark, base_dir))


UNION_SELF_TWICE_SQL = "SELECT * FROM click_log UNION ALL SELECT * FROM click_log"


# --- rolling and count-triggered outputs ---------------------------------------------------

def rolling_click_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """A running click count per user, one output per input click, in arrival order."""
    clicks = _clicks(spark, base_dir).select("user_name", "arrival_ms", "click_id")
    counted = running_count_of_copies(clicks, USER, ARRIVAL_ORDER, "arrival_ms", "n")
    return counted.select("user_name", "n", "click_id")


ROLLING_CLICK_COUNT_SQL = """
SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY arrival_ms, click_id) AS n,
       click_id
FROM click_log
"""


def rolling_click_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """A rolling reduce per user: the running position and the latest event time so far."""
    clicks = _clicks(spark, base_dir).select("user_name", "arrival_ms", "click_id", "event_ms")
    scanned = running_count_of_copies(clicks, USER, ARRIVAL_ORDER, "arrival_ms", "n",
                                      maxima=["event_ms"])
    return scanned.select("user_name", "n", "click_id", "max_event_ms")


ROLLING_CLICK_REDUCE_SQL = """
SELECT user_name,
       row_number() OVER w AS n, click_id,
       max(event_ms) OVER (PARTITION BY user_name ORDER BY arrival_ms, click_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_event_ms
FROM click_log
WINDOW w AS (PARTITION BY user_name ORDER BY arrival_ms, click_id)
"""


def global_window_every_n(spark: SparkSession, base_dir: str, every: int = 5) -> DataFrame:
    """A per-user global window fired every ``every`` clicks in arrival order.

    Each full group of ``every`` consecutive clicks gives one row; a last partial
    group does not fire.
    """
    clicks = _clicks(spark, base_dir).select("user_name", "arrival_ms", "click_id")
    counted = running_count_of_copies(clicks, USER, ARRIVAL_ORDER, "arrival_ms", "_n")
    grouped = counted.withColumn("group_index", F.floor((F.col("_n") - 1) / every).cast("bigint"))
    fired = grouped.groupBy("user_name", "group_index").agg(
        F.min_by("click_id", "_n").alias("first_click_id"),
        F.max_by("click_id", "_n").alias("last_click_id"),
        F.count(F.lit(1)).alias("n"))
    return fired.where(F.col("n") == every)


GLOBAL_WINDOW_EVERY_N_SQL = """
WITH r AS (SELECT user_name, click_id,
                  row_number() OVER (PARTITION BY user_name ORDER BY arrival_ms, click_id) AS n
           FROM click_log)
SELECT user_name, (n - 1) // 5 AS group_index, arg_min(click_id, n) AS first_click_id,
       arg_max(click_id, n) AS last_click_id, count(*) AS n
FROM r GROUP BY user_name, (n - 1) // 5 HAVING count(*) = 5
"""


# --- late data -----------------------------------------------------------------------------

def late_data_drop(spark: SparkSession, base_dir: str, size_ms: int = 5000,
                   delay_ms: int = 2000) -> DataFrame:
    """5-second window counts per user with a 2-second watermark, late clicks dropped and counted.

    Clicks are replayed in arrival order.  The watermark a click sees is the
    largest event time of all earlier clicks minus the delay (and 1 ms); a click
    whose window ends at or before that watermark is dropped.  The running
    maximum over the whole input is computed per arrival-time bucket plus a
    carry from earlier buckets, so no task holds the whole input.
    """
    cols = ["user_name", "event_ms", "arrival_ms", "click_id"]
    clicks = _clicks(spark, base_dir).where(F.col("event_ms").isNotNull()).select(*cols)
    # The scan has no key, so each bucket holds every click of its second, and the
    # seconds of each hour are carried together.  A copy arrives with its
    # original's event time, which cannot make it late when the original was not,
    # so copies are collapsed and counted by weight.
    bucketed = time_buckets(clicks, [], "arrival_ms", GLOBAL_BUCKET_MS)
    seen = prefix_aggregate(collapse_copies(bucketed, cols), [], ARRIVAL_ORDER, "arrival_ms",
                            {"_max_before": ("max", F.col("event_ms"))}, inclusive=False,
                            bucket_ms=GLOBAL_BUCKET_MS, carry_span=GLOBAL_CARRY_SPAN)
    start = bucket_start("event_ms", size_ms)
    watermark = F.col("_max_before") - F.lit(delay_ms + 1)
    late = F.coalesce(start + F.lit(size_ms - 1) <= watermark, F.lit(False))
    return (seen.withColumn("window_start", start).withColumn("_late", late)
            .groupBy("user_name", "window_start").agg(
                F.coalesce(F.sum(F.when(~F.col("_late"), F.col("_copies"))), F.lit(0))
                .cast("bigint").alias("n"),
                F.coalesce(F.sum(F.when(F.col("_late"), F.col("_copies"))), F.lit(0))
                .cast("bigint").alias("n_dropped")))


def late_data_drop_report(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    """The late-data window counts written to a table, with the number of clicks dropped."""
    table = materialize(spark, late_data_drop(spark, base_dir), "late_data_drop")
    dropped = table.agg(F.coalesce(F.sum("n_dropped"), F.lit(0))).first()[0]
    return table, int(dropped)


LATE_DATA_DROP_SQL = """
WITH c AS (SELECT * FROM click_log WHERE event_ms IS NOT NULL),
w AS (SELECT user_name, event_ms - (((event_ms % 5000) + 5000) % 5000) AS s,
             max(event_ms) OVER (ORDER BY arrival_ms, click_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
      FROM c)
SELECT user_name, s AS window_start,
       count(*) FILTER (WHERE NOT coalesce(s + 4999 <= wm, false)) AS n,
       count(*) FILTER (WHERE coalesce(s + 4999 <= wm, false)) AS n_dropped
FROM w GROUP BY user_name, s
"""


# --- validation and de-duplication ---------------------------------------------------------

def check_clicks(clicks: DataFrame) -> DataFrame:
    """De-duplicated clicks with ``event_time`` and ``reason``, the first rule a click breaks.

    A click is valid (``reason`` null) when the user is non-blank, the url
    present and the event time positive; rules are checked in that order.
    """
    reason = (F.when(F.col("user_name").isNull() | ~F.col("user_name").rlike(r"(?U)\S"), F.lit("user"))
              .when(F.col("url").isNull(), F.lit("url"))
              .when(F.col("event_ms").isNull() | (F.col("event_ms") <= 0), F.lit("time")))
    return (clicks.dropDuplicates(["click_id"]).withColumn("reason", reason)
            .withColumn("event_time", F.timestamp_millis("event_ms")))


VALID_CLICK_COLUMNS = ["click_id", "user_name", "url", "event_ms", "arrival_ms", "event_time"]


def ingest_clicks_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load clicks with their declared schema, keep valid ones in a table, quarantine the rest."""
    checked = check_clicks(_clicks(spark, base_dir)).withColumn("valid", F.col("reason").isNull())
    return write_split(checked, "valid", run_folder(spark, "ingest_clicks_validated"),
                       VALID_CLICK_COLUMNS,
                       ["click_id", "user_name", "url", "event_ms", "arrival_ms", "reason"])


INGEST_CLICKS_VALIDATED_SQL = """
SELECT click_id, user_name, url, event_ms, arrival_ms, make_timestamp(event_ms * 1000) AS event_time
FROM (SELECT DISTINCT ON (click_id) * FROM click_log)
WHERE regexp_matches(user_name, '[^\\s\\x0B\\p{Z}]') AND url IS NOT NULL
  AND event_ms IS NOT NULL AND event_ms > 0
"""


# --- approximate statistics ----------------------------------------------------------------

def approx_click_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delivery delay per hour of arrival.

    ``percentile_approx`` keeps a bounded quantile summary per hour and merges
    the summaries of all tasks; an accuracy of 10,000 bounds the rank error to
    0.01% of the hour's rows.
    """
    clicks = _clicks(spark, base_dir).dropDuplicates(["click_id"]).where(F.col("event_ms").isNotNull())
    delays = clicks.select(bucket_start("arrival_ms", 3_600_000).alias("hour_start"),
                           (F.col("arrival_ms") - F.col("event_ms")).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], 10_000)
    out = delays.groupBy("hour_start").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("hour_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


# A sketch keeps up to 2 ** 14 hashes: exact below that many users, then within 1% (one standard error).
SKETCH_SIZE_LOG2 = 14


def approx_distinct_users_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per one-hour window, with a sketch of bounded size per window."""
    clicks = _clicks(spark, base_dir).where(F.col("event_ms").isNotNull() & F.col("user_name").isNotNull())
    # sketches skip empty strings, and the empty handle is a user like any other
    user = F.concat(F.lit("u"), "user_name")
    return clicks.groupBy(bucket_start("event_ms", 3_600_000).alias("window_start")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(user, SKETCH_SIZE_LOG2)).cast("double").alias("approx_users"))


def hot_urls_per_window(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """The three most clicked pages in each one-minute window, ties by url."""
    clicks = (_clicks(spark, base_dir).dropDuplicates(["click_id"])
              .where(F.col("event_ms").isNotNull() & F.col("url").isNotNull()))
    counts = clicks.groupBy(bucket_start("event_ms", 60_000).alias("window_start"), "url").agg(
        F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("url").asc())))
    return ranked.where(F.col("rank") <= top).select("window_start", "rank", "url", "n")


HOT_URLS_PER_WINDOW_SQL = """
WITH c AS (SELECT DISTINCT ON (click_id) * FROM click_log),
g AS (SELECT event_ms - (((event_ms % 60000) + 60000) % 60000) AS s, url, count(*) AS n
      FROM c WHERE event_ms IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2),
r AS (SELECT s, url, n, CAST(row_number() OVER (PARTITION BY s ORDER BY n DESC, url COLLATE C) AS INTEGER) AS rank
      FROM g)
SELECT s AS window_start, rank, url, n FROM r WHERE rank <= 3
"""


def click_lateness_profile(spark: SparkSession, base_dir: str, watermark_ms: int = 2000,
                           very_late_ms: int = 600_000) -> DataFrame:
    """Per hour of arrival: how late clicks reach the collector, against a watermark delay.

    Each click id counts once.  Delay is arrival minus event time: ``early``
    below zero (device clock ahead), ``on_time`` up to the watermark delay,
    ``late`` beyond it up to ``very_late_ms``, ``very_late`` beyond that, and
    ``untimed`` without an event time.  ``late`` plus ``very_late`` are the
    clicks a stream with that watermark risks dropping.
    """
    clicks = _clicks(spark, base_dir).dropDuplicates(["click_id"])
    delay = F.col("arrival_ms") - F.col("event_ms")

    def share(cond):
        return F.count(F.when(cond, True))

    return clicks.groupBy(bucket_start("arrival_ms", 3_600_000).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"),
        share(delay < 0).alias("early"),
        share((delay >= 0) & (delay <= watermark_ms)).alias("on_time"),
        share((delay > watermark_ms) & (delay <= very_late_ms)).alias("late"),
        share(delay > very_late_ms).alias("very_late"),
        share(F.col("event_ms").isNull()).alias("untimed"),
        F.max(delay).alias("max_delay_ms"))


CLICK_LATENESS_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT ON (click_id) *, arrival_ms - event_ms AS d FROM click_log)
SELECT arrival_ms - (((arrival_ms % 3600000) + 3600000) % 3600000) AS hour_start, count(*) AS n,
       count(*) FILTER (WHERE d < 0) AS early,
       count(*) FILTER (WHERE d >= 0 AND d <= 2000) AS on_time,
       count(*) FILTER (WHERE d > 2000 AND d <= 600000) AS late,
       count(*) FILTER (WHERE d > 600000) AS very_late,
       count(*) FILTER (WHERE event_ms IS NULL) AS untimed,
       max(d) AS max_delay_ms
FROM c GROUP BY 1
"""
