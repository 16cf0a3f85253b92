"""How busy users and pages are: a limit on clicks, users active at the same moment, sudden traffic, and returning users."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.events import bucket_start
from rivulet.operators.sessions import assign_sessions, session_counts
from rivulet.sources.tables import read_table

HOUR_MS = 3_600_000


def limit_rate(clicks: DataFrame, limit: int = 5, span_ms: int = 10_000) -> DataFrame:
    """Whether each click is among the first ``limit`` of its user that pass within ``span_ms``, by time of arrival.

    A refused click doesn't count against later ones, so each decision depends on those before it.  After a pause of
    ``span_ms`` nothing counts any more: the clicks between two pauses are decided apart from all others, in order, with
    the last few times in memory.  Only a user who never pauses is one stream through one task.
    """
    # a new stretch begins with a click that is span_ms or more behind the one before it
    stretches = assign_sessions(clicks.select("click_id", "user_name", "arrival_ms"), ["user_name"], "arrival_ms",
                                span_ms - 1, ["click_id"])
    stretch = ["user_name", "session_start"]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, passed = None, deque()  # times of the clicks that passed within the span
        for batch in batches:
            recent = []
            for user, start, at in zip(*(batch.column(c).to_pylist() for c in (*stretch, "arrival_ms")), strict=True):
                if (user, start) != current:
                    current = user, start
                    passed.clear()
                while passed and passed[0] <= at - span_ms:
                    passed.popleft()
                recent.append(len(passed))
                if len(passed) < limit:
                    passed.append(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("click_id", "user_name", "arrival_ms")] + [pa.array(recent, pa.int32())],
                ["click_id", "user_name", "arrival_ms", "n_recent"])

    ordered = stretches.repartition(*stretch).sortWithinPartitions(*stretch, "arrival_ms", "click_id")
    decided = ordered.select("click_id", *stretch, "arrival_ms").mapInArrow(
        decide, "click_id long, user_name string, arrival_ms long, n_recent int")
    return decided.withColumn("passed", F.col("n_recent") < limit)


def click_rate_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which clicks a limit of 5 per user in 10 seconds lets pass; each click id counts once."""
    return limit_rate(read_table(spark, base_dir, "click_log").dropDuplicates(["click_id"]))


def peak_overlap(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per hour, the most intervals [start, end) that hold the same millisecond, and the first such millisecond.

    Starts add one and ends take one away.  They are summed by millisecond first, so an hour has at most 3,600,000 rows
    however many intervals there are; the hours are then scanned apart, each from the sum of all hours before it.
    """
    covered = F.sequence(bucket_start(start, HOUR_MS), bucket_start(F.col(end) - 1, HOUR_MS), F.lit(HOUR_MS).cast("bigint"))
    # a change of zero at the start of each hour makes the hour known if nothing else happens in it
    changes = F.concat(F.array(F.struct(F.col(start).alias("ms"), F.lit(1).alias("by")),
                               F.struct(F.col(end).alias("ms"), F.lit(-1).alias("by"))),
                       F.transform(covered, lambda hour: F.struct(hour.alias("ms"), F.lit(0).alias("by"))))
    moments = intervals.select(F.explode(changes).alias("change")).groupBy("change.ms").agg(
        F.sum("change.by").alias("by")).withColumn("hour_start", bucket_start("ms", HOUR_MS))
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour_start").agg(F.sum("by").alias("total")).select(
        "hour_start", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("hour_start").orderBy("ms")
    active = moments.withColumn("active", F.sum("by").over(within)).join(hours, "hour_start")
    peak = F.max(F.struct((F.col("active") + F.col("carried")).alias("n"), (-F.col("ms")).alias("back"))).alias("peak")
    return active.groupBy("hour_start").agg(peak).where("peak.n > 0").select(
        "hour_start", F.col("peak.n").alias("peak_users"), (-F.col("peak.back")).alias("peak_ms"))


def peak_active_users(spark: SparkSession, base_dir: str, idle_ms: int = 600_000) -> DataFrame:
    """Per hour, the most users active at the same moment; a user is active until 10 minutes after the last click."""
    clicks = read_table(spark, base_dir, "click_log").where("user_name IS NOT NULL AND event_ms IS NOT NULL")
    sessions = session_counts(clicks.select("user_name", "event_ms"), ["user_name"], "event_ms", idle_ms)
    return peak_overlap(sessions, "session_start", "session_end")


PEAK_ACTIVE_USERS_SQL = """
WITH o AS (SELECT user_name, event_ms, CASE WHEN event_ms - lag(event_ms) OVER u <= 600000 THEN 0 ELSE 1 END AS opens
           FROM click_log WHERE user_name IS NOT NULL AND event_ms IS NOT NULL
           WINDOW u AS (PARTITION BY user_name ORDER BY event_ms)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_name ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS number FROM o),
s AS (SELECT min(event_ms) AS a, max(event_ms) + 600000 AS b FROM n GROUP BY user_name, number),
m AS (SELECT unnest(generate_series(a - a % 3600000, b - 1 - (b - 1) % 3600000, 3600000)) AS ms FROM s
      UNION SELECT a FROM s),
c AS (SELECT ms, ms - ms % 3600000 AS hour_start,
             (SELECT count(*) FROM s WHERE a <= ms) - (SELECT count(*) FROM s WHERE b <= ms) AS n FROM m)
SELECT hour_start, max(n) AS peak_users, min(ms) FILTER (WHERE n = top) AS peak_ms
FROM (SELECT *, max(n) OVER (PARTITION BY hour_start) AS top FROM c) GROUP BY hour_start
"""


# --- traffic and retention -----------------------------------------------------------------------------------------------

MINUTE_MS = 60_000
BASELINE_MINUTES = 60


def page_traffic_alerts(spark: SparkSession, base_dir: str, least: int = 5) -> DataFrame:
    """Minutes in which a page has far more clicks than in the hour before: above its mean by three standard deviations.

    Clicks are counted by page and minute first, so a page has one row per minute however many clicks it gets.  Minutes
    without clicks have no row and add nothing to the sums.
    """
    clicks = read_table(spark, base_dir, "click_log").where("url IS NOT NULL AND event_ms > 0").dropDuplicates(["click_id"])
    minutes = clicks.groupBy("url", bucket_start("event_ms", MINUTE_MS).alias("minute_start")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("url").orderBy("minute_start").rangeBetween(-BASELINE_MINUTES * MINUTE_MS, -1)
    # whole numbers wide enough for the squares of any count
    n = F.col("n").cast("decimal(18,0)")
    judged = minutes.select("url", "minute_start", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                            F.coalesce(F.sum(n * n).over(before), F.lit(0)).cast("decimal(36,0)").alias("squares"))
    above = (BASELINE_MINUTES * F.col("n") - F.col("n_before")).cast("decimal(18,0)")
    earlier = F.col("n_before").cast("decimal(18,0)")
    return judged.where((F.col("n") >= least) & (above > 0)
                        & (above * above > 9 * (BASELINE_MINUTES * F.col("squares") - earlier * earlier))).drop("squares")


PAGE_TRAFFIC_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT ON (click_id) * FROM click_log WHERE url IS NOT NULL AND event_ms > 0),
m AS (SELECT url, event_ms - event_ms % 60000 AS minute_start, count(*) AS n FROM c GROUP BY ALL),
b AS (SELECT *, coalesce(sum(n) OVER w, 0) AS s, coalesce(sum(n * n) OVER w, 0) AS q FROM m
      WINDOW w AS (PARTITION BY url ORDER BY minute_start RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING))
SELECT url, minute_start, n, CAST(s AS BIGINT) AS n_before FROM b
WHERE n >= 5 AND 60 * n > s AND (60 * n - s) * (60 * n - s) > 9 * (60 * q - s * s)
"""


def user_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many click on each later day, and their share of all of them."""
    clicks = read_table(spark, base_dir, "click_log").where("user_name IS NOT NULL AND event_ms > 0")
    # the UTC day, whatever the session's time zone
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr("event_ms div 86400000").cast("int"))
    # a user has at most as many days as the clicks span
    users = clicks.groupBy("user_name").agg(F.collect_set(day).alias("days"))
    active = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(
        F.count(F.lit(1)).alias("n_users"))
    everyone = F.max("n_users").over(Window.partitionBy("cohort_day"))  # all are there on the first day
    return counts.select("cohort_day", "days_after", "n_users", (F.col("n_users") / everyone).alias("share"))


USER_RETENTION_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT user_name, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day
           FROM click_log WHERE user_name IS NOT NULL AND event_ms > 0),
f AS (SELECT *, min(day) OVER (PARTITION BY user_name) AS cohort_day FROM d),
n AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(*) AS n_users FROM f GROUP BY ALL)
SELECT *, n_users / max(n_users) OVER (PARTITION BY cohort_day) AS share FROM n
"""
