"""Window jobs over ``click_log``: tumbling, sliding, shifted, session and global windows.

User keys are compared exactly as stored (case and white space count) and a
null user is a group of its own.  A row with a null time is in no window.
Every row counts, however late it arrived, unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.events import window_bounds_label, window_report
from rivulet.operators.sessions import session_counts
from rivulet.operators.windows import (
    global_window_counts as _global_counts,
    window_aggregate,
    window_counts,
    with_event_time,
)
from rivulet.plans.io import materialize
from rivulet.sources.tables import read_table

USER = ["user_name"]


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_log")


# --- labelled 6-second counts per user (the flagship job) -----------------------------

def labelled_user_window_counts(clicks: DataFrame, size_ms: int = 6000,
                                watermark_ms: int = 0) -> DataFrame:
    """Clicks per user and event-time window, with a label built from the bounds.

    Event time is ``event_ms`` with a watermark of ``watermark_ms``, so on a
    stream the windows fire in append mode once the watermark passes their end.
    """
    counts = window_counts(clicks, USER, "event_ms", size_ms, watermark_ms=watermark_ms)
    return counts.select(
        "user_name", "window_start", "window_end", "n",
        window_bounds_label("window_start", "window_end", "user_name").alias("label"))


def user_window_counts_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return labelled 6-second click counts per user."""
    result = labelled_user_window_counts(_clicks(spark, base_dir))
    return materialize(spark, result, "user_window_counts_labelled")


USER_WINDOW_COUNTS_LABELLED_SQL = """
SELECT user_name, s AS window_start, s + 6000 AS window_end, count(*) AS n,
       '[ ' || s || '----' || (s + 6000) || '  ]' || coalesce(user_name, 'null') AS label
FROM (SELECT user_name, event_ms - (((event_ms % 6000) + 6000) % 6000) AS s
      FROM click_log WHERE event_ms IS NOT NULL)
GROUP BY user_name, s
"""


# --- plain window counts ----------------------------------------------------------------

def tumbling_event_window_counts(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """Clicks per user in epoch-aligned tumbling event-time windows (5 s)."""
    return window_counts(_clicks(spark, base_dir), USER, "event_ms", size_ms)


TUMBLING_EVENT_WINDOW_COUNTS_SQL = """
SELECT user_name, s AS window_start, s + 5000 AS window_end, count(*) AS n
FROM (SELECT user_name, event_ms - (((event_ms % 5000) + 5000) % 5000) AS s
      FROM click_log WHERE event_ms IS NOT NULL)
GROUP BY user_name, s
"""


def tumbling_arrival_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in 5-second windows of arrival time, standing in for processing time."""
    return window_counts(_clicks(spark, base_dir), USER, "arrival_ms", 5000)


TUMBLING_ARRIVAL_WINDOW_COUNTS_SQL = """
SELECT user_name, s AS window_start, s + 5000 AS window_end, count(*) AS n
FROM (SELECT user_name, arrival_ms - (((arrival_ms % 5000) + 5000) % 5000) AS s FROM click_log)
GROUP BY user_name, s
"""


def tumbling_day_offset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user per day, with days shifted by minus eight hours (16:00 to 16:00 UTC)."""
    return window_counts(_clicks(spark, base_dir), USER, "event_ms", 86_400_000,
                         offset_ms=-28_800_000)


TUMBLING_DAY_OFFSET_COUNTS_SQL = """
SELECT user_name, s AS window_start, s + 86400000 AS window_end, count(*) AS n
FROM (SELECT user_name,
             event_ms - ((((event_ms + 28800000) % 86400000) + 86400000) % 86400000) AS s
      FROM click_log WHERE event_ms IS NOT NULL)
GROUP BY user_name, s
"""

_SLIDING_SQL = """
SELECT user_name, s AS window_start, s + 10000 AS window_end, count(*) AS n
FROM (SELECT user_name, {t} - ((({t} % 2000) + 2000) % 2000) - 2000 * k AS s
      FROM click_log, range(5) AS r(k) WHERE {t} IS NOT NULL)
GROUP BY user_name, s
"""


def sliding_event_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in 10-second event-time windows starting every 2 seconds."""
    return window_counts(_clicks(spark, base_dir), USER, "event_ms", 10_000, slide_ms=2000)


SLIDING_EVENT_WINDOW_COUNTS_SQL = _SLIDING_SQL.format(t="event_ms")


def sliding_arrival_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per user in 10-second arrival-time windows starting every 2 seconds."""
    return window_counts(_clicks(spark, base_dir), USER, "arrival_ms", 10_000, slide_ms=2000)


SLIDING_ARRIVAL_WINDOW_COUNTS_SQL = _SLIDING_SQL.format(t="arrival_ms")


def sliding_window_offset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sliding counts (10 s every 2 s) with an offset of minus 8 seconds.

    Only the offset modulo the slide matters, so these are the windows of offset 0.
    """
    return window_counts(_clicks(spark, base_dir), USER, "event_ms", 10_000, slide_ms=2000,
                         offset_ms=-8000)


SLIDING_WINDOW_OFFSET_COUNTS_SQL = SLIDING_EVENT_WINDOW_COUNTS_SQL


# --- whole-window functions ----------------------------------------------------------------

def user_window_process_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """A report line per user and 6-second window built from the key, the window and its rows."""
    counts = window_counts(_clicks(spark, base_dir), USER, "event_ms", 6000, count_name="count")
    return counts.select("user_name", "window_start", "window_end", "count",
                         window_report("user_name", "window_start", "window_end", "count")
                         .alias("report"))


USER_WINDOW_PROCESS_REPORT_SQL = """
SELECT user_name, s AS window_start, s + 6000 AS window_end, count(*) AS count,
       'key:' || coalesce(user_name, 'null') || ' window:TimeWindow{start=' || s || ', end='
       || (s + 6000) || '}   count:' || count(*) AS report
FROM (SELECT user_name, event_ms - (((event_ms % 6000) + 6000) % 6000) AS s
      FROM click_log WHERE event_ms IS NOT NULL)
GROUP BY user_name, s
"""


def event_window_reduce_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's clicks in a 5-second window reduced to one: the latest.

    Latest means the largest event time, then arrival time, then click id;
    ``max_by`` keeps one candidate per task before the shuffle.
    """
    timed = with_event_time(_clicks(spark, base_dir), "event_ms", "_time")
    order = F.struct("event_ms", "arrival_ms", "click_id")
    best = F.max_by(F.struct("click_id", "url", "event_ms"), order).alias("best")
    out = window_aggregate(timed, USER, "_time", 5000, [best])
    return out.select("user_name", "window_start", "window_end",
                      "best.click_id", "best.url", "best.event_ms")


EVENT_WINDOW_REDUCE_LAST_SQL = """
SELECT user_name, window_start, window_end, b.c AS click_id, b.u AS url, b.t AS event_ms
FROM (SELECT user_name, s AS window_start, s + 5000 AS window_end,
             arg_max({'c': click_id, 'u': url, 't': event_ms}, (event_ms, arrival_ms, click_id)) AS b
      FROM (SELECT *, event_ms - (((event_ms % 5000) + 5000) % 5000) AS s
            FROM click_log WHERE event_ms IS NOT NULL)
      GROUP BY user_name, s)
"""


def window_url_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pages of each user's 10-second window, ordered by event time then click id."""
    timed = with_event_time(_clicks(spark, base_dir), "event_ms", "_time")
    visits = F.array_sort(F.collect_list(F.struct("event_ms", "click_id", "url"))).alias("visits")
    out = window_aggregate(timed, USER, "_time", 10_000, [visits])
    return out.select("user_name", "window_start",
                      F.transform("visits", lambda v: v["url"]).alias("urls"),
                      F.size("visits").alias("n"))


WINDOW_URL_SEQUENCE_SQL = """
SELECT user_name, s AS window_start, list(url ORDER BY event_ms, click_id) AS urls,
       CAST(count(*) AS INTEGER) AS n
FROM (SELECT *, event_ms - (((event_ms % 10000) + 10000) % 10000) AS s
      FROM click_log WHERE event_ms IS NOT NULL)
GROUP BY user_name, s
"""


# --- sessions ----------------------------------------------------------------------------

def session_window_counts(spark: SparkSession, base_dir: str, gap_ms: int = 600_000) -> DataFrame:
    """Each user's clicks grouped into sessions closed by 10 idle minutes, counted."""
    return session_counts(_clicks(spark, base_dir), USER, "event_ms", gap_ms, tiebreak=["click_id"])


SESSION_WINDOW_COUNTS_SQL = """
WITH t AS (SELECT user_name, event_ms, event_ms + 600000 AS e, click_id
           FROM click_log WHERE event_ms IS NOT NULL),
p AS (SELECT *, max(e) OVER (PARTITION BY user_name ORDER BY event_ms, click_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM t),
s AS (SELECT *, sum(CASE WHEN pe IS NULL OR event_ms > pe THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY event_ms, click_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT user_name, min(event_ms) AS session_start, max(e) AS session_end, count(*) AS n
FROM s GROUP BY user_name, sid
"""

# Page prefixes after which a visitor is given a longer idle gap, and the two gaps in ms.
LONG_GAP_PREFIXES = ("/cart", "/checkout")
LONG_GAP_MS = 1_800_000
SHORT_GAP_MS = 300_000


def session_window_dynamic_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions whose idle gap comes from each click: 30 minutes after cart or checkout pages, else 5."""
    url = F.col("url")
    long_gap = url.startswith(LONG_GAP_PREFIXES[0]) | url.startswith(LONG_GAP_PREFIXES[1])
    gap = F.when(long_gap, F.lit(LONG_GAP_MS)).otherwise(F.lit(SHORT_GAP_MS)).cast("bigint")
    return session_counts(_clicks(spark, base_dir), USER, "event_ms", gap, tiebreak=["click_id"],
                          least_gap=SHORT_GAP_MS)


SESSION_WINDOW_DYNAMIC_GAP_SQL = """
WITH t AS (SELECT user_name, event_ms, click_id,
                  event_ms + CASE WHEN starts_with(url, '/cart') OR starts_with(url, '/checkout')
                                  THEN 1800000 ELSE 300000 END AS e
           FROM click_log WHERE event_ms IS NOT NULL),
p AS (SELECT *, max(e) OVER (PARTITION BY user_name ORDER BY event_ms, click_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM t),
s AS (SELECT *, sum(CASE WHEN pe IS NULL OR event_ms > pe THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY event_ms, click_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT user_name, min(event_ms) AS session_start, max(e) AS session_end, count(*) AS n
FROM s GROUP BY user_name, sid
"""


def click_sessions_stats(spark: SparkSession, base_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Per user: sessions split after 30 idle minutes, clicks, longest session and distinct pages.

    A redelivered copy has its original's time, so it never changes a session
    or its length; the sessions are built from all rows and only the click and
    page counts are distinct counts, aggregated in two levels.
    """
    clicks = _clicks(spark, base_dir).where(F.col("event_ms").isNotNull() & F.col("user_name").isNotNull())
    sessions = session_counts(clicks, USER, "event_ms", gap_ms, tiebreak=["click_id"])
    per_user = sessions.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.max(F.col("session_end") - F.lit(gap_ms) - F.col("session_start")).alias("longest_ms"))
    counts = clicks.groupBy("user_name").agg(F.count_distinct("click_id").alias("n_clicks"),
                                             F.count_distinct("url").alias("n_distinct_urls"))
    return per_user.join(counts, "user_name").select(
        "user_name", "n_sessions", "n_clicks", "longest_ms", "n_distinct_urls")


CLICK_SESSIONS_STATS_SQL = """
WITH d AS (SELECT DISTINCT ON (click_id) * FROM click_log),
t AS (SELECT user_name, event_ms, click_id, url FROM d
      WHERE event_ms IS NOT NULL AND user_name IS NOT NULL),
p AS (SELECT *, lag(event_ms) OVER (PARTITION BY user_name ORDER BY event_ms, click_id) AS pe FROM t),
s AS (SELECT *, sum(CASE WHEN pe IS NULL OR event_ms - pe > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY event_ms, click_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p),
g AS (SELECT user_name, sid, count(*) AS n, max(event_ms) - min(event_ms) AS len
      FROM s GROUP BY user_name, sid)
SELECT g.user_name, count(*) AS n_sessions, CAST(sum(n) AS BIGINT) AS n_clicks,
       max(len) AS longest_ms, any_value(u.k) AS n_distinct_urls
FROM g JOIN (SELECT user_name, count(DISTINCT url) AS k FROM t GROUP BY user_name) u
  ON g.user_name = u.user_name
GROUP BY g.user_name
"""


# --- global windows ------------------------------------------------------------------------

def global_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One endless window per user, fired at the end of the input: total clicks."""
    return _global_counts(_clicks(spark, base_dir), USER)


GLOBAL_WINDOW_COUNTS_SQL = "SELECT user_name, count(*) AS n FROM click_log GROUP BY user_name"
