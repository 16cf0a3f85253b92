"""Jobs over clicks and purchases together: time-bounded joins, co-groups, unions,
connected inputs, attribution and hourly activity.

User keys are compared exactly as stored and a null user never pairs with
anything.  Joins bound every pair by time, so a user with a huge share of the
rows is split by time before any pair is tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.events import shown
from rivulet.operators.joins import cogroup_ids, interval_join, latest_before, window_join
from rivulet.operators.sessions import merge_sessions
from rivulet.operators.transforms import connect, union_all
from rivulet.operators.windows import with_event_time
from rivulet.plans.io import materialize
from rivulet.sources.tables import read_table


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_log")


def _purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchase_log")


def _with_watermark(df: DataFrame, watermark_ms: int) -> DataFrame:
    """Event time from ``event_ms`` with a bounded-disorder watermark (used by streams)."""
    return with_event_time(df, "event_ms", "event_time", watermark_ms)


def _stream_time(df: DataFrame) -> str | None:
    """The timestamp that bounds a stream join's stored rows; tables need none."""
    return "event_time" if df.isStreaming else None


# --- window join ---------------------------------------------------------------------------

def click_purchase_pairs_in_window(clicks: DataFrame, purchases: DataFrame,
                                   size_ms: int = 5000) -> DataFrame:
    """Every click paired with every purchase of the same user in the same tumbling window."""
    pairs = window_join(clicks, purchases, "user_name", "user_name", "event_ms", "event_ms", size_ms,
                        _stream_time(clicks))
    label = F.concat(F.col("l.user_name"), shown(F.col("l.url")), F.lit("======"),
                     shown(F.col("r.url")), F.col("l.event_ms").cast("string"), F.lit(":::::::"),
                     F.col("r.event_ms").cast("string"))
    return pairs.select(
        F.col("l.click_id").alias("click_id"), F.col("r.purchase_id").alias("purchase_id"),
        F.col("l.user_name").alias("user_name"), F.col("l.event_ms").alias("click_ms"),
        F.col("r.event_ms").alias("purchase_ms"), F.col("window_start"), label.alias("label"))


def click_purchase_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and purchases of one user in the same 5-second window, with a 2 s watermark on both."""
    clicks = _with_watermark(_clicks(spark, base_dir), 2000)
    purchases = _with_watermark(_purchases(spark, base_dir), 2000)
    return click_purchase_pairs_in_window(clicks, purchases, 5000)


CLICK_PURCHASE_WINDOW_JOIN_SQL = """
SELECT c.click_id, p.purchase_id, c.user_name, c.event_ms AS click_ms, p.event_ms AS purchase_ms,
       c.event_ms - (((c.event_ms % 5000) + 5000) % 5000) AS window_start,
       c.user_name || coalesce(c.url, 'null') || '======' || coalesce(p.url, 'null')
         || c.event_ms || ':::::::' || p.event_ms AS label
FROM click_log c JOIN purchase_log p
  ON c.user_name = p.user_name
 AND c.event_ms - (((c.event_ms % 5000) + 5000) % 5000)
   = p.event_ms - (((p.event_ms % 5000) + 5000) % 5000)
"""


# --- interval joins ------------------------------------------------------------------------

def purchase_click_pairs_in_interval(purchases: DataFrame, clicks: DataFrame, lower_ms: int,
                                     upper_ms: int, inclusive: bool = True) -> DataFrame:
    """Each purchase with the same user's clicks from ``lower_ms`` to ``upper_ms`` around it."""
    pairs = interval_join(purchases, clicks, "user_name", "user_name", "event_ms", "event_ms",
                          lower_ms, upper_ms, inclusive, inclusive, _stream_time(clicks))
    return pairs.select(
        F.col("l.purchase_id").alias("purchase_id"), F.col("r.click_id").alias("click_id"),
        F.col("l.user_name").alias("user_name"), F.col("l.event_ms").alias("purchase_ms"),
        F.col("r.event_ms").alias("click_ms"))


def purchase_click_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases with the same user's clicks from 3 s before to 3 s after, bounds included."""
    purchases = _with_watermark(_purchases(spark, base_dir), 2000)
    clicks = _with_watermark(_clicks(spark, base_dir), 2000)
    return purchase_click_pairs_in_interval(purchases, clicks, -3000, 3000, inclusive=True)


PURCHASE_CLICK_INTERVAL_JOIN_SQL = """
SELECT p.purchase_id, c.click_id, p.user_name, p.event_ms AS purchase_ms, c.event_ms AS click_ms
FROM purchase_log p JOIN click_log c
  ON p.user_name = c.user_name
 AND c.event_ms BETWEEN p.event_ms - 3000 AND p.event_ms + 3000
"""


def interval_join_exclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase-to-click interval join with both 3-second bounds excluded."""
    return purchase_click_pairs_in_interval(_purchases(spark, base_dir), _clicks(spark, base_dir),
                                            -3000, 3000, inclusive=False)


INTERVAL_JOIN_EXCLUSIVE_SQL = """
SELECT p.purchase_id, c.click_id, p.user_name, p.event_ms AS purchase_ms, c.event_ms AS click_ms
FROM purchase_log p JOIN click_log c
  ON p.user_name = c.user_name
 AND c.event_ms > p.event_ms - 3000 AND c.event_ms < p.event_ms + 3000
"""


# --- co-groups -----------------------------------------------------------------------------

def click_purchase_cogroup_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and purchases co-grouped by user and 8-second window, one-sided groups included."""
    groups = cogroup_ids(_clicks(spark, base_dir), _purchases(spark, base_dir), "user_name",
                         "event_ms", 8000, "click_id", "purchase_id")
    return groups.select("user_name", "window_start", "window_end",
                         F.col("n_left").alias("n_clicks"), F.col("n_right").alias("n_purchases"),
                         F.col("left_ids").alias("click_ids"),
                         F.col("right_ids").alias("purchase_ids"))


CLICK_PURCHASE_COGROUP_GROUPS_SQL = """
WITH t AS (
  SELECT user_name, event_ms - (((event_ms % 8000) + 8000) % 8000) AS s, 1 AS side, click_id AS id
  FROM click_log WHERE event_ms IS NOT NULL
  UNION ALL
  SELECT user_name, event_ms - (((event_ms % 8000) + 8000) % 8000), 2, purchase_id
  FROM purchase_log WHERE event_ms IS NOT NULL)
SELECT user_name, s AS window_start, s + 8000 AS window_end,
       count(*) FILTER (WHERE side = 1) AS n_clicks,
       count(*) FILTER (WHERE side = 2) AS n_purchases,
       coalesce(list(id ORDER BY id) FILTER (WHERE side = 1), []) AS click_ids,
       coalesce(list(id ORDER BY id) FILTER (WHERE side = 2), []) AS purchase_ids
FROM t
GROUP BY user_name, s, CASE WHEN user_name IS NULL THEN side ELSE 0 END
"""


def click_purchase_cogroup_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within each user and 8-second window, every click paired with every purchase.

    Pairing the two sides of a co-group is exactly a window join, so it is
    planned as one: no group is ever gathered into a list.
    """
    pairs = window_join(_clicks(spark, base_dir), _purchases(spark, base_dir), "user_name",
                        "user_name", "event_ms", "event_ms", 8000)
    return pairs.select(
        F.col("l.click_id").alias("click_id"), F.col("r.purchase_id").alias("purchase_id"),
        F.col("l.user_name").alias("user_name"), F.col("window_start"),
        F.col("l.event_ms").alias("click_ms"), F.col("r.event_ms").alias("purchase_ms"))


CLICK_PURCHASE_COGROUP_PAIRS_SQL = """
SELECT c.click_id, p.purchase_id, c.user_name,
       c.event_ms - (((c.event_ms % 8000) + 8000) % 8000) AS window_start,
       c.event_ms AS click_ms, p.event_ms AS purchase_ms
FROM click_log c JOIN purchase_log p
  ON c.user_name = p.user_name
 AND c.event_ms - (((c.event_ms % 8000) + 8000) % 8000)
   = p.event_ms - (((p.event_ms % 8000) + 8000) % 8000)
"""


# --- connected inputs and unions -----------------------------------------------------------

def connect_streams_tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and purchases carried in one input, each keeping its own record type."""
    return connect(_clicks(spark, base_dir), _purchases(spark, base_dir), "click", "purchase")


CONNECT_STREAMS_TAGGED_SQL = """
SELECT 1 AS side, {'click_id': click_id, 'user_name': user_name, 'url': url,
       'event_ms': event_ms, 'arrival_ms': arrival_ms} AS click, NULL AS purchase FROM click_log
UNION ALL
SELECT 2, NULL, {'purchase_id': purchase_id, 'user_name': user_name, 'url': url,
       'event_ms': event_ms, 'arrival_ms': arrival_ms, 'amount_cents': amount_cents,
       'currency': currency} FROM purchase_log
"""


def connect_co_map_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each side mapped by its own function to a tag: user plus ``first`` or ``second``."""
    first = _clicks(spark, base_dir).select(
        F.lit(1).alias("side"), F.col("click_id").alias("source_id"),
        F.concat(shown("user_name"), F.lit("first")).alias("tag"))
    second = _purchases(spark, base_dir).select(
        F.lit(2).alias("side"), F.col("purchase_id").alias("source_id"),
        F.concat(shown("user_name"), F.lit("second")).alias("tag"))
    return union_all(first, second)


CONNECT_CO_MAP_TAGS_SQL = """
SELECT 1 AS side, click_id AS source_id, coalesce(user_name, 'null') || 'first' AS tag FROM click_log
UNION ALL
SELECT 2, purchase_id, coalesce(user_name, 'null') || 'second' FROM purchase_log
"""


def union_click_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and purchases as events of user, url and time, merged with every repeat kept."""
    cols = ["user_name", "url", "event_ms"]
    return union_all(_clicks(spark, base_dir).select(*cols), _purchases(spark, base_dir).select(*cols))


UNION_CLICK_PURCHASE_SQL = """
SELECT user_name, url, event_ms FROM click_log
UNION ALL SELECT user_name, url, event_ms FROM purchase_log
"""


# --- attribution, shared state and activity ------------------------------------------------

def purchase_last_click_attribution(spark: SparkSession, base_dir: str,
                                    lookback_ms: int = 600_000) -> DataFrame:
    """For each purchase, the same user's latest click in the ten minutes up to it.

    The latest click at or before the purchase is a running maximum of
    (time, click id, url) over both inputs in time order; it is kept when it
    lies within the look-back.  Copies of a click cannot change a maximum and
    copies of a purchase get the same answer, so both inputs are scanned as they
    are and each purchase is kept once at the end.
    """
    purchases = _purchases(spark, base_dir).select("purchase_id", "user_name", "event_ms")
    clicks = (_clicks(spark, base_dir).where(F.col("user_name").isNotNull())
              .select("user_name", "event_ms", "click_id", "url"))
    found = latest_before(purchases, clicks, ["user_name"], "event_ms",
                          F.struct(F.col("event_ms").alias("t"), F.col("click_id").alias("id"),
                                   F.col("url").alias("url")))
    hit = (F.col("latest").isNotNull() & F.col("user_name").isNotNull()
           & (F.col("event_ms") - F.col("latest.t") <= F.lit(lookback_ms)))
    return found.select(
        "purchase_id",
        F.when(hit, F.col("latest.id")).alias("click_id"),
        F.when(hit, F.col("latest.url")).alias("click_url"),
        F.when(hit, F.col("event_ms") - F.col("latest.t")).alias("lag_ms")).dropDuplicates(["purchase_id"])


PURCHASE_LAST_CLICK_ATTRIBUTION_SQL = """
WITH p AS (SELECT DISTINCT ON (purchase_id) purchase_id, user_name, event_ms FROM purchase_log),
c AS (SELECT DISTINCT ON (click_id) click_id, user_name, event_ms, url FROM click_log
      WHERE event_ms IS NOT NULL AND user_name IS NOT NULL),
m AS (SELECT p.purchase_id, arg_max({'id': c.click_id, 'url': c.url, 't': c.event_ms},
                                    (c.event_ms, c.click_id)) AS b
      FROM p JOIN c ON p.user_name = c.user_name
       AND c.event_ms BETWEEN p.event_ms - 600000 AND p.event_ms
      GROUP BY p.purchase_id)
SELECT p.purchase_id, m.b.id AS click_id, m.b.url AS click_url, p.event_ms - m.b.t AS lag_ms
FROM p LEFT JOIN m ON p.purchase_id = m.purchase_id
"""


def connect_shared_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases set per-user state that each later-arriving click reads.

    The state a click sees is the user's purchase with the largest arrival time
    at or before the click's, ties to the larger purchase id.
    """
    purchases = (_purchases(spark, base_dir).where(F.col("user_name").isNotNull())
                 .select("user_name", "arrival_ms", "purchase_id", "amount_cents"))
    clicks = _clicks(spark, base_dir).select("click_id", "user_name", "arrival_ms")
    found = latest_before(clicks, purchases, ["user_name"], "arrival_ms",
                          F.struct(F.col("arrival_ms").alias("t"), F.col("purchase_id").alias("id"),
                                   F.col("amount_cents").alias("amount")))
    known = F.col("latest").isNotNull() & F.col("user_name").isNotNull()
    return found.select("click_id", F.when(known, F.col("latest.id")).alias("purchase_id"),
                        F.when(known, F.col("latest.amount")).alias("amount_cents"))


CONNECT_SHARED_STATE_SQL = """
WITH m AS (
  SELECT c.rid, arg_max({'id': p.purchase_id, 'amount': p.amount_cents},
                        (p.arrival_ms, p.purchase_id)) AS b
  FROM (SELECT *, row_number() OVER () AS rid FROM click_log) c
  JOIN purchase_log p ON c.user_name = p.user_name AND p.arrival_ms <= c.arrival_ms
  GROUP BY c.rid)
SELECT c.click_id, m.b.id AS purchase_id, m.b.amount AS amount_cents
FROM (SELECT *, row_number() OVER () AS rid FROM click_log) c LEFT JOIN m ON c.rid = m.rid
"""


def hourly_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and hour of event time: clicks, purchases and purchase amount, each id once.

    Copies of an event share its user and hour, so events are first reduced to
    one row per (user, hour, kind, id) and then counted per (user, hour); both
    steps merge map-side, and a busy user is spread over its ids in the first.
    """
    def events(df: DataFrame, kind: int, id_col: str, amount) -> DataFrame:
        t = F.col("event_ms")
        return df.where(t.isNotNull()).select(
            "user_name", (t - F.pmod(t, F.lit(3_600_000))).alias("hour_start"),
            F.lit(kind).alias("kind"), F.col(id_col).alias("id"), amount.alias("amount"))

    both = union_all(events(_clicks(spark, base_dir), 1, "click_id", F.lit(None).cast("bigint")),
                     events(_purchases(spark, base_dir), 2, "purchase_id", F.col("amount_cents")))
    once = both.groupBy("user_name", "hour_start", "kind", "id").agg(F.max("amount").alias("amount"))
    return once.groupBy("user_name", "hour_start").agg(
        F.count(F.when(F.col("kind") == 1, True)).alias("n_clicks"),
        F.count(F.when(F.col("kind") == 2, True)).alias("n_purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount_cents"))


HOURLY_USER_ACTIVITY_SQL = """
WITH c AS (SELECT DISTINCT ON (click_id) * FROM click_log),
p AS (SELECT DISTINCT ON (purchase_id) * FROM purchase_log),
t AS (SELECT user_name, event_ms - (((event_ms % 3600000) + 3600000) % 3600000) AS h,
             1 AS c, 0 AS p, NULL::BIGINT AS a FROM c WHERE event_ms IS NOT NULL
      UNION ALL
      SELECT user_name, event_ms - (((event_ms % 3600000) + 3600000) % 3600000), 0, 1, amount_cents
      FROM p WHERE event_ms IS NOT NULL)
SELECT user_name, h AS hour_start, CAST(sum(c) AS BIGINT) AS n_clicks,
       CAST(sum(p) AS BIGINT) AS n_purchases, CAST(coalesce(sum(a), 0) AS BIGINT) AS amount_cents
FROM t GROUP BY user_name, h
"""


def click_conversion_by_page(spark: SparkSession, base_dir: str, lookback_ms: int = 600_000) -> DataFrame:
    """Per page: clicks, purchases whose last click within ten minutes was on it, and their amount.

    Clicks and purchases count once per id.  A purchase is credited to the page
    of the same user's latest click in the ten minutes up to it (as in
    :func:`purchase_last_click_attribution`); pages are exact url strings and
    clicks without a url are left out.  ``conversion`` is purchases over clicks.
    The latest click is looked up by its id alone, so the scan over both inputs
    carries no pages; the purchases then join the clicks, once per id, to find theirs.
    """
    clicks = _clicks(spark, base_dir)
    purchases = _purchases(spark, base_dir).where(F.col("user_name").isNotNull())
    found = latest_before(purchases.select("purchase_id", "user_name", "event_ms", "amount_cents"),
                          clicks.where(F.col("user_name").isNotNull()).select("user_name", "event_ms", "click_id"),
                          ["user_name"], "event_ms", F.struct(F.col("event_ms").alias("t"), F.col("click_id").alias("id")))
    credited = (found.where(F.col("event_ms") - F.col("latest.t") <= F.lit(lookback_ms)).dropDuplicates(["purchase_id"])
                .groupBy(F.col("latest.id").alias("click_id"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_cents").alias("amount")))
    once = clicks.dropDuplicates(["click_id"]).where(F.col("url").isNotNull()).select("click_id", "url")
    out = once.join(credited, "click_id", "left").groupBy("url").agg(
        F.count(F.lit(1)).alias("n_clicks"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount_cents"))
    return out.withColumn("conversion", F.col("n_purchases") / F.col("n_clicks"))


CLICK_CONVERSION_BY_PAGE_SQL = """
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchase_log),
c AS (SELECT DISTINCT ON (click_id) * FROM click_log),
m AS (SELECT p.purchase_id, any_value(p.amount_cents) AS amount_cents,
             arg_max({'url': c.url}, (c.event_ms, c.click_id)) AS b
      FROM p JOIN c ON p.user_name = c.user_name AND c.event_ms IS NOT NULL
       AND c.event_ms BETWEEN p.event_ms - 600000 AND p.event_ms
      GROUP BY p.purchase_id),
k AS (SELECT b.url AS url, count(*) AS n, CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS a
      FROM m WHERE b.url IS NOT NULL GROUP BY 1),
v AS (SELECT url, count(*) AS n_clicks FROM c WHERE url IS NOT NULL GROUP BY url)
SELECT v.url, v.n_clicks, coalesce(k.n, 0) AS n_purchases, coalesce(k.a, 0) AS amount_cents,
       coalesce(k.n, 0) / v.n_clicks AS conversion
FROM v LEFT JOIN k ON v.url = k.url
"""


# Idle gap that ends a session, and the page prefixes that mark funnel steps.
FUNNEL_GAP_MS = 1_800_000
CART_PREFIX = "/cart"
CHECKOUT_PREFIX = "/checkout"


def user_session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: sessions, and how many reached the cart, the checkout and a purchase.

    Sessions are a user's clicks split after 30 idle minutes.  A session reached
    the cart or the checkout when one of its clicks is on a page starting with
    ``/cart`` or ``/checkout``; it converted when the same user purchased
    between its first click and 30 minutes after its last.  Sessions lie more
    than the gap apart, so the session a purchase can belong to is the user's
    latest session starting at or before it, found with a running maximum rather
    than by pairing purchases with sessions.  The day is that of the first click.
    The sessions, far fewer than the clicks, are written once to a table of the
    run and read by both later steps.
    """
    clicks = _clicks(spark, base_dir).where(F.col("user_name").isNotNull() & F.col("event_ms").isNotNull())
    visits = clicks.select(
        "user_name", F.col("event_ms").alias("session_start"), (F.col("event_ms") + FUNNEL_GAP_MS).alias("_until"),
        F.col("event_ms").alias("last_ms"),
        F.coalesce(F.col("url").startswith(CART_PREFIX), F.lit(False)).alias("cart"),
        F.coalesce(F.col("url").startswith(CHECKOUT_PREFIX), F.lit(False)).alias("checkout"))
    sessions = materialize(spark, merge_sessions(
        visits, ["user_name"], "session_start", "_until",
        [F.max(c).alias(c) for c in ("last_ms", "cart", "checkout")], least_ms=FUNNEL_GAP_MS).drop("_until"),
        "user_session_funnel", "sessions")
    purchases = (_purchases(spark, base_dir).where(F.col("user_name").isNotNull())
                 .select("user_name", "event_ms"))
    candidates = sessions.select("user_name", F.col("session_start").alias("event_ms"),
                                 F.col("session_start"), "last_ms")
    found = latest_before(purchases, candidates, ["user_name"], "event_ms",
                          F.struct("session_start", "last_ms"))
    converted = (found.where(F.col("latest").isNotNull()
                             & (F.col("event_ms") <= F.col("latest.last_ms") + F.lit(FUNNEL_GAP_MS)))
                 .select("user_name", F.col("latest.session_start").alias("session_start"))
                 .distinct().withColumn("purchase", F.lit(True)))
    marked = sessions.join(converted, ["user_name", "session_start"], "left")
    day = F.col("session_start") - F.pmod("session_start", F.lit(86_400_000))
    return marked.groupBy(day.alias("day_start")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(F.col("cart"), True)).alias("n_cart"),
        F.count(F.when(F.col("checkout"), True)).alias("n_checkout"),
        F.count(F.when(F.col("purchase"), True)).alias("n_purchase"))


USER_SESSION_FUNNEL_SQL = """
WITH t AS (SELECT user_name, event_ms, click_id, url FROM click_log
           WHERE event_ms IS NOT NULL AND user_name IS NOT NULL),
p AS (SELECT *, lag(event_ms) OVER (PARTITION BY user_name ORDER BY event_ms, click_id) AS pe FROM t),
s AS (SELECT *, sum(CASE WHEN pe IS NULL OR event_ms - pe > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_name ORDER BY event_ms, click_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p),
g AS (SELECT user_name, min(event_ms) AS start_ms, max(event_ms) AS last_ms,
             bool_or(coalesce(starts_with(url, '/cart'), false)) AS cart,
             bool_or(coalesce(starts_with(url, '/checkout'), false)) AS checkout
      FROM s GROUP BY user_name, sid),
m AS (SELECT g.*, EXISTS (SELECT 1 FROM purchase_log q WHERE q.user_name = g.user_name
                          AND q.event_ms BETWEEN g.start_ms AND g.last_ms + 1800000) AS purchase
      FROM g)
SELECT start_ms - (((start_ms % 86400000) + 86400000) % 86400000) AS day_start,
       count(*) AS n_sessions, count(*) FILTER (WHERE cart) AS n_cart,
       count(*) FILTER (WHERE checkout) AS n_checkout, count(*) FILTER (WHERE purchase) AS n_purchase
FROM m GROUP BY 1
"""
