"""The ways users take through the pages: how pages rank by them, and paths that follow a pattern."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.running import prefix_aggregate, time_buckets
from rivulet.operators.sessions import in_sessions
from rivulet.operators.udfs import Accumulator, aggregate_in_order
from rivulet.plans.io import materialize
from rivulet.sources.tables import read_table

EVENT_ORDER = ["event_ms", "click_id"]


def _complete_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks with a user, a page and a time; redelivered ones are repeated."""
    return read_table(spark, base_dir, "click_log").select("click_id", "user_name", "url", "event_ms").dropna()


# --- rank of pages -------------------------------------------------------------------------------------------------------

# The links of a page are spread over this many tasks.
SPREAD = 8


def page_links(clicks: DataFrame, most_ms: int = 1_800_000) -> DataFrame:
    """(source, target, n): how often users went from one page to another within ``most_ms``."""
    before = {"_before": ("max", F.struct(*EVENT_ORDER, "url"))}
    # a link does not name its user; with that column the scan and its totals would each shuffle all clicks
    bucketed = time_buckets(clicks, ["user_name"], "event_ms").select("_k", "_b", *EVENT_ORDER, "url")
    steps = prefix_aggregate(bucketed, ["user_name"], EVENT_ORDER, "event_ms", before, inclusive=False)
    near = (F.col("event_ms") - F.col("_before.event_ms") <= most_ms) & (F.col("_before.url") != F.col("url"))
    return steps.where(near).groupBy(F.col("_before.url").alias("source"), F.col("url").alias("target")).agg(
        F.count(F.lit(1)).alias("n"))


def rank_pages(pages: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """(url, rank) for every row of ``pages`` (url), which must be distinct: the share of time that a wanderer spends there.

    With the chance ``damping`` the wanderer follows a link, by how often it is taken, else opens any page; from
    a page without links always the latter.  Each round multiplies the ranks by the links and writes them to the shared folder, so
    a lost executor costs one round at most.  The rounds end when no rank changes by more than a hundredth of
    ``tolerance``, relative to itself; the distance to the solution is a few times the last change.
    """
    spark = pages.sparkSession
    count = pages.count()
    if not count:
        return pages.select("url", F.lit(0.0).alias("rank"))
    numbered = materialize(spark, pages.select("url", F.monotonically_increasing_id().alias("page")), "page_rank", "pages")
    linked = (links.join(numbered.toDF("source", "from"), "source").join(numbered.toDF("target", "to"), "target")
              .select("from", "to", "n"))
    linked = materialize(spark, linked, "page_rank", "links")
    leaving = linked.groupBy("from").agg(F.sum("n").alias("leaving"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    flows = (linked.join(leaving, "from").select("from", "to", (F.col("n") / F.col("leaving")).alias("share"))
             .withColumn("salt", F.pmod(F.xxhash64("to"), F.lit(SPREAD)).cast("int"))
             .repartition(parts, "from", "salt").persist())
    try:
        ranks = materialize(spark, numbered.join(leaving, numbered["page"] == leaving["from"], "left").select(
            "page", F.col("leaving").isNotNull().alias("leads_on"), F.lit(1.0 / count).alias("rank"),
            F.lit(1.0).alias("change")), "page_rank", "ranks")
        while True:
            followed, change = ranks.agg(F.coalesce(F.sum(F.when(F.col("leads_on"), F.col("rank"))), F.lit(0.0)),
                                         F.max("change")).first()
            if change <= tolerance / 100:
                break
            at_random = (1.0 - damping * followed) / count
            everywhere = ranks.where("leads_on").select(
                F.col("page").alias("from"), "rank", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("salt"))
            arriving = flows.join(everywhere, ["from", "salt"]).groupBy(F.col("to").alias("page")).agg(
                F.sum(F.col("rank") * F.col("share")).alias("arriving"))
            rank = F.lit(at_random) + F.lit(damping) * F.coalesce("arriving", F.lit(0.0))
            ranks = materialize(spark, ranks.join(arriving, "page", "left").select(
                "page", "leads_on", rank.alias("rank"), (F.abs(rank - F.col("rank")) / rank).alias("change")),
                "page_rank", "ranks")
    finally:
        flows.unpersist()
    return ranks.join(numbered, "page").select("url", "rank")


def page_navigation_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages by how much browsing flows to them.

    Redelivered clicks are equal in every column.  Compared as whole rows, they are removed in a way that lets
    both branches of the scan for links read one shuffle.
    """
    clicks = _complete_clicks(spark, base_dir)
    return rank_pages(clicks.select("url").distinct(), page_links(clicks.distinct()))


# --- paths by pattern ----------------------------------------------------------------------------------------------------

PAGE_PATTERN = ("/search", "/prod", "/cart")
PATHS = T.StructType([T.StructField("steps", T.ArrayType(T.StructType([
    T.StructField("click_id", T.LongType()), T.StructField("event_ms", T.LongType()), T.StructField("url", T.StringType())])))])


class PagePaths(Accumulator):
    """Paths that take the pages of ``pattern`` in order, with any others between; the next begins after the end of one.

    What a part of the clicks does depends on how many steps of a path were taken before it.  So an accumulator has an
    entry for each such number: whether the open path still begins with those steps, its steps from this part, and
    the paths completed, told in the same two values.
    """

    def __init__(self, pattern: tuple[str, ...] = PAGE_PATTERN):
        self.pattern = pattern

    def create(self):
        return [[taken > 0, [], []] for taken in range(len(self.pattern))]

    def add(self, acc, row: dict):
        for taken, entry in enumerate(acc):
            begun_before, steps, paths = entry
            at = taken * begun_before + len(steps)
            if row["page"] == self.pattern[at]:
                steps.append({name: row[name] for name in ("click_id", "event_ms", "url")})
                if at + 1 == len(self.pattern):
                    paths.append((begun_before, steps))
                    entry[:2] = False, []
        return acc

    def merge(self, a, b):
        merged = []
        for taken, (begun_before, steps, paths) in enumerate(a):
            continued, more, completed = b[taken * begun_before + len(steps)]

            def whole(goes_on: bool, own: list[dict], begun_before=begun_before, steps=steps) -> tuple[bool, list[dict]]:
                return (begun_before, [*steps, *own]) if goes_on else (False, list(own))

            paths.extend(whole(*path) for path in completed)
            merged.append([*whole(continued, more), paths])
        return merged

    def result(self, acc):
        return [{"steps": steps} for _, steps in acc[0][2]]


def paths_in_visits(clicks: DataFrame, paths: Accumulator, result: T.StructType, pages: Sequence[str] | None = None,
                    idle_ms: int = 600_000, part_ms: int = 3_600_000) -> DataFrame:
    """Aggregate the clicks of each visit in order with ``paths``, the pattern above or an aggregate of the caller's own.

    A visit ends after ``idle_ms`` without a click.  ``clicks`` has user_name, event_ms, click_id and url; rows reach the
    aggregate with these, the visit's start and ``page``, the url up to its query; with ``pages``, only rows of those.
    Long visits are aggregated in parts.  Each click id counts once; a repeated click changes no visit, so only the rows
    that reach the aggregate are compared.
    """
    wanted = clicks.withColumn("page", F.substring_index("url", "?", 1))
    wanted = wanted.where(F.col("page").isin(list(pages))) if pages else wanted
    visits = in_sessions(wanted.dropDuplicates(["click_id"]), clicks.where(F.col("event_ms").isNotNull()), ["user_name"],
                         "event_ms", idle_ms)
    return aggregate_in_order(visits, ["user_name", "session_start"], EVENT_ORDER, F.floor(F.col("event_ms") / part_ms),
                              paths, result)


def search_to_cart_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each way from a search over a product page to the cart within one visit."""
    found = paths_in_visits(_complete_clicks(spark, base_dir), PagePaths(), PATHS, PAGE_PATTERN)
    search, product, cart = (F.col("steps")[i] for i in range(3))
    return found.select(
        search["click_id"].alias("search_click_id"), product["click_id"].alias("product_click_id"),
        cart["click_id"].alias("cart_click_id"), "user_name", search["url"].alias("search_url"),
        product["url"].alias("product_url"), (cart["event_ms"] - search["event_ms"]).alias("duration_ms"))
