"""Scans over time see rows already united, and tasks hold no table of all windows."""

import random

from pyspark.sql import functions as F

from rivulet.operators.joins import latest_before, window_join, with_likely_partner
from rivulet.operators.running import running_count_of_copies
from rivulet.operators.windows import window_counts
from rivulet.plans.click_paths import page_links
from rivulet.plans.click_purchase import click_conversion_by_page
from rivulet.sources.tables import CLICK_LOG, PURCHASE_LOG


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def clicks(spark, n=600):
    rnd = random.Random(5)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", "", None]), rnd.choice([None, *range(-200, 2000)]), i) for i in range(n)]
    return spark.createDataFrame(rows, "k string, t bigint, id bigint")


def test_sliding_windows_add_up_slides_without_grouping_windows(spark):
    df = clicks(spark)
    got = window_counts(df, ["k"], "t", 50, slide_ms=10, offset_ms=-8)
    assert plan(got).count("Aggregate [") == 1
    want = {}
    for r in df.where("t IS NOT NULL").collect():
        last = r.t - (r.t + 8) % 10
        for start in range(last - 40, last + 1, 10):
            want[r.k, start, start + 50] = want.get((r.k, start, start + 50), 0) + 1
    rows = got.collect()
    assert len(rows) == len(want) and {(r.k, r.window_start, r.window_end): r.n for r in rows} == want


def row_shuffles(df):
    """Shuffles written by a finished query, without those that another branch reads again."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in final.splitlines() if "- Exchange hashpartitioning" in line]


def test_running_scan_shares_one_shuffle_of_the_rows(spark):
    """One shuffle unites copies, one serves both the scan and the totals of its buckets, one carries the totals on."""
    df = clicks(spark).where("t IS NOT NULL")
    assert len(row_shuffles(running_count_of_copies(df, ["k"], ["t", "id"], "t", maxima=["id"]))) == 3
    latest = latest_before(df, df.select("k", "t", F.col("id").alias("other")), ["k"], "t", F.struct("t", "other"))
    assert len(row_shuffles(latest)) == 3


def test_page_links_shuffle_the_clicks_once(spark):
    """One shuffle unites copies, one serves the scan and its totals, one carries the totals on, one counts the links."""
    df = clicks(spark).where("k IS NOT NULL AND t IS NOT NULL").select(
        F.col("id").alias("click_id"), F.col("k").alias("user_name"), F.concat(F.lit("/p"), F.col("id") % 7).alias("url"),
        F.col("t").alias("event_ms"))
    assert len(row_shuffles(page_links(df.distinct()))) == 4


def test_pages_stay_out_of_the_lookup_of_last_clicks(spark, tmp_path):
    """The clicks and purchases are made up for the test; some come twice, some lack a user, a page or a time."""
    seen = [(1, "a", "/x", 1000, 0), (1, "a", "/x", 1000, 0), (2, "a", "/y", 2000, 0), (3, "b", None, 1000, 0),
            (4, None, "/x", 1000, 0), (5, "c", "/y", None, 0), (6, "d", "/x", 0, 0)]
    bought = [(1, "a", "/p", 1500, 0, 10, "EUR"), (1, "a", "/p", 1500, 0, 10, "EUR"), (2, "a", "/p", 1999, 0, None, "EUR"),
              (3, "a", "/p", 602_000, 0, 7, "EUR"), (4, "b", "/p", 1000, 0, 5, "EUR"), (5, None, "/p", 1000, 0, 5, "EUR"),
              (6, "d", "/p", 600_001, 0, 5, "EUR")]
    spark.createDataFrame(seen, CLICK_LOG).write.parquet(str(tmp_path / "click_log.parquet"))
    spark.createDataFrame(bought, PURCHASE_LOG).write.parquet(str(tmp_path / "purchase_log.parquet"))
    pages = click_conversion_by_page(spark, str(tmp_path))
    assert {tuple(r) for r in pages.collect()} == {("/x", 3, 2, 10, 2 / 3), ("/y", 2, 1, 7, 0.5)}
    assert "url, url#" not in plan(pages)


def test_rows_without_partner_stay_out_of_the_window_join(spark):
    left = clicks(spark)
    right = spark.createDataFrame([("hot", 35, 1), ("hot", 35, 1), ("a", -3, 2), ("", 700, 3), (None, 35, 4), ("b", 35, 5), ("a", None, 6)],
                                  "k string, t bigint, id bigint")
    seen, bought = left.collect(), right.collect()
    want = sorted((a.id, b.id) for a in seen for b in bought
                  if None not in (a.k, a.t, b.t) and a.k == b.k and a.t // 100 == b.t // 100)
    for other in (right, right.withColumn("t", F.col("t").cast("int"))):
        pairs = window_join(left, other, "k", "k", "t", "t", 100)
        assert sorted(map(tuple, pairs.select("l.id", "r.id").collect())) == want
    assert "_marks" in plan(window_join(left, right, "k", "k", "t", "t", 100))
    few, many = spark.range(0, 100_000, 1000), spark.range(100_000)
    kept = {r.id for r in with_likely_partner(many, few, ["id"], ["id"]).collect()}
    assert {r.id for r in few.collect()} <= kept and len(kept) < 110
