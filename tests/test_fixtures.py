"""Small literal event inputs with hand-checked answers, run through the operators."""

import pytest
from pyspark.sql import functions as F

from rivulet.functions.events import bucket_start, event_text, window_bounds_label, window_report
from rivulet.operators.joins import cogroup_ids, interval_join, window_join
from rivulet.operators.transforms import union_all
from rivulet.operators.windows import window_counts

# Made-up click events for the tests; times are milliseconds after T.
T = 1656997370000
SCHEMA = "user string, url string, ts bigint"
A = [("zhangsan", "/url", 0), ("lisi", "/url", 1000), ("wangwu", "/url", 2000),
     ("maliu", "/url", 3000), ("zhangsan", "/url", 4000)]
B = [("zhangsan", "/url", 0), ("jobs", "/ii", 1000), ("lisi", "/app", 2000),
     ("zhangsan", "/url", 3000), ("zhangsan", "/app", 4000)]
C = [("zhangsan", "/url", 0)]
D = [("zhangsan", "/url", 0), ("zhangsan", "/url", 3000), ("zhangsan", "/app", 4000)]


def frame(spark, rows):
    return spark.createDataFrame([(u, p, T + t) for u, p, t in rows], SCHEMA)


def rel(rows, *idx):
    """Rows with the listed positions shifted back by T."""
    return sorted(tuple(v - T if i in idx and v is not None else v for i, v in enumerate(r)) for r in rows)


def counts(df, **kw):
    out = window_counts(df, ["user"], "ts", **kw)
    return rel([tuple(r) for r in out.select("user", "window_start", "window_end", "n").collect()], 1, 2)


def test_tumbling_5s(spark):
    got = counts(frame(spark, A), size_ms=5000)
    assert got == sorted([("zhangsan", 0, 5000, 2), ("lisi", 0, 5000, 1), ("wangwu", 0, 5000, 1),
                          ("maliu", 0, 5000, 1)])


def test_tumbling_6s_row_on_boundary_opens_next_window(spark):
    got = counts(frame(spark, A), size_ms=6000)
    assert got == sorted([("zhangsan", -2000, 4000, 1), ("lisi", -2000, 4000, 1),
                          ("wangwu", -2000, 4000, 1), ("maliu", -2000, 4000, 1),
                          ("zhangsan", 4000, 10000, 1)])


@pytest.mark.parametrize("offset", [-28_800_000, 57_600_000])
def test_day_windows_with_offset(spark, offset):
    got = counts(frame(spark, A), size_ms=86_400_000, offset_ms=offset)
    assert {(r[1], r[2]) for r in got} == {(-46_970_000, 39_430_000)}
    assert sorted(r[3] for r in got) == [1, 1, 1, 2]


@pytest.mark.parametrize("offset", [0, -8000])
def test_sliding_10s_every_2s(spark, offset):
    got = counts(frame(spark, A), size_ms=10_000, slide_ms=2000, offset_ms=offset)
    assert len(got) == 22 and sum(r[3] for r in got) == 25
    z = [r for r in got if r[0] == "zhangsan"]
    assert len(z) == 7
    assert {r[1] for r in z if r[3] == 2} == {-4000, -2000, 0}


def pairs(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_window_join_5s(spark):
    got = window_join(frame(spark, A), frame(spark, B), "user", "user", "ts", "ts", 5000)
    rows = rel(pairs(got, "l.user", "l.ts", "r.ts"), 1, 2)
    assert rows == sorted([("lisi", 1000, 2000)] + [("zhangsan", a, b) for a in (0, 4000)
                                                    for b in (0, 3000, 4000)])


def test_window_join_label(spark):
    got = window_join(frame(spark, A), frame(spark, B), "user", "user", "ts", "ts", 5000)
    label = F.concat(F.col("l.user"), F.col("l.url"), F.lit("======"), F.col("r.url"),
                     F.col("l.ts").cast("string"), F.lit(":::::::"), F.col("r.ts").cast("string"))
    assert "lisi/url======/app1656997371000:::::::1656997372000" in [
        r[0] for r in got.select(label).collect()]


def test_interval_join_inclusive_and_exclusive(spark):
    inc = interval_join(frame(spark, B), frame(spark, A), "user", "user", "ts", "ts", -3000, 3000)
    want = sorted([("lisi", 2000, 1000), ("zhangsan", 0, 0), ("zhangsan", 3000, 0),
                   ("zhangsan", 3000, 4000), ("zhangsan", 4000, 4000)])
    assert rel(pairs(inc, "l.user", "l.ts", "r.ts"), 1, 2) == want
    exc = interval_join(frame(spark, B), frame(spark, A), "user", "user", "ts", "ts", -3000, 3000,
                        False, False)
    assert rel(pairs(exc, "l.user", "l.ts", "r.ts"), 1, 2) == [r for r in want if r != ("zhangsan", 3000, 0)]


def test_interval_join_unequal_bounds(spark):
    got = interval_join(frame(spark, A), frame(spark, B), "user", "user", "ts", "ts", -2, 1)
    assert rel(pairs(got, "l.user", "l.ts", "r.ts"), 1, 2) == [("zhangsan", 0, 0), ("zhangsan", 4000, 4000)]


def test_interval_join_plan_has_no_cartesian_product(spark):
    got = interval_join(frame(spark, B), frame(spark, A), "user", "user", "ts", "ts", -3000, 3000)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_cogroup_8s(spark):
    got = cogroup_ids(frame(spark, C).withColumn("id", F.col("ts")), frame(spark, D).withColumn("id", F.col("ts")),
                      "user", "ts", 8000, "id", "id")
    rows = got.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.user, r.window_start - T, r.window_end - T, r.n_left, r.n_right) == ("zhangsan", -2000, 6000, 1, 3)


def test_cogroup_keeps_one_sided_groups(spark):
    got = cogroup_ids(frame(spark, A).withColumn("id", F.col("ts")), frame(spark, B).withColumn("id", F.col("ts")),
                      "user", "ts", 8000, "id", "id")
    sizes = sorted((r.user, r.n_left, r.n_right) for r in got.collect())
    assert sizes == sorted([("zhangsan", 2, 3), ("lisi", 1, 1), ("wangwu", 1, 0), ("maliu", 1, 0),
                            ("jobs", 0, 1)])


def test_cogroup_pairs_equal_window_join(spark):
    groups = cogroup_ids(frame(spark, C).withColumn("id", F.col("ts")), frame(spark, D).withColumn("id", F.col("ts")),
                         "user", "ts", 8000, "id", "id")
    exploded = groups.select("user", F.explode("left_ids").alias("a"), "right_ids").select(
        "user", "a", F.explode("right_ids").alias("b"))
    joined = window_join(frame(spark, C), frame(spark, D), "user", "user", "ts", "ts", 8000)
    assert rel(pairs(exploded, "user", "a", "b"), 1, 2) == rel(pairs(joined, "l.user", "l.ts", "r.ts"), 1, 2)
    assert len(exploded.collect()) == 3


def test_union_keeps_duplicates(spark):
    got = union_all(frame(spark, A), frame(spark, B)).collect()
    assert len(got) == 10
    assert sum(1 for r in got if (r.user, r.url, r.ts) == ("zhangsan", "/url", T)) == 2


def test_event_text(spark):
    row = frame(spark, A[:1]).select(event_text("user", "url", "ts")).first()[0]
    assert row == ("Event{user='zhangsan', url='/url', timestamp=1656997370000 "
                   "日期=2022-07-05T05:02:50.000+0000}")


def test_window_label_and_report(spark):
    df = spark.createDataFrame([("zhangsan", 1656997368000, 1656997374000, 1)], "k string, s bigint, e bigint, n bigint")
    assert df.select(window_bounds_label("s", "e", "k")).first()[0] == "[ 1656997368000----1656997374000  ]zhangsan"
    assert df.select(window_report("k", "s", "e", "n")).first()[0] == (
        "key:zhangsan window:TimeWindow{start=1656997368000, end=1656997374000}   count:1")


def test_window_start_for_negative_and_boundary_times(spark):
    times = [1656997370000, 0, 5999, 6000, -1, -6000, -6001]
    df = spark.createDataFrame([(t,) for t in times], "t bigint")
    got = [r[0] for r in df.select(bucket_start("t", 6000)).collect()]
    assert got == [1656997368000, 0, 0, 6000, -6000, -6000, -12000]


@pytest.fixture()
def c_and_d_dir(spark, scratch):
    from rivulet.sources.tables import CLICK_LOG, PURCHASE_LOG
    clicks = [(i, u, p, T + t, T + t + 100) for i, (u, p, t) in enumerate(C, 1)]
    purchases = [(100 + i, u, p, T + t, T + t + 100, 500, "EUR") for i, (u, p, t) in enumerate(D, 1)]
    spark.createDataFrame(clicks, CLICK_LOG).write.parquet(f"{scratch}/click_log.parquet")
    spark.createDataFrame(purchases, PURCHASE_LOG).write.parquet(f"{scratch}/purchase_log.parquet")
    return scratch


def test_connected_inputs_on_literal_rows(spark, c_and_d_dir):
    from rivulet.plans import click_purchase
    tags = sorted(r.tag for r in click_purchase.connect_co_map_tags(spark, c_and_d_dir).collect())
    assert tags == ["zhangsanfirst"] + ["zhangsansecond"] * 3
    pairs = click_purchase.click_purchase_cogroup_pairs(spark, c_and_d_dir).collect()
    assert sorted(r.purchase_ms - T for r in pairs) == [0, 3000, 4000]
    groups = click_purchase.click_purchase_cogroup_groups(spark, c_and_d_dir).collect()
    assert [(g.window_start - T, g.n_clicks, g.n_purchases) for g in groups] == [(-2000, 1, 3)]
    assert len(click_purchase.union_click_purchase(spark, c_and_d_dir).collect()) == 4
