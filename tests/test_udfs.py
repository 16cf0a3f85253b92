"""Each Python form of a user function gives what its expression form gives."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from rivulet.operators.joins import window_join
from rivulet.operators.transforms import flat_map_tokens
from rivulet.operators.udfs import (
    Accumulator,
    aggregate_groups,
    cogroup_windows,
    flat_map_rows,
    process_windows,
    python_filter,
    reduce_groups,
)
from rivulet.operators.windows import window_counts
from rivulet.sources.tables import read_table
from tests.test_numbers_text import split_like_java


def test_filter_matches_expression(spark, small_dir):
    lines = read_table(spark, small_dir, "text_lines")
    got = python_filter(lines, lambda v: v.str.contains("j", regex=False), "value").select("line_id")
    assert sorted(got.collect()) == sorted(lines.where(F.col("value").contains("j")).select("line_id").collect())


def test_flat_map_matches_expression(spark, odd_dir):
    lines = read_table(spark, odd_dir, "text_lines")

    def tokens(batch):
        out = [(lid, pos, w) for lid, v in zip(batch["line_id"], batch["value"])
               for pos, w in enumerate(split_like_java(v))]
        return pd.DataFrame(out, columns=["line_id", "pos", "word"])

    got = flat_map_rows(lines, tokens, "line_id long, pos int, word string")
    want = flat_map_tokens(lines, "value", keep=["line_id"]).select("line_id", F.col("pos").cast("int"), "word")
    assert sorted(got.collect()) == sorted(want.collect())


def test_reduce_keeps_latest(spark, small_dir):
    clicks = read_table(spark, small_dir, "click_log").where(F.col("event_ms").isNotNull())
    latest = reduce_groups(clicks, ["user_name"], ["event_ms", "arrival_ms", "click_id"], lambda a, b: b)
    want = clicks.groupBy("user_name").agg(F.max_by("click_id", F.struct("event_ms", "arrival_ms", "click_id")))
    assert sorted((r.user_name or "", r.click_id) for r in latest.collect()) == sorted(
        (r[0] or "", r[1]) for r in want.collect())


class CountAndMax(Accumulator):
    def create(self):
        return (0, None)

    def add(self, acc, row):
        t = row["event_ms"]
        return (acc[0] + 1, t if acc[1] is None else max(acc[1], t))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] if b[1] is None else b[1] if a[1] is None else max(a[1], b[1]))

    def result(self, acc):
        return {"n": acc[0], "latest": acc[1]}


def test_accumulator_matches_builtin(spark, odd_dir):
    clicks = read_table(spark, odd_dir, "click_log").where(F.col("event_ms").isNotNull()).repartition(5)
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("latest", T.LongType())])
    got = aggregate_groups(clicks, ["user_name"], CountAndMax(), schema)
    want = clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"), F.max("event_ms").alias("latest"))
    assert sorted((r.user_name or "", r.n, r.latest) for r in got.collect()) == sorted(
        (r.user_name or "", r.n, r.latest) for r in want.collect())


def test_process_window_matches_counts(spark, small_dir):
    clicks = read_table(spark, small_dir, "click_log")

    def report(key, rows):
        user, start, end = key
        return pd.DataFrame([(user, start, end, len(rows))], columns=["user_name", "window_start", "window_end", "n"])

    got = process_windows(clicks, ["user_name"], "event_ms", 6000, report,
                          "user_name string, window_start long, window_end long, n long")
    want = window_counts(clicks, ["user_name"], "event_ms", 6000)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_cogroup_matches_window_join(spark, small_dir):
    clicks = read_table(spark, small_dir, "click_log")
    purchases = read_table(spark, small_dir, "purchase_log")

    def pairs(key, left, right):
        out = [(c, p) for c in left["click_id"] for p in right["purchase_id"]]
        return pd.DataFrame(out, columns=["click_id", "purchase_id"])

    got = cogroup_windows(clicks.where(F.col("user_name").isNotNull()),
                          purchases.where(F.col("user_name").isNotNull()),
                          ["user_name"], "event_ms", 8000, pairs, "click_id long, purchase_id long")
    want = window_join(clicks, purchases, "user_name", "user_name", "event_ms", "event_ms", 8000).select(
        "l.click_id", "r.purchase_id")
    assert sorted(got.collect()) == sorted(want.collect())


def test_large_numbers_stay_exact_beside_nulls(spark):
    large = 2**53 + 1
    rows = spark.createDataFrame([("a", 1, None), ("a", 2, large)], "k string, event_ms long, v long").coalesce(1)
    seen = [flat_map_rows(rows, lambda batch: batch[["v"]], "v long"),
            reduce_groups(rows, ["k"], ["event_ms"], lambda a, b: b).select("v"),
            process_windows(rows, ["k"], "event_ms", 5, lambda key, group: group[["v"]], "v long"),
            cogroup_windows(rows, rows, ["k"], "event_ms", 5, lambda key, left, right: left[["v"]], "v long")]
    for result in seen:
        assert large in [r.v for r in result.collect()]
