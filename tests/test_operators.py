"""Properties of the running scans, as-of lookups, layouts and loops."""

import os
import random

import pytest
from pyspark.sql import functions as F
from rivulet.operators.iteration import iterate
from rivulet.operators.joins import latest_before
from rivulet.operators.running import prefix_aggregate
from rivulet.plans import countdown
from rivulet.sources.tables import read_table
from tests.conftest import DATA_ROOT


def random_rows(n, seed=7):
    rnd = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", "", " a", None]
    return [(rnd.choice(keys), rnd.randrange(-50, 400), i, rnd.choice([None, rnd.randrange(-9, 9)]))
            for i in range(n)]


@pytest.mark.parametrize("bucket_ms,carry_span", [(1, None), (7, None), (1000, None), (1, 9), (7, 3), (100, 1)])
def test_prefix_aggregate_matches_brute_force(spark, bucket_ms, carry_span):
    rows = random_rows(400)
    df = spark.createDataFrame(rows, "k string, t bigint, id bigint, v bigint")
    got = prefix_aggregate(df, ["k"], ["t", "id"], "t",
                           {"n": ("count", F.lit(1)), "mx": ("max", F.col("v")),
                            "s": ("sum", F.col("v")), "mn_before": ("min", F.col("v"))},
                           inclusive=True, bucket_ms=bucket_ms, carry_span=carry_span)
    before = prefix_aggregate(df, ["k"], ["t", "id"], "t", {"mx_before": ("max", F.col("v"))},
                              inclusive=False, bucket_ms=bucket_ms, carry_span=carry_span)
    by_id = {r.id: r for r in got.collect()}
    by_id_before = {r.id: r.mx_before for r in before.collect()}
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        seen = []
        for i, r in enumerate(mine, 1):
            earlier = [x[3] for x in seen if x[3] is not None]
            seen.append(r)
            vals = [x[3] for x in seen if x[3] is not None]
            out = by_id[r[2]]
            assert out.n == i
            assert out.mx == (max(vals) if vals else None)
            assert out.s == (sum(vals) if vals else None)
            assert out.mn_before == (min(vals) if vals else None)
            assert by_id_before[r[2]] == (max(earlier) if earlier else None)


def test_latest_before_matches_brute_force(spark):
    rnd = random.Random(3)
    probes = [(rnd.choice(["u", "v", None]), rnd.randrange(0, 300), i) for i in range(150)]
    cands = [(rnd.choice(["u", "v", None]), rnd.choice([None, rnd.randrange(0, 300)]), 1000 + i) for i in range(150)]
    p = spark.createDataFrame(probes, "k string, t bigint, pid bigint")
    c = spark.createDataFrame(cands, "k string, t bigint, cid bigint")
    got = latest_before(p, c, ["k"], "t", F.struct(F.col("t").alias("t"), F.col("cid").alias("cid")),
                        bucket_ms=13)
    result = {r.pid: (None if r.latest is None else r.latest.cid) for r in got.collect()}
    for k, t, pid in probes:
        best = max(((ct, cid) for ck, ct, cid in cands if ck == k and ck is not None
                    and ct is not None and ct <= t), default=None)
        if k is None:
            best = max(((ct, cid) for ck, ct, cid in cands if ck is None and ct is not None and ct <= t),
                       default=None)
        assert result[pid] == (None if best is None else best[1])


@pytest.fixture(scope="module")
def clicks(spark):
    return read_table(spark, os.path.join(DATA_ROOT, "sf0.01"), "click_log")


def counts_by_partition(df):
    return {r.partition_id: r.n for r in df.groupBy("partition_id").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_iterate_matches_closed_form(spark):
    seeds = spark.createDataFrame([(i, i) for i in range(11)], "seed_id bigint, v bigint")
    trace = iterate(seeds, lambda df: df.withColumn("v", F.col("v") - 1), F.col("v") > 0,
                    checkpoint_every=3)
    rows = trace.collect()
    assert len(rows) == 56 and sum(r.v for r in rows) == 164 and max(r.round for r in rows) == 10
    exits = sorted((r.seed_id, r.v) for r in rows if r.v <= 0)
    assert exits == [(0, -1)] + [(i, 0) for i in range(1, 11)]


def test_iterate_stops_at_the_round_limit(spark):
    seeds = spark.createDataFrame([(1, 5)], "seed_id bigint, v bigint")
    with pytest.raises(RuntimeError):
        iterate(seeds, lambda df: df, F.col("v") > 0, max_rounds=3)


def test_countdown_trace_equals_loop(spark, odd_dir):
    seeds = read_table(spark, odd_dir, "countdown_seeds").where("seed is not null")
    looped = iterate(seeds.select("seed_id", F.col("seed").alias("v")),
                     lambda df: df.withColumn("v", F.col("v") - 1), F.col("v") > 0, checkpoint_every=25)
    want = sorted((r.seed_id, r.round, r.v) for r in looped.collect())
    got = sorted((r.seed_id, r.step, r.value) for r in countdown.iterate_countdown_trace(spark, odd_dir).collect())
    assert got == want


@pytest.mark.parametrize("job,scans", [
    ("late_data_drop", 1), ("session_window_counts", 1),
    # one for each input, and one for the few rows without a time
    ("connect_shared_state", 3), ("purchase_last_click_attribution", 3)])
def test_running_scans_read_their_input_once(spark, small_dir, job, scans):
    from rivulet.plans import click_purchase, click_rows, click_windows
    module = next(m for m in (click_rows, click_windows, click_purchase) if job in vars(m))
    df = getattr(module, job)(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final
    assert "CartesianProduct" not in final
    assert final.count("FileScan parquet") <= scans


def test_rows_repeat_in_blocks(spark):
    from rivulet.operators.transforms import REPEAT_BLOCK, count_up
    n = 2 * REPEAT_BLOCK + 3
    rows = count_up(spark.createDataFrame([(n,), (1,), (REPEAT_BLOCK,)], "n bigint"), F.col("n"), "i")
    got = rows.groupBy("n").agg(F.count_distinct("i"), F.min("i"), F.max("i"), F.count("i")).collect()
    assert sorted(map(tuple, got)) == [(k, k, 1, k, k) for k in (1, REPEAT_BLOCK, n)]
