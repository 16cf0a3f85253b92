"""Streams that decide when rows are late or no longer needed, against SQL and over several batches."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.plans import late_clicks, purchase_checks
from rivulet.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_same, duck


def test_late_clicks_are_dropped_and_reported(spark, small_dir, scratch):
    late_clicks.replay_late_clicks(spark, read_table(spark, small_dir, "click_log"), scratch)
    con = duck(small_dir)
    assert_same(late_clicks.window_counts_so_far(spark, scratch), con, late_clicks.LATE_DATA_DROP_STREAM_SQL)
    drops = spark.read.parquet(os.path.join(scratch, "drops"))
    assert_same(drops, con, late_clicks.DROPPED_BY_BATCH_SQL)
    assert drops.agg(F.sum("n_dropped")).first()[0] > 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_purchase_checks_equal_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(purchase_checks.live_purchase_click_check(spark, folder), duck(folder),
                purchase_checks.LIVE_PURCHASE_CLICK_CHECK_SQL)


def test_purchase_checks_do_not_depend_on_batches_and_forget_rows(spark, small_dir, scratch):
    tables = {name: read_table(spark, small_dir, name) for name in ("purchase_log", "click_log")}
    cuts = tables["click_log"].approxQuantile("arrival_ms", [0.2, 0.4, 0.6, 0.8], 0.0)
    streams = []
    for name, table in tables.items():
        landing = os.path.join(scratch, name)
        os.mkdir(landing)
        streams.append(spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(landing))
    events = purchase_checks.purchases_and_clicks(*streams)
    held = []
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, float("inf")])):
        for name, table in tables.items():
            part = table.where((F.col("arrival_ms") > low) & (F.col("arrival_ms") <= high))
            part.coalesce(1).write.parquet(os.path.join(scratch, name, f"part{i}"))
        purchase_checks.follow_purchases(events, scratch)
        held.append(purchase_checks.open_rows(spark, scratch).count())
    reported = purchase_checks.checked_purchases(spark, scratch)
    final = Counter(map(tuple, purchase_checks.checked_purchases(spark, scratch, at_end=True).collect()))
    assert final == Counter(map(tuple, purchase_checks.live_purchase_click_check(spark, small_dir).collect()))
    assert max(held) < tables["click_log"].count() / 20  # stored rows don't grow with the streams
    assert reported.count() > 0.9 * final.total()
    untimely = purchase_checks.untimely_rows(spark, scratch)
    want = sum(table.where("event_ms IS NULL OR abs(arrival_ms - event_ms) > 2000").select(table.columns[0]).distinct().count()
               for table in tables.values())
    assert untimely.count() == want
