"""Streams over several micro-batches, stopped and restarted from their checkpoints."""

import os

from pyspark.sql import functions as F
from rivulet.operators.windows import window_counts
from rivulet.sources.tables import CLICK_LOG, read_table
from rivulet.streaming.runner import run_available_now
from rivulet.streaming.sinks import batch_table_writer, fanout_writer, write_batch
from rivulet.streaming.state import running_count_stream


def land_parquet(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def stream_clicks(spark, folder):
    return (spark.readStream.schema(CLICK_LOG).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def test_running_count_survives_restart(spark, small_dir, scratch):
    clicks = read_table(spark, small_dir, "click_log")
    cuts = clicks.approxQuantile("arrival_ms", [0.3, 0.6], 0.0)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    parts = [clicks.where(F.col("arrival_ms") < cuts[0]),
             clicks.where((F.col("arrival_ms") >= cuts[0]) & (F.col("arrival_ms") < cuts[1])),
             clicks.where(F.col("arrival_ms") >= cuts[1])]
    for i, part in enumerate(parts):
        land_parquet(part, landing, f"batch{i}")
        counted = running_count_stream(stream_clicks(spark, landing), ["user_name"], ["arrival_ms", "click_id"])
        run_available_now(counted, ckpt, out)
    got = sorted((r.user_name or "\0", r.n, r.click_id) for r in spark.read.parquet(out).collect())
    want = sorted((r.user_name or "\0", r.n, r.click_id)
                  for r in text_files_rolling_expected(spark, small_dir).collect())
    assert got == want


def text_files_rolling_expected(spark, base):
    from rivulet.plans.click_rows import rolling_click_count
    return rolling_click_count(spark, base)


def test_dedupe_across_batches(spark, small_dir, scratch):
    clicks = read_table(spark, small_dir, "click_log")
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    land_parquet(clicks, landing, "first")
    land_parquet(clicks.limit(300), landing, "again")
    unique = stream_clicks(spark, landing).dropDuplicates(["click_id"])
    run_available_now(unique, ckpt, out)
    got = spark.read.parquet(out)
    assert got.count() == clicks.select("click_id").distinct().count()
    assert got.select("click_id").distinct().count() == got.count()


def stage_files(spark, base, landing, which):
    lines = read_table(spark, base, "text_lines").where(
        F.pmod(F.xxhash64("file_name"), F.lit(2)) == which)
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("value", "file_name").write.mode("append").partitionBy("file_name").text(landing))


def test_replayed_batch_does_not_duplicate(spark, scratch):
    df = spark.createDataFrame([("a",), ("b",)], "word string")
    pairs, totals = os.path.join(scratch, "pairs"), os.path.join(scratch, "totals")
    sink = fanout_writer([batch_table_writer(pairs),
                          lambda b, i: write_batch(b.groupBy("word").count(), totals, i)])
    sink(df, 0)
    sink(df, 0)
    sink(df, 1)
    assert spark.read.parquet(pairs).count() == 4
    assert spark.read.parquet(totals).count() == 4


def test_late_rows_follow_the_previous_batch_watermark(spark, scratch):
    """One file per micro-batch, 2 s watermark, 5 s windows, append mode (made-up users)."""
    t0 = 1656997370000
    batches = [[("a", 0), ("a", 1000)], [("a", 20000)], [("late1", 1000)], [("late2", 1000)], [("a", 21000)]]
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    schema = "user string, ts bigint"
    for i, rows in enumerate(batches):
        spark.createDataFrame([(u, t0 + t) for u, t in rows], schema).coalesce(1).write.parquet(
            os.path.join(landing, f"b{i}"))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(landing))
    counts = window_counts(stream, ["user"], "ts", 5000, watermark_ms=2000)
    query = run_available_now(counts, ckpt, out)
    got = sorted((r.user, r.window_start - t0, r.n) for r in spark.read.parquet(out).collect())
    assert got == [("a", 0, 2), ("late1", 0, 1)]
    dropped = sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress
                  for op in p["stateOperators"])
    assert dropped == 1


def stream_of(spark, df, folder, parts=3):
    """Land ``df`` as ``parts`` files and read them back as a stream, one file per batch."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return (spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1").parquet(folder))


def test_window_and_interval_joins_on_streams_equal_tables(spark, small_dir, scratch):
    from rivulet.plans.click_purchase import (click_purchase_pairs_in_window,
                                              purchase_click_pairs_in_interval)
    from rivulet.operators.windows import with_event_time
    clicks = read_table(spark, small_dir, "click_log")
    purchases = read_table(spark, small_dir, "purchase_log")
    # rows land in random order, so the watermark waits for longer than they span
    wait = 1 << 41
    cs = with_event_time(stream_of(spark, clicks, os.path.join(scratch, "c")), "event_ms", "event_time", wait)
    ps = with_event_time(stream_of(spark, purchases, os.path.join(scratch, "p")), "event_ms", "event_time", wait)
    for name, streamed, table in [
        ("window", click_purchase_pairs_in_window(cs, ps), click_purchase_pairs_in_window(clicks, purchases)),
        ("interval", purchase_click_pairs_in_interval(ps, cs, -3000, 3000),
         purchase_click_pairs_in_interval(purchases, clicks, -3000, 3000))]:
        out = os.path.join(scratch, name)
        run_available_now(streamed, os.path.join(scratch, name + "_ckpt"), out)
        assert sorted(spark.read.parquet(out).collect()) == sorted(table.collect())


def test_stream_joins_drop_rows_without_a_future_partner(spark, scratch):
    """One click and one purchase an hour, made up for the test, a file of each per micro-batch."""
    from rivulet.operators.windows import with_event_time
    from rivulet.plans.click_purchase import click_purchase_pairs_in_window, purchase_click_pairs_in_interval
    sides = []
    for name in ("click_id", "purchase_id"):
        schema = f"{name} long, user_name string, url string, event_ms long"
        for hour in range(6):
            land_parquet(spark.createDataFrame([(hour, "ann", "/a", 3_600_000 * (hour + 1))], schema),
                         os.path.join(scratch, name), f"hour{hour}")
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
                  .option("recursiveFileLookup", "true").parquet(os.path.join(scratch, name)))
        sides.append(with_event_time(stream, "event_ms", "event_time", 2000))
    clicks, purchases = sides
    for name, pairs in [("window", click_purchase_pairs_in_window(clicks, purchases)),
                        ("interval", purchase_click_pairs_in_interval(purchases, clicks, -3000, 3000))]:
        out = os.path.join(scratch, name)
        query = run_available_now(pairs, os.path.join(scratch, name + "_ckpt"), out)
        assert spark.read.parquet(out).count() == 6
        stored = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        assert len(stored) >= 6 and max(stored) <= 6, stored


def land_by_arrival(spark, df, folder, cuts=(0.3, 0.6)):
    bounds = df.approxQuantile("arrival_ms", list(cuts), 0.0)
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("arrival_ms") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("arrival_ms") < edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))


def test_count_trigger_stream_equals_table(spark, small_dir, scratch):
    from rivulet.plans.click_rows import global_window_every_n
    from rivulet.streaming.state import every_n_stream
    clicks = read_table(spark, small_dir, "click_log")
    landing = os.path.join(scratch, "in")
    land_by_arrival(spark, clicks, landing)
    fired = every_n_stream(stream_clicks(spark, landing), ["user_name"], ["arrival_ms", "click_id"],
                           "click_id", 5)
    out = os.path.join(scratch, "out")
    run_available_now(fired, os.path.join(scratch, "ckpt"), out)
    got = sorted((r.user_name or "", r.group_index, r.first_id, r.last_id) for r in spark.read.parquet(out).collect())
    want = sorted((r.user_name or "", r.group_index, r.first_click_id, r.last_click_id)
                  for r in global_window_every_n(spark, small_dir).collect())
    assert got == want


def test_shared_state_stream_equals_table(spark, small_dir, scratch):
    from rivulet.plans.click_purchase import connect_shared_state
    from rivulet.streaming.state import latest_state_stream
    clicks = read_table(spark, small_dir, "click_log").select(
        F.lit(2).alias("side"), "user_name", "arrival_ms", F.col("click_id").alias("id"),
        F.lit(None).cast("bigint").alias("amount_cents"))
    purchases = read_table(spark, small_dir, "purchase_log").select(
        F.lit(1).alias("side"), "user_name", "arrival_ms", F.col("purchase_id").alias("id"), "amount_cents")
    both = clicks.unionByName(purchases)
    landing = os.path.join(scratch, "in")
    land_by_arrival(spark, both, landing)
    stream = (spark.readStream.schema(both.schema).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(landing))
    # the state is (purchase id, amount); order ties among purchases go to the larger id
    read = latest_state_stream(stream.withColumn("purchase_id", F.when(F.col("side") == 1, F.col("id"))),
                               ["user_name"], ["arrival_ms"], "side", 1,
                               ["purchase_id", "amount_cents"], ["id"], tiebreak=["id"])
    out = os.path.join(scratch, "out")
    run_available_now(read, os.path.join(scratch, "ckpt"), out)
    got = sorted((r.id, r.purchase_id, r.amount_cents) for r in spark.read.parquet(out).collect())
    want = sorted((r.click_id, r.purchase_id, r.amount_cents) for r in connect_shared_state(spark, small_dir).collect())
    assert got == want


def land_records(spark, base, landing, part, parts=3):
    """Write the part-th of ``parts`` slices of the Kafka records, by broker time, into ``landing``."""
    recs = read_table(spark, base, "kafka_records")
    cuts = recs.select(F.unix_micros("timestamp").alias("t")).approxQuantile(
        "t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    t = F.unix_micros("timestamp")
    sl = recs
    if edges[part] is not None:
        sl = sl.where(t >= edges[part])
    if edges[part + 1] is not None:
        sl = sl.where(t < edges[part + 1])
    sl.coalesce(1).write.parquet(os.path.join(landing, f"part{part}"))


def stream_records(spark, landing):
    from rivulet.sources.tables import KAFKA_RECORDS
    return (spark.readStream.schema(KAFKA_RECORDS).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(landing))


def test_change_upsert_survives_restarts(spark, odd_dir, scratch):
    from rivulet.plans import kafka
    from tests.test_kafka import expected_changes
    landing, snaps, ckpt = (os.path.join(scratch, x) for x in ("in", "state", "ckpt"))
    for part in range(3):
        land_records(spark, odd_dir, landing, part)
        kafka.upsert_changes(stream_records(spark, landing), snaps, ckpt)
    kafka.upsert_changes(stream_records(spark, landing), snaps, ckpt)
    latest = {}
    for (p, off), c in expected_changes(spark, odd_dir).items():
        key = (c[0], c[3])
        if key not in latest or latest[key][0] < off:
            latest[key] = (off, c)
    want = {k: (c[4], c[5], c[6], c[2], off) for k, (off, c) in latest.items() if c[1] != "delete"}
    got = {(r.table_name, r.row_id): (r.user_name, r.status, r.amount, r.ts_sec, r.last_offset)
           for r in kafka.current_state(spark, snaps).collect()}
    assert got == want


def test_listed_topic_values_survive_restarts(spark, odd_dir, scratch):
    from rivulet.plans import kafka
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    for part in range(3):
        land_records(spark, odd_dir, landing, part)
        kafka.stream_topic_values(stream_records(spark, landing), ["ods_db_changes"], table, ckpt)
    got = spark.read.parquet(table)
    assert got.count() == got.select("topic", "partition", "offset").distinct().count()
    want = (read_table(spark, odd_dir, "kafka_records").where("topic = 'ods_db_changes'")
            .select("topic", "partition", "offset").distinct().count())
    assert got.count() == want


def land_by_arrival_part(df, folder, part, cuts):
    edges = [None, *cuts, None]
    sl = df
    if edges[part] is not None:
        sl = sl.where(F.col("arrival_ms") >= edges[part])
    if edges[part + 1] is not None:
        sl = sl.where(F.col("arrival_ms") < edges[part + 1])
    sl.coalesce(1).write.parquet(os.path.join(folder, f"part{part}"))


def test_dedupe_survives_restarts(spark, odd_dir, scratch):
    clicks = read_table(spark, odd_dir, "click_log")
    cuts = clicks.approxQuantile("arrival_ms", [0.4, 0.7], 0.0)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    for part in range(3):
        land_by_arrival_part(clicks, landing, part, cuts)
        run_available_now(stream_clicks(spark, landing).dropDuplicates(["click_id"]), ckpt, out)
    land_parquet(clicks.limit(500), landing, "redelivered")
    run_available_now(stream_clicks(spark, landing).dropDuplicates(["click_id"]), ckpt, out)
    got = spark.read.parquet(out)
    assert got.count() == clicks.select("click_id").distinct().count() == got.select("click_id").distinct().count()


def test_count_trigger_survives_restarts(spark, small_dir, scratch):
    from rivulet.plans.click_rows import global_window_every_n
    from rivulet.streaming.state import every_n_stream
    clicks = read_table(spark, small_dir, "click_log")
    cuts = clicks.approxQuantile("arrival_ms", [0.25, 0.5, 0.75], 0.0)
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    for part in range(4):
        land_by_arrival_part(clicks, landing, part, cuts)
        fired = every_n_stream(stream_clicks(spark, landing), ["user_name"], ["arrival_ms", "click_id"],
                               "click_id", 5)
        run_available_now(fired, ckpt, out)
    got = sorted((r.user_name or "", r.group_index, r.first_id, r.last_id) for r in spark.read.parquet(out).collect())
    want = sorted((r.user_name or "", r.group_index, r.first_click_id, r.last_click_id)
                  for r in global_window_every_n(spark, small_dir).collect())
    assert got == want


def test_labelled_counts_on_a_stream_equal_the_table(spark, small_dir, scratch):
    from rivulet.plans.click_windows import labelled_user_window_counts
    clicks = read_table(spark, small_dir, "click_log").where(F.col("event_ms").isNotNull())
    cuts = clicks.approxQuantile("event_ms", [0.3, 0.6], 0.0)
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    edges = [None, *cuts, None]
    for i in range(3):
        part = clicks
        if edges[i] is not None:
            part = part.where(F.col("event_ms") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("event_ms") < edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    streamed = labelled_user_window_counts(stream_clicks(spark, landing), 6000, watermark_ms=0)
    run_available_now(streamed, os.path.join(scratch, "ckpt"), out)
    got = sorted((r.user_name or "", r.window_start, r.n, r.label) for r in spark.read.parquet(out).collect())
    latest = clicks.agg(F.max("event_ms")).first()[0]
    want = sorted((r.user_name or "", r.window_start, r.n, r.label)
                  for r in labelled_user_window_counts(clicks).collect() if r.window_end <= latest)
    assert got == want
