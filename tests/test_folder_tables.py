"""Streams over tables stored as folders, and the rules for messages, deletes and blank users."""

from pyspark.sql import functions as F

from rivulet.plans import click_streams, kafka
from rivulet.plans.click_rows import check_clicks
from rivulet.sources.kafka import with_json_message
from rivulet.sources.tables import CLICK_LOG, read_table, stream_table


def test_streams_read_folders_like_files(spark, small_dir, tmp_path):
    for name in ("click_log", "kafka_records"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (click_streams.dedupe_clicks, kafka.kafka_change_upsert):
        want = sorted(map(str, query(spark, small_dir).collect()))
        assert want and sorted(map(str, query(spark, str(tmp_path)).collect())) == want
    assert stream_table(spark, str(tmp_path), "click_log").isStreaming


def test_text_after_a_json_value_is_invalid(spark):
    texts = ['{"a":1}', ' {"a":1}  \n', '{"a":1} xyz', '{"a":1} 12', '{"a":1} null', '{"a":1},{"b":2}', '{"a":1}],[2', '']
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i int, value binary")
    got = with_json_message(rows, "value", "v").where(F.col("v").isNotNull()).select("i").collect()
    assert sorted(r.i for r in got) == [0, 1]


def test_redelivered_insert_does_not_bring_a_deleted_row_back(spark):
    columns = "table_name string, row_id long, user_name string, status string, amount double, ts_sec long, offset long, op string"
    insert, delete = ("t", 1, "u", "s", 1.0, 1, 5, "insert"), ("t", 1, None, None, None, 2, 6, "delete")
    state = spark.createDataFrame([], kafka.STATE_SCHEMA)
    for batch in ([insert], [delete], [insert]):
        state = kafka.merge_changes(state, spark.createDataFrame(batch, columns))
    assert [r.op for r in state.collect()] == ["delete"]


def test_blank_users_are_rejected(spark):
    users = ["a", "\t", "\n ", "　", "", None, " b"]
    clicks = spark.createDataFrame([(i, u, "/home", 1, 1) for i, u in enumerate(users)], CLICK_LOG)
    assert sorted(r.click_id for r in check_clicks(clicks).where("reason is null").collect()) == [0, 6]
