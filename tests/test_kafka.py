"""Kafka record jobs against plain-Python readings of the same messages."""

import json
import re

import pytest

from rivulet.plans import kafka
from rivulet.sources.kafka import kafka_options
from rivulet.sources.tables import read_table

OPS = {"insert", "update", "delete", "bootstrap-insert"}


def messages(spark, base):
    """Each (topic, partition, offset) once, as plain Python values."""
    seen = {}
    for r in read_table(spark, base, "kafka_records").collect():
        seen.setdefault((r.topic, r.partition, r.offset), r)
    return seen


def decode(v):
    return None if v is None else bytes(v).decode("utf-8", "replace")


def load_json(v):
    if v is None:
        return None
    try:
        obj = json.loads(bytes(v).decode("utf-8"))
    except (UnicodeDecodeError, json.JSONDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


@pytest.fixture(params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_topic_selection_and_decoding(spark, base):
    msgs = messages(spark, base)
    want = {k: decode(r.value) for k, r in msgs.items() if re.fullmatch("ods_app_log.*", k[0])}
    got = {(r.topic, r.partition, r.offset): r.value for r in kafka.kafka_topic_pattern(spark, base).collect()}
    assert got == want
    assign = {"ods_db_changes": [0], "audit_trail": [2]}
    want = {k: decode(r.value) for k, r in msgs.items() if k[1] in assign.get(k[0], [])}
    got = {(r.topic, r.partition, r.offset): r.value
           for r in kafka.kafka_assigned_partitions(spark, base).collect()}
    assert got == want


def test_listed_topic_stream(spark, base):
    msgs = messages(spark, base)
    want = {k: decode(r.value) for k, r in msgs.items() if k[0] == "ods_db_changes"}
    rows = kafka.kafka_topics_earliest_values(spark, base).collect()
    assert len(rows) == len(want)
    assert {(r.topic, r.partition, r.offset): r.value for r in rows} == want


def test_audit_trail(spark, base):
    want = {}
    for (topic, part, off), r in messages(spark, base).items():
        if topic != "audit_trail" or r.value is None:
            continue
        f = decode(r.value).split(",")
        if len(f) == 3 and re.fullmatch(r"-?[0-9]+", f[2]) and -(1 << 63) <= int(f[2]) < (1 << 63):
            want[(part, off)] = (f[0], f[1], int(f[2]))
    got = {(r.partition, r.offset): (r.user, r.url, r.timestamp)
           for r in kafka.audit_trail_events(spark, base).collect()}
    assert got == want


def expected_changes(spark, base):
    out = {}
    for (topic, part, off), r in messages(spark, base).items():
        if topic != "ods_db_changes":
            continue
        o = load_json(r.value)
        if not o or not isinstance(o.get("table"), str) or not isinstance(o.get("type"), str):
            continue
        data = o.get("data")
        if o["type"] not in OPS or not is_int(o.get("ts")) or not isinstance(data, dict) \
                or not is_int(data.get("id")):
            continue
        amount = data.get("amount")
        out[(part, off)] = (o["table"], o["type"], o["ts"], data["id"], data.get("user_name"),
                            data.get("status"), None if amount is None else float(amount))
    return out


def test_change_records(spark, base):
    want = expected_changes(spark, base)
    got = {(r.partition, r.offset): (r.table_name, r.op, r.ts_sec, r.row_id, r.user_name, r.status, r.amount)
           for r in kafka.kafka_change_records_parse(spark, base).collect()}
    assert got == want


def test_change_upsert(spark, base):
    latest = {}
    for (part, off), c in sorted(expected_changes(spark, base).items(), key=lambda x: x[0][1]):
        key = (c[0], c[3])
        if key not in latest or latest[key][0] < off:
            latest[key] = (off, c)
    want = {k: (c[4], c[5], c[6], c[2], off) for k, (off, c) in latest.items() if c[1] != "delete"}
    got = {(r.table_name, r.row_id): (r.user_name, r.status, r.amount, r.ts_sec, r.last_offset)
           for r in kafka.kafka_change_upsert(spark, base).collect()}
    assert got == want


def expected_views(spark, base):
    out = {}
    for (topic, part, off), r in messages(spark, base).items():
        if not re.fullmatch("ods_app_log.*", topic):
            continue
        o = load_json(r.value)
        if not o:
            continue
        common, page = o.get("common"), o.get("page")
        if not isinstance(common, dict) or not isinstance(page, dict):
            continue
        if not isinstance(common.get("uid"), str) or not isinstance(page.get("page_id"), str) \
                or not is_int(o.get("ts")):
            continue
        out[(topic, part, off)] = (common["uid"], page["page_id"], page.get("during_time"), o["ts"])
    return out


def test_page_views_and_window_counts(spark, base):
    want = expected_views(spark, base)
    got = {(r.topic, r.partition, r.offset): (r.uid, r.page_id, r.during_time, r.ts_ms)
           for r in kafka.kafka_app_log_page_views(spark, base).collect()}
    assert got == want
    windows = {}
    for uid, page, _, ts in want.values():
        w = windows.setdefault((page, ts - ts % 60000), [0, set()])
        w[0] += 1
        w[1].add(uid)
    want_counts = {k: (k[1] + 60000, v[0], len(v[1])) for k, v in windows.items()}
    got_counts = {(r.page_id, r.window_start): (r.window_end, r.views, r.users)
                  for r in kafka.app_log_page_window_counts(spark, base).collect()}
    assert got_counts == want_counts


def test_kafka_options():
    assert kafka_options("b:9092", topics=["a", "b"])["subscribe"] == "a,b"
    assert kafka_options("b:9092", pattern="ods_app_log.*")["subscribePattern"] == "ods_app_log.*"
    assert json.loads(kafka_options("b:9092", assign={"t": [0, 2]})["assign"]) == {"t": [0, 2]}
    assert kafka_options("b:9092", topics=["a"])["startingOffsets"] == "earliest"
    with pytest.raises(ValueError):
        kafka_options("b:9092", topics=["a"], pattern="x")
