"""Jobs over Kafka records: topic selection, decoding, change records and page views.

The records have the column layout of Spark's Kafka source.  Jobs marked as
streams read the records with ``readStream`` and a checkpoint, so a restart
resumes after the last committed offsets; with a broker the same plans take
:func:`rivulet.sources.kafka.kafka_stream` as input instead of the archive.
Redelivered copies share (topic, partition, offset) and are counted once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.numbers import parse_long_strict
from rivulet.operators.running import prefix_aggregate
from rivulet.plans.io import write_split, write_table
from rivulet.session import run_folder
from rivulet.sources.kafka import (
    decode_utf8,
    is_json_object,
    with_json_message,
    json_type,
    once_per_message,
    select_topics,
)
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.keyed_table import KeyedTable
from rivulet.streaming.runner import run_available_now
from rivulet.streaming.sinks import latest_per_key, read_batches, read_output, write_batch

# Change operations a change record may carry.
CHANGE_OPS = ("insert", "update", "delete", "bootstrap-insert")
CHANGE_TOPIC = "ods_db_changes"
APP_LOG_PATTERN = "ods_app_log.*"
AUDIT_TOPIC = "audit_trail"


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kafka_records")


def _decoded(records: DataFrame) -> DataFrame:
    return records.select("topic", "partition", "offset", decode_utf8("value").alias("value"))


# --- selection and decoding ------------------------------------------------------------

def stream_topic_values(records: DataFrame, topics: list[str], table: str, checkpoint: str) -> None:
    """Stream the decoded values of ``topics`` into ``table``, each message once.

    The ids already written live in the query's state and its checkpoint, so a
    restart resumes after the last committed offsets without gaps or repeats.
    """
    values = _decoded(once_per_message(select_topics(records, topics=topics)))
    run_available_now(values, checkpoint, table)


VALUE_SCHEMA = "topic string, partition int, offset bigint, value string"


def kafka_topics_earliest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed topics from the earliest offset, values decoded, streamed into a table."""
    folder = run_folder(spark, "kafka_topics_earliest_values")
    table = os.path.join(folder, "values")
    stream_topic_values(stream_table(spark, base_dir, "kafka_records"), [CHANGE_TOPIC], table,
                        os.path.join(folder, "checkpoint"))
    return read_output(spark, table, spark.createDataFrame([], VALUE_SCHEMA).schema)


def kafka_topic_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic whose whole name matches ``ods_app_log.*``, values decoded, each message once."""
    return _decoded(once_per_message(select_topics(_records(spark, base_dir), pattern=APP_LOG_PATTERN)))


def kafka_assigned_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the assigned (topic, partition) pairs, values decoded, each message once."""
    assign = {CHANGE_TOPIC: [0], AUDIT_TOPIC: [2]}
    return _decoded(once_per_message(select_topics(_records(spark, base_dir), assign=assign)))


def kafka_dedupe_redelivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each (topic, partition, offset) once, with its key, value, time and number of copies."""
    return _records(spark, base_dir).groupBy("topic", "partition", "offset").agg(
        F.any_value("key").alias("key"), F.any_value("value").alias("value"),
        F.any_value("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("copies"))


KAFKA_DEDUPE_REDELIVERED_SQL = """
SELECT topic, partition, "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS "timestamp", count(*) AS copies
FROM kafka_records GROUP BY topic, partition, "offset"
"""


# --- audit trail -------------------------------------------------------------------------

def audit_trail_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit messages ``user,url,ms`` turned into events; malformed messages give no row."""
    msgs = once_per_message(select_topics(_records(spark, base_dir), topics=[AUDIT_TOPIC]))
    fields = F.split(decode_utf8("value"), ",", -1)
    ts_text = fields[2]
    ts = F.when(ts_text.rlike(r"\A-?[0-9]+\z"), parse_long_strict(ts_text))
    events = msgs.select("partition", "offset", fields.alias("f"), ts.alias("timestamp"))
    return events.where((F.size("f") == 3) & F.col("timestamp").isNotNull()).select(
        "partition", "offset", F.col("f")[0].alias("user"), F.col("f")[1].alias("url"), "timestamp")


AUDIT_TRAIL_EVENTS_SQL = """
WITH m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", decode(value) AS v
           FROM kafka_records WHERE topic = 'audit_trail' AND value IS NOT NULL),
f AS (SELECT partition, "offset", string_split(v, ',') AS p FROM m)
SELECT partition, "offset", p[1] AS "user", p[2] AS url, CAST(p[3] AS BIGINT) AS "timestamp"
FROM f WHERE len(p) = 3 AND regexp_full_match(p[3], '-?[0-9]+') AND try_cast(p[3] AS BIGINT) IS NOT NULL
"""


# --- change records ------------------------------------------------------------------------

def _change_fields(records: DataFrame) -> DataFrame:
    """Parse change records; ``reason`` is null for valid ones."""
    v = F.col("_json")
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(~F.is_valid_utf8(F.col("value").cast("string")), F.lit("not utf-8"))
              .when(v.isNull(), F.lit("not one json value"))
              .when(~is_json_object(v), F.lit("not an object"))
              .when(F.coalesce(json_type(v, "$.table"), F.lit("")) != "STRING", F.lit("table not a string"))
              .when(F.coalesce(json_type(v, "$.type"), F.lit("")) != "STRING", F.lit("type not a string"))
              .when(~F.variant_get(v, "$.type", "string").isin(list(CHANGE_OPS)), F.lit("unknown type"))
              .when(F.coalesce(json_type(v, "$.ts"), F.lit("")) != "BIGINT", F.lit("ts not an integer"))
              .when(F.coalesce(json_type(v, "$.data.id"), F.lit("")) != "BIGINT",
                    F.lit("data.id not an integer")))
    return with_json_message(records, "value", "_json").select(
        "topic", "partition", "offset", "value",
        F.try_variant_get(v, "$.table", "string").alias("table_name"),
        F.try_variant_get(v, "$.type", "string").alias("op"),
        F.try_variant_get(v, "$.ts", "bigint").alias("ts_sec"),
        F.try_variant_get(v, "$.data.id", "bigint").alias("row_id"),
        F.try_variant_get(v, "$.data.user_name", "string").alias("user_name"),
        F.try_variant_get(v, "$.data.status", "string").alias("status"),
        F.try_variant_get(v, "$.data.amount", "double").alias("amount"),
        reason.alias("reason"))


CHANGE_COLUMNS = ["partition", "offset", "table_name", "op", "ts_sec", "row_id", "user_name",
                  "status", "amount"]


def parse_change_records(records: DataFrame) -> DataFrame:
    """Change records of the change topic, once each, with ``reason`` null for valid ones.

    Redelivered copies are removed first; that shuffle also spreads the parsing over the cores.
    """
    chosen = select_topics(records, topics=[CHANGE_TOPIC])
    return _change_fields(once_per_message(chosen))


def kafka_change_records_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change records parsed with an explicit shape; invalid ones quarantined with a reason."""
    parsed = parse_change_records(_records(spark, base_dir)).withColumn(
        "valid", F.col("reason").isNull())
    return write_split(parsed, "valid", run_folder(spark, "kafka_change_records_parse"), CHANGE_COLUMNS,
                       ["partition", "offset", "value", "reason"])


STATE_KEY = ["table_name", "row_id"]
STATE_COLUMNS = ["table_name", "row_id", "user_name", "status", "amount", "ts_sec", "last_offset"]


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of changes to a current-state table.

    Per (table, row id) the change with the largest offset wins.  Deleted rows stay in
    the state, marked by ``op``, so an older change that is delivered again cannot
    bring them back.
    """
    incoming = changes.select(*STATE_KEY, "user_name", "status", "amount", "ts_sec",
                              F.col("offset").alias("last_offset"), F.col("op"))
    newest = latest_per_key(state.unionByName(incoming), STATE_KEY, F.col("last_offset"))
    return newest.select(*STATE_COLUMNS, "op")


STATE_SCHEMA = ("table_name string, row_id bigint, user_name string, status string, "
                "amount double, ts_sec bigint, last_offset bigint, op string")


def state_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, STATE_SCHEMA, STATE_KEY)


def upsert_changes(records: DataFrame, state: str, checkpoint: str) -> None:
    """Merge the change records of a stream into the keyed table at ``state``.

    A micro-batch rewrites only the parts of the table that its rows fall into.  A replayed batch starts from the
    state before it, so no change is applied twice; a restart continues from the checkpointed offsets.
    """
    table = state_table(records.sparkSession, state)

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = _change_fields(once_per_message(batch)).where(F.col("reason").isNull())
        table.update(valid, batch_id, merge_changes)

    run_available_now(select_topics(records, topics=[CHANGE_TOPIC]), checkpoint, foreach_batch=merge)


def current_state(spark: SparkSession, state: str) -> DataFrame:
    """Rows of the current state that are not deleted (none before the first micro-batch)."""
    return state_table(spark, state).read().where(F.col("op") != "delete").select(*STATE_COLUMNS)


def kafka_change_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change stream merged into a current-state table."""
    folder = run_folder(spark, "kafka_change_upsert")
    state = os.path.join(folder, "state")
    upsert_changes(stream_table(spark, base_dir, "kafka_records"), state, os.path.join(folder, "checkpoint"))
    return current_state(spark, state)


# Offsets of a partition that are looked through together for the next change of a row.
OFFSETS_AT_ONCE = 10_000


def change_periods(changes: DataFrame) -> DataFrame:
    """From when to when each status and amount of a source row held; ``valid_to`` is null where it still does.

    Every change but a delete opens a period that the row's next change closes.  The changes are scanned backwards, so
    the next change is the smallest of those seen before.  That scan is split by ranges of offsets and carries the next change over
    from later ranges; a row with most of all changes is spread over many tasks.
    """
    ordered = changes.select(
        *CHANGE_COLUMNS, (-F.col("offset")).alias("_offset_back"), (-F.col("partition")).alias("_partition_back"))
    following = {"_next": ("min", F.struct("offset", "partition", "ts_sec"))}
    scanned = prefix_aggregate(ordered, STATE_KEY, ["_offset_back", "_partition_back"], "_offset_back", following,
                               inclusive=False, bucket_ms=OFFSETS_AT_ONCE)
    return scanned.where(F.col("op") != "delete").select(
        "partition", "offset", "table_name", "row_id", "status", "amount", F.col("ts_sec").alias("valid_from"),
        F.col("_next.ts_sec").alias("valid_to"))


def change_history_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of every source row as periods, from the change records."""
    # written first, as the scan reads its input in two branches and parsing is the larger part of the work
    return change_periods(kafka_change_records_parse(spark, base_dir))


def backlog_by_hour(changes: DataFrame) -> DataFrame:
    """How many source rows stood in each status at the end of each hour with a change, and the sum of their amounts.

    A row's state comes from its change with the largest offset among those timed before the end of the hour.  Its
    changes are first reduced to one per hour.  Where the state changes, the old status loses the row and the new one gains it;
    the gains and losses of all rows, added up by hour, give the backlog.
    """
    hours_of_row = changes.groupBy("row_id", (F.col("ts_sec") - F.pmod("ts_sec", F.lit(3600))).alias("hour_start")).agg(
        F.max(F.struct("offset", "partition", (F.col("op") != "delete").alias("exists"), "status",
                       F.coalesce("amount", F.lit(0.0)).cast("decimal(28,8)").alias("amount"))).alias("last"))
    so_far = Window.partitionBy("row_id").orderBy("hour_start")
    states = hours_of_row.select("row_id", "hour_start", F.max("last").over(so_far).alias("state"))
    moves = states.select("hour_start", "state", F.lag("state").over(so_far).alias("old"))
    sides = F.array(F.struct(F.lit(1).alias("by"), F.col("state").alias("of")), F.struct(F.lit(-1).alias("by"), F.col("old").alias("of")))
    changed = moves.select("hour_start", F.explode(sides).alias("side")).where("side.of.exists").groupBy(
        "hour_start", F.col("side.of.status").alias("status")).agg(
        F.sum("side.by").alias("n"), F.sum(F.col("side.by") * F.col("side.of.amount")).alias("amount"))
    # from here on there is a row for each hour and status at most
    hours = states.select("hour_start").distinct().withColumn("number", F.row_number().over(Window.orderBy("hour_start")))
    by_status = Window.partitionBy("status").orderBy("number")
    held = changed.join(hours, "hour_start").select(
        "status", "number", F.sum("n").over(by_status).alias("n_orders"), F.sum("amount").over(by_status).alias("amount"),
        F.lead("number").over(by_status).alias("until")).where("n_orders > 0")
    last = hours.agg(F.max("number").alias("last"))
    lasting = held.join(F.broadcast(last), F.lit(True)).withColumn(
        "number", F.explode(F.sequence("number", F.coalesce(F.col("until") - 1, "last"))))
    return lasting.join(hours, "number").select("hour_start", "status", "n_orders", F.col("amount").cast("double").alias("amount"))


def order_backlog_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders in each status, and their value, at the end of each hour, rebuilt from the change records."""
    return backlog_by_hour(kafka_change_records_parse(spark, base_dir).where("table_name = 'order_info'"))


# --- app-log page views --------------------------------------------------------------------

def _page_view_fields(records: DataFrame) -> DataFrame:
    v = F.col("_json")
    valid = (v.isNotNull() & is_json_object(v)
             & (F.coalesce(json_type(v, "$.common.uid"), F.lit("")) == "STRING")
             & (F.coalesce(json_type(v, "$.page.page_id"), F.lit("")) == "STRING")
             & (F.coalesce(json_type(v, "$.ts"), F.lit("")) == "BIGINT"))
    return with_json_message(records, "value", "_json").select(
        "topic", "partition", "offset", "value",
        F.try_variant_get(v, "$.common.uid", "string").alias("uid"),
        F.try_variant_get(v, "$.page.page_id", "string").alias("page_id"),
        F.try_variant_get(v, "$.page.during_time", "bigint").alias("during_time"),
        F.try_variant_get(v, "$.ts", "bigint").alias("ts_ms"),
        F.coalesce(valid, F.lit(False)).alias("valid"))


PAGE_VIEW_COLUMNS = ["topic", "partition", "offset", "uid", "page_id", "during_time", "ts_ms"]


def parse_page_views(records: DataFrame) -> DataFrame:
    """Messages of the app-log topics, once each, parsed; ``valid`` says which are page views."""
    chosen = select_topics(records, pattern=APP_LOG_PATTERN)
    return _page_view_fields(once_per_message(chosen))


def kafka_app_log_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed page-view events from the app-log topics, written to a table; the rest quarantined."""
    return write_split(parse_page_views(_records(spark, base_dir)), "valid",
                       run_folder(spark, "kafka_app_log_page_views"), PAGE_VIEW_COLUMNS,
                       ["topic", "partition", "offset", "value"])


def page_window_counts(views: DataFrame, size_ms: int = 60_000) -> DataFrame:
    """Views and distinct users per page and one-minute window of event time."""
    start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(size_ms))
    return views.groupBy("page_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("uid").alias("users")).select(
        "page_id", "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
        "views", "users")


def app_log_page_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per page and minute, from the app-log topics read as a stream.

    The stream parses each micro-batch and appends the valid views to a table
    under its batch id (replay-safe); the window counts are then computed over
    the whole table, so late views count in their windows however late they came.
    """
    folder = run_folder(spark, "app_log_page_window_counts")
    views_table = os.path.join(folder, "page_views")
    def land(batch: DataFrame, batch_id: int) -> None:
        views = _page_view_fields(once_per_message(batch)).where("valid").select(*PAGE_VIEW_COLUMNS)
        write_batch(views, views_table, batch_id)

    stream = select_topics(stream_table(spark, base_dir, "kafka_records"), pattern=APP_LOG_PATTERN)
    run_available_now(stream, os.path.join(folder, "checkpoint"), foreach_batch=land)
    view_schema = _page_view_fields(read_table(spark, base_dir, "kafka_records")).select(
        *PAGE_VIEW_COLUMNS).schema
    views = once_per_message(read_batches(spark, views_table, view_schema).drop("batch_id"))
    counts = os.path.join(folder, "window_counts")
    write_table(page_window_counts(views), counts)
    return spark.read.parquet(counts)


def _page_view_sql(select: str) -> str:
    return f"""
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
                  try_cast(decode(value) AS JSON) AS j
           FROM kafka_records WHERE regexp_full_match(topic, 'ods_app_log.*') AND value IS NOT NULL),
v AS (SELECT topic, partition, "offset", j->>'$.common.uid' AS uid, j->>'$.page.page_id' AS page_id,
             CAST(j->>'$.page.during_time' AS BIGINT) AS during_time, CAST(j->>'$.ts' AS BIGINT) AS ts_ms
      FROM m WHERE json_type(j, '$.common.uid') = 'VARCHAR' AND json_type(j, '$.page.page_id') = 'VARCHAR'
        AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT'))
{select}
"""


KAFKA_APP_LOG_PAGE_VIEWS_SQL = _page_view_sql("SELECT * FROM v")
APP_LOG_PAGE_WINDOW_COUNTS_SQL = _page_view_sql(
    "SELECT page_id, s AS window_start, s + 60000 AS window_end, count(*) AS views, "
    "count(DISTINCT uid) AS users FROM (SELECT *, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS s FROM v) "
    "GROUP BY page_id, s")


_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", value
           FROM kafka_records WHERE topic = 'ods_db_changes'),
j AS (SELECT partition, "offset", try_cast(try(decode(value)) AS JSON) AS j FROM m),
c AS (SELECT partition, "offset", j->>'$.table' AS table_name, j->>'$.type' AS op,
             CAST(j->>'$.ts' AS BIGINT) AS ts_sec, CAST(j->>'$.data.id' AS BIGINT) AS row_id,
             j->>'$.data.user_name' AS user_name, j->>'$.data.status' AS status,
             CAST(j->>'$.data.amount' AS DOUBLE) AS amount
      FROM j
      WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.table') = 'VARCHAR'
        AND json_type(j, '$.type') = 'VARCHAR'
        AND j->>'$.type' IN ('insert', 'update', 'delete', 'bootstrap-insert')
        AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
        AND json_type(j, '$.data.id') IN ('BIGINT', 'UBIGINT'))
"""

KAFKA_CHANGE_RECORDS_PARSE_SQL = _CHANGES_SQL + "SELECT * FROM c"

KAFKA_CHANGE_UPSERT_SQL = _CHANGES_SQL + """,
l AS (SELECT table_name, row_id,
             arg_max({'user_name': user_name, 'status': status, 'amount': amount, 'ts_sec': ts_sec,
                      'last_offset': "offset", 'op': op}, "offset") AS b
      FROM c GROUP BY table_name, row_id)
SELECT table_name, row_id, b.user_name, b.status, b.amount, b.ts_sec, b.last_offset
FROM l WHERE b.op <> 'delete'
"""

CHANGE_HISTORY_PERIODS_SQL = _CHANGES_SQL + """,
n AS (SELECT *, lead(ts_sec) OVER (PARTITION BY table_name, row_id ORDER BY "offset", partition) AS valid_to FROM c)
SELECT partition, "offset", table_name, row_id, status, amount, ts_sec AS valid_from, valid_to FROM n WHERE op <> 'delete'
"""

ORDER_BACKLOG_BY_HOUR_SQL = _CHANGES_SQL + """,
o AS (SELECT *, ts_sec - ts_sec % 3600 AS hour_start FROM c WHERE table_name = 'order_info'),
h AS (SELECT DISTINCT hour_start FROM o),
s AS (SELECT h.hour_start, row_id, arg_max({'op': op, 'status': status, 'amount': amount}, ("offset", partition)) AS b
      FROM h JOIN o ON o.hour_start <= h.hour_start GROUP BY h.hour_start, row_id)
SELECT hour_start, b.status AS status, count(*) AS n_orders, sum(coalesce(b.amount, 0)) AS amount
FROM s WHERE b.op <> 'delete' GROUP BY ALL
"""
