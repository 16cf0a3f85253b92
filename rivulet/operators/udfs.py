"""Python forms of user functions, for logic that column expressions cannot state.

Column expressions stay the first choice: they run in the JVM inside generated
code.  When a function must be Python, these wrappers move rows to it in Arrow
batches, never one row at a time:

- :func:`python_map` and :func:`python_filter`: scalar pandas functions;
- :func:`flat_map_rows`: a function from a batch of rows to any number of rows;
- :func:`reduce_groups`: a binary reducer folded over each group in order;
- :func:`aggregate_groups`: an accumulator (create, add, merge, result) whose
  partial results are built per input partition before the shuffle, so a hot
  key sends one accumulator per partition rather than all its rows;
- :func:`aggregate_in_order`: the same for aggregates that depend on the order of rows;
- :func:`process_windows` and :func:`cogroup_windows`: a function over all rows
  of a key and tumbling window (one input, or both sides of a co-group).

Rows come from Arrow, not through Spark's pandas conversion, so whole numbers stay exact beside nulls: such a
column holds Python integers and None.  Timestamps carry their time zone.

The last three hold one group in memory; with a time window the group is
bounded by the rows of one key in one window.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_map(fn: Callable[..., pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """A column function from a pandas function of one or more Series."""
    return F.pandas_udf(fn, return_type)


def python_filter(df: DataFrame, fn: Callable[..., pd.Series], *cols: str) -> DataFrame:
    """Rows for which the pandas predicate over ``cols`` is true (null counts as false)."""
    keep = F.pandas_udf(fn, T.BooleanType())(*[F.col(c) for c in cols])
    return df.where(F.coalesce(keep, F.lit(False)))


def _to_pandas(rows: pa.RecordBatch | pa.Table) -> pd.DataFrame:
    return rows.to_pandas(integer_object_nulls=True)


def _arrow_schema(df: DataFrame, schema: T.StructType | str) -> pa.Schema:
    return df.sparkSession.createDataFrame([], schema).toArrow().schema


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of rows; it may return any number of rows."""
    arrow = _arrow_schema(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pandas(fn(_to_pandas(batch)), arrow, preserve_index=False)
    return df.mapInArrow(run, schema)


def reduce_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  reducer: Callable[[dict, dict], dict]) -> DataFrame:
    """Fold ``reducer`` over each key's rows in ``order``; one row of the input's type per key."""
    def run(group: pa.Table) -> pa.Table:
        rows = group.sort_by([(name, "ascending") for name in order]).to_pylist()
        return pa.Table.from_pylist([reduce(reducer, rows)], schema=group.schema)

    return df.groupBy(*keys).applyInArrow(run, df.schema)


# Accumulators and result rows that a task sends on together.
ROWS_AT_ONCE = 1000


class Accumulator:
    """An incremental aggregate: ``create``, ``add`` a row, ``merge`` two, ``result``."""

    def create(self):
        raise NotImplementedError

    def add(self, acc, row: dict):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def result(self, acc) -> dict:
        raise NotImplementedError


def aggregate_groups(df: DataFrame, keys: Sequence[str], acc: Accumulator,
                     result_schema: T.StructType) -> DataFrame:
    """Aggregate each key with ``acc``; returns the keys and the result fields.

    Accumulators are filled per input partition first and shipped pickled; after
    the shuffle each key merges at most one accumulator per input partition.
    """
    key_list = list(keys)
    key_fields = [df.schema[k] for k in key_list]
    partial_schema = T.StructType(key_fields + [T.StructField("_acc", T.BinaryType())])
    out_schema = T.StructType(key_fields + list(result_schema.fields))

    arrow = _arrow_schema(df, partial_schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                k = tuple(row[c] for c in key_list)
                accs[k] = acc.add(accs[k] if k in accs else acc.create(), row)
        yield pa.RecordBatch.from_pylist(
            [{**dict(zip(key_list, k, strict=True)), "_acc": pickle.dumps(a)} for k, a in accs.items()], schema=arrow)

    def final(group: pd.DataFrame) -> pd.DataFrame:
        merged = reduce(acc.merge, (pickle.loads(b) for b in group["_acc"]))
        key_vals = {c: group[c].iloc[0] for c in key_list}
        return pd.DataFrame([{**key_vals, **acc.result(merged)}], columns=out_schema.fieldNames())

    partials = df.mapInArrow(partial, partial_schema)
    return partials.groupBy(*key_list).applyInPandas(final, out_schema)


def aggregate_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], part: Column, acc: Accumulator,
                       result_schema: T.StructType) -> DataFrame:
    """Aggregate the rows of each key in ``order`` with ``acc``, whose ``result`` gives any number of rows.

    ``part`` is a number that rises along the order.  Rows are added part by part in separate tasks, which
    hold a few accumulators at a time.  The accumulators of a key are then merged, earlier parts on the left, so ``merge`` must be
    associative but need not commute.
    """
    key_list = list(keys)
    key_fields = [df.schema[k] for k in key_list]
    partial_schema = T.StructType([*key_fields, T.StructField("_part", T.LongType()), T.StructField("_acc", T.BinaryType())])
    out_schema = T.StructType([*key_fields, *result_schema.fields])
    partial_arrow, out_arrow = _arrow_schema(df, partial_schema), _arrow_schema(df, out_schema)

    def groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[tuple[tuple, Iterator[dict]]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return groupby(rows, key=lambda row: tuple(row[name] for name in by))

    def in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        while held := list(islice(rows, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(held, schema=schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = ((key, reduce(acc.add, rows, acc.create())) for key, rows in groups(batches, [*key_list, "_part"]))
        return in_batches((dict(zip(partial_schema.names, (*key, pickle.dumps(full)), strict=True))
                           for key, full in filled), partial_arrow)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = ((key, reduce(acc.merge, (pickle.loads(row["_acc"]) for row in rows)))
                  for key, rows in groups(batches, key_list))
        return in_batches(({**dict(zip(key_list, key, strict=True)), **row}
                           for key, whole in merged for row in acc.result(whole)), out_arrow)

    parts = df.withColumn("_part", part.cast("bigint"))
    partials = (parts.repartition(*key_list, "_part").sortWithinPartitions(*key_list, "_part", *order)
                .mapInArrow(partial, partial_schema))
    return (partials.repartition(*key_list).sortWithinPartitions(*key_list, "_part").mapInArrow(final, out_schema))


def _with_window(df: DataFrame, ms_col: str, size_ms: int) -> DataFrame:
    t = F.col(ms_col)
    start = t - F.pmod(t, F.lit(size_ms))
    return (df.where(t.isNotNull()).withColumn("window_start", start)
            .withColumn("window_end", start + F.lit(size_ms)))


def process_windows(df: DataFrame, keys: Sequence[str], ms_col: str, size_ms: int,
                    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str) -> DataFrame:
    """Call ``fn(key, rows)`` once per key and tumbling window; ``key`` ends with the bounds."""
    arrow = _arrow_schema(df, schema)

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return pa.Table.from_pandas(fn(tuple(k.as_py() for k in key), _to_pandas(rows)), arrow, preserve_index=False)

    return _with_window(df, ms_col, size_ms).groupBy(*keys, "window_start", "window_end").applyInArrow(run, schema)


def cogroup_windows(left: DataFrame, right: DataFrame, keys: Sequence[str], ms_col: str,
                    size_ms: int, fn: Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str) -> DataFrame:
    """Call ``fn(key, left_rows, right_rows)`` per key and tumbling window; a side may be empty."""
    lg = _with_window(left, ms_col, size_ms).groupBy(*keys, "window_start")
    rg = _with_window(right, ms_col, size_ms).groupBy(*keys, "window_start")
    arrow = _arrow_schema(left, schema)

    def run(key: tuple[pa.Scalar, ...], left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        found = fn(tuple(k.as_py() for k in key), _to_pandas(left_rows), _to_pandas(right_rows))
        return pa.Table.from_pandas(found, arrow, preserve_index=False)

    return lg.cogroup(rg).applyInArrow(run, schema)
