"""Keyed running state for operators whose output follows each input row on streams.

Spark's streaming aggregations emit once per key and micro-batch, not once per
input row, and streams reject ordered window frames.  These operators keep a
small state per key in Spark's state store with ``applyInPandasWithState``:

- ``running_count_stream``: every row with its running position in its key;
- ``every_n_stream``: a count trigger that emits each full group of ``n`` rows
  of a key (first and last id), keeping only the open group's count and first id;
- ``latest_state_stream``: rows of one side set a per-key value, rows of the
  other side read the latest value set at or before them.

Within a micro-batch a key's rows are sorted by the given order; across
batches the order of arrival of the batches is the order of the rows.  The
state of a key is a few numbers, whatever the number of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


def _plain(value, field: T.StructField):
    """A pandas cell as the plain Python value Spark's state store expects for ``field``."""
    if value is None or (not isinstance(value, (str, bytes)) and pd.isna(value)):
        return None
    if hasattr(value, "item"):
        value = value.item()
    if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int(value)
    return value


def running_count_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                         count_name: str = "n") -> DataFrame:
    """Every row of a stream with its running count among rows of its key."""
    key_list, order_list = list(keys), list(order)
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(count_name, T.LongType())])
    state_schema = T.StructType([T.StructField("seen", T.LongType())])

    def step(key, chunks, state):
        seen = state.get[0] if state.exists else 0
        batch = pd.concat(list(chunks), ignore_index=True)
        batch = batch.sort_values(order_list, kind="stable").reset_index(drop=True)
        batch[count_name] = range(seen + 1, seen + 1 + len(batch))
        state.update((int(seen + len(batch)),))
        yield batch

    return df.groupBy(*key_list).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def every_n_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str,
                   n: int) -> DataFrame:
    """Fire one row per full group of ``n`` consecutive rows of a key.

    Output: the keys, ``group_index``, ``first_id``, ``last_id`` and ``n``.  A
    partial group waits in state for the rows of later micro-batches.
    """
    if n <= 0:
        raise ValueError("the group size must be positive")
    key_list, order_list = list(keys), list(order)
    out_schema = T.StructType([df.schema[k] for k in key_list] + [
        T.StructField("group_index", T.LongType()), T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()), T.StructField("n", T.LongType())])
    state_schema = T.StructType([T.StructField("seen", T.LongType()),
                                 T.StructField("first_id", T.LongType())])

    def step(key, chunks, state):
        seen, first = state.get if state.exists else (0, None)
        batch = pd.concat(list(chunks), ignore_index=True).sort_values(order_list, kind="stable")
        fired = []
        for rid in batch[id_col]:
            if seen % n == 0:
                first = int(rid)
            seen += 1
            if seen % n == 0:
                fired.append((*key, seen // n - 1, first, int(rid), n))
        state.update((int(seen), None if first is None else int(first)))
        yield pd.DataFrame(fired, columns=out_schema.fieldNames())

    return df.groupBy(*key_list).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def latest_state_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str], side_col: str,
                        setter_side: int, value_cols: Sequence[str], out_cols: Sequence[str],
                        tiebreak: Sequence[str] = ()) -> DataFrame:
    """Rows of ``setter_side`` set the key's state to their ``value_cols``; other rows read it.

    Input rows of both sides share ``keys``, the ``order`` columns and a
    ``side_col``.  At equal ``order`` values setters come first, then rows
    follow ``tiebreak``.  Output: one row per reading row with its ``out_cols``
    and the values last set (null before any).  A null key never reads a value.
    """
    key_list, order_list, values = list(keys), list(order), list(value_cols)
    tie_list = list(tiebreak)
    value_fields = [df.schema[c] for c in values]
    out_schema = T.StructType([df.schema[c] for c in out_cols] + value_fields)
    state_schema = T.StructType(value_fields)

    def step(key, chunks, state):
        current = list(state.get) if state.exists else [None] * len(values)
        batch = pd.concat(list(chunks), ignore_index=True)
        batch["_reader"] = (batch[side_col] != setter_side).astype(int)
        batch = batch.sort_values(order_list + ["_reader"] + tie_list, kind="stable")
        rows = []
        for rec in batch.to_dict("records"):
            if rec[side_col] == setter_side:
                current = [rec[c] for c in values]
            else:
                seen = current if all(k is not None for k in key) else [None] * len(values)
                rows.append([rec[c] for c in out_cols] + seen)
        state.update(tuple(_plain(v, f) for v, f in zip(current, value_fields)))
        yield pd.DataFrame(rows, columns=out_schema.fieldNames())

    return df.groupBy(*key_list).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
