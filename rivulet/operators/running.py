"""Running (prefix) aggregates per key in a given order, safe for hot keys.

A running count or maximum per key is usually written as a window function
partitioned by the key.  That puts every row of a key into one task, and one
key may hold a third of all rows.  Here the rows are split by key *and* by a
time bucket of the ordering column:

1. inside each (key, bucket) a window function gives the running value;
2. a small table with one row per (key, bucket) gives, through a window over
   buckets, the combined value of all earlier buckets of the key;
3. the two are joined on (key, bucket) and combined.

Steps 1 and 2 read one shuffle of the rows.  It is sorted by a hash of key and bucket first,
as Spark compares whole numbers much faster than keys of text.

Step 2 has one row per key and bucket, so its size is bounded by the time span
over the bucket width, not by the data.  Counts and sums add, maxima and minima
take the larger or smaller value; all are associative, so the result equals the
one-task window function exactly.

Without a key there is only one carry table for all rows; ``carry_span`` splits it over
spans of buckets and carries between the spans in the same way.

Identical copies of a row can be collapsed into one weighted row before the shuffle and
expanded again after the scan (:func:`collapse_copies`, :func:`expand_copies`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from rivulet.operators.transforms import count_up

DEFAULT_BUCKET_MS = 600_000
# Column with the number of copies that a collapsed row stands for.
COPIES = "_copies"

_LOCAL = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}
_CARRY = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, before: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(before, F.lit(0)) + local
    if kind == "sum":
        return F.when(before.isNull(), local).when(local.isNull(), before).otherwise(before + local)
    if kind == "max":
        return F.greatest(before, local)
    return F.least(before, local)


def key_struct(keys: Sequence[str]) -> Column:
    """One non-null grouping value per key tuple; a null key is a group of its own."""
    return F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)


def time_buckets(df: DataFrame, keys: Sequence[str], time_col: str,
                 bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``_k`` (the key) and ``_b``, the time bucket of the row; both are structs, so never null."""
    t = F.col(time_col)
    return (df.withColumn("_k", key_struct(keys))
            .withColumn("_b", F.struct((t - F.pmod(t, F.lit(bucket_ms))).alias("start"))))


def _carry(totals: DataFrame, kinds: Mapping[str, str], span_ms: int | None) -> DataFrame:
    """Per (key, bucket) the combined totals ``_bef_*`` of the key's earlier buckets.

    With ``span_ms`` the buckets of one span are combined first, then the spans.
    """
    def earlier(df: DataFrame, part: list[str], order: str, prefix: str) -> DataFrame:
        df = df.withColumn("_p", F.xxhash64(*part))
        window = Window.partitionBy("_p", *part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for name, kind in kinds.items():
            df = df.withColumn(f"{prefix}_{name}", _CARRY[kind](f"_tot_{name}").over(window))
        return df.drop("_p", *[f"_tot_{name}" for name in kinds])

    if span_ms is None:
        return earlier(totals, ["_k"], "_b", "_bef")
    start = F.col("_b.start")
    totals = totals.withColumn("_s", F.struct((start - F.pmod(start, F.lit(span_ms))).alias("start")))
    spans = totals.groupBy("_k", "_s").agg(
        *[_CARRY[kind](f"_tot_{name}").alias(f"_tot_{name}") for name, kind in kinds.items()])
    out = earlier(totals, ["_k", "_s"], "_b", "_in_span").join(
        earlier(spans, ["_k"], "_s", "_spans"), ["_k", "_s"])
    for name, kind in kinds.items():
        out = out.withColumn(f"_bef_{name}", _combine("sum" if kind == "count" else kind,
                                                      F.col(f"_spans_{name}"), F.col(f"_in_span_{name}")))
    return out.drop("_s", *[f"{p}_{name}" for p in ("_spans", "_in_span") for name in kinds])


def prefix_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     bucket_col: str, specs: Mapping[str, tuple[str, Column]],
                     inclusive: bool = True, bucket_ms: int = DEFAULT_BUCKET_MS,
                     carry_span: int | None = None) -> DataFrame:
    """Add one running aggregate column per entry of ``specs``.

    ``specs`` maps an output name to ``(kind, expression)`` with kind ``count``,
    ``sum``, ``max`` or ``min``.  Rows are ordered per key by ``order``, whose
    first column must rise with the non-null bucketing column ``bucket_col``.
    With ``inclusive`` the current row takes part, otherwise only earlier rows.
    ``carry_span`` is the number of buckets whose carry is computed together;
    by default that is all buckets of a key.
    """
    if bucket_ms <= 0 or (carry_span is not None and carry_span <= 0):
        raise ValueError("bucket width and carry span must be positive")
    for kind, _ in specs.values():
        if kind not in _LOCAL:
            raise ValueError(f"unsupported running aggregate: {kind}")

    staged = df if {"_k", "_b"} <= set(df.columns) else time_buckets(df, keys, bucket_col, bucket_ms)
    place = ["_h", "_k", "_b"]
    hashed = F.xxhash64("_k", "_b")
    staged = staged.repartition(hashed, "_k", "_b").withColumn("_h", hashed)
    every_column = _reference(staged)
    for name, (_, expr) in specs.items():
        staged = staged.withColumn(f"_in_{name}", expr)

    local_frame = (Window.partitionBy(*place).orderBy(*order)
                   .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = staged
    for name, (kind, _) in specs.items():
        local = local.withColumn(f"_loc_{name}", _LOCAL[kind](f"_in_{name}").over(local_frame))

    totals = staged.groupBy(*place).agg(every_column.alias("_any"), *[
        _LOCAL[kind](f"_in_{name}").alias(f"_tot_{name}") for name, (kind, _) in specs.items()])
    totals = totals.where(F.col("_any").isNotNull()).drop("_any")
    carry = _carry(totals, {name: kind for name, (kind, _) in specs.items()},
                   carry_span and carry_span * bucket_ms)

    joined = local.join(carry, place, "left")
    for name, (kind, _) in specs.items():
        joined = joined.withColumn(name, _combine(kind, F.col(f"_bef_{name}"), F.col(f"_loc_{name}")))
    return joined.drop(*place, *[f"_{p}_{n}" for n in specs for p in ("in", "loc", "bef")])


def _reference(rows: DataFrame) -> Column:
    """An aggregate, never null, that needs every column of ``rows``.

    Spark leaves unused columns out of a branch, and would then shuffle the rows once more for it
    instead of sharing the shuffle of the other branch.
    """
    hashed = [f.name for f in rows.schema if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    return F.max(F.xxhash64(*hashed))


def with_rows_counted(grouped: GroupedData, rows: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate ``aggs`` over collapsed ``rows`` in a way that also needs their number of copies.

    Copies cannot change a maximum, so Spark would leave their count out of this branch only,
    and then read and shuffle the input a second time instead of sharing it.
    """
    if COPIES not in rows.columns:
        return grouped.agg(*aggs)
    return grouped.agg(*aggs, F.sum(COPIES).alias("_rows")).where(F.col("_rows") > 0).drop("_rows")


def collapse_copies(bucketed: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Collapse rows equal in ``cols`` into one row with their number in ``_copies``.

    ``bucketed`` carries the columns of :func:`time_buckets`.  Copies are merged
    before they are shuffled, so a group of them, however large, sends one row
    per task.  ``cols`` must include the key and order columns of the scan that follows.
    """
    return bucketed.groupBy("_k", "_b", *cols).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, positions: Sequence[str] = ()) -> DataFrame:
    """One row per copy again after a scan over collapsed rows.

    Each ``positions`` column holds an inclusive running count that already
    includes all copies of its row (a running sum of ``_copies``); copy ``j`` of
    ``w`` gets ``count - w + j``, as if the copies had been scanned one by one.
    """
    out = count_up(df, F.col(COPIES), "_j")
    for c in positions:
        out = out.withColumn(c, F.col(c) - F.col(COPIES) + F.col("_j"))
    return out.drop("_j", COPIES)


def after_earlier(weighted: DataFrame, keys: Sequence[str], earlier: DataFrame, total: str) -> DataFrame:
    """``weighted`` rows with one more row per key that stands for ``total`` rows before all of them.

    ``weighted`` carries the columns of :func:`time_buckets` and COPIES.  A running sum of COPIES then goes on from the
    totals of ``earlier``.  The added rows have ``_earlier`` true and nulls in other columns; drop them after the scan.
    """
    before_all = F.struct(F.lit(None).cast("bigint").alias("start"))
    rows = earlier.select(*keys, F.col(total).alias(COPIES), F.lit(True).alias("_earlier"),
                          key_struct(keys).alias("_k"), before_all.alias("_b"))
    return weighted.unionByName(rows, allowMissingColumns=True)


def running_count_of_copies(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                            bucket_col: str, name: str = "n",
                            bucket_ms: int = DEFAULT_BUCKET_MS,
                            maxima: Sequence[str] = ()) -> DataFrame:
    """:func:`running_count` over the columns of ``df``, whose equal rows are copies.

    Copies are collapsed before the scan and expanded after it, so a group of
    copies, however large, is scanned as one row.  ``maxima`` columns also get
    an inclusive running maximum, named ``max_<column>``.
    """
    cols = list(df.columns)
    collapsed = collapse_copies(time_buckets(df, keys, bucket_col, bucket_ms), cols)
    specs = {name: ("sum", F.col(COPIES))}
    specs.update({f"max_{c}": ("max", F.col(c)) for c in maxima})
    scanned = prefix_aggregate(collapsed, keys, order, bucket_col, specs, bucket_ms=bucket_ms)
    return expand_copies(scanned, [name])


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  bucket_col: str, name: str = "n",
                  bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``name``: the 1-based position of each row among its key's rows in ``order``."""
    return prefix_aggregate(df, keys, order, bucket_col, {name: ("count", F.lit(1))},
                            bucket_ms=bucket_ms)
