"""Time-bounded joins of two inputs: window joins, interval joins, co-groups, as-of lookups.

None of them compares all rows of a key with each other.  A window join adds
the window to the equi-join key, and leaves out left rows that cannot have a
partner before it shuffles them.  An interval join buckets the right side by
time and sends each left row only to the (at most two) buckets its interval
reaches, so a hot key is split by time and the range test runs only on rows
that are already close.  The latest-before lookup is a running maximum over the
union of both sides, computed per key and time bucket.

On streams, name the watermarked timestamp of both sides as ``event_time``: the
joins then let Spark drop stored rows that can no longer find a partner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.running import (
    DEFAULT_BUCKET_MS,
    collapse_copies,
    expand_copies,
    prefix_aggregate,
    time_buckets,
)
from rivulet.operators.windows import window_column

# Bits that mark which values one side of a join has: at most 32 MB, however many rows there are.
MARK_BITS = 1 << 28
# Types whose equal values always have the same hash.
HASHED_ALIKE = ("string", "int", "bigint")


def with_likely_partner(rows: DataFrame, others: DataFrame, on: Sequence[str], others_on: Sequence[str]) -> DataFrame:
    """``rows`` without nearly all of those whose ``on`` no row of ``others`` has in ``others_on``.

    The hash of each value tuple of ``others`` sets one of MARK_BITS bits.  A row whose bit is not set has no partner
    and is left out where it is read.  A few others stay by chance, so a join has to follow.
    """
    def place(cols: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*cols), F.lit(MARK_BITS))

    # 64 bits are a number, and 16 numbers an array
    bit, word = F.col("_place").bitwiseAND(63).cast("int"), F.shiftright("_place", 6).bitwiseAND(15).cast("int")
    part = F.shiftright("_place", 10).alias("_part")
    one_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = others.select(place(others_on).alias("_place")).groupBy(part).agg(
        F.array(*[F.coalesce(F.bit_or(F.when(word == i, one_bit)), F.lit(0)) for i in range(16)]).alias("_marks"))
    placed = rows.withColumn("_place", place(on)).withColumn("_part", part)
    return placed.join(F.broadcast(marks), "_part").where(F.getbit(F.col("_marks")[word], bit) == 1).drop(
        "_place", "_part", "_marks")


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                left_ms: str, right_ms: str, size_ms: int, event_time: str | None = None) -> DataFrame:
    """Inner join of rows with equal keys whose times fall in the same tumbling window.

    Returns both inputs' columns (aliased ``l`` and ``r``) plus ``window_start``.
    Null keys and null times never pair.  On tables, give the larger input as ``left``:
    its rows without a partner are mostly left out before the shuffle.
    """
    if size_ms <= 0:
        raise ValueError("window size must be positive")

    def window(ms: str) -> Column:
        # only Spark's own window column carries the watermark on to the stored rows
        return window_column(event_time, size_ms) if event_time else F.col(ms) - F.pmod(F.col(ms), F.lit(size_ms))

    lw, rw = left.withColumn("_w", window(left_ms)), right.withColumn("_w", window(right_ms))
    on, right_on = [left_key, "_w"], [right_key, "_w"]
    types = [df.select(*cols).dtypes for df, cols in ((lw, on), (rw, right_on))]
    alike = all(a == b and a in HASHED_ALIKE for (_, a), (_, b) in zip(*types))
    if alike and not (left.isStreaming or right.isStreaming):
        lw = with_likely_partner(lw, rw, on, right_on)
    lw, rw = lw.alias("l"), rw.alias("r")
    cond = (F.col(f"l.{left_key}") == F.col(f"r.{right_key}")) & (F.col("l._w") == F.col("r._w"))
    start = F.unix_millis(F.col("l._w.start")) if event_time else F.col("l._w")
    return lw.join(rw, cond, "inner").withColumn("window_start", start)


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ms: str, right_ms: str, lower_ms: int, upper_ms: int,
                  lower_inclusive: bool = True, upper_inclusive: bool = True,
                  event_time: str | None = None) -> DataFrame:
    """Inner join on equal keys with ``left + lower <= right <= left + upper``.

    Either bound can be made exclusive.  Returns both inputs aliased ``l`` and
    ``r``.  Null keys and times never pair.
    """
    if lower_ms > upper_ms:
        raise ValueError("lower bound above upper bound")
    width = max(upper_ms - lower_ms, 1)
    lt, rt = F.col(left_ms), F.col(right_ms)

    def bucket(c: Column) -> Column:
        return c - F.pmod(c, F.lit(width))

    lb = left.withColumn(
        "_b", F.explode(F.sequence(bucket(lt + F.lit(lower_ms)), bucket(lt + F.lit(upper_ms)),
                                   F.lit(width).cast("bigint")))).alias("l")
    rb = right.where(rt.isNotNull()).withColumn("_b", bucket(rt)).alias("r")
    lo = F.col(f"l.{left_ms}") + F.lit(lower_ms)
    hi = F.col(f"l.{left_ms}") + F.lit(upper_ms)
    r_t = F.col(f"r.{right_ms}")
    cond = ((F.col(f"l.{left_key}") == F.col(f"r.{right_key}"))
            & (F.col("l._b") == F.col("r._b"))
            & ((r_t >= lo) if lower_inclusive else (r_t > lo))
            & ((r_t <= hi) if upper_inclusive else (r_t < hi)))
    if event_time:  # the same range on the watermarked times, from which Spark knows how long to store a row
        l_time, r_time = F.col(f"l.{event_time}"), F.col(f"r.{event_time}")
        cond &= ((r_time >= l_time + F.expr(f"INTERVAL '{lower_ms}' MILLISECONDS"))
                 & (r_time <= l_time + F.expr(f"INTERVAL '{upper_ms}' MILLISECONDS")))
    return lb.join(rb, cond, "inner")


def cogroup_ids(left: DataFrame, right: DataFrame, key: str, ms_col: str, size_ms: int,
                left_id: str, right_id: str) -> DataFrame:
    """Co-group two inputs by key and tumbling window, keeping groups with one side empty.

    Both sides are tagged and grouped in one shuffle.  A null key is a group of
    its own on each side, so null groups of the two sides stay apart.  Returns
    key, window_start, window_end, n_left, n_right and the sorted id lists.
    """
    def tagged(df: DataFrame, side: int, id_col: str) -> DataFrame:
        t = F.col(ms_col)
        return df.where(t.isNotNull()).select(
            F.col(key).alias(key),
            (t - F.pmod(t, F.lit(size_ms))).alias("window_start"),
            F.lit(side).alias("_side"),
            F.col(id_col).alias("_id"))

    both = tagged(left, 1, left_id).unionByName(tagged(right, 2, right_id))
    null_side = F.when(F.col(key).isNull(), F.col("_side")).otherwise(F.lit(0))
    grouped = both.groupBy(key, "window_start", null_side.alias("_null_side")).agg(
        F.count(F.when(F.col("_side") == 1, True)).alias("n_left"),
        F.count(F.when(F.col("_side") == 2, True)).alias("n_right"),
        F.array_sort(F.collect_list(F.when(F.col("_side") == 1, F.col("_id")))).alias("left_ids"),
        F.array_sort(F.collect_list(F.when(F.col("_side") == 2, F.col("_id")))).alias("right_ids"))
    return grouped.select(key, "window_start",
                          (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                          "n_left", "n_right", "left_ids", "right_ids")


def latest_before(probes: DataFrame, candidates: DataFrame, keys: Sequence[str], ms_col: str,
                  value: Column, probe_first: bool = False,
                  bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """For each probe row, the largest ``value`` among candidates of its key at or before it.

    ``probes`` and ``candidates`` share the key columns and the time ``ms_col``;
    ``value`` is a column of ``candidates``, usually a struct led by the time so
    that the largest value is the latest candidate.  At equal times candidates
    count as earlier, unless ``probe_first``.  Adds ``latest`` to the probes
    (null when there is none, or when the probe has no time).
    """
    # the time is a column of both sides already
    others = [c for c in probes.columns if c != ms_col]
    probe_type = T.StructType([probes.schema[c] for c in others])
    is_probe = 0 if probe_first else 1
    value_type = candidates.select(value.alias("_v")).schema["_v"].dataType
    cand = candidates.where(F.col(ms_col).isNotNull()).select(
        *keys, F.col(ms_col).alias("_t"), F.lit(1 - is_probe).alias("_o"),
        value.alias("_v"), F.lit(None).cast(probe_type).alias("_probe"))
    prob = probes.where(F.col(ms_col).isNotNull()).select(
        *keys, F.col(ms_col).alias("_t"), F.lit(is_probe).alias("_o"),
        F.lit(None).cast(value_type).alias("_v"),
        F.struct(*[F.col(c) for c in others]).alias("_probe"))
    both = time_buckets(cand.unionByName(prob), keys, "_t", bucket_ms)
    # Copies never change a maximum: scan each group of equal rows once, then restore
    # one output row per probe row.
    collapsed = collapse_copies(both, ["_t", "_o", "_v", "_probe"])
    scanned = prefix_aggregate(collapsed, keys, [F.col("_t"), F.col("_o")], "_t",
                               {"latest": ("max", F.col("_v"))}, bucket_ms=bucket_ms)
    found = expand_copies(scanned.where(F.col("_o") == is_probe)).select(
        *[F.col("_t").alias(c) if c == ms_col else F.col(f"_probe.{c}") for c in probes.columns],
        "latest")
    untimed = probes.where(F.col(ms_col).isNull()).withColumn("latest", F.lit(None).cast(value_type))
    return found.unionByName(untimed)
