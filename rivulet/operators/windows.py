"""Time windows over epoch-millisecond columns.

Tumbling and sliding windows use Spark's ``window`` function on an event-time
timestamp, so the same call works on a bounded table and on a stream with a
watermark.  Window bounds come back as epoch milliseconds.  Rows with a null
time fall in no window.

Session windows on bounded tables use :mod:`rivulet.operators.sessions`, which
splits a hot key's rows over time buckets; on streams they use Spark's
``session_window``, whose state is kept per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _duration(ms: int) -> str:
    return f"{int(ms)} milliseconds"


def with_event_time(df: DataFrame, ms_col: str, name: str = "event_time",
                    watermark_ms: int | None = None) -> DataFrame:
    """Add ``name`` = ``ms_col`` as a timestamp and, optionally, a watermark on it.

    On a bounded table the watermark changes nothing; on a stream it bounds the
    state kept for windows and joins and lets append-mode windows fire.
    """
    out = df.withColumn(name, F.timestamp_millis(F.col(ms_col)))
    if watermark_ms is not None:
        out = out.withWatermark(name, _duration(watermark_ms))
    return out


def window_column(time_col: str, size_ms: int, slide_ms: int | None = None,
                  offset_ms: int = 0) -> Column:
    """Spark's window struct for tumbling (no slide) or sliding windows.

    Only the offset modulo the slide changes which windows exist, so it is
    reduced into ``[0, slide)`` before it reaches Spark, which rejects larger ones.
    """
    if size_ms <= 0 or (slide_ms is not None and slide_ms <= 0):
        raise ValueError("window size and slide must be positive")
    slide = size_ms if slide_ms is None else slide_ms
    start = offset_ms % slide
    if slide_ms is None:
        return F.window(time_col, _duration(size_ms), startTime=_duration(start))
    return F.window(time_col, _duration(size_ms), _duration(slide), _duration(start))


def window_bounds_ms(window: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` in epoch ms from a window struct column."""
    return [F.unix_millis(F.col(f"{window}.start")).alias("window_start"),
            F.unix_millis(F.col(f"{window}.end")).alias("window_end")]


def window_aggregate(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                     aggs: Sequence[Column], slide_ms: int | None = None,
                     offset_ms: int = 0) -> DataFrame:
    """Aggregate ``aggs`` per key and window; returns keys, window_start, window_end, aggs.

    Built-in aggregates are merged map-side before the shuffle, so a hot key
    costs one partial row per task and window, not one row per input row.
    """
    grouped = df.groupBy(*keys, window_column(time_col, size_ms, slide_ms, offset_ms).alias("window"))
    out = grouped.agg(*aggs)
    names = [c for c in out.columns if c not in (*keys, "window")]
    return out.select(*keys, *window_bounds_ms("window"), *names)


def window_counts(df: DataFrame, keys: Sequence[str], ms_col: str, size_ms: int,
                  slide_ms: int | None = None, offset_ms: int = 0,
                  watermark_ms: int | None = None, count_name: str = "n") -> DataFrame:
    """Rows per key and window over the epoch-ms column ``ms_col``.

    On a table, sliding windows made of whole slides first count each slide and then add up
    the counts, so rows are not copied into every window that holds them.
    """
    if slide_ms and size_ms % slide_ms == 0 and not df.isStreaming:
        slides = window_counts(df, keys, ms_col, slide_ms, offset_ms=offset_ms, count_name="_n")
        return _add_up_slides(slides, keys, size_ms, slide_ms, count_name)
    timed = with_event_time(df, ms_col, "_time", watermark_ms)
    return window_aggregate(timed, keys, "_time", size_ms,
                            [F.count(F.lit(1)).alias(count_name)], slide_ms, offset_ms)


def _add_up_slides(slides: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int, count_name: str) -> DataFrame:
    """Counts of the sliding windows from those of their slides (keys, window_start, _n).

    The slides of a key are read in order of time.  Each gives the windows that it is the first to fill, with the
    counts of the slides after it that they reach.  So a task sorts slides, a few for each window's size, and never
    holds a table of all its windows.
    """
    in_time = Window.partitionBy(*keys).orderBy("window_start")
    reached = F.collect_list(F.struct("window_start", "_n")).over(in_time.rangeBetween(0, size_ms - slide_ms))
    before = F.lag("window_start").over(in_time)
    first = F.greatest(F.col("window_start") - size_ms, before) + slide_ms
    windows = slides.select(*keys, "window_start", reached.alias("_reached"), first.alias("_first")).select(
        *keys, "_reached", F.explode(F.sequence("_first", "window_start", F.lit(slide_ms).cast("bigint"))).alias("window_start"))
    end = F.col("window_start") + size_ms
    n = F.aggregate("_reached", F.lit(0).cast("bigint"),
                    lambda total, slide: total + F.when(slide["window_start"] < end, slide["_n"]).otherwise(0))
    return windows.select(*keys, "window_start", end.alias("window_end"), n.alias(count_name))


def global_window_counts(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """One endless window per key: the rows of each key, emitted when the input ends."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def stream_session_counts(df: DataFrame, keys: Sequence[str], ms_col: str,
                          gap: int | Column, watermark_ms: int) -> DataFrame:
    """Session counts on a stream with Spark's ``session_window`` and a watermark.

    ``gap`` is a positive number of milliseconds or a column of interval text
    computed per row.
    """
    if isinstance(gap, int) and gap <= 0:
        raise ValueError("session gap must be positive")
    timed = with_event_time(df, ms_col, "_time", watermark_ms)
    gap_col = _duration(gap) if isinstance(gap, int) else gap
    out = timed.groupBy(*keys, F.session_window("_time", gap_col).alias("session")).agg(
        F.count(F.lit(1)).alias("n"))
    return out.select(*keys,
                      F.unix_millis("session.start").alias("session_start"),
                      F.unix_millis("session.end").alias("session_end"), "n")
