"""Time buckets, window labels and the text form of click events.

Times are epoch milliseconds in ``bigint`` columns.  Text renderings are built
from the milliseconds with fixed UTC arithmetic, so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shown for a missing value inside rendered text, as Java string concatenation prints it.
NULL_TEXT = "null"

# Pattern of the rendered event time; the zone is always UTC, shown as +0000.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shown(c: Column | str) -> Column:
    """A value as text inside a rendered line: ``null`` when missing."""
    return F.coalesce(_col(c).cast("string"), F.lit(NULL_TEXT))


def bucket_start(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ms``, shifted by ``offset_ms``.

    ``t - ((t - offset) mod size)`` with the modulus in ``[0, size)``, so times
    floor downwards on both sides of zero.  A null time gives null.
    """
    if size_ms <= 0:
        raise ValueError("window size must be positive")
    t = _col(ms)
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def utc_text(ms: Column | str) -> Column:
    """``ms`` as UTC wall-clock text ``yyyy-MM-dd'T'HH:mm:ss.SSS+0000``."""
    seconds = (_col(ms).cast("decimal(20,0)") / F.lit(1000)).cast("decimal(18,3)")
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.concat(F.date_format(wall, EVENT_TIME_PATTERN), F.lit("+0000"))


def event_text(user: Column | str, url: Column | str, ms: Column | str) -> Column:
    """The text of an event record: user, url, epoch ms and the time in UTC."""
    return F.concat(
        F.lit("Event{user='"), shown(user),
        F.lit("', url='"), shown(url),
        F.lit("', timestamp="), shown(ms),
        F.lit(" 日期="), utc_text(ms),
        F.lit("}"),
    )


def window_bounds_label(start_ms: Column | str, end_ms: Column | str, key: Column | str) -> Column:
    """``[ start----end  ]key``: a window's bounds followed by its key."""
    return F.concat(F.lit("[ "), shown(start_ms), F.lit("----"), shown(end_ms),
                    F.lit("  ]"), shown(key))


def window_report(key: Column | str, start_ms: Column | str, end_ms: Column | str,
                  count: Column | str) -> Column:
    """``key:<k> window:TimeWindow{start=<s>, end=<e>}   count:<n>``."""
    return F.concat(F.lit("key:"), shown(key),
                    F.lit(" window:TimeWindow{start="), shown(start_ms),
                    F.lit(", end="), shown(end_ms),
                    F.lit("}   count:"), shown(count))
