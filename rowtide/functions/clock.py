"""Time zone-independent arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``unix_millis`` and similar functions convert a ``timestamp_ntz`` through the
session time zone, which shifts wall-clock times that fall in a daylight saving gap. Interval
arithmetic does not, so this module uses it throughout.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Inclusive epoch millisecond bounds of the years 0001 to 9999.
_MIN_MILLIS = -62_135_596_800_000
_MAX_MILLIS = 253_402_300_799_999
_EPOCH = datetime(1970, 1, 1)
# Above this count, time ranges are merged into a single covering range.
_MAX_SPANS = 64


def wall_clock(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    if moment.tzinfo is not None:
        raise ValueError(
            f"Expected a wall-clock time without a zone, got {moment.isoformat()}"
        )
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr("INTERVAL '1' SECOND") * count


def _interval_since_year_one(time: Column) -> Column:
    """Return a non-negative interval, so truncating casts round down even before 1970."""
    return time - wall_clock(datetime.min)


def floor_second(time: Column) -> Column:
    """Truncate ``time`` to the second."""
    return wall_clock(datetime.min) + seconds(
        _interval_since_year_one(time).cast("long")
    )


def floor_hour(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return wall_clock(datetime.min) + _interval_since_year_one(time).cast(
        "interval hour"
    )


def week_start(time: Column) -> Column:
    """Return the Monday on or before the date of ``time``."""
    return F.trunc(time.cast("date"), "week")


def epoch_seconds(time: Column) -> Column:
    """Convert ``time`` to whole epoch seconds, treating it as UTC."""
    return _interval_since_year_one(time).cast("long") + _MIN_MILLIS // 1000


def interval_to_millis(duration: Column) -> Column:
    """Convert an interval to milliseconds, rounding down."""
    return F.floor(duration.cast("decimal(18,6)") * 1000).cast("long")


def epoch_millis(time: Column) -> Column:
    """Convert ``time`` to whole epoch milliseconds, treating it as UTC."""
    return interval_to_millis(time - wall_clock(_EPOCH))


def from_epoch_millis(millis: Column) -> Column:
    """Invert :func:`epoch_millis`, returning null outside the years 0001 to 9999."""
    valid_millis = F.when(millis.between(_MIN_MILLIS, _MAX_MILLIS), millis)
    return wall_clock(_EPOCH) + F.expr("INTERVAL '0.001' SECOND") * valid_millis


def epoch_micros(time: Column) -> Column:
    """Convert ``time`` to epoch microseconds, treating it as UTC."""
    return ((time - wall_clock(_EPOCH)).cast("decimal(18,6)") * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Invert :func:`epoch_micros`, returning null outside the years 0001 to 9999."""
    valid_micros = F.when(
        micros.between(_MIN_MILLIS * 1000, _MAX_MILLIS * 1000 + 999), micros
    )
    return wall_clock(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * valid_micros


def time_range_filter(
    time: Column, ranges: Sequence[tuple[datetime, datetime]]
) -> Column:
    """Build a Parquet pushdown filter covering the inclusive ranges. It may match extra rows."""
    if len(ranges) > _MAX_SPANS:
        ranges = [(min(start for start, _ in ranges), max(end for _, end in ranges))]
    return reduce(
        or_, (time.between(*map(wall_clock, bounds)) for bounds in ranges), F.lit(False)
    )


def to_utc_ntz(instant: Column) -> Column:
    """Convert ``instant`` to a UTC ``timestamp_ntz`` with millisecond precision."""
    return from_epoch_millis(F.unix_millis(instant))
