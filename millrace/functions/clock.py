"""Timestamp arithmetic, time zone conversion and formatting.

All functions operate on epoch microseconds, so durations are elapsed time and results are
independent of the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    replace,
    rint,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
)

from millrace.functions.columns import ColumnOrName, as_column

LOCAL_ZONE = "Europe/Berlin"

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def shift(
    timestamp: ColumnOrName, duration: timedelta, multiplier: ColumnOrName | None = None
) -> Column:
    """Shift a timestamp by ``duration``, optionally scaled by an integer ``multiplier``."""
    offset_micros = (
        to_micros(duration)
        if multiplier is None
        else as_column(multiplier).cast("long") * to_micros(duration)
    )
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def interval_index(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the number of whole intervals from the epoch to the timestamp."""
    return _floor_divide(unix_micros(timestamp), to_micros(interval))


def interval_start(index: ColumnOrName, interval: timedelta) -> Column:
    """Return the start timestamp of the interval at ``index``."""
    return timestamp_micros(as_column(index) * to_micros(interval))


def floor_to(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(interval)))


def ceil_to(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``interval``; exact multiples are unchanged."""
    return floor_to(shift(timestamp, interval - MICROSECOND), interval)


def round_to(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp to the nearest multiple of ``interval``; ties round up."""
    return floor_to(shift(timestamp, interval / 2), interval)


def round_to_even(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp to the nearest multiple of ``interval``; ties round to the even multiple."""
    intervals_past_even = pmod(
        unix_micros(timestamp), to_micros(2 * interval)
    ) / to_micros(interval)
    return shift(floor_to(timestamp, 2 * interval), interval, rint(intervals_past_even))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta = HOUR) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of units."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def elapsed_rounded(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` rounded to whole units; ties round toward positive infinity."""
    return _floor_divide(
        unix_micros(end) - unix_micros(start) + to_micros(unit / 2), to_micros(unit)
    )


def to_timestamp_ntz_in_zone(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    wall_clock_micros = unix_micros(from_utc_timestamp(timestamp, zone))
    return timestamp_add(
        "MICROSECOND", wall_clock_micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def local_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in the local time zone."""
    return to_timestamp_ntz_in_zone(timestamp).cast("date")


def local_hour(timestamp: ColumnOrName) -> Column:
    """Return the local hour of the day, 0 to 23."""
    return F.hour(to_timestamp_ntz_in_zone(timestamp))


def at_local_hour(date: ColumnOrName, hour: int) -> Column:
    """Return the timestamp for the start of ``hour`` on ``date`` in the local time zone."""
    midnight = interval_start(unix_date(date), DAY)
    return to_utc_timestamp(shift(midnight, hour * HOUR), LOCAL_ZONE)


def format_local(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as local time without a UTC offset, e.g. ``2024-01-05T09:07:00``."""
    return _format_iso(to_timestamp_ntz_in_zone(timestamp))


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as UTC, e.g. ``2024-01-05T08:07:00+00:00``, with fractional seconds only if nonzero."""
    return concat(
        _format_iso(to_timestamp_ntz_in_zone(timestamp, "UTC")), lit("+00:00")
    )


def format_with_offset(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as local time with its UTC offset, e.g. ``2024-01-05T09:07:00+01:00``."""
    offset_micros = unix_micros(
        from_utc_timestamp(timestamp, LOCAL_ZONE)
    ) - unix_micros(timestamp)
    offset_hours = (offset_micros / to_micros(HOUR)).cast("int").cast("string")
    return concat(
        format_local(timestamp), lit("+"), lpad(offset_hours, 2, "0"), lit(":00")
    )


def _format_iso(timestamp_ntz: Column) -> Column:
    return replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))


def _floor_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value - pmod(value, divisor), lit(divisor))
