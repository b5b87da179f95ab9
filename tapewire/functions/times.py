"""Date and timestamp expressions.

They operate on epoch microseconds, so results are independent of the session time zone.
A naive `datetime` is treated as UTC.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def _since_epoch(dt: datetime, unit: timedelta) -> int:
    return (as_utc(dt) - _EPOCH) // unit


def epoch_micros(dt: datetime) -> int:
    return _since_epoch(dt, MICROSECOND)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a `datetime` to a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def shift(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + offset // MICROSECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def floor_micros(micros: Column, interval: timedelta) -> Column:
    return micros - pmod(micros, lit(interval // MICROSECOND))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `interval`."""
    return timestamp_micros(floor_micros(unix_micros(timestamp), interval))


def ceil_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round `timestamp` up to a multiple of `interval`."""
    return floor_time(shift(timestamp, interval - MICROSECOND), interval)


def next_flush(arrival_time: Column | str, interval: timedelta) -> Column:
    """Return a record's flush time: the first multiple of `interval` strictly after `arrival_time`."""
    return shift(floor_time(arrival_time, interval), interval)


def time_sequence(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Return an array of timestamps from `start` to `end` inclusive. Requires `start <= end`."""
    micros_sequence = sequence(
        unix_micros(start), unix_micros(end), lit(step // MICROSECOND)
    )
    return transform(micros_sequence, lambda micros: timestamp_micros(micros))


def bar_start(timestamp: Column | str, minutes: int) -> Column:
    """Return the start of the bar containing `timestamp`. Bars restart every hour, regardless of size."""
    micros = unix_micros(timestamp)
    micros_of_hour = pmod(micros, lit(HOUR // MICROSECOND))
    return timestamp_micros(micros - micros_of_hour % (minutes * MINUTE // MICROSECOND))


def bar_start_of(dt: datetime, minutes: int) -> datetime:
    """Compute `bar_start` for a Python `datetime`."""
    dt = as_utc(dt)
    return dt.replace(minute=dt.minute // minutes * minutes, second=0, microsecond=0)


def utc_date(timestamp: Column | str) -> Column:
    midnight = floor_micros(unix_micros(timestamp), DAY)
    return date_from_unix_date(call_function("div", midnight, lit(DAY // MICROSECOND)))


def utc_clock(timestamp: Column | str) -> list[Column]:
    """Extract the UTC hour, minute and second as integers."""
    return [
        call_function(
            "div",
            pmod(unix_micros(timestamp), lit(period // MICROSECOND)),
            lit(unit // MICROSECOND),
        )
        for period, unit in ((DAY, HOUR), (HOUR, MINUTE), (MINUTE, SECOND))
    ]


def timestamp_on_date(date: Column | str, offset: timedelta) -> Column:
    """Return the timestamp at `offset` after midnight UTC on `date`."""
    midnight = unix_date(date).cast("bigint") * (DAY // MICROSECOND)
    return timestamp_micros(midnight + offset // MICROSECOND)


def _from_epoch(epoch_value: Column, unit: timedelta) -> Column:
    in_range = epoch_value.between(
        _since_epoch(datetime.min, unit), _since_epoch(datetime.max, unit)
    )
    return when(
        in_range & (epoch_value != 0),
        timestamp_micros(epoch_value * (unit // MICROSECOND)),
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert a trade's epoch milliseconds to a timestamp.

    Returns null for zero (the feeds' sentinel for "unknown") and for years outside 1-9999.
    """
    return _from_epoch(millis, timedelta(milliseconds=1))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert an article's epoch seconds to a timestamp, with the same null rules as `from_epoch_millis`."""
    return _from_epoch(seconds, SECOND)
