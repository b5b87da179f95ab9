"""Exchange calendar in New York local time, Monday to Friday. Holidays are not modeled."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    floor,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    to_utc_timestamp,
    unix_micros,
    weekday,
    when,
)

from tapewire.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    micros_between,
    timestamp_on_date,
    utc_date,
)

EXCHANGE_TIMEZONE = "America/New_York"

# Trading session boundaries, as wall-clock offsets from midnight.
PRE_MARKET_OPEN = timedelta(hours=4)
MARKET_OPEN = timedelta(hours=9, minutes=30)
MARKET_CLOSE = timedelta(hours=16)
POST_MARKET_CLOSE = timedelta(hours=20)


def local_date(timestamp: Column | str) -> Column:
    return utc_date(from_utc_timestamp(timestamp, EXCHANGE_TIMEZONE))


def local_minute(timestamp: Column | str) -> Column:
    """Return the wall-clock minute of the day in the exchange's time zone."""
    micros_of_day = pmod(
        unix_micros(from_utc_timestamp(timestamp, EXCHANGE_TIMEZONE)),
        lit(DAY // MICROSECOND),
    )
    return floor(micros_of_day / (MINUTE // MICROSECOND)).cast("int")


def is_weekday(date: Column | str) -> Column:
    return weekday(date) < 5


def session_name(timestamp: Column | str) -> Column:
    """Return the trading session: `pre`, `regular`, `post` or `closed`. Start times are inclusive."""
    minute = local_minute(timestamp)
    return (
        when(
            ~is_weekday(local_date(timestamp)) | (minute < PRE_MARKET_OPEN // MINUTE),
            "closed",
        )
        .when(minute < MARKET_OPEN // MINUTE, "pre")
        .when(minute < MARKET_CLOSE // MINUTE, "regular")
        .when(minute < POST_MARKET_CLOSE // MINUTE, "post")
        .otherwise("closed")
    )


def regular_micros_between(start: Column, end: Column) -> Column:
    """Count the microseconds from `start` to `end` that fall within regular trading hours."""

    def add_daily_overlap(acc: Column, date: Column) -> Column:
        open_time = to_utc_timestamp(
            timestamp_on_date(date, MARKET_OPEN), EXCHANGE_TIMEZONE
        )
        close_time = to_utc_timestamp(
            timestamp_on_date(date, MARKET_CLOSE), EXCHANGE_TIMEZONE
        )
        overlap = micros_between(greatest(start, open_time), least(end, close_time))
        return acc + when(is_weekday(date) & (overlap > 0), overlap).otherwise(0)

    dates = sequence(local_date(start), local_date(end))
    return aggregate(dates, lit(0).cast("bigint"), add_daily_overlap)
