"""Summarise a batch's time ranges as a bounded-size filter for Parquet predicate pushdown."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, lit, size, unix_micros, when

from tapewire.functions.times import DAY, HOUR, MICROSECOND, floor_micros, shift

# Exceeding these limits only makes the filter less selective, so it never drops a required row.
_MAX_BUCKETS = 4096
_MAX_RANGES = 48
_MAX_SYMBOLS = 10

_LINEAR_SEARCH_THRESHOLD = 3


def _iso_date(micros: int) -> str:
    ordinal = date(1970, 1, 1).toordinal() + micros // (DAY // MICROSECOND)
    return date.fromordinal(min(max(ordinal, 1), date.max.toordinal())).isoformat()


class TimeRange(NamedTuple):
    """An inclusive range of epoch microseconds for the given `symbols`, or for all symbols if None."""

    first: int
    last: int
    symbols: list[str] | None

    def joined(self, next_range: TimeRange) -> TimeRange:
        symbols = (
            self.symbols
            and next_range.symbols
            and sorted({*self.symbols, *next_range.symbols})
        )
        symbol_filter = symbols if symbols and len(symbols) <= _MAX_SYMBOLS else None
        return TimeRange(self.first, max(self.last, next_range.last), symbol_filter)

    def as_sql(self, time_col: str) -> str:
        time_predicate = f"{time_col} BETWEEN timestamp_micros({self.first}) AND timestamp_micros({self.last})"
        # Symbols are free text, so encode them as hex literals to avoid SQL escaping.
        symbol_literals = ", ".join(
            f"string(X'{symbol.encode().hex()}')" for symbol in self.symbols or ()
        )
        return (
            f"{time_predicate} AND symbol IN ({symbol_literals})"
            if symbol_literals
            else time_predicate
        )


def _coalesce_ranges(ranges: list[TimeRange]) -> list[TimeRange]:
    """Merge sorted ranges into at most `_MAX_RANGES`, preserving the widest gaps."""
    gaps = {i: ranges[i].first - ranges[i - 1].last for i in range(1, len(ranges))}
    split_indices = sorted(
        (i for i in gaps if gaps[i] > 0), key=gaps.get, reverse=True
    )[: _MAX_RANGES - 1]
    boundaries = sorted({0, *split_indices, len(ranges)})
    return [
        reduce(TimeRange.joined, ranges[start:stop])
        for start, stop in pairwise(boundaries)
    ]


def _build_range_predicate(ranges: list[TimeRange], time_col: str) -> str:
    """Build a SQL predicate that binary-searches sorted ranges to limit comparisons per row."""
    if len(ranges) <= _LINEAR_SEARCH_THRESHOLD:
        return (
            " OR ".join(time_range.as_sql(time_col) for time_range in ranges) or "false"
        )
    left = ranges[: len(ranges) // 2]
    right = ranges[len(ranges) // 2 :]
    left_end = max(time_range.last for time_range in left)
    return (
        f"{time_col} <= timestamp_micros({left_end}) AND ({_build_range_predicate(left, time_col)})"
        f" OR {time_col} >= timestamp_micros({right[0].first}) AND ({_build_range_predicate(right, time_col)})"
    )


@dataclass(frozen=True)
class Extent:
    """A batch's row count and the time ranges it covers.

    A row that arrives days late adds a separate range for its symbol, excluding the hours in between.
    """

    rows: int
    ranges: list[TimeRange]

    @classmethod
    def spanning(
        cls, df: DataFrame, start: Column, end: Column, *, by_symbol: bool = True
    ) -> Extent:
        """Compute the extent of rows that each cover the inclusive interval from `start` to `end`."""
        start = unix_micros(start)
        end = unix_micros(end)
        symbols = collect_set("symbol")
        symbol_filter = (
            when(size(symbols) <= _MAX_SYMBOLS, symbols) if by_symbol else lit(None)
        )
        bucket_width = HOUR
        while True:
            summary = df.groupBy(floor_micros(start, bucket_width)).agg(
                count("*"), F.min(start), F.max(end), symbol_filter
            )
            buckets = summary.orderBy(1).take(_MAX_BUCKETS + 1)
            if len(buckets) <= _MAX_BUCKETS:
                ranges = [
                    TimeRange(*bucket[2:])
                    for bucket in buckets
                    if bucket[0] is not None
                ]
                return cls(
                    sum(bucket[1] for bucket in buckets), _coalesce_ranges(ranges)
                )
            bucket_width *= 24

    @classmethod
    def of(
        cls,
        df: DataFrame,
        time_col: str,
        before: timedelta = timedelta(),
        after: timedelta = timedelta(),
        *,
        by_symbol: bool = True,
    ) -> Extent:
        """Compute the extent of `time_col`, padding each timestamp by `before` and `after`."""
        return cls.spanning(
            df, shift(time_col, -before), shift(time_col, after), by_symbol=by_symbol
        )

    def touches(self, iso_date: str) -> bool:
        return any(
            _iso_date(start) <= iso_date <= _iso_date(end)
            for start, end, _ in self.ranges
        )

    def covers(self, time_col: str) -> Column:
        """Check whether a row falls in a range by `time_col` and matches its symbol filter, if any."""
        return expr(_build_range_predicate(self.ranges, time_col))
