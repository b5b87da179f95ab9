"""Trade pre-aggregation for point-in-time and time range queries without a range join.

Joining articles to the trades in their windows scales with the product of both row counts, and is
skewed toward the busiest symbol. The operators built on this module scale linearly instead. They
use three terms:

- An *anchor* is a distinct row with a `symbol` and a timestamp, such as a publish time.
- A *probe* is a boundary of one of an anchor's spans.
- A *tick* aggregates consecutive trades of a symbol with no probe between them.

A tick lies entirely inside or outside each span. Probes can therefore be sorted together with the
ticks, a few hours of one symbol at a time, and evaluated using running aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    unix_micros,
    when,
)

from tapewire import runtime
from tapewire.functions.times import HOUR, MICROSECOND, SECOND, floor_micros
from tapewire.operators.ordered import array_literal, with_bucket_index

_SYMBOL_HOUR = ["symbol", "_hour"]
_MOST_PROBES_PER_HOUR = 4096


class Span(NamedTuple):
    """A half-open interval [`start`, `stop`), given as offsets from an anchor."""

    start: timedelta
    stop: timedelta

    @classmethod
    def closed(cls, start: timedelta, end: timedelta) -> Span:
        """Create a span that includes `end`."""
        return cls(start, end + MICROSECOND)

    def micros(self, time_col: str) -> tuple[Column, Column]:
        """Return the span's start and stop in epoch microseconds for an anchor at `time_col`."""
        return tuple(unix_micros(time_col) + offset // MICROSECOND for offset in self)


def explode_time_buckets(first: Column, last: Column, width: timedelta) -> Column:
    """Explode an inclusive microsecond range into the start of each `width`-sized bucket it overlaps."""
    return explode(
        sequence(
            floor_micros(first, width),
            floor_micros(last, width),
            lit(width // MICROSECOND),
        )
    )


def micros_array(offsets: Sequence[timedelta]) -> Column:
    return array_literal([offset // MICROSECOND for offset in offsets], "array<bigint>")


def _build_probes(
    anchors: DataFrame, time_col: str, offsets: Sequence[timedelta]
) -> DataFrame:
    """Build each anchor's probes as `_at`, adding extras so that every `_hour` between them has one."""
    hourly_offsets = [
        min(offsets) + n * HOUR
        for n in range((max(offsets) - min(offsets)) // HOUR + 1)
    ]
    probe_micros = unix_micros(time_col) + col("_offset")
    return anchors.withColumn(
        "_offset", explode(micros_array(sorted({*offsets, *hourly_offsets})))
    ).select(
        "symbol",
        probe_micros.alias("_at"),
        floor_micros(probe_micros, HOUR).alias("_hour"),
    )


def _needs_subsecond_precision() -> Column:
    """Return whether a probe is more than one microsecond past a whole second.

    Other probes only separate trades exactly on a whole second from those before or after it.
    """
    return col("_at") > floor_micros(col("_at"), SECOND) + 1


class _ProbeLevel(NamedTuple):
    """Statistics for the symbol-hours whose probe counts fall in the same power-of-two bucket."""

    most: int
    hours: int
    probes: int
    inside: int


def _select_broadcast_levels(levels: list[_ProbeLevel]) -> list[_ProbeLevel]:
    """Return the lowest levels whose probes fit in one broadcast, reserving one row per symbol-hour."""
    row_budget = runtime.BROADCAST_ROWS - sum(level.hours for level in levels)
    running_totals = accumulate(level.probes for level in levels)
    return [
        level
        for level, total in zip(levels, running_totals)
        if total <= row_budget and level.most <= _MOST_PROBES_PER_HOUR
    ]


def _with_second_tick(
    trades: DataFrame, probes: DataFrame, subsecond_probe_count: int
) -> DataFrame:
    """Add `_second_tick`, which encodes a trade's second and whether it falls exactly on that second.

    In seconds where a probe needs subsecond precision, the trade's exact time is used instead.
    """
    micros = col("_at")
    second = floor_micros(micros, SECOND)
    coarse_tick = least(micros, second + 1)
    if not subsecond_probe_count:
        return trades.withColumn("_second_tick", coarse_tick)
    split_seconds = (
        probes.where(_needs_subsecond_precision())
        .groupBy("symbol", second.alias("_second"))
        .count()
    )
    if subsecond_probe_count <= runtime.BROADCAST_ROWS:
        split_seconds = broadcast(split_seconds)
    joined = trades.withColumn("_second", second).join(
        split_seconds, ["symbol", "_second"], "left"
    )
    return joined.withColumn(
        "_second_tick", when(col("count").isNull(), coarse_tick).otherwise(micros)
    )


def _with_tick_by_hour(
    trades: DataFrame,
    probes: DataFrame,
    hours: DataFrame,
    levels: list[_ProbeLevel],
    everywhere: bool,
) -> DataFrame:
    """Add `_tick`, the number of distinct probe times at or before a trade in its symbol-hour.

    Dense hours, which have too many probes to broadcast, fall back to `_second_tick`.
    """
    broadcast_levels = _select_broadcast_levels(levels)
    max_probes = broadcast_levels[-1].most if broadcast_levels else 0
    dense_levels = levels[len(broadcast_levels) :]
    dense_hours = hours.where(col("probes") > max_probes).select(*_SYMBOL_HOUR)
    broadcast_probes = (
        probes.join(broadcast(dense_hours), _SYMBOL_HOUR, "left_anti")
        if dense_levels
        else probes
    )
    boundaries = broadcast_probes.groupBy(*_SYMBOL_HOUR).agg(
        sort_array(collect_set("_at")).alias("_edges")
    )
    if dense_levels:
        boundaries = boundaries.union(dense_hours.withColumn("_edges", array()))
    joined = trades.join(
        broadcast(boundaries), _SYMBOL_HOUR, "left" if everywhere else "inner"
    )
    if everywhere:
        joined = joined.withColumn(
            "_part", when(col("_edges").isNotNull(), col("_part"))
        )
    bucketed = with_bucket_index(
        joined, "_tick", max_probes, lambda n: get("_edges", n) <= col("_at")
    )
    if not dense_levels:
        return bucketed
    dense_probes = probes.join(broadcast(dense_hours), _SYMBOL_HOUR, "left_semi")
    tick = when(size("_edges") == 0, col("_second_tick")).otherwise(col("_tick"))
    return _with_second_tick(
        bucketed, dense_probes, sum(level.inside for level in dense_levels)
    ).withColumn("_tick", tick)


def aggregate_ticks(
    anchors: DataFrame,
    trades: DataFrame,
    time_col: str,
    offsets: Sequence[timedelta],
    aggregates: Sequence[Column],
    *,
    split_by: Column | None = None,
    everywhere: bool = False,
) -> DataFrame:
    """Aggregate trades into ticks, each covering `_at` through `_until`.

    Only hours near anchors are included, unless `everywhere` is set. Near anchors, ticks are also
    grouped by `split_by`, whose value becomes `_part`.

    Probes are counted first to choose a strategy. A symbol-hour whose probes can be broadcast gets
    about one tick per probe, and only a dense one gets about two per second. If even the list of
    hours is too large to broadcast, trades are aggregated per second before filtering, which is
    cheaper than shuffling the raw trades.
    """
    probes = _build_probes(anchors, time_col, offsets)
    hours = probes.groupBy(*_SYMBOL_HOUR).agg(
        count("*").alias("probes"),
        count_if(_needs_subsecond_precision()).alias("inside"),
    )
    by_level = hours.groupBy(ceil(log2("probes")))
    level_stats = by_level.agg(
        F.max("probes"), count("*"), F.sum("probes"), F.sum("inside")
    )
    levels = sorted(_ProbeLevel(*row[1:]) for row in level_stats.collect())
    micros = unix_micros("trade_timestamp")
    split_key = lit(0) if split_by is None else split_by
    keyed_trades = trades.withColumns(
        {"_at": micros, "_hour": floor_micros(micros, HOUR), "_part": split_key}
    )
    can_broadcast_hours = sum(level.hours for level in levels) <= runtime.BROADCAST_ROWS
    if can_broadcast_hours:
        bucketed = _with_tick_by_hour(keyed_trades, probes, hours, levels, everywhere)
    else:
        subsecond_probe_count = sum(level.inside for level in levels)
        bucketed = _with_second_tick(
            keyed_trades, probes, subsecond_probe_count
        ).withColumnRenamed("_second_tick", "_tick")
    ticks = bucketed.groupBy(*_SYMBOL_HOUR, "_tick", "_part").agg(
        F.min("_at").alias("_at"), F.max("_at").alias("_until"), *aggregates
    )
    return (
        ticks
        if can_broadcast_hours or everywhere
        else ticks.join(hours, _SYMBOL_HOUR, "left_semi")
    )


def interleave_probes_and_ticks(probes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union probes and ticks, adding an `_is_tick` flag.

    When sorted by `_at` and `_is_tick`, a probe follows exactly the trades strictly before it.
    """
    return probes.withColumn("_is_tick", lit(False)).unionByName(
        ticks.withColumn("_is_tick", lit(True)), allowMissingColumns=True
    )
