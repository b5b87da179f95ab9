"""Interval aggregations and range joins over trades. See `ticks` for the algorithm and terminology."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode_outer,
    stack,
    struct,
    unix_micros,
    when,
)

from tapewire.functions.aggregates import trade_sums
from tapewire.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_micros,
    shift,
)
from tapewire.operators.ordered import SLICE_COLUMN, with_running_aggregates
from tapewire.operators.ticks import (
    Span,
    explode_time_buckets,
    micros_array,
    aggregate_ticks,
)
from tapewire.runtime import broadcast_if_small

SUM_COLUMNS = ("trade_count", "volume", "notional")

_PROBES_PER_TASK = 500_000


def _repartition_for_probes(
    df: DataFrame, partition_cols: Sequence[str], num_probes: int
) -> DataFrame:
    """Repartition by `partition_cols`, sized for the `num_probes` rows that a later explode produces.

    Spark sizes tasks by shuffle bytes, where an anchor is a single row regardless of its probe count.
    """
    if num_probes <= _PROBES_PER_TASK:
        return df.repartition(*partition_cols)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(math.ceil(num_probes / _PROBES_PER_TASK), shuffle_partitions),
        *partition_cols,
    )


def cumulative_sums_at_offsets(
    anchors: DataFrame,
    trades: DataFrame,
    time_col: str,
    offsets: Sequence[timedelta],
    known_by: str | None = None,
) -> DataFrame:
    """Return one row per anchor and offset, with cumulative `SUM_COLUMNS` of the preceding trades.

    `edge` is the offset's index. The sums have an arbitrary baseline, so only differences within an
    anchor are meaningful. An anchor's rows share a `SLICE_COLUMN` value, and including it in the
    grouping keys avoids a shuffle. If `known_by` is set, an anchor counts only trades whose
    `ingested_at` is at or before the time in that column.
    """
    tick_micros = col("_at")
    offset_range = max(offsets) - min(offsets)
    slice_width = max(2 * offset_range, HOUR)
    partition_cols = ["symbol", SLICE_COLUMN, *([known_by] if known_by else [])]
    sliced = anchors.withColumn(
        SLICE_COLUMN,
        floor_micros(unix_micros(time_col) + min(offsets) // MICROSECOND, slice_width),
    )
    # Slices overlap by the offset range so that each contains every tick its anchors need.
    ticks = aggregate_ticks(
        anchors,
        trades,
        time_col,
        offsets,
        trade_sums(),
        split_by=col("ingested_at") if known_by else None,
    ).select(
        "symbol",
        "_at",
        "_part",
        *SUM_COLUMNS,
        explode_time_buckets(
            tick_micros - offset_range // MICROSECOND, tick_micros, slice_width
        ).alias(SLICE_COLUMN),
    )
    if known_by:
        cutoffs = sliced.select(*partition_cols).distinct()
        ticks = ticks.join(cutoffs, ["symbol", SLICE_COLUMN]).where(
            col("_part") <= col(known_by)
        )
    exploded_offsets = posexplode_outer(
        when(tick_micros.isNull(), micros_array(offsets))
    ).alias("edge", "_offset")
    sort_key = coalesce(
        tick_micros * 2 + 1, (unix_micros(time_col) + col("_offset")) * 2
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        coalesce(F.sum(name).over(running_window), lit(0)).alias(name)
        for name in SUM_COLUMNS
    ]
    return (
        _repartition_for_probes(
            sliced.unionByName(ticks, allowMissingColumns=True),
            partition_cols,
            anchors.count() * len(offsets),
        )
        .select("*", exploded_offsets)
        .withColumn("_place", sort_key)
        .select(*sliced.columns, "edge", *running_sums)
        .where(col("edge").isNotNull())
    )


def compute_span_totals(
    anchors: DataFrame,
    trades: DataFrame,
    time_col: str,
    spans: Mapping[str, Span],
    known_by: str | None = None,
) -> DataFrame:
    """Add one struct column per span with each anchor's `trade_count`, `volume` and `notional` totals."""
    offsets = sorted({offset for span in spans.values() for offset in span})

    def sum_over_span(span: Span, name: str) -> Column:
        is_start, is_stop = (col("edge") == offsets.index(offset) for offset in span)
        value = col(name)
        return F.sum(
            when(is_start == is_stop, 0).when(is_stop, value).otherwise(-value)
        ).alias(name)

    return (
        cumulative_sums_at_offsets(anchors, trades, time_col, offsets, known_by)
        .groupBy(*anchors.columns, SLICE_COLUMN)
        .agg(
            *[
                struct(*[sum_over_span(span, name) for name in SUM_COLUMNS]).alias(
                    label
                )
                for label, span in spans.items()
            ]
        )
        .drop(SLICE_COLUMN)
    )


def join_trades_in_span(
    anchors: DataFrame, trades: DataFrame, time_col: str, span: Span
) -> DataFrame:
    """Range-join each anchor to its symbol's trades within `span`.

    The join keys are symbol and time bucket, so it evaluates about 1.5 times as many pairs as it
    returns. Use it only when the individual pairs are needed.
    """
    bucket_width, (start, stop) = max(
        (span.stop - span.start) / 2, SECOND
    ), span.micros(time_col)
    trade_micros = unix_micros("trade_timestamp")
    return (
        trades.withColumn("_cell", floor_micros(trade_micros, bucket_width))
        .join(
            anchors.withColumn(
                "_cell", explode_time_buckets(start, stop, bucket_width)
            ),
            ["symbol", "_cell"],
        )
        .where((trade_micros >= start) & (trade_micros < stop))
        .drop("_cell")
    )


def filter_trades_in_ranges(trades: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return trades in any `symbol, from_time, through_time` range, with the match count as `requests`.

    A sweep line counts ranges opened minus ranges closed, which avoids joining trades to each range.
    """
    symbol_bounds = ranges.groupBy("symbol").agg(
        F.min("from_time").alias("_first"), F.max("through_time").alias("_last")
    )
    trade_time = col("trade_timestamp")
    candidate_trades = trades.join(broadcast_if_small(symbol_bounds), "symbol").where(
        trade_time.between(col("_first"), col("_last"))
    )
    # On equal timestamps, range starts sort before trades and range ends sort after them.
    endpoints = stack(lit(2), "from_time", lit(-1), "through_time", lit(1)).alias(
        "trade_timestamp", "_turn"
    )
    endpoint_counts = (
        ranges.select("symbol", endpoints)
        .groupBy("symbol", "trade_timestamp", "_turn")
        .count()
    )
    events = (
        candidate_trades.withColumn("_turn", lit(0))
        .unionByName(endpoint_counts, allowMissingColumns=True)
        .withColumn(SLICE_COLUMN, floor_micros(unix_micros(trade_time), MINUTE))
    )
    aggregates = {"requests": (F.sum, -col("_turn") * col("count"))}
    counted = with_running_aggregates(
        events, ["symbol"], ["trade_timestamp", "_turn"], aggregates
    )
    return counted.where("_turn = 0 AND requests > 0").select(
        *trades.columns, "requests"
    )


def with_island(
    ranges: DataFrame, start_col: str, end_col: str, max_gap: timedelta
) -> DataFrame:
    """Add an `island` id grouping a symbol's time ranges at most `max_gap` apart (gaps and islands).

    Pre-aggregate to one range per time bucket, because a single task processes all of a symbol's ranges.
    """
    symbol_window = Window.partitionBy("symbol").orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_island = when(
        col(start_col) <= shift(previous_max_end, max_gap), 0
    ).otherwise(1)
    return ranges.withColumn("island", is_new_island).withColumn(
        "island", F.sum("island").over(symbol_window)
    )
