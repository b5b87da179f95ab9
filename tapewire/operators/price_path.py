"""Price lookups around anchor times: as-of price, high and low in a span, and first breakout."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, posexplode, unix_micros, when

from tapewire.functions.aggregates import (
    merged_extremes,
    sortable_trade,
    price_extremes,
)
from tapewire.functions.times import HOUR, MINUTE, floor_micros
from tapewire.operators.ordered import SLICE_COLUMN, with_running_aggregates
from tapewire.operators.ticks import (
    Span,
    explode_time_buckets,
    interleave_probes_and_ticks,
    aggregate_ticks,
)
from tapewire.runtime import broadcast_if_small, checkpoint_to_shared_dir


class PricePath:
    """Prices around a set of anchors, aggregated in one pass and reused across queries.

    Queries must use the same anchor times, and their boundaries must be among `offsets`.
    `nearest` finds the last trade before a boundary if `looking_back` is set, and otherwise the
    first trade at or after it. `first_breakout` requires `by_minute=True`.
    """

    def __init__(
        self,
        anchors: DataFrame,
        trades: DataFrame,
        time_col: str,
        offsets: Sequence[timedelta],
        *,
        looking_back: bool,
        by_minute: bool = False,
    ) -> None:
        self._trades, self._time = trades, time_col
        self._fold, self._direction = (F.max, 1) if looking_back else (F.min, -1)
        aggregates = [self._fold(sortable_trade()).alias("trade"), *price_extremes()]
        minute = (
            floor_micros(unix_micros("trade_timestamp"), MINUTE) if by_minute else None
        )
        ticks = aggregate_ticks(
            anchors,
            trades,
            time_col,
            offsets,
            aggregates,
            split_by=minute,
            everywhere=True,
        )
        self._ticks = checkpoint_to_shared_dir(
            ticks.withColumnRenamed("_part", "_minute").drop("_tick")
        )

    def nearest(self, anchors: DataFrame, boundary: Column) -> DataFrame:
        """Add the as-of `trade`, a struct of `trade_timestamp`, `id` and `price`, with no time limit."""
        probes = anchors.withColumn("_at", unix_micros(boundary))
        interleaved = interleave_probes_and_ticks(
            probes, self._ticks.select("symbol", "_at", "trade")
        ).withColumns(
            {
                SLICE_COLUMN: floor_micros(col("_at"), HOUR) * self._direction,
                "_place": (col("_at") * 2 + col("_is_tick").cast("int"))
                * self._direction,
            }
        )
        filled = with_running_aggregates(
            interleaved, ["symbol"], ["_place"], {"trade": (self._fold, "trade")}
        )
        return filled.where(~col("_is_tick")).select(*anchors.columns, "trade")

    def extremes(self, anchors: DataFrame, span: Span) -> DataFrame:
        """Add the `high_price` and `low_price` within each anchor's span.

        Time is partitioned into slices as long as the span. Each span then covers a suffix of one
        slice and a prefix of the next, so one backward and one forward scan cover all spans.
        """
        probes = anchors.select(
            "*", posexplode(array(*span.micros(self._time))).alias("_end", "_at")
        )
        ticks = self._ticks.dropna(subset="_minute").select(
            "symbol", "_at", "high_price", "low_price"
        )
        slice_window = Window.partitionBy("symbol", SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, 0
        )
        forward = slice_window.orderBy("_at", "_is_tick")
        backward = slice_window.orderBy(desc("_at"), desc("_is_tick"))

        def running_extreme(aggregate: Column) -> Column:
            return when(col("_end") == 0, aggregate.over(backward)).otherwise(
                aggregate.over(forward)
            )

        extremes = {
            "high_price": running_extreme(F.max("high_price")),
            "low_price": running_extreme(F.min("low_price")),
        }
        return (
            interleave_probes_and_ticks(probes, ticks)
            .withColumn(SLICE_COLUMN, floor_micros(col("_at"), span.stop - span.start))
            .withColumns(extremes)
            .where(~col("_is_tick"))
            .groupBy(*anchors.columns)
            .agg(*merged_extremes())
        )

    def first_breakout(
        self, anchors: DataFrame, span: Span, price_col: str, threshold: Decimal
    ) -> DataFrame:
        """Return the anchors that have a breakout in the span, each with its first breakout trade.

        A breakout is a trade whose price differs from `price_col` by at least the fraction
        `threshold`. The search narrows from minutes to ticks to the first trade at each price. Only
        two minutes are candidates: the one in which the span starts, and the first later one that
        contains a breakout.
        """
        keys, (start, stop) = anchors.columns, span.micros(self._time)
        tick_start = col("_at")
        first_minute = floor_micros(start, MINUTE)

        def is_breakout(low: str = "low_price", high: str = "high_price") -> Column:
            return (col(low) <= col(price_col) * (1 - threshold)) | (
                col(high) >= col(price_col) * (1 + threshold)
            )

        minute_extremes = self._ticks.groupBy("symbol", "_hour", "_minute").agg(
            *merged_extremes()
        )
        next_breakout_minute = (
            anchors.withColumn("_hour", explode_time_buckets(start, stop, HOUR))
            .join(minute_extremes, ["symbol", "_hour"])
            .where((col("_minute") > start) & (col("_minute") < stop) & is_breakout())
            .groupBy(*keys)
            .agg(F.min("_minute").alias("_minute"))
        )
        breakout_ticks = checkpoint_to_shared_dir(
            next_breakout_minute.union(anchors.withColumn("_minute", first_minute))
            .join(self._ticks, ["symbol", "_minute"])
            .where((tick_start >= start) & (tick_start < stop) & is_breakout())
            .groupBy(*keys)
            .agg(*[F.min(name).alias(name) for name in ("_minute", "_at", "_until")])
        )
        trade_micros = unix_micros("trade_timestamp")
        tick_ranges = checkpoint_to_shared_dir(
            breakout_ticks.select("symbol", "_minute", "_at", "_until").distinct()
        )
        first_trade_per_price = (
            self._trades.withColumn("_minute", floor_micros(trade_micros, MINUTE))
            .join(broadcast_if_small(tick_ranges), ["symbol", "_minute"])
            .where(trade_micros.between(tick_start, col("_until")))
            .groupBy("symbol", "_at", "price")
            .agg(F.min(sortable_trade()).alias("breakout"))
        )
        return (
            breakout_ticks.join(first_trade_per_price, ["symbol", "_at"])
            .where(is_breakout("price", "price"))
            .groupBy(*keys)
            .agg(F.min("breakout").alias("breakout"))
        )
