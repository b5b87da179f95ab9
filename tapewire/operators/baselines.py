"""Per-symbol baselines and anomaly detection for bars and trades.

Sequential computations run over bars, which are limited to one per symbol and interval.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    greatest,
    lag,
    lit,
    row_number,
    size,
    stddev,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tapewire.config import DEFAULTS
from tapewire.functions import exchange
from tapewire.functions.aggregates import twice_median
from tapewire.functions.kernels import CLIP_RESULT_TYPE, clip_outliers_by_group
from tapewire.functions.times import HOUR, floor_time, utc_date
from tapewire.operators import quantiles
from tapewire.operators.bars import aggregate_bar_totals, filter_positive_prices
from tapewire.operators.ordered import top_n_per_group
from tapewire.runtime import broadcast_if_small, checkpoint_to_shared_dir
from tapewire.schemas import UNITS_PER_SHARE

# EWMA weights span at most this many orders of magnitude within one segment.
_SEGMENT_DIGITS = 100
_LIMB_BASE = 10**14


def _get_bar_volumes(trades: DataFrame, minutes: int) -> DataFrame:
    return aggregate_bar_totals(trades, minutes).select(
        "symbol", "window_start", col("volume").alias("total_volume")
    )


def detect_abnormal_bars(
    trades: DataFrame,
    *,
    lookback_bars: int = 12,
    min_bars: int = 6,
    threshold: float = 3.0,
    minutes: int = DEFAULTS.bar_minutes,
) -> DataFrame:
    """Find bars whose volume or price move has a large z-score against the day's preceding bars."""
    baseline_window = (
        Window.partitionBy("symbol", "event_date")
        .orderBy("window_start")
        .rowsBetween(-lookback_bars, -1)
    )

    def z_score(col_name: str) -> Column:
        value = col(col_name).cast("double")
        return try_divide(
            value - avg(value).over(baseline_window),
            stddev(value).over(baseline_window),
        )

    price_move = col("last_trade.price") - col("first_trade.price")
    max_abs_z = greatest(F.abs("volume_z"), F.abs("move_z"))
    return (
        aggregate_bar_totals(trades, minutes)
        .withColumns({"event_date": utc_date("window_start"), "price_move": price_move})
        .select(
            "symbol",
            "window_start",
            col("volume").alias("total_volume"),
            col("price_move").cast("decimal(18,4)"),
            count("*").over(baseline_window).cast("int").alias("baseline_bars"),
            z_score("volume").alias("volume_z"),
            z_score("price_move").alias("move_z"),
        )
        .where((col("baseline_bars") >= min_bars) & (F.round(max_abs_z, 6) > threshold))
    )


def detect_relative_volume_spikes(
    trades: DataFrame,
    *,
    lookback_bars: int = 5,
    min_bars: int = 3,
    factor: int = 5,
    minutes: int = DEFAULTS.bar_minutes,
) -> DataFrame:
    """Find bars with at least `factor` times the median volume of earlier bars at the same exchange time."""
    time_of_day_window = (
        Window.partitionBy("symbol", exchange.local_minute("window_start"))
        .orderBy("window_start")
        .rowsBetween(-lookback_bars, -1)
    )
    volume = col("total_volume")
    doubled_median = twice_median(col("peers"))
    baseline = doubled_median.cast("double") / 2
    return (
        _get_bar_volumes(trades, minutes)
        .withColumn("peers", collect_list(volume).over(time_of_day_window))
        .where(
            (size("peers") >= min_bars)
            & (doubled_median > 0)
            & (volume * 2 >= doubled_median * factor)
        )
        .select(
            "symbol",
            "window_start",
            volume,
            size("peers").alias("peer_count"),
            baseline.alias("baseline_volume"),
            (volume / baseline).alias("ratio"),
        )
    )


def compute_ewma_volume(
    trades: DataFrame, weight: float = 0.1, minutes: int = DEFAULTS.bar_minutes
) -> DataFrame:
    """Compare each bar's volume to the exponentially weighted moving average (EWMA) of earlier bars.

    Dividing the n-th volume by `decay ** n` turns the recurrence into a running sum. To avoid
    overflow, n restarts with each segment of bars. Only the previous segment is carried over,
    because anything older has decayed far below the precision of a double.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - weight
    segment_length = math.ceil(-_SEGMENT_DIGITS / math.log10(decay))
    symbol_window = Window.partitionBy("symbol")
    ordered_window = symbol_window.orderBy("window_start")
    bar_index = col("number")
    segment_offset = col("number") % segment_length
    bar_weight = when(bar_index == 0, 1.0).otherwise(weight)
    running_sum = F.sum("scaled").over(
        Window.partitionBy("symbol", "stretch").orderBy("window_start")
    )
    carryover = (
        F.sum("scaled").over(symbol_window.orderBy("stretch").rangeBetween(-1, -1))
        * decay**segment_length
    )
    return (
        _get_bar_volumes(trades.where(col("volume") > 0), minutes)
        .withColumn("number", row_number().over(ordered_window) - 1)
        .withColumns(
            {
                "stretch": floor(bar_index / segment_length),
                "scaled": bar_weight
                * col("total_volume")
                / F.pow(decay, segment_offset),
            }
        )
        .withColumn(
            "level",
            (running_sum + coalesce(carryover, lit(0))) * F.pow(decay, segment_offset),
        )
        .select(
            "symbol",
            "window_start",
            "total_volume",
            lag("level").over(ordered_window).alias("baseline"),
        )
        .withColumn("ratio", col("total_volume") / col("baseline"))
    )


def _aggregate_sums_and_tails(histogram: DataFrame, tail: int) -> DataFrame:
    """Build a `group` struct per symbol with exact sums of `units` and the `tail` lowest and highest values."""
    units, frequency = col("units"), col("copies")
    # Squaring would overflow decimal precision, so split each value into two limbs and multiply those.
    high = call_function("div", units, lit(_LIMB_BASE)).cast("decimal(15,0)")
    low = (units % _LIMB_BASE).cast("decimal(15,0)")
    square_terms = [
        F.sum(term * frequency) for term in (low * low, 2 * high * low, high * high)
    ]
    sums = histogram.groupBy("symbol", "bar_count", "rounds").agg(
        F.sum(frequency).alias("count"),
        F.sum(units * frequency).alias("total"),
        array(*square_terms).alias("squares"),
    )
    lowest, highest = (
        top_n_per_group(histogram, ["symbol"], [order_by], tail, "place")
        for order_by in (units, units.desc())
    )
    tails = (
        lowest.union(highest)
        .groupBy("symbol")
        .agg(collect_set(struct(units, frequency)).alias("tails"))
    )
    return sums.join(tails, "symbol").withColumn(
        "group", struct("count", "total", "squares", "tails")
    )


def compute_clipped_volume_stats(
    trades: DataFrame,
    deviations: int = 3,
    minutes: int = DEFAULTS.bar_minutes,
    tail: int = 1000,
) -> DataFrame:
    """Compute each symbol's mean and standard deviation of bar volume after iterative sigma clipping.

    A task receives a symbol's sums and only its `tail` most extreme volumes on each side. If more
    than those need clipping, the symbol is aggregated again within its new bounds.
    """
    if deviations < 1:
        raise ValueError("deviations must be at least 1")

    @arrow_udf(from_arrow_type(CLIP_RESULT_TYPE))
    def clip_outliers(groups: pa.Array) -> pa.Array:
        return clip_outliers_by_group(groups, _LIMB_BASE, deviations)

    units = (col("total_volume") * UNITS_PER_SHARE).cast("decimal(28,0)").alias("units")
    histogram = checkpoint_to_shared_dir(
        _get_bar_volumes(trades, minutes)
        .groupBy("symbol", units)
        .agg(count("*").alias("copies"))
    )
    remaining_values = histogram.withColumns({"bar_count": lit(0), "rounds": lit(0)})
    converged = []
    while True:
        states = checkpoint_to_shared_dir(
            _aggregate_sums_and_tails(remaining_values, tail)
            .withColumn("left", clip_outliers("group"))
            .withColumn("bar_count", greatest("bar_count", "count"))
            .withColumn("rounds", col("rounds") + col("left.passes"))
            .select("symbol", "bar_count", "rounds", "left.*")
        )
        converged.append(states.where("is_final"))
        if (unconverged := states.where("NOT is_final")).isEmpty():
            break
        remaining_values = histogram.join(unconverged, "symbol").where(
            "units BETWEEN low AND high"
        )
    return reduce(DataFrame.union, converged).select(
        "symbol",
        "bar_count",
        col("kept").alias("kept_bars"),
        "rounds",
        (col("mean") / UNITS_PER_SHARE).alias("mean_volume"),
        (col("deviation") / UNITS_PER_SHARE).alias("stddev_volume"),
    )


def find_price_outliers(
    trades: DataFrame, tolerance: Decimal = Decimal("0.05"), min_trades: int = 5
) -> DataFrame:
    """Find trades whose price is non-positive or far from the symbol's hourly median."""
    trades_with_hour = trades.withColumn("hour", floor_time("trade_timestamp", HOUR))
    group_keys = ["symbol", "hour"]
    medians = (
        quantiles.compute_histogram_quantiles(
            filter_positive_prices(trades_with_hour),
            group_keys,
            "price",
            {"median_price": quantiles.lower_quantile(50)},
        )
        .where(col("total_weight") >= min_trades)
        .drop("total_weight")
    )
    price = col("price")
    median = col("median_price")
    reason = when(price <= 0, "not_positive").when(
        F.abs(price - median) > median * tolerance, "far_from_median"
    )
    return (
        trades_with_hour.join(
            broadcast_if_small(checkpoint_to_shared_dir(medians)), group_keys, "left"
        )
        .withColumns({"trade_id": col("id"), "reason": reason})
        .where(col("reason").isNotNull())
        .select(
            "trade_id", "symbol", "trade_timestamp", "price", "median_price", "reason"
        )
    )
