"""OHLCV and VWAP bars, and time series derived from trades and bars.

Bars are aggregated as exact, mergeable totals and rounded only on output. A symbol has at most
one bar per interval regardless of its trade count, so window functions over bars avoid data skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from tapewire.config import DEFAULTS
from tapewire.functions.aggregates import (
    TRADE_ORDER,
    first_and_last_trade,
    merged_extremes,
    price_extremes,
    sum_columns,
    trade_sums,
)
from tapewire.functions.amounts import vwap
from tapewire.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    bar_start,
    floor_time,
    shift,
    time_sequence,
    utc_date,
)
from tapewire.operators.ordered import (
    sample_slice_boundaries,
    with_running_aggregates,
    with_slice_id,
)
from tapewire.schemas import VOLUME, VOLUME_SUM


def filter_positive_prices(trades: DataFrame) -> DataFrame:
    """Keep only trades with a positive price, as required for computing returns."""
    return trades.where(col("price") > 0)


def aggregate_bar_totals(
    trades: DataFrame,
    minutes: int = DEFAULTS.bar_minutes,
    *extra_aggregates: Column,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate unrounded totals per symbol and `window_start`. Spark prunes unused aggregates."""
    window_start = bar_start("trade_timestamp", minutes).alias("window_start")
    first_trade, last_trade = first_and_last_trade(order_by)
    return trades.groupBy("symbol", window_start).agg(
        first_trade.alias("first_trade"),
        last_trade.alias("last_trade"),
        *price_extremes(),
        *trade_sums(),
        *extra_aggregates,
    )


def merged_totals() -> list[Column]:
    """Return aggregate expressions that merge several rows from `aggregate_bar_totals` into one."""
    return [
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        *merged_extremes(),
        *sum_columns("trade_count", "volume", "notional"),
    ]


def _ohlcv_columns(volume_type: str) -> dict[str, Column]:
    return {
        "open_price": col("first_trade.price"),
        "close_price": col("last_trade.price"),
        "high_price": col("high_price"),
        "low_price": col("low_price"),
        "total_volume": col("volume").try_cast(volume_type),
        "trade_count": col("trade_count"),
    }


def bar_output_columns(minutes: int) -> dict[str, Column]:
    """Return the expressions that derive a bar's output columns from its totals."""
    return {
        "window_end": shift("window_start", minutes * MINUTE),
        **_ohlcv_columns(VOLUME),
        "vwap": vwap(),
    }


def bars(trades: DataFrame, minutes: int = DEFAULTS.bar_minutes) -> DataFrame:
    """Build one bar for each symbol and interval that has trades."""
    columns = bar_output_columns(minutes)
    return (
        aggregate_bar_totals(trades, minutes)
        .withColumns(columns)
        .select("symbol", "window_start", *columns)
    )


def roll_up_bars(
    trades: DataFrame, widths: Sequence[int], minutes: int = DEFAULTS.bar_minutes
) -> DataFrame:
    """Roll up bar totals to each of `widths`. The base width `minutes` must divide the hour and each width."""
    if any(width % minutes for width in [*widths, HOUR // MINUTE]):
        raise ValueError(
            f"Bars of {minutes} minutes must divide the hour and each of {widths}"
        )
    rollup_windows = [
        struct(
            lit(width).alias("width_minutes"),
            floor_time("window_start", width * MINUTE).alias("wide_start"),
        )
        for width in widths
    ]
    columns = {
        **_ohlcv_columns(VOLUME_SUM),
        "bar_count": col("bar_count"),
        "vwap": vwap(),
    }
    return (
        aggregate_bar_totals(trades, minutes)
        .select("*", inline(array(*rollup_windows)))
        .groupBy("symbol", "width_minutes", col("wide_start").alias("window_start"))
        .agg(*merged_totals(), count("*").alias("bar_count"))
        .withColumns(columns)
        .select("symbol", "width_minutes", "window_start", *columns)
    )


def fill_bar_gaps(trades: DataFrame, minutes: int = DEFAULTS.bar_minutes) -> DataFrame:
    """Return every interval from a day's first bar to its last, forward-filling the close across gaps."""
    if HOUR % (minutes * MINUTE):
        raise ValueError(f"Bars of {minutes} minutes don't divide the hour evenly")
    day_window = Window.partitionBy("symbol", utc_date("window_start")).orderBy(
        "window_start"
    )
    fill_end = coalesce(
        shift(lead("window_start").over(day_window), -MICROSECOND), "window_start"
    )
    is_filled = col("interval") > col("window_start")
    return (
        aggregate_bar_totals(trades, minutes)
        .withColumn("until", fill_end)
        .withColumn(
            "interval",
            explode(time_sequence("window_start", "until", minutes * MINUTE)),
        )
        .select(
            "symbol",
            col("interval").alias("window_start"),
            col("last_trade.price").alias("close_price"),
            col("last_trade.trade_timestamp").alias("price_time"),
            when(is_filled, 0).otherwise(col("volume")).alias("total_volume"),
            when(is_filled, 0).otherwise(col("trade_count")).alias("trade_count"),
            is_filled.alias("is_filled"),
        )
    )


def compute_running_daily_stats(trades: DataFrame) -> DataFrame:
    """Compute the running daily count, volume, VWAP, high and low up to and including each trade."""
    sliced_trades = with_slice_id(
        trades, TRADE_ORDER, sample_slice_boundaries(trades, TRADE_ORDER)
    )
    aggregates = {
        "trade_number": (F.sum, lit(1)),
        "day_volume": (F.sum, "volume"),
        "day_notional": (F.sum, col("price") * col("volume")),
        "day_high": (F.max, "price"),
        "day_low": (F.min, "price"),
    }
    dated_trades = sliced_trades.withColumn("event_date", utc_date("trade_timestamp"))
    return with_running_aggregates(
        dated_trades, ["symbol", "event_date"], TRADE_ORDER, aggregates
    ).select(
        col("id").alias("trade_id"),
        "symbol",
        "event_date",
        "trade_number",
        col("day_volume").try_cast(VOLUME_SUM).alias("day_volume"),
        vwap("day_notional", "day_volume").alias("day_vwap"),
        "day_high",
        "day_low",
    )


def compute_realized_volatility(
    trades: DataFrame, minutes: int = DEFAULTS.bar_minutes
) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and date.

    Volatility is the square root of the sum of squared log returns between bar closes.
    """
    day_window = Window.partitionBy("symbol", "event_date").orderBy("window_start")
    close = col("close")
    peak = F.max("close").over(day_window)
    return (
        aggregate_bar_totals(filter_positive_prices(trades), minutes)
        .withColumns(
            {"event_date": utc_date("window_start"), "close": col("last_trade.price")}
        )
        .withColumns(
            {
                "step": log(close.cast("double") / lag(close).over(day_window)),
                "drawdown": (peak - close).cast("double") / peak * 100,
            }
        )
        .groupBy("symbol", "event_date")
        .agg(
            count("*").alias("bar_count"),
            sqrt(F.sum(col("step") * col("step"))).alias("volatility"),
            F.max("drawdown").alias("max_drawdown_pct"),
        )
    )
