"""Queries for bars, other time series and derived baselines over all stored trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapewire import Dataset
from tapewire.operators import bars, baselines, sessions


def ohlcv_bars(spark: SparkSession, data_dir: str, *, minutes: int = 7) -> DataFrame:
    """Return OHLCV bars of any width. If `minutes` doesn't divide 60, the buckets restart every hour."""
    return bars.bars(Dataset(spark, data_dir).trades, minutes)


def bar_rollups(
    spark: SparkSession, data_dir: str, *, widths: Sequence[int] = (15, 60, 1440)
) -> DataFrame:
    """Return bar rollups (15-minute, hourly and daily by default) that reconcile exactly with the trades."""
    return bars.roll_up_bars(Dataset(spark, data_dir).trades, widths)


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous bar series per symbol and day, forward-filling close prices."""
    return bars.fill_bar_gaps(Dataset(spark, data_dir).trades)


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running daily volume, VWAP, high and low at each trade."""
    return bars.compute_running_daily_stats(Dataset(spark, data_dir).trades)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized volatility and maximum drawdown per symbol and day."""
    return bars.compute_realized_volatility(Dataset(spark, data_dir).trades)


def abnormal_bars(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.0
) -> DataFrame:
    """Return bars whose volume or price move is a z-score outlier against the day's preceding bars."""
    return baselines.detect_abnormal_bars(
        Dataset(spark, data_dir).trades, threshold=threshold
    )


def relative_volume_spikes(
    spark: SparkSession, data_dir: str, *, factor: int = 5
) -> DataFrame:
    """Return bars with at least `factor` times the baseline volume for their time of day."""
    return baselines.detect_relative_volume_spikes(
        Dataset(spark, data_dir).trades, factor=factor
    )


def ewma_volume_baseline(
    spark: SparkSession, data_dir: str, *, weight: float = 0.1
) -> DataFrame:
    """Compare each bar's volume with an EWMA baseline that carries over across days."""
    return baselines.compute_ewma_volume(Dataset(spark, data_dir).trades, weight)


def clipped_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's baseline bar volume, excluding outliers."""
    return baselines.compute_clipped_volume_stats(Dataset(spark, data_dir).trades)


def price_outlier_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with outlier prices, which are likely bad prints."""
    return baselines.find_price_outliers(Dataset(spark, data_dir).trades)


def intraday_volume_profile(
    spark: SparkSession, data_dir: str, *, slot_minutes: int = 30
) -> DataFrame:
    """Return each symbol's intraday volume profile in exchange local time."""
    return sessions.compute_volume_profile(
        Dataset(spark, data_dir).trades, slot_minutes
    )
