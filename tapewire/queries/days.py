"""Daily and exchange-session aggregates per symbol over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewire import Dataset
from tapewire.functions import amounts
from tapewire.operators import daily, sessions, sketches
from tapewire.schemas import DAY_KEY


def open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and close prices per symbol and day."""
    return daily.get_open_close_prices(Dataset(spark, data_dir).trades)


def vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume-weighted average price per symbol and day."""
    daily_trades = daily.aggregate_daily_trades(Dataset(spark, data_dir).trades)
    return daily_trades.select(*DAY_KEY, amounts.vwap().alias("vwap"))


def price_range_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low, high and percentage price range per symbol and day."""
    daily_trades = daily.aggregate_daily_trades(Dataset(spark, data_dir).trades)
    range_pct = amounts.price_range_pct().alias("price_range_pct")
    return daily_trades.select(*DAY_KEY, "low_price", "high_price", range_pct)


def daily_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade statistics for the daily table."""
    stat_columns = daily.trade_stat_columns()
    daily_trades = daily.aggregate_daily_trades(Dataset(spark, data_dir).trades)
    return daily_trades.withColumns(stat_columns).select(*DAY_KEY, *stat_columns)


def daily_news_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the news statistics for the daily table, including days without trades."""
    daily_news = daily.aggregate_daily_news(Dataset(spark, data_dir).news)
    return daily_news.select(
        *DAY_KEY, "news_count", daily.top_headlines().alias("top_headlines")
    )


def top_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all headlines per symbol and day, newest first."""
    return daily_news_stats(spark, data_dir).drop("news_count")


def daily_trade_news_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily trade and news statistics on symbol and date."""
    dataset = Dataset(spark, data_dir)
    return daily.company_days(dataset.trades, dataset.news)


def company_event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article and trade counts per symbol and day."""
    return daily_trade_news_join(spark, data_dir).select(
        *DAY_KEY, "news_count", "trade_count"
    )


def screen_company_events(
    spark: SparkSession, data_dir: str, *, min_news: int = 2, min_range_pct: float = 2
) -> DataFrame:
    """Return the daily rows that meet both the article count and price range thresholds."""
    dataset = Dataset(spark, data_dir)
    return daily.screen_company_days(
        dataset.trades, dataset.news, min_news, min_range_pct
    )


def top_daily_movers(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return each day's top gainers and losers."""
    dataset = Dataset(spark, data_dir)
    return daily.get_top_movers(dataset.trades, dataset.news, limit)


def condition_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade count and volume by symbol, day and condition code."""
    return daily.aggregate_by_condition(Dataset(spark, data_dir).trades)


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trades and news before, during and after regular trading hours."""
    dataset = Dataset(spark, data_dir)
    return sessions.summarize_sessions(dataset.trades, dataset.news)


def overnight_news_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opening gap with the news published since the previous close and before the open."""
    dataset = Dataset(spark, data_dir)
    return sessions.compute_overnight_gaps(dataset.trades, dataset.news)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per symbol, by day and overall."""
    return sketches.estimate_trade_size_quantiles(Dataset(spark, data_dir).trades)


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price band containing the middle 90% of traded volume per symbol and day."""
    return sketches.compute_price_bands(Dataset(spark, data_dir).trades)
