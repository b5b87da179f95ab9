"""Data quality checks for feed freshness and the integrity of stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tapewire.config import DEFAULTS, Settings
from tapewire.functions.times import MINUTE, timestamp_literal


def known_at(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the raw rows ingested at or before `as_of`."""
    return df.where(col("ingested_at") <= timestamp_literal(as_of))


def since(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    """Return the rows at or after `cutoff`, including future-dated rows."""
    return df.where(col(time_col) >= timestamp_literal(cutoff))


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _merge_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    combined = _union_by_name(*single_row_dfs)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def trade_freshness(
    trades: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    return since(trades, "trade_timestamp", as_of - settings.trade_freshness).agg(
        count("*").alias("recent_trades"),
        F.max("trade_timestamp").alias("latest_trade"),
    )


def news_freshness(
    news: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    return since(news, "published_at", as_of - settings.news_freshness).agg(
        count("*").alias("recent_news"), F.max("published_at").alias("latest_news")
    )


def summary_count(bars: DataFrame) -> DataFrame:
    return bars.agg(count("*").alias("summary_count"))


def compute_window_coverage(news: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute the window count as a percentage of the article count, or 0 if there are no articles."""
    counts = _merge_single_rows(
        news.agg(count("*").alias("total_news")),
        windows.agg(count("*").alias("windows_built")),
    )
    coverage = coalesce(try_divide("windows_built", "total_news") * 100, lit(0.0))
    return counts.withColumn("coverage_pct", coverage)


def build_quality_report(
    trades: DataFrame,
    news: DataFrame,
    bars: DataFrame,
    windows: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Combine all checks into one row. `checks_passed` depends only on trade and news freshness."""
    checks = _merge_single_rows(
        trade_freshness(trades, as_of, settings),
        news_freshness(news, as_of, settings),
        summary_count(bars),
        compute_window_coverage(news, windows),
    )
    passed = (col("recent_trades") > 0) & (col("recent_news") > 0)
    return checks.select(
        timestamp_literal(as_of).alias("as_of"), "*", passed.alias("checks_passed")
    )


def feed_health(
    trades: DataFrame, check_times: Sequence[datetime], settings: Settings = DEFAULTS
) -> DataFrame:
    """Report recent ingestion and staleness as of each check time, using a single scan."""
    ingested_at = col("ingested_at")
    traded_at = col("trade_timestamp")

    def build_check(as_of: datetime) -> Column:
        is_ingested = ingested_at <= timestamp_literal(as_of)
        is_recent = is_ingested & (
            ingested_at >= timestamp_literal(as_of - settings.stale_minutes * MINUTE)
        )
        return struct(
            timestamp_literal(as_of).alias("as_of"),
            count_if(is_recent).alias("trade_count"),
            F.max(when(is_recent, traded_at)).alias("latest_trade"),
            F.max(when(is_recent, ingested_at)).alias("latest_ingested"),
            F.max(when(is_ingested, traded_at)).alias("last_known_trade"),
            (count_if(is_recent) == 0).alias("is_stale"),
        )

    return trades.agg(array(*map(build_check, check_times)).alias("checks")).select(
        inline("checks")
    )


def find_window_violations(windows: DataFrame, news: DataFrame, key: str) -> DataFrame:
    """Return the `key` values with orphaned windows (no matching article) or duplicate windows."""
    counts = (
        windows.where(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("window_count"))
    )
    return (
        counts.join(news.select(key, lit(False).alias("is_orphan")), key, "left")
        .fillna({"is_orphan": True})
        .where(col("is_orphan") | (col("window_count") > 1))
    )


def compute_watchlist_coverage(
    watchlist: DataFrame,
    trades: DataFrame,
    news: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report trade and news freshness for every symbol in the watchlist or the stored data."""
    combined = _union_by_name(
        watchlist.select("symbol", "list_order"),
        trades.select("symbol", "trade_timestamp"),
        news.select("symbol", "published_at"),
    )
    is_recent_trade = col("trade_timestamp") >= timestamp_literal(
        as_of - settings.trade_freshness
    )
    is_recent_article = col("published_at") >= timestamp_literal(
        as_of - settings.news_freshness
    )
    return (
        combined.groupBy("symbol")
        .agg(
            (count("list_order") > 0).alias("is_tracked"),
            count_if(is_recent_trade).alias("recent_trades"),
            count_if(is_recent_article).alias("recent_news"),
            F.max("trade_timestamp").alias("latest_trade"),
            F.max("published_at").alias("latest_news"),
        )
        .withColumn("missing_trades", col("is_tracked") & (col("recent_trades") == 0))
    )
