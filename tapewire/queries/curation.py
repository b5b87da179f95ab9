"""Queries that run the curation jobs over a series of run times, plus data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tapewire import Dataset, Settings, Warehouse
from tapewire.config import DEFAULTS
from tapewire.functions.times import MINUTE
from tapewire.operators import bars, quality
from tapewire.operators.quality import known_at
from tapewire.plans import curation, monitoring
from tapewire.queries.moments import (
    AS_OF,
    HEALTH_CHECKS,
    HOURLY_RUNS,
    MIDNIGHT_RUNS,
    UNEVEN_RUNS,
)


def _create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    dataset = Dataset(spark, data_dir)
    return Warehouse.scratch(spark, trades=dataset.trades, news=dataset.news)


def trade_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[datetime] = HOURLY_RUNS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the bar table after a backfill on the first run and incremental refreshes on later runs."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    for as_of in runs:
        curation.refresh_bars(warehouse, as_of, settings, backfill=as_of == runs[0])
    return warehouse.trade_summaries.read().drop("id", "window_date")


def news_trade_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[datetime] = HOURLY_RUNS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the event window table after each run has appended windows for unprocessed articles."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    for as_of in runs:
        curation.append_news_windows(warehouse, as_of, settings)
    return warehouse.news_trade_windows.read().drop("id", "published_date")


def company_events(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[datetime] = MIDNIGHT_RUNS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the daily table after a backfill on the first run and incremental refreshes on later runs."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    for as_of in runs:
        curation.refresh_company_events(
            warehouse, as_of, settings, backfill=as_of == runs[0]
        )
    return warehouse.company_events.read().drop("id")


def bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar table after an upsert with a mid-bar lookback cutoff, which must not leave a partial bar."""
    return trade_summaries(spark, data_dir, runs=UNEVEN_RUNS)


def daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after an upsert with an intraday lookback cutoff, which must not leave a partial day."""
    return company_events(spark, data_dir, runs=UNEVEN_RUNS)


def repair_stale_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    built_at: datetime = MIDNIGHT_RUNS[0],
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the bar table after rebuilding every bar with trades ingested after `built_at`, regardless of age."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    curation.refresh_bars(warehouse, built_at, backfill=True)
    curation.reprocess_late_arrivals(warehouse, built_at, as_of)
    return warehouse.trade_summaries.read().drop("id", "window_date")


def event_window_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event window table, deferring each article until its post window has closed."""
    return news_trade_windows(spark, data_dir, settings=Settings(require_complete=True))


def curation_run(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[datetime] = HOURLY_RUNS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the quality report for each full curation run. The first run backfills all history."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    reports = [
        curation.curate(warehouse, as_of, settings, backfill=as_of == runs[0])
        for as_of in runs
    ]
    return reduce(DataFrame.union, reports)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trade table with its declared schema, including the date partition column."""
    return (
        _create_scratch_warehouse(spark, data_dir)
        .raw_trades.read()
        .drop("seq", "pos", "compaction")
    )


def lookback_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    lookback: timedelta = DEFAULTS.daily_lookback,
) -> DataFrame:
    """Return the trades read by a refresh with the given lookback."""
    recent_trades = _create_scratch_warehouse(spark, data_dir).raw_trades.since(
        as_of - lookback
    )
    return recent_trades.select("id", "symbol", "trade_timestamp", "price", "volume")


def trade_counts_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored trades per symbol."""
    return (
        Dataset(spark, data_dir)
        .trades.groupBy("symbol")
        .agg(count("*").alias("trade_count"))
    )


def trade_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the trade count and latest trade timestamp over the last day."""
    return quality.trade_freshness(
        known_at(Dataset(spark, data_dir).trades, as_of), as_of
    )


def news_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the article count and latest publication time over the last two days."""
    return quality.news_freshness(known_at(Dataset(spark, data_dir).news, as_of), as_of)


def summary_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars built from the full trade history."""
    return quality.summary_count(bars.bars(Dataset(spark, data_dir).trades))


def _create_curated_warehouse(
    spark: SparkSession, data_dir: str, *, with_bars: bool
) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark, data_dir)
    curation.append_news_windows(warehouse, MIDNIGHT_RUNS[0])
    if with_bars:
        curation.refresh_bars(warehouse, MIDNIGHT_RUNS[0], backfill=True)
    return warehouse


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of articles with an event window after a midnight curation run."""
    warehouse = _create_curated_warehouse(spark, data_dir, with_bars=False)
    return quality.compute_window_coverage(
        warehouse.raw_news.read(), warehouse.news_trade_windows.read()
    )


def quality_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Run all data quality checks against curated tables last refreshed at midnight."""
    return monitoring.check_quality(
        _create_curated_warehouse(spark, data_dir, with_bars=True), as_of
    )


def trade_health_check(
    spark: SparkSession,
    data_dir: str,
    *,
    checks: Sequence[datetime] = HEALTH_CHECKS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report whether trades were being ingested at each check time. Log a warning if the feed is stale."""
    return monitoring.check_trade_feed(
        _create_scratch_warehouse(spark, data_dir), checks, settings
    )


def ingestion_health(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the count and latest timestamps of trades ingested within the staleness threshold."""
    recent_trades = _create_scratch_warehouse(spark, data_dir).raw_trades.written_since(
        as_of - settings.stale_minutes * MINUTE
    )
    health = quality.feed_health(recent_trades, [as_of], settings)
    return health.select("trade_count", "latest_trade", "latest_ingested")


def stale_feed_alert(
    spark: SparkSession, data_dir: str, *, checks: Sequence[datetime] = HEALTH_CHECKS
) -> DataFrame:
    """Return the feed's staleness flag and last known trade timestamp at each check time."""
    health = trade_health_check(spark, data_dir, checks=checks)
    return health.select("as_of", "is_stale", "last_known_trade")


def watchlist_coverage(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag watchlist symbols with no recent trades and stored symbols that are not on the watchlist."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_watchlist_coverage(
        dataset.watchlist, dataset.trades, dataset.news, as_of
    )
