"""Hourly curation job: refresh bars, news windows and daily aggregates, then run quality checks.

Each run reads only the raw rows ingested by `as_of`, so rerunning it later produces the same tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tapewire.config import DEFAULTS, Settings
from tapewire.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    as_utc,
    bar_start,
    bar_start_of,
    floor_time,
    timestamp_literal,
    utc_date,
)
from tapewire.operators import bars, daily, event_windows
from tapewire.operators.extent import Extent
from tapewire.operators.quality import known_at
from tapewire.plans.monitoring import check_quality
from tapewire.runtime import checkpoint_to_shared_dir, run_concurrently
from tapewire.schemas import BAR_KEY, DAY_KEY
from tapewire.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _with_id_and_created_at(
    df: DataFrame, key_columns: Sequence[str], as_of: datetime
) -> DataFrame:
    """Add `id` and `created_at`. The id is a hash of the key columns, so it is stable across upserts."""
    return df.withColumns(
        {"id": xxhash64(*key_columns), "created_at": timestamp_literal(as_of)}
    )


def refresh_bars(
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    *,
    backfill: bool = False,
) -> None:
    """Upsert bars for the last `bar_lookback`, or for the full history if `backfill` is set."""
    cutoff = as_of - settings.bar_lookback
    if settings.align_cutoff:
        cutoff = bar_start_of(cutoff, settings.bar_minutes)
    trades = known_at(warehouse.raw_trades.since(None if backfill else cutoff), as_of)
    warehouse.trade_summaries.upsert(
        _with_id_and_created_at(bars.bars(trades, settings.bar_minutes), BAR_KEY, as_of)
    )
    log.info("Refreshed bars as of %s", as_of)


def append_news_windows(
    warehouse: Warehouse, as_of: datetime, settings: Settings = DEFAULTS
) -> None:
    """Append a window for each article without one, reading only the required hours of trades."""
    news = known_at(warehouse.raw_news.read(), as_of).select(
        "id", "symbol", "published_at"
    )
    if settings.require_complete:
        news = news.where(event_windows.is_window_complete(as_of, settings))
    pending = checkpoint_to_shared_dir(
        event_windows.get_pending_articles(news, warehouse.news_trade_windows.read())
    )
    trade_extent = event_windows.get_required_trade_extent(pending, settings)
    if not trade_extent.rows:
        log.info("No article is waiting for a window as of %s", as_of)
        return
    trades = known_at(warehouse.raw_trades.within(trade_extent), as_of)
    windows = event_windows.build_news_windows(pending, trades, settings)
    warehouse.news_trade_windows.append(
        windows.withColumns(
            {"id": col("news_id"), "created_at": timestamp_literal(as_of)}
        )
    )
    log.info("Appended %d news windows as of %s", trade_extent.rows, as_of)


def refresh_company_events(
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    *,
    backfill: bool = False,
) -> None:
    """Upsert daily aggregates for the last `daily_lookback`, or for the full history if `backfill` is set."""
    cutoff = as_utc(as_of) - settings.daily_lookback
    if settings.align_cutoff:
        cutoff = cutoff.replace(hour=0, minute=0, second=0, microsecond=0)
    trades, news = (
        known_at(table.since(None if backfill else cutoff), as_of)
        for table in warehouse.raw_tables
    )
    warehouse.company_events.upsert(
        _with_id_and_created_at(daily.company_days(trades, news), DAY_KEY, as_of)
    )
    log.info("Refreshed company events as of %s", as_of)


def curate(
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    *,
    backfill: bool = False,
) -> DataFrame:
    """Refresh all three curated tables up to `as_of` and return the quality report."""
    run_concurrently(
        warehouse.spark,
        bars=lambda: refresh_bars(warehouse, as_of, settings, backfill=backfill),
        windows=lambda: append_news_windows(warehouse, as_of, settings),
    )
    refresh_company_events(warehouse, as_of, settings, backfill=backfill)
    return check_quality(warehouse, as_of, settings)


def curate_full_history(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the curated tables as of the latest ingestion time and return the quality report."""
    trades, news = (
        table.read().select("ingested_at") for table in warehouse.raw_tables
    )
    max_ingested_at = (
        trades.union(news).agg(F.max("ingested_at")).toArrow()[0][0].as_py()
    )
    return curate(
        warehouse, as_utc(max_ingested_at or datetime.now(UTC)), settings, backfill=True
    )


def reprocess_late_arrivals(
    warehouse: Warehouse,
    since: datetime,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> None:
    """Rebuild the bars and daily aggregates, however old, that received rows after `since`.

    Handles late-arriving data outside the lookback windows and reads only the affected dates.
    """
    new_trades, new_articles = (
        known_at(table.written_since(since + MICROSECOND), as_of)
        for table in warehouse.raw_tables
    )
    window_start = bar_start("trade_timestamp", settings.bar_minutes).alias(
        "window_start"
    )
    affected_bars = checkpoint_to_shared_dir(
        new_trades.select("symbol", window_start).distinct()
    )
    affected_times = affected_bars.union(
        new_articles.select("symbol", "published_at")
    ).toDF("symbol", "time")
    day_extent = Extent.of(
        affected_times.withColumn("time", floor_time("time", DAY)),
        "time",
        after=DAY - MICROSECOND,
    )
    trades, news = (
        known_at(table.within(day_extent), as_of) for table in warehouse.raw_tables
    )

    rebuilt_bars = bars.bars(trades, settings.bar_minutes).join(
        affected_bars, affected_bars.columns, "semi"
    )
    warehouse.trade_summaries.upsert(
        _with_id_and_created_at(rebuilt_bars, BAR_KEY, as_of)
    )
    affected_days = affected_times.select(
        "symbol", utc_date("time").alias("event_date")
    ).distinct()
    rebuilt_days = daily.company_days(trades, news).join(
        affected_days, list(DAY_KEY), "semi"
    )
    warehouse.company_events.upsert(
        _with_id_and_created_at(rebuilt_days, DAY_KEY, as_of)
    )


def repair_news_windows(
    warehouse: Warehouse,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    *,
    published_from: datetime | None = None,
) -> DataFrame:
    """Rebuild stored windows of the configured widths whose trade counts are stale.

    Returns the old and new values of each changed window. Rebuilt rows have `created_at` set to `as_of`.
    """
    trades = warehouse.raw_trades.since(
        published_from and published_from - settings.pre_minutes * MINUTE
    )
    stored_windows = warehouse.news_trade_windows.since(published_from).where(
        (col("pre_window_minutes") == settings.pre_minutes)
        & (col("post_window_minutes") == settings.post_minutes)
    )
    old_windows = stored_windows.withColumnsRenamed(
        {
            "created_at": "built_at",
            "pre_trade_count": "old_pre_count",
            "post_trade_count": "old_post_count",
            "price_change_pct": "old_price_change_pct",
        }
    )
    # Checkpoint so the result stays readable after the upsert replaces its source files.
    changed_windows = checkpoint_to_shared_dir(
        event_windows.with_reaction_stats(old_windows, trades, settings).where(
            (col("pre_trade_count") != col("old_pre_count"))
            | (col("post_trade_count") != col("old_post_count"))
        )
    )
    warehouse.news_trade_windows.upsert(
        changed_windows.withColumn("created_at", timestamp_literal(as_of))
    )
    return changed_windows.select(
        "news_id",
        "built_at",
        "old_pre_count",
        col("pre_trade_count").alias("new_pre_count"),
        "old_post_count",
        col("post_trade_count").alias("new_post_count"),
        "old_price_change_pct",
        col("price_change_pct").alias("new_price_change_pct"),
    )
