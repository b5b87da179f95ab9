"""Repair or rebuild a warehouse from the archives, or build one from the landed feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapewire.config import DEFAULTS, Settings
from tapewire.functions.times import DAY, timestamp_on_date, utc_date
from tapewire.operators import news_feed, trade_feed
from tapewire.plans.curation import curate_full_history
from tapewire.plans.ingestion import (
    insert_trades,
    ingest_trade_frames,
    ingest_news_responses,
)
from tapewire.runtime import checkpoint_to_shared_dir, run_concurrently
from tapewire.sources.warehouse import Warehouse


def restore_trades(warehouse: Warehouse, archived: DataFrame) -> None:
    """Insert archived trades missing from the raw table and quarantine invalid ones."""
    validated = archived.withColumn("reason", trade_feed.reject_reason())
    run_concurrently(
        warehouse.spark,
        table=lambda: insert_trades(warehouse, validated),
        quarantine=lambda: warehouse.trade_archive_quarantine.record(
            validated.dropna(subset="reason")
        ),
    )


def restore_news(
    warehouse: Warehouse, entries: DataFrame, watchlist: DataFrame
) -> None:
    """Insert the earliest archived version of each missing article and quarantine invalid entries.

    The archive records only the fetch date, so `ingested_at` is set to the start of that day.
    """
    parsed = checkpoint_to_shared_dir(news_feed.parse_archive(entries).drop("article"))
    earliest_entries = news_feed.get_earliest_archive_entries(
        parsed, watchlist
    ).withColumns(
        {
            "raw_json": col("body"),
            "ingested_at": timestamp_on_date("ingest_date", 0 * DAY),
        }
    )
    invalid_entries = parsed.dropna(subset="reason").withColumn(
        "symbol", col("folder_symbol")
    )
    run_concurrently(
        warehouse.spark,
        table=lambda: warehouse.raw_news.insert_new(
            checkpoint_to_shared_dir(earliest_entries), ["ingested_at", "article_id"]
        ),
        quarantine=lambda: warehouse.news_archive_quarantine.upsert(invalid_entries),
    )


def replay_archives(
    warehouse: Warehouse,
    archived_trades: DataFrame,
    archived_news: DataFrame,
    watchlist: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Replay the archived ingest `dates` (default: all) into a new warehouse and return the quality report."""
    if dates is not None:
        if "ingest_date" not in archived_trades.columns:
            archived_trades = archived_trades.withColumn(
                "ingest_date", utc_date("flushed_at")
            )
        date_filter = col("ingest_date").isin(*dates)
        archived_trades, archived_news = archived_trades.where(
            date_filter
        ), archived_news.where(date_filter)
    run_concurrently(
        warehouse.spark,
        trades=lambda: restore_trades(warehouse, archived_trades),
        news=lambda: restore_news(warehouse, archived_news, watchlist),
    )
    return curate_full_history(warehouse, settings)


def build_from_feeds(
    warehouse: Warehouse,
    frames: DataFrame,
    responses: DataFrame,
    watchlist: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest and curate both landed feeds and return the quality report."""
    run_concurrently(
        warehouse.spark,
        trades=lambda: ingest_trade_frames(warehouse, frames, watchlist, settings),
        news=lambda: ingest_news_responses(warehouse, responses),
    )
    return curate_full_history(warehouse, settings)


def compact_trade_archive(
    warehouse: Warehouse, archived: DataFrame, trade_dates: Sequence[date] | None = None
) -> None:
    """Write a compacted copy of the archive, partitioned by trade date, for `trade_dates` (default: all)."""
    if trade_dates is not None:
        archived = archived.where(utc_date("trade_timestamp").isin(*trade_dates))
    warehouse.compact_trade_archive.replace_folders(archived)
