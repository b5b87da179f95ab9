"""Batch ingestion for both feeds: insert new rows into the raw tables and archive or quarantine every row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapewire.config import DEFAULTS, Settings
from tapewire.operators import news_feed, trade_feed
from tapewire.runtime import checkpoint_to_shared_dir, run_concurrently
from tapewire.sources.warehouse import Warehouse


def insert_trades(warehouse: Warehouse, feed_trades: DataFrame) -> int:
    """Insert new trades, using the flush time as `ingested_at`, and return the number inserted."""
    raw_trades = trade_feed.to_raw_trades(feed_trades).withColumnRenamed(
        "flushed_at", "ingested_at"
    )
    return warehouse.raw_trades.insert_new(raw_trades, trade_feed.ARRIVAL)


def insert_articles(warehouse: Warehouse, accepted: DataFrame) -> int:
    """Insert the first valid version of each new article and return the number inserted."""
    return warehouse.raw_news.insert_new(
        accepted.where("reason IS NULL"), news_feed.ARRIVAL_ORDER
    )


def ingest_trade_frames(
    warehouse: Warehouse,
    frames: DataFrame,
    watchlist: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Parse trade frames and write them to the raw table, archive and quarantine.

    If one sink fails, the others finish before the error is raised. Retrying with the same frames
    completes the missing writes.
    """
    validated = trade_feed.flag_untracked_trades(
        trade_feed.parse_frames(frames), watchlist
    )
    parsed = checkpoint_to_shared_dir(trade_feed.clear_valid_payloads(validated))
    feed_trades = trade_feed.get_well_formed_trades(
        parsed.where("is_tracked"), settings.flush_interval
    )
    run_concurrently(
        warehouse.spark,
        table=lambda: insert_trades(warehouse, feed_trades),
        archive=lambda: warehouse.trade_archive.record(feed_trades),
        quarantine=lambda: warehouse.trade_quarantine.record(
            trade_feed.rejects(parsed)
        ),
    )


def ingest_news_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Ingest one or more complete polls of the news feed in a single pass."""
    parsed = checkpoint_to_shared_dir(news_feed.parse_responses(responses))
    accepted = checkpoint_to_shared_dir(news_feed.get_accepted_articles(parsed))
    run_concurrently(
        warehouse.spark,
        table=lambda: insert_articles(warehouse, accepted),
        archive=lambda: warehouse.news_archive.store(accepted),
        quarantine=lambda: warehouse.news_quarantine.record(
            news_feed.get_rejected_records(parsed)
        ),
    )
