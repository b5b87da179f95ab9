"""Warehouse maintenance: small-file compaction, quarantine reprocessing and archive backfills."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tapewire.config import DEFAULTS, Settings
from tapewire.functions.times import as_utc
from tapewire.operators import news_feed, trade_feed
from tapewire.operators.extent import Extent
from tapewire.operators.ordered import assign_row_numbers
from tapewire.plans.ingestion import insert_trades
from tapewire.runtime import checkpoint_to_shared_dir, run_concurrently
from tapewire.schemas import TRADE_KEY
from tapewire.sources.warehouse import Warehouse
from tapewire.streaming.live import list_started_tables

log = logging.getLogger(__name__)

FILE_BYTES = 256 * 2**20


def compact_raw_trades(
    warehouse: Warehouse, as_of: datetime, file_bytes: int = FILE_BYTES
) -> list[str]:
    """Compact the partitions of trade dates that have ended by `as_of` and return the compacted dates.

    A partition is rewritten only if it has new rows and every live table has already consumed them.
    """
    return warehouse.raw_trades.compact(
        as_utc(as_of).date(), file_bytes, list_started_tables(warehouse)
    )


def recover_quarantine(
    warehouse: Warehouse,
    watchlist: DataFrame | None,
    normalize_symbol: Callable[[Column], Column] = trade_feed.as_spelled,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reprocess unresolved quarantine entries with a new watchlist and symbol normalization rule.

    Returns each entry's `outcome`: recovered, duplicate or rejected. Entries are marked resolved
    last, so a failed run is safe to retry.
    """
    validated = checkpoint_to_shared_dir(
        trade_feed.parse_quarantined(
            warehouse.trade_quarantine.read(), watchlist, normalize_symbol
        )
    )
    feed_trades = trade_feed.get_well_formed_trades(
        validated.where("reason IS NULL"), settings.flush_interval
    )
    run_concurrently(
        warehouse.spark,
        table=lambda: insert_trades(warehouse, feed_trades),
        archive=lambda: warehouse.trade_archive.record(feed_trades),
    )
    warehouse.trade_quarantine.upsert(
        validated.where("reason IS DISTINCT FROM earlier_reason")
    )

    join_keys = [*trade_feed.ARRIVAL, *TRADE_KEY]
    stored_trades = warehouse.raw_trades.within(
        Extent.of(feed_trades, "trade_timestamp")
    )
    valid = (
        trade_feed.to_raw_trades(feed_trades)
        .join(
            stored_trades.select(*join_keys, lit("recovered").alias("outcome")),
            join_keys,
            "left",
        )
        .select(*trade_feed.ARRIVAL, "outcome", *TRADE_KEY, "conditions")
        .fillna({"outcome": "duplicate"})
    )
    rejected = validated.dropna(subset="reason").select(
        *trade_feed.ARRIVAL, lit("rejected").alias("outcome")
    )
    return valid.unionByName(rejected, allowMissingColumns=True)


def _backfill_trades(warehouse: Warehouse) -> None:
    archived = warehouse.trade_archive.read()
    missing = checkpoint_to_shared_dir(
        trade_feed.find_unarchived_trades(warehouse.raw_trades.read(), archived)
    )
    numbered, row_count = assign_row_numbers(
        missing, ["id"], "seq", after=archived.agg(F.max("seq")).first()[0] or 0
    )
    if row_count:
        # Real frames never use pos -1, so future frames can't collide with these (seq, pos) keys.
        warehouse.trade_archive.append(numbered.withColumn("pos", lit(-1)))
    log.info("Added %d trades to the archive", row_count)


def backfill_archives(warehouse: Warehouse) -> None:
    """Backfill both archives with missing rows from the raw tables so that a replay is complete."""
    articles = news_feed.find_unarchived_articles(
        warehouse.raw_news.read(), warehouse.news_archive.read()
    )
    run_concurrently(
        warehouse.spark,
        trades=lambda: _backfill_trades(warehouse),
        news=lambda: warehouse.news_archive.store(articles),
    )
