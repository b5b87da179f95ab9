"""Streaming ingestion of the trade and news feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tapewire.config import DEFAULTS, Settings
from tapewire.functions.amounts import to_price, to_volume
from tapewire.plans.ingestion import ingest_trade_frames, ingest_news_responses
from tapewire.schemas import TRADE_KEY
from tapewire.sources.warehouse import Warehouse
from tapewire.streaming.state import each_batch, with_watermark

_NUM_BUCKETS = 1024


def ingest_trades(
    frames: DataFrame,
    warehouse: Warehouse,
    watchlist: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Write a stream of frames to the raw, archive and quarantine tables.

    Trades are deduplicated against the raw table, so duplicates are detected however late they
    arrive. If a sink fails, the others still receive the batch, and a restart completes it.
    """
    return each_batch(
        frames,
        f"{warehouse.root}/checkpoints/trade_feed",
        lambda batch, _: ingest_trade_frames(warehouse, batch, watchlist, settings),
    )


def ingest_news(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Ingest the poll responses received since the last batch. Each poll must arrive atomically."""
    return each_batch(
        responses,
        f"{warehouse.root}/checkpoints/news_feed",
        lambda batch, _: ingest_news_responses(warehouse, batch),
    )


def deduplicate_trade_stream(
    trades: DataFrame, watermark_delay: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Round source trades and drop duplicates flushed within `watermark_delay` of the first.

    State expires by flush time, not trade time, so even very old trades are emitted. Streaming
    deduplication has no map-side combine, so the first pass salts the key to avoid skew.
    """
    rounded = trades.withColumns(
        {"price": to_price("price"), "volume": to_volume("volume")}
    )
    salt = pmod(xxhash64(*trades.columns), lit(_NUM_BUCKETS))
    valid_trades = rounded.dropna(subset=["price", "volume"]).withColumn("lane", salt)
    return (
        with_watermark(valid_trades, "flushed_at", watermark_delay)
        .dropDuplicatesWithinWatermark([*TRADE_KEY, "lane"])
        .dropDuplicatesWithinWatermark(list(TRADE_KEY))
        .drop("lane")
    )
