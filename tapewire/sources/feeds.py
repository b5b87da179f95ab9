"""Read landed trade frames and news responses, and poll the news feed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, unix_seconds

from tapewire import schemas
from tapewire.config import DEFAULTS
from tapewire.functions.times import DAY, as_utc, timestamp_literal

# A response's sequence number combines the poll time in epoch seconds with the watchlist position.
_POSITIONS_PER_POLL = 10_000_000


def create_watchlist(spark: SparkSession, symbols: Sequence[str]) -> DataFrame:
    """Create a watchlist DataFrame from the configured symbols."""
    df = spark.range(1).select(posexplode(lit(list(symbols)).cast("array<string>")))
    return df.select(
        (col("pos") + 1).cast("bigint").alias("list_order"), col("col").alias("symbol")
    )


def read_frame_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream trade frames from `path`, optionally limiting each micro-batch to `max_bytes`."""
    options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return spark.readStream.load(
        path, file_format, schemas.TRADE_FRAMES, recursiveFileLookup=True, **options
    )


def read_response_stream(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream news responses from `path`."""
    return spark.readStream.load(
        path, file_format, schemas.NEWS_RESPONSES, recursiveFileLookup=True
    )


def read_landed_frames(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the trade frames landed in `path` as a batch DataFrame."""
    return spark.read.load(
        path, file_format, schemas.TRADE_FRAMES, recursiveFileLookup=True
    )


def read_landed_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the news responses landed in `path` as a batch DataFrame."""
    return spark.read.load(
        path, file_format, schemas.NEWS_RESPONSES, recursiveFileLookup=True
    )


def poll_news(
    watchlist: DataFrame,
    fetch: Callable[[str, date, date], str],
    polled_at: datetime,
    *,
    lookback_days: int = DEFAULTS.poll_lookback_days,
    connections: int = 8,
) -> DataFrame:
    """Fetch recent articles for each watchlist symbol, using up to `connections` parallel tasks.

    `fetch(symbol, start_date, end_date)` returns the response body; its exceptions fail the poll.
    Every action on the result repeats the requests, so write it to storage before ingesting it.
    """
    end_date = as_utc(polled_at).date()
    start_date = end_date - lookback_days * DAY

    def fetch_responses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                value=[fetch(symbol, start_date, end_date) for symbol in batch.symbol]
            )

    requests = watchlist.select("list_order", "symbol").repartition(
        connections, "list_order"
    )
    return requests.mapInPandas(
        fetch_responses, f"{schemas.WATCHLIST}, value string"
    ).select(
        (
            unix_seconds(timestamp_literal(polled_at)) * _POSITIONS_PER_POLL
            + col("list_order")
        ).alias("seq"),
        timestamp_literal(polled_at).alias("polled_at"),
        "symbol",
        "value",
    )
