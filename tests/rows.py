"""Factories for synthetic test rows and helpers for converting them to tables."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_TRADE = {"trade_timestamp": _TIME, "conditions": pa.list_(_TEXT)}

SCHEMAS = {
    "raw_trades": {
        "id": _LONG,
        "symbol": _TEXT,
        "price": pa.decimal128(12, 4),
        "volume": pa.decimal128(18, 4),
        **_TRADE,
        "ingested_at": _TIME,
    },
    "raw_news": {
        "id": _LONG,
        "article_id": _LONG,
        **dict.fromkeys(["symbol", "headline", "summary", "source", "url"], _TEXT),
        "published_at": _TIME,
        "category": _TEXT,
        "raw_json": _TEXT,
        "ingested_at": _TIME,
    },
    "trade_frames": {"seq": _LONG, "received_at": _TIME, "value": _TEXT},
    "news_responses": {
        "seq": _LONG,
        "polled_at": _TIME,
        "symbol": _TEXT,
        "value": _TEXT,
    },
    "trade_archive": {
        "id": _LONG,
        "symbol": _TEXT,
        "price": pa.float64(),
        "volume": pa.float64(),
        **_TRADE,
        "flushed_at": _TIME,
    },
    "news_archive": {
        "object_key": _TEXT,
        "ingest_date": pa.date32(),
        "symbol": _TEXT,
        "body": _TEXT,
    },
    "news_labels": {"article_id": _LONG, "sentiment": _TEXT},
    "watchlist": {"list_order": _LONG, "symbol": _TEXT},
}


def at(text: str | datetime) -> datetime:
    """Parse a naive UTC timestamp, defaulting the date to 2024-01-02. Return datetimes unchanged."""
    if isinstance(text, datetime):
        return text
    return datetime.fromisoformat(text if "-" in text else f"2024-01-02 {text}")


def to_epoch_millis(time: str | datetime) -> int:
    return (at(time) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def trade(
    row_id: int, symbol: str, time, price, volume, stored=None, conditions=None
) -> dict:
    return {
        "id": row_id,
        "symbol": symbol,
        "price": Decimal(str(price)),
        "volume": Decimal(str(volume)),
        "trade_timestamp": at(time),
        "conditions": conditions,
        "ingested_at": at(stored or time),
    }


def article(
    row_id: int, symbol: str, time, headline: str = "news", stored=None, **overrides
) -> dict:
    row = {"id": row_id, "article_id": row_id, "symbol": symbol, "headline": headline}
    return (
        row | {"published_at": at(time), "ingested_at": at(stored or time)} | overrides
    )


def trade_payload(symbol: str, time, price, volume, **overrides) -> dict:
    return {
        "s": symbol,
        "p": price,
        "v": volume,
        "t": to_epoch_millis(time),
    } | overrides


def trade_frame(seq: int, time, *trades, text: str | None = None) -> dict:
    value = json.dumps({"type": "trade", "data": trades}) if text is None else text
    return {"seq": seq, "received_at": at(time), "value": value}


def article_payload(
    article_id: int, headline: str = "news", time="10:00", **overrides
) -> dict:
    return {
        "id": article_id,
        "headline": headline,
        "datetime": to_epoch_millis(time) // 1000,
    } | overrides


def news_response(
    seq: int, time, symbol: str, *articles, text: str | None = None
) -> dict:
    value = json.dumps(articles) if text is None else text
    return {"seq": seq, "polled_at": at(time), "symbol": symbol, "value": value}


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows))


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet. Omitted tables are written with no rows."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_export(folder: str, name: str) -> list[dict]:
    return [
        to_naive_utc(row)
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def to_naive_utc(row: dict) -> dict:
    """Return a copy of the row with its timestamps converted to naive UTC."""
    return {
        name: (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )
        for name, value in row.items()
    }
