"""Live warehouse tables, maintained by streams that consume the raw tables as data is ingested."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

from tapewire.config import DEFAULTS, Settings
from tapewire.sources import files
from tapewire.sources.tables import Table
from tapewire.sources.warehouse import Warehouse
from tapewire.streaming import bars, health, news

TABLE_SPECS = {
    "bars": bars.TRADE_BARS,
    "prices": bars.PRICE_BOARD,
    "windows": news.LIVE_WINDOWS,
    "company_days": news.LIVE_DAYS,
    "alerts": news.ALERTS,
    "feed_health": health.HEALTH_CHECKS,
    "uptime": health.UPTIME_SESSIONS,
}


def get_live_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(f"live/{name}", TABLE_SPECS[name])


def list_started_tables(warehouse: Warehouse) -> list[Table]:
    """Return the live tables whose stream has been started at least once."""
    tables = [get_live_table(warehouse, name) for name in TABLE_SPECS]
    return [table for table in tables if files.exists(warehouse.spark, table.path)]


def follow(
    warehouse: Warehouse,
    name: str,
    settings: Settings = DEFAULTS,
    *,
    heartbeat: bool = False,
) -> DataStreamWriter:
    """Build the stream writer that maintains the named table in `TABLE_SPECS`.

    With `heartbeat`, health checks also become due by wall-clock time. This flag must not change
    between restarts.
    """
    rate_stream = (
        warehouse.spark.readStream.format("rate").load() if heartbeat else None
    )
    table = get_live_table(warehouse, name)
    trades = warehouse.raw_trades.stream(table)
    articles = warehouse.raw_news.stream(table)
    jobs = {
        "bars": lambda: bars.bars_from_trades(trades, table, settings.bar_minutes),
        "prices": lambda: bars.price_board(trades, table),
        "windows": lambda: news.live_windows(
            trades, articles, table, warehouse.raw_trades, settings
        ),
        "company_days": lambda: news.live_company_days(trades, articles, table),
        "alerts": lambda: news.screen_alerts(trades, articles, table),
        "feed_health": lambda: health.feed_health(
            trades, table, settings, heartbeat=rate_stream
        ),
        "uptime": lambda: health.symbol_uptime(trades, table, settings),
    }
    return jobs[name]()
