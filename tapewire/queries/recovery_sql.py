"""DuckDB reference SQL for the recovery queries."""

from tapewire.queries.shared_sql import (
    ARCHIVED_NEWS,
    ARCHIVED_TRADES,
    ARTICLE_OBJECT_KEY,
    DERIVED_TRADE_COLUMNS,
    TRADE_OBJECT_KEY,
    FRAMES,
    NEWS,
    RESPONSES,
    PRE_POST_COLUMNS,
    TRADES,
    company_days,
    round_to_decimal,
    windows,
)

RESTORE_RAW_TRADES = f"""
WITH {ARCHIVED_TRADES}, {TRADES}
SELECT symbol, trade_timestamp, price, volume, conditions, id AS archive_id,
    flushed_at AS ingested_at
FROM restorable ANTI JOIN trades USING (symbol, trade_timestamp, price, volume)"""

RESTORE_RAW_NEWS = f"""
WITH {ARCHIVED_NEWS}
SELECT article_id, symbol, headline, summary, source, url, published_at, category, object_key
FROM earliest_entries ANTI JOIN raw_news USING (article_id)"""

REPLAY_ARCHIVE = f"""
WITH {ARCHIVED_TRADES}, {ARCHIVED_NEWS}, trades AS (SELECT *, {DERIVED_TRADE_COLUMNS} FROM restorable)
SELECT article_id, symbol, published_at, {PRE_POST_COLUMNS} FROM {windows("earliest_entries", "30", "120")}"""

FEEDS_TO_CURATED = f"""
WITH {FRAMES}, {RESPONSES},
    trades AS (SELECT *, {DERIVED_TRADE_COLUMNS} FROM first_sent SEMI JOIN watchlist USING (symbol))
SELECT * FROM {company_days("trades", "first_kept")}"""

COMPACT_TRADE_ARCHIVE = f"""
WITH {ARCHIVED_TRADES}
SELECT CAST(trade_timestamp AS DATE) AS trade_date, symbol, count(*) AS row_count,
    count(DISTINCT flushed_at) AS flush_count,
    count(*) FILTER (CAST(flushed_at AS DATE) <> CAST(trade_timestamp AS DATE)) AS moved_rows,
    min(trade_timestamp) AS first_trade, max(trade_timestamp) AS last_trade
FROM archived GROUP BY ALL"""

_AMOUNTS_MATCH = " AND ".join(
    f"{round_to_decimal(f'a.sent_{name}', 30)} = {round_to_decimal(f't.{name}::VARCHAR::DOUBLE', 30)}"
    for name in ("price", "volume")
)

BACKFILL_ARCHIVES = f"""
WITH {TRADES}, {NEWS}, {ARCHIVED_TRADES}, {ARCHIVED_NEWS},
    missing AS (
        SELECT {TRADE_OBJECT_KEY} AS object_key, 'trades' AS feed, trade_timestamp AS time
        FROM trades t ANTI JOIN archived a
            ON a.symbol = t.symbol AND a.trade_timestamp = t.trade_timestamp AND {_AMOUNTS_MATCH}
        UNION ALL
        SELECT {ARTICLE_OBJECT_KEY}, 'news', published_at FROM news ANTI JOIN entries USING (article_id))
SELECT object_key, feed, count(*) AS added_rows, min(time) AS first_time, max(time) AS last_time
FROM missing GROUP BY ALL"""
