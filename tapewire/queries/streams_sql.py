"""DuckDB reference SQL for the streaming jobs' results once all input has been processed."""

from tapewire.queries.shared_sql import (
    BAR_COLUMNS,
    CLOSE_PRICE,
    DERIVED_TRADE_COLUMNS,
    FRAMES,
    NEWS,
    RANGE_PCT,
    PRE_POST_COLUMNS,
    TRADES,
    ceil_to,
    company_days,
    floor_to,
    windows,
)

TRADE_STREAM_SOURCE = f"WITH {FRAMES} SELECT seq, received_at, value FROM frames"

STREAM_DRAIN_RESUME = f"""
WITH {FRAMES}
SELECT seq, pos, symbol, trade_timestamp, sent_price AS price, sent_volume AS volume FROM sent"""

STREAM_MICRO_BATCH = (
    f"WITH {FRAMES} SELECT flushed_at, count(*) AS trade_count FROM sent GROUP BY ALL"
)

INGEST_TRADES = f"""
WITH {FRAMES}, {TRADES}
SELECT symbol, trade_timestamp, price, volume, conditions, seq, pos
FROM first_sent SEMI JOIN watchlist USING (symbol)
ANTI JOIN trades USING (symbol, trade_timestamp, price, volume)"""

STREAM_DUAL_SINK = f"""
WITH {FRAMES}
SELECT symbol, CAST(trade_timestamp AS DATE) AS trade_date, count(*) AS archive_rows,
    count(DISTINCT (trade_timestamp, price, volume)) FILTER (reason IS NULL) AS table_rows
FROM sent GROUP BY ALL"""

STREAM_OHLCV_BARS = f"""
WITH {FRAMES},
    punctual AS (
        SELECT *, row_number() OVER (ORDER BY received_at, seq, pos) AS id FROM elements
        WHERE reason IS NULL AND received_at <= trade_timestamp + INTERVAL 2 HOUR),
    trades AS (
        SELECT *, {DERIVED_TRADE_COLUMNS} FROM punctual
        QUALIFY id = min(id) OVER (PARTITION BY symbol, trade_timestamp, price, volume))
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, {BAR_COLUMNS}
FROM trades GROUP BY symbol, window_start"""

LATE_TRADE_RECOMPUTE = f"""
WITH {TRADES}
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, {BAR_COLUMNS},
    max(ingested_at) AS last_ingested
FROM trades GROUP BY symbol, window_start"""

STREAM_LATEST_PRICES = f"""
WITH {TRADES}
SELECT symbol, {CLOSE_PRICE} AS last_price, max(trade_timestamp) AS last_trade, count(*) AS day_trades,
    sum(volume) AS day_volume, max(price) AS day_high, min(price) AS day_low
FROM (SELECT * FROM trades QUALIFY event_date = max(event_date) OVER (PARTITION BY symbol))
GROUP BY ALL"""

STREAM_EVENT_WINDOWS = f"""
WITH {TRADES}, {NEWS}
SELECT article_id, symbol, published_at, {PRE_POST_COLUMNS}, price_change_pct, volume_change_pct
FROM {windows(visible="t.ingested_at <= t.trade_timestamp + INTERVAL 2 HOUR")}
WHERE ingested_at <= published_at + INTERVAL 2 DAY"""

STREAM_COMPANY_EVENTS = f"WITH {TRADES}, {NEWS} SELECT * FROM {company_days()}"

STREAM_SCREEN_ALERTS = f"""
WITH {TRADES}, {NEWS},
    events AS (
        SELECT symbol, trade_timestamp AS time, ingested_at, p FROM trades WHERE price > 0
        UNION ALL SELECT symbol, published_at, ingested_at, NULL FROM news)
SELECT symbol, {floor_to("time", 15)} - to_minutes(back) AS window_start,
    count(*) - count(p) AS news_count, count(p) AS trade_count, {RANGE_PCT} AS price_range_pct
FROM events, unnest([0, 15, 30, 45]) steps(back) WHERE ingested_at <= time + INTERVAL 2 HOUR
GROUP BY ALL HAVING news_count >= 2 AND price_range_pct >= 1"""

STREAM_FEED_HEALTH = f"""
WITH {TRADES},
    checks AS (
        SELECT unnest(generate_series({ceil_to("min(ingested_at)", 5)},
            {ceil_to("max(ingested_at)", 5)}, INTERVAL 5 MINUTE)) AS as_of
        FROM trades)
SELECT as_of, count(id) AS trade_count, max(trade_timestamp) AS latest_trade,
    max(ingested_at) AS latest_ingested, count(id) = 0 AS is_stale
FROM checks LEFT JOIN trades ON ingested_at BETWEEN as_of - INTERVAL 10 MINUTE AND as_of
GROUP BY ALL"""

STREAM_SYMBOL_UPTIME = f"""
WITH {TRADES},
    marked AS (
        SELECT *, ingested_at > INTERVAL 10 MINUTE
            + lag(ingested_at) OVER (PARTITION BY symbol ORDER BY ingested_at) AS is_break
        FROM trades)
SELECT symbol, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
    count(*) AS trade_count
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY symbol ORDER BY ingested_at) AS spell
    FROM marked)
GROUP BY symbol, spell"""
