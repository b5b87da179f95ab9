"""DuckDB reference SQL for the audit queries."""

from tapewire.queries.shared_sql import (
    ARCHIVED_NEWS,
    ARCHIVED_TRADES,
    CLOSE_PRICE,
    NEWS,
    TRADES,
    floor_to,
    json_string,
)

INGESTION_LATENCY = f"""
WITH {TRADES}, {NEWS},
    delays AS (
        SELECT 'trades' AS feed, ingested_at, 60000000 AS deadline,
            epoch_us(ingested_at) - epoch_us(trade_timestamp) AS delay
        FROM trades
        UNION ALL
        SELECT 'news', ingested_at, 1800000000, epoch_us(ingested_at) - epoch_us(published_at)
        FROM news)
SELECT feed, CAST(ingested_at AS DATE) AS ingest_date, count(*) AS row_count,
    count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay > deadline) AS late_rows,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_us,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_us,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_us, max(delay) AS max_us
FROM delays GROUP BY ALL"""

FEED_OUTAGES = f"""
WITH {TRADES},
    gaps AS (
        SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS gap_start, ingested_at AS gap_end
        FROM trades QUALIFY gap_end > gap_start + INTERVAL 10 MINUTE),
    hours AS (
        SELECT epoch_us(timezone('America/New_York', date + INTERVAL 570 MINUTE)) AS opens,
            epoch_us(timezone('America/New_York', date + INTERVAL 16 HOUR)) AS closes
        FROM (SELECT unnest(generate_series(CAST(min(gap_start) AS DATE), max(gap_end),
            INTERVAL 1 DAY)) AS date FROM gaps)
        WHERE isodow(date) <= 5)
SELECT *,
    (SELECT coalesce(sum(overlap) FILTER (overlap > 0), 0) / 1e6 FROM (
        SELECT least(closes, epoch_us(gap_end)) - greatest(opens, epoch_us(gap_start)) AS overlap
        FROM hours)) AS market_seconds,
    (SELECT count(*) FROM trades WHERE trade_timestamp > gap_start
        AND trade_timestamp < gap_end - INTERVAL 1 MINUTE) AS delayed_trades
FROM gaps"""

OUT_OF_ORDER_TRADES = f"""
WITH {TRADES},
    lags AS (
        SELECT *, max(epoch_us(trade_timestamp)) OVER (PARTITION BY symbol ORDER BY id)
            - epoch_us(trade_timestamp) AS lag
        FROM trades)
SELECT symbol, CAST(ingested_at AS DATE) AS ingest_date, count(*) AS trade_count,
    count(*) FILTER (lag > 0) AS out_of_order, count(*) FILTER (lag > 7200000000) AS over_2_hours,
    count(*) FILTER (lag > 172800000000) AS over_2_days, max(lag) AS max_lag_us
FROM lags GROUP BY ALL"""

ARCHIVE_RECONCILIATION = f"""
WITH {TRADES}, {ARCHIVED_TRADES},
    kinds AS (
        SELECT symbol, trade_timestamp,
            CASE WHEN a.id IS NULL THEN 'table' WHEN t.id IS NULL THEN 'archive' ELSE 'both' END AS kind
        FROM trades t FULL JOIN restorable a USING (symbol, trade_timestamp, price, volume)
        UNION ALL
        SELECT symbol, trade_timestamp, if(reason IS NULL, 'repeat', 'unfit')
        FROM archived ANTI JOIN restorable USING (id))
SELECT symbol, CAST(trade_timestamp AS DATE) AS trade_date, count(*) FILTER (kind = 'both') AS in_both,
    count(*) FILTER (kind = 'table') AS table_only, count(*) FILTER (kind = 'archive') AS archive_only,
    count(*) FILTER (kind = 'repeat') AS archive_repeats, count(*) FILTER (kind = 'unfit') AS unfit_rows
FROM kinds GROUP BY ALL"""

STALE_BAR_AUDIT = f"""
WITH {TRADES},
    judged AS (
        SELECT *, {floor_to("window_start", 60)} + INTERVAL 2 HOUR AS last_refresh,
            ingested_at <= last_refresh AS in_time
        FROM trades)
SELECT symbol, window_start, last_refresh, count(*) FILTER (in_time) AS stored_count,
    count(*) AS true_count, coalesce(sum(volume) FILTER (in_time), 0) AS stored_volume,
    sum(volume) AS true_volume, {CLOSE_PRICE} FILTER (in_time) AS stored_close, {CLOSE_PRICE} AS true_close
FROM judged GROUP BY ALL HAVING stored_count <> true_count"""

NEWS_ARCHIVE_AUDIT = f"""
WITH {ARCHIVED_NEWS}, {NEWS}
SELECT object_key, e.article_id,
    CASE WHEN json_type(article) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN reason <> 'too_long' THEN reason
        WHEN length({json_string("article", "_symbol")}) > 10 THEN 'symbol_too_long'
        WHEN length({json_string("article", "source")}) > 100 THEN 'source_too_long'
        WHEN length({json_string("article", "category")}) > 50 THEN 'category_too_long'
        WHEN n.id IS NULL THEN 'not_stored'
        WHEN e.headline <> n.headline OR e.published_at <> n.published_at THEN 'differs'
        ELSE 'matches' END AS verdict,
    n.symbol AS stored_symbol
FROM entries e LEFT JOIN news n ON e.article_id = n.article_id"""
