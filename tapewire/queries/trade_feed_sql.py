"""DuckDB reference SQL for the trade feed queries."""

from tapewire.queries.news_feed_sql import NEWS_INGEST_COUNTS
from tapewire.queries.shared_sql import (
    ARCHIVED_NEWS,
    ARCHIVED_TRADES,
    FRAMES,
    RESPONSES,
    TRADES,
)

TRADE_FRAME_FILTER = f"""
WITH {FRAMES}
SELECT seq, received_at, coalesce(json_array_length(message, '$.data'), 0) AS element_count
FROM frames WHERE (message ->> '$.type') = 'trade'"""

TRADE_FRAME_EXPLODE = f"WITH {FRAMES} SELECT seq, pos, element AS payload FROM exploded"

TRADE_VALIDATE = (
    f"WITH {FRAMES} SELECT seq, pos, reason IS NULL AS is_valid, reason FROM elements"
)

TRADE_NORMALIZE = f"""
WITH {FRAMES}
SELECT seq, pos, symbol, sent_price AS price, sent_volume AS volume, trade_timestamp, conditions
FROM sent"""

FEED_UNION = f"""
WITH {FRAMES}, {RESPONSES}
SELECT 'trades' AS feed, seq, pos, symbol, received_at AS arrived_at, trade_timestamp AS event_time
FROM elements
UNION ALL SELECT 'news', seq, pos, symbol, polled_at, published_at FROM copies"""

SYMBOL_WATCHLIST = f"""
SELECT symbol, * EXCLUDE (symbol) FROM ({FEED_UNION}) WHERE symbol IN (SELECT symbol FROM watchlist)"""

SCHEMA_CONFORM = f"""
WITH {ARCHIVED_TRADES}, {ARCHIVED_NEWS}
SELECT 'trades' AS feed, CAST(id AS VARCHAR) AS entry, reason, symbol, price, volume FROM archived
UNION ALL BY NAME
SELECT 'news' AS feed, object_key AS entry, if(json_type(article) = 'OBJECT', reason, 'unreadable_body')
    AS reason, symbol, article_id, published_at, source, category
FROM entries"""

TRADE_DEDUP = f"""
WITH {ARCHIVED_TRADES}
SELECT symbol, trade_timestamp, price, volume, conditions, id AS archive_id FROM restorable"""

TRADE_INSERT_IGNORE = f"""
WITH {FRAMES}, {TRADES}
SELECT (SELECT coalesce(max(id), 0) FROM trades) + row_number() OVER (ORDER BY seq, pos) AS id,
    symbol, trade_timestamp, price, volume, conditions, flushed_at AS ingested_at
FROM first_sent ANTI JOIN trades USING (symbol, trade_timestamp, price, volume)"""

KEYS_AND_AUDIT_COLUMNS = f"""
WITH {ARCHIVED_TRADES}
SELECT row_number() OVER (ORDER BY r.id) AS id, r.id AS archive_id, flushed_at AS ingested_at
FROM restorable r"""

TRADE_PARQUET_ARCHIVE = f"""
WITH {FRAMES}
SELECT seq, pos, symbol, sent_price AS price, sent_volume AS volume, trade_timestamp, conditions,
    flushed_at, CAST(flushed_at AS DATE) AS ingest_date
FROM sent SEMI JOIN watchlist USING (symbol)"""

TRADE_REJECTS = f"""
WITH {FRAMES}
SELECT seq, pos, reason, CAST(element AS VARCHAR) AS payload FROM elements WHERE reason IS NOT NULL
UNION ALL
SELECT seq, -1, 'unreadable_frame', value FROM frames WHERE json_type(message) IS DISTINCT FROM 'OBJECT'"""

TRADE_INGEST_COUNTS = f"""
WITH {FRAMES}, {TRADES},
    events AS (
        SELECT flushed_at, 'frame' AS kind FROM frames
        UNION ALL SELECT flushed_at, 'received' FROM elements
        UNION ALL SELECT flushed_at, 'kept' FROM elements SEMI JOIN watchlist USING (symbol)
            WHERE reason IS NULL
        UNION ALL SELECT flushed_at, 'inserted' FROM first_sent SEMI JOIN watchlist USING (symbol)
            ANTI JOIN trades USING (symbol, trade_timestamp, price, volume))
SELECT flushed_at, count(*) FILTER (kind = 'frame') AS frames,
    count(*) FILTER (kind = 'received') AS received, count(*) FILTER (kind = 'kept') AS kept,
    received - kept AS dropped, count(*) FILTER (kind = 'inserted') AS inserted,
    kept - inserted AS skipped
FROM events GROUP BY flushed_at"""

INGEST_COUNTS = f"""
SELECT 'trades' AS feed, flushed_at AS batch_time, received, kept, inserted, skipped
FROM ({TRADE_INGEST_COUNTS})
UNION ALL
SELECT 'news', polled_at, CAST(sum(COLUMNS(['received', 'kept', 'inserted', 'skipped'])) AS BIGINT)
FROM ({NEWS_INGEST_COUNTS}) GROUP BY polled_at"""
