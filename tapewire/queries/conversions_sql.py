"""DuckDB reference SQL for the conversion queries."""

from tapewire.queries.shared_sql import (
    ARCHIVED_TRADES,
    ARTICLE_OBJECT_KEY,
    TRADE_OBJECT_KEY,
    FRAMES,
    NEWS,
    RESPONSES,
    TRADES,
    VWAP,
    json_optional,
    rounded_divide,
)

TIME_BUCKET = f"""
WITH {TRADES} SELECT id, window_start, window_start + INTERVAL 5 MINUTE AS window_end FROM trades"""

EVENT_DATE = f"WITH {TRADES} SELECT id, trade_timestamp, event_date FROM trades"

WINDOW_BOUNDS = f"""
WITH {NEWS}
SELECT article_id, published_at - INTERVAL 15 MINUTE AS pre_start, published_at,
    published_at + INTERVAL 60 MINUTE AS post_end
FROM news"""

EPOCH_MILLIS_TO_TIMESTAMP = f"""
WITH {FRAMES} SELECT seq, pos, epoch_millis, trade_timestamp FROM elements"""

EPOCH_SECONDS_TO_TIMESTAMP = f"""
WITH {RESPONSES} SELECT seq, pos, epoch_seconds, published_at FROM copies"""

ARCHIVE_PARTITION_KEYS = f"""
WITH {TRADES}, {NEWS}
SELECT 'trades' AS feed, id, CAST(ingested_at AS DATE) AS ingest_date, symbol, {TRADE_OBJECT_KEY} AS object_key
FROM trades
UNION ALL SELECT 'news', id, CAST(ingested_at AS DATE), symbol, {ARTICLE_OBJECT_KEY} FROM news"""

SAFE_DIVIDE = f"""
WITH {TRADES}
SELECT symbol, window_start, {rounded_divide("sum(v)", "count(*)", 18)} AS mean_size, {VWAP} AS vwap
FROM trades GROUP BY ALL"""

JSON_EXTRACT = f"""
SELECT article_id, {json_optional("article", "related")} AS related,
    {json_optional("article", "image")} AS image
FROM (SELECT article_id, TRY_CAST(raw_json AS JSON) AS article FROM raw_news)"""

JSON_SERIALIZE = """
SELECT id, CASE WHEN conditions IS NOT NULL THEN to_json(conditions) END AS payload FROM raw_trades"""

DECIMAL_ROUNDING = f"""
WITH {ARCHIVED_TRADES}
SELECT id AS archive_id, sent_price AS price, a.price AS rounded_price, sent_volume AS volume,
    a.volume AS rounded_volume
FROM archived a"""
