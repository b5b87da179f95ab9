"""Explicit schemas for the feeds, archives and tables. Schema inference is never used."""

PRICE = "decimal(12,4)"
VOLUME = "decimal(18,4)"
VOLUME_SUM = "decimal(28,4)"
NOTIONAL = "decimal(38,8)"
PERCENT = "decimal(18,4)"
UNITS_PER_SHARE = 10_000

# Maximum string lengths, in characters, that the raw tables accept.
MAX_SYMBOL_LENGTH = 10
MAX_SOURCE_LENGTH = 100
MAX_CATEGORY_LENGTH = 50

WATCHLIST = "list_order bigint, symbol string"
TRADE_FRAMES = "seq bigint, received_at timestamp, value string"
NEWS_RESPONSES = "seq bigint, polled_at timestamp, symbol string, value string"
NEWS_LABELS = "article_id bigint, sentiment string"
TRADE_REQUESTS = "symbol string, from_time timestamp, through_time timestamp"
NEWS_ARCHIVE = "object_key string, ingest_date date, symbol string, body string"

SOURCE_TRADE = """
    symbol string, price double, volume double, trade_timestamp timestamp,
    conditions array<string>, flushed_at timestamp"""

RAW_TRADES = f"""
    id bigint, symbol string, price {PRICE}, volume {VOLUME}, trade_timestamp timestamp,
    conditions array<string>, ingested_at timestamp"""

RAW_NEWS = """
    id bigint, article_id bigint, symbol string, headline string, summary string, source string,
    url string, published_at timestamp, category string, raw_json string, ingested_at timestamp"""

BAR = f"""
    symbol string, window_start timestamp, window_end timestamp, open_price {PRICE},
    close_price {PRICE}, high_price {PRICE}, low_price {PRICE}, total_volume {VOLUME},
    trade_count bigint, vwap {PRICE}"""

WINDOW_STATISTICS = f"""
    pre_trade_count bigint, pre_total_volume {VOLUME}, pre_vwap {PRICE},
    post_trade_count bigint, post_total_volume {VOLUME}, post_vwap {PRICE},
    price_change_pct {PERCENT}, volume_change_pct {PERCENT}"""

COMPANY_DAY = f"""
    symbol string, event_date date, news_count bigint, trade_count bigint, total_volume {VOLUME},
    avg_price {PRICE}, price_range_pct {PERCENT}, top_headlines array<string>"""

TRADE_SUMMARIES = f"id bigint, {BAR}, created_at timestamp"
COMPANY_EVENTS = f"id bigint, {COMPANY_DAY}, created_at timestamp"
NEWS_TRADE_WINDOWS = f"""
    id bigint, news_id bigint, symbol string, published_at timestamp, pre_window_minutes int,
    post_window_minutes int, {WINDOW_STATISTICS}, created_at timestamp"""

TRADE_KEY = ("symbol", "trade_timestamp", "price", "volume")
BAR_KEY = ("symbol", "window_start", "window_end")
DAY_KEY = ("symbol", "event_date")
