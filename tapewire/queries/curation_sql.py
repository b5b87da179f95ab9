"""DuckDB reference SQL for the curation jobs and their data quality checks."""

from tapewire.queries.shared_sql import (
    BAR_COLUMNS,
    NEWS,
    PRE_POST_COLUMNS,
    TRADES,
    company_days,
    windows,
)


def _visible_rows_sql(
    table: str, time_col: str, first_run: str, second_run: str, cutoff: str
) -> str:
    """Select rows visible to the last run covering their event time, with that run's time as `created_at`."""
    return f"""(
        SELECT *, CASE WHEN {time_col} >= '{cutoff}' THEN TIMESTAMP '{second_run}'
            ELSE TIMESTAMP '{first_run}' END AS created_at
        FROM {table} WHERE ingested_at <= created_at)"""


def _bar_table_sql(*timestamps: str) -> str:
    return f"""
        WITH {TRADES}
        SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, {BAR_COLUMNS},
            created_at
        FROM {_visible_rows_sql("trades", "trade_timestamp", *timestamps)} GROUP BY symbol, window_start, created_at"""


def daily_table_sql(first_run: str, second_run: str, cutoff: str) -> str:
    trades = _visible_rows_sql(
        "trades", "trade_timestamp", first_run, second_run, cutoff
    )
    news = _visible_rows_sql("news", "published_at", first_run, second_run, cutoff)
    return f"""
        WITH {TRADES}, {NEWS}
        SELECT *, CASE WHEN event_date >= '{cutoff}' THEN TIMESTAMP '{second_run}'
            ELSE TIMESTAMP '{first_run}' END AS created_at
        FROM {company_days(trades, news)}"""


def _window_table_sql(ready_predicate: str) -> str:
    return f"""
        WITH {TRADES}, {NEWS},
            built AS (
                SELECT id, symbol, published_at, min(as_of) AS created_at
                FROM news JOIN {_HOURLY_RUNS} ON ingested_at <= as_of AND {ready_predicate} GROUP BY ALL)
        SELECT id AS news_id, symbol, published_at, 15 AS pre_window_minutes,
            60 AS post_window_minutes, {PRE_POST_COLUMNS}, price_change_pct, volume_change_pct, created_at
        FROM {windows("built", visible="t.ingested_at <= n.created_at")}"""


def _quality_report_sql(
    runs_sql: str, stored_bar_predicate: str, stored_window_predicate: str
) -> str:
    return f"""
        WITH {TRADES}, {NEWS}
        SELECT *, coalesce(windows_built / nullif(total_news, 0) * 100, 0) AS coverage_pct,
            recent_trades > 0 AND recent_news > 0 AS checks_passed
        FROM {runs_sql},
            (SELECT count(*) AS recent_trades, max(trade_timestamp) AS latest_trade FROM trades
                WHERE ingested_at <= as_of AND trade_timestamp >= as_of - INTERVAL 1 DAY),
            (SELECT count(*) AS recent_news, max(published_at) AS latest_news FROM news
                WHERE ingested_at <= as_of AND published_at >= as_of - INTERVAL 2 DAY),
            (SELECT count(DISTINCT (symbol, window_start)) AS summary_count FROM trades
                WHERE {stored_bar_predicate}),
            (SELECT count(*) AS total_news FROM news WHERE ingested_at <= as_of),
            (SELECT count(*) AS windows_built FROM news WHERE {stored_window_predicate})"""


_HOURLY_RUNS = (
    "(VALUES (TIMESTAMP '2025-03-12 17:00:00'), ('2025-03-12 18:00:00')) runs(as_of)"
)
_INGESTED_BY_MIDNIGHT = "ingested_at <= '2025-03-12 00:00:00'"

TRADE_SUMMARIES = _bar_table_sql(
    "2025-03-12 17:00:00", "2025-03-12 18:00:00", "2025-03-12 16:00:00"
)
BAR_UPSERT = _bar_table_sql(
    "2025-03-12 15:40:00", "2025-03-12 17:32:30", "2025-03-12 15:30:00"
)
COMPANY_EVENTS = daily_table_sql(
    "2025-03-12 00:00:00", "2025-03-13 00:00:00", "2025-03-11"
)
DAILY_UPSERT = daily_table_sql(
    "2025-03-12 15:40:00", "2025-03-12 17:32:30", "2025-03-10"
)
NEWS_TRADE_WINDOWS = _window_table_sql("true")
EVENT_WINDOW_APPEND = _window_table_sql("published_at + INTERVAL 61 MINUTE <= as_of")

REPAIR_STALE_BARS = f"""
WITH {TRADES}
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, {BAR_COLUMNS},
    if(bool_and({_INGESTED_BY_MIDNIGHT}), TIMESTAMP '2025-03-12 00:00:00', TIMESTAMP '2025-03-12 18:00:00')
        AS created_at
FROM trades WHERE ingested_at <= '2025-03-12 18:00:00' GROUP BY symbol, window_start"""

CURATION_RUN = _quality_report_sql(
    _HOURLY_RUNS,
    """ingested_at <= CASE WHEN window_start >= '2025-03-12 16:00:00' THEN as_of
        ELSE TIMESTAMP '2025-03-12 17:00:00' END""",
    "ingested_at <= as_of",
)

QUALITY_REPORT = _quality_report_sql(
    "(SELECT TIMESTAMP '2025-03-12 18:00:00' AS as_of)",
    _INGESTED_BY_MIDNIGHT,
    _INGESTED_BY_MIDNIGHT,
)
TRADE_FRESHNESS = f"SELECT recent_trades, latest_trade FROM ({QUALITY_REPORT})"
NEWS_FRESHNESS = f"SELECT recent_news, latest_news FROM ({QUALITY_REPORT})"

SUMMARY_COUNT = f"""
WITH {TRADES} SELECT count(DISTINCT (symbol, window_start)) AS summary_count FROM trades"""

WINDOW_COVERAGE = f"""
WITH {NEWS}
SELECT count(*) AS total_news, count(*) FILTER ({_INGESTED_BY_MIDNIGHT}) AS windows_built,
    coalesce(windows_built / nullif(total_news, 0) * 100, 0) AS coverage_pct
FROM news"""

TABLE_SCAN = f"""
WITH {TRADES}
SELECT id, symbol, price, volume, trade_timestamp, conditions, ingested_at, event_date AS trade_date
FROM trades"""

LOOKBACK_FILTER = f"""
WITH {TRADES}
SELECT id, symbol, trade_timestamp, price, volume FROM trades
WHERE trade_timestamp >= '2025-03-10 18:00:00'"""

TRADE_COUNTS_BY_SYMBOL = (
    "SELECT symbol, count(*) AS trade_count FROM raw_trades GROUP BY ALL"
)

TRADE_HEALTH_CHECK = f"""
WITH {TRADES},
    seen AS (
        SELECT *, ingested_at >= as_of - INTERVAL 10 MINUTE AS recent
        FROM (VALUES (TIMESTAMP '2025-03-12 17:05:00'), ('2025-03-12 18:00:00'),
            ('2025-03-12 18:15:00')) checks(as_of)
        LEFT JOIN trades ON ingested_at <= as_of)
SELECT as_of, count(*) FILTER (recent) AS trade_count,
    max(trade_timestamp) FILTER (recent) AS latest_trade,
    max(ingested_at) FILTER (recent) AS latest_ingested, max(trade_timestamp) AS last_known_trade,
    trade_count = 0 AS is_stale
FROM seen GROUP BY as_of"""

INGESTION_HEALTH = f"""
SELECT trade_count, latest_trade, latest_ingested FROM ({TRADE_HEALTH_CHECK})
WHERE as_of = '2025-03-12 18:00:00'"""

STALE_FEED_ALERT = (
    f"SELECT as_of, is_stale, last_known_trade FROM ({TRADE_HEALTH_CHECK})"
)

WATCHLIST_COVERAGE = f"""
WITH {TRADES}, {NEWS}
SELECT *, is_tracked AND recent_trades = 0 AS missing_trades FROM (
    SELECT symbol, symbol IN (SELECT symbol FROM watchlist) AS is_tracked,
        (SELECT count(*) FROM trades t WHERE t.symbol = s.symbol
            AND trade_timestamp >= '2025-03-11 18:00:00') AS recent_trades,
        (SELECT count(*) FROM news n WHERE n.symbol = s.symbol
            AND published_at >= '2025-03-10 18:00:00') AS recent_news,
        (SELECT max(trade_timestamp) FROM trades t WHERE t.symbol = s.symbol) AS latest_trade,
        (SELECT max(published_at) FROM news n WHERE n.symbol = s.symbol) AS latest_news
    FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM trades
        UNION SELECT symbol FROM news) s)"""
