"""DuckDB reference SQL for the daily and exchange-session queries."""

from tapewire.queries import shared_sql
from tapewire.queries.shared_sql import (
    CLOSE_PRICE,
    NEWS,
    OPEN_PRICE,
    RANGE_PCT,
    TRADES,
    change_pct,
    company_days,
    to_new_york_time,
    units,
)


def _daily_aggregate_sql(columns: str) -> str:
    return (
        f"WITH {TRADES} SELECT symbol, event_date, {columns} FROM trades GROUP BY ALL"
    )


def _with_session_sql(table: str, time_col: str) -> str:
    return f"""(
        SELECT *, {to_new_york_time(time_col)} AS clock, CAST(clock AS DATE) AS session_date,
            CASE WHEN isodow(clock) > 5 OR hour(clock) NOT BETWEEN 4 AND 19 THEN 'closed'
                WHEN CAST(clock AS TIME) < '09:30:00' THEN 'pre'
                WHEN hour(clock) < 16 THEN 'regular' ELSE 'post' END AS session_name
        FROM {table})"""


OPEN_CLOSE = _daily_aggregate_sql(
    f"{OPEN_PRICE} AS open_price, {CLOSE_PRICE} AS close_price"
)

VWAP = _daily_aggregate_sql(f"{shared_sql.VWAP} AS vwap")

PRICE_RANGE_PCT = _daily_aggregate_sql(
    f"min(price) AS low_price, max(price) AS high_price, {RANGE_PCT} AS price_range_pct"
)

DAILY_TRADE_NEWS_JOIN = f"WITH {TRADES}, {NEWS} SELECT * FROM {company_days()}"

DAILY_TRADE_STATS = (
    f"SELECT * EXCLUDE (news_count, top_headlines) FROM ({DAILY_TRADE_NEWS_JOIN})"
)

COMPANY_EVENT_VIEW = f"""
SELECT symbol, event_date, news_count, trade_count FROM ({DAILY_TRADE_NEWS_JOIN})"""

DAILY_NEWS_STATS = f"""
WITH {NEWS}
SELECT symbol, event_date, count(*) AS news_count,
    list(headline ORDER BY published_at DESC, article_id DESC) AS top_headlines
FROM news GROUP BY ALL"""

TOP_HEADLINES = f"SELECT * EXCLUDE (news_count) FROM ({DAILY_NEWS_STATS})"

SCREEN_COMPANY_EVENTS = f"""
SELECT * EXCLUDE (avg_price, top_headlines), top_headlines[1] AS latest_headline
FROM ({DAILY_TRADE_NEWS_JOIN}) WHERE news_count >= 2 AND price_range_pct >= 2"""

TOP_DAILY_MOVERS = f"""
WITH {TRADES}, {NEWS},
    closes AS (
        SELECT symbol, event_date, {CLOSE_PRICE} AS close_price,
            lag(close_price) OVER (PARTITION BY symbol ORDER BY event_date) AS previous_close
        FROM trades WHERE price > 0 GROUP BY symbol, event_date),
    moves AS (
        SELECT *, {change_pct(units("previous_close"), units("close_price"))} AS change_pct,
            if(change_pct > 0, 'gainer', 'loser') AS side,
            (SELECT count(*) FROM news n WHERE n.symbol = c.symbol AND n.event_date = c.event_date)
                AS news_count
        FROM closes c)
SELECT event_date, side,
    row_number() OVER (PARTITION BY event_date, side ORDER BY abs(change_pct) DESC, symbol) AS day_rank,
    symbol, close_price, previous_close, change_pct, news_count
FROM moves WHERE change_pct <> 0 QUALIFY day_rank <= 10"""

CONDITION_CODE_BREAKDOWN = f"""
WITH {TRADES},
    coded AS (
        SELECT *, unnest(if(len(list_distinct(conditions)) > 0, list_distinct(conditions), [NULL])) AS code
        FROM (SELECT *, count(*) OVER (PARTITION BY symbol, event_date) AS day_trades FROM trades))
SELECT symbol, event_date, code, count(*) AS trade_count, sum(volume) AS total_volume,
    count(*) / max(day_trades) AS trade_share
FROM coded GROUP BY ALL"""

SESSION_SUMMARIES = f"""
WITH {TRADES}, {NEWS}
SELECT symbol, session_date, session_name, count(price) AS trade_count,
    coalesce(sum(volume), 0) AS total_volume, {shared_sql.VWAP} AS vwap,
    count(article_id) AS news_count
FROM ({_with_session_sql("trades", "trade_timestamp")}
    UNION ALL BY NAME {_with_session_sql("news", "published_at")})
GROUP BY ALL"""

OVERNIGHT_NEWS_GAPS = f"""
WITH {TRADES}, {NEWS},
    sessions AS (
        SELECT symbol, session_date, lag(session_date) OVER in_order AS previous_date,
            lag({CLOSE_PRICE}) OVER in_order AS previous_close, {OPEN_PRICE} AS open_price
        FROM {_with_session_sql("trades", "trade_timestamp")}
        WHERE price > 0 AND session_name = 'regular' GROUP BY symbol, session_date
        WINDOW in_order AS (PARTITION BY symbol ORDER BY session_date))
SELECT s.*, {change_pct(units("previous_close"), units("open_price"))} AS gap_pct,
    count(article_id) AS news_count, last(headline ORDER BY published_at, article_id) AS latest_headline
FROM sessions s LEFT JOIN {_with_session_sql("news", "published_at")} n ON n.symbol = s.symbol
    AND clock >= previous_date + TIME '16:00:00' AND clock < s.session_date + TIME '09:30:00'
WHERE previous_date IS NOT NULL GROUP BY ALL"""

APPROX_PRICE_BANDS = f"""
WITH {TRADES},
    ranked AS (
        SELECT *, sum(v) OVER (PARTITION BY symbol, event_date ORDER BY price) AS through,
            sum(v) OVER (PARTITION BY symbol, event_date) AS total
        FROM trades WHERE price > 0 AND volume > 0)
SELECT symbol, event_date, sum(volume) AS total_volume,
    min(price) FILTER (through * 20 >= total) AS low_band,
    min(price) FILTER (through * 2 >= total) AS mid_price,
    min(price) FILTER (through * 20 >= total * 19) AS high_band
FROM ranked GROUP BY ALL"""
