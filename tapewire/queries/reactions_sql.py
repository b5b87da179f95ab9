"""DuckDB reference SQL for the news reaction queries."""

from tapewire.queries.shared_sql import (
    CLOSE_PRICE,
    NEWS,
    OPEN_PRICE,
    PRE_POST_COLUMNS,
    TRADES,
    VWAP,
    change_pct,
    units,
    windows,
)


def _per_article_sql(columns: str) -> str:
    return f"WITH {TRADES}, {NEWS} SELECT article_id, {columns} FROM {windows()}"


_BASE_PRICES_CTE = """bases AS (
    SELECT article_id, n.symbol, published_at, max(trade_timestamp) AS base_time,
        arg_max(price, (trade_timestamp, t.id)) AS base_price
    FROM news n LEFT JOIN trades t
        ON t.symbol = n.symbol AND price > 0 AND trade_timestamp < published_at
    GROUP BY ALL)"""

PRE_WINDOW_JOIN = _per_article_sql("pre_trade_count, pre_total_volume, pre_vwap")
POST_WINDOW_JOIN = _per_article_sql("post_trade_count, post_total_volume, post_vwap")
EVENT_WINDOW_STATS = _per_article_sql(PRE_POST_COLUMNS)
PRICE_CHANGE_PCT = _per_article_sql("pre_vwap, post_vwap, price_change_pct")
VOLUME_CHANGE_PCT = _per_article_sql(
    "pre_total_volume, post_total_volume, volume_change_pct"
)
NEWS_REACTION = _per_article_sql(
    """symbol, published_at, headline, source, pre_trade_count, post_trade_count,
    price_change_pct, volume_change_pct"""
)

EVENT_CENTERED_TRADES = f"""
WITH {TRADES}, {NEWS}
SELECT article_id, t.id AS trade_id, t.symbol, if(trade_timestamp < published_at, 'pre', 'post') AS side,
    epoch_us(trade_timestamp) - epoch_us(published_at) AS offset_us, price, volume
FROM news n JOIN trades t ON t.symbol = n.symbol
    AND trade_timestamp BETWEEN published_at - INTERVAL 1 MINUTE AND published_at + INTERVAL 1 MINUTE"""

WINDOW_WIDTH_SWEEP = f"""
WITH {TRADES}, {NEWS},
    swept AS (
        SELECT article_id, symbol, published_at, unnest([5, 15, 60]) AS pre_window_minutes,
            unnest([5, 60, 240]) AS post_window_minutes
        FROM news)
SELECT article_id, pre_window_minutes, post_window_minutes, {PRE_POST_COLUMNS}, price_change_pct
FROM {windows("swept", "pre_window_minutes", "post_window_minutes")}"""

REACTION_HORIZONS = f"""
WITH {TRADES}, {NEWS}, {_BASE_PRICES_CTE}
SELECT *, {change_pct(units("base_price"), units("horizon_price"))} AS return_pct FROM (
    SELECT article_id, horizon_minutes, base_time, base_price, {CLOSE_PRICE} AS horizon_price
    FROM (SELECT *, unnest([1, 5, 15, 60]) AS horizon_minutes FROM bases) b
    LEFT JOIN trades t ON t.symbol = b.symbol AND price > 0
        AND trade_timestamp BETWEEN published_at AND published_at + to_minutes(horizon_minutes)
    GROUP BY ALL)"""

TIME_TO_REACTION = f"""
WITH {TRADES}, {NEWS}, {_BASE_PRICES_CTE},
    later AS (
        SELECT *, abs(price - base_price) * 200 >= base_price AS moved
        FROM bases b LEFT JOIN trades t ON t.symbol = b.symbol AND price > 0
            AND trade_timestamp BETWEEN published_at AND published_at + INTERVAL 60 MINUTE)
SELECT article_id, base_price, max(price) AS post_high, min(price) AS post_low,
    min(epoch_us(trade_timestamp) - epoch_us(published_at)) FILTER (moved) AS reaction_us,
    first(sign(price - base_price) ORDER BY trade_timestamp, id) FILTER (moved) AS direction
FROM later GROUP BY ALL"""

EVENT_TIME_PROFILE = f"""
WITH {TRADES}, {NEWS},
    counted AS (
        SELECT n.symbol, article_id, volume,
            floor((epoch_us(trade_timestamp) - epoch_us(published_at)) / 60e6) AS minute_offset
        FROM news n JOIN trades t ON t.symbol = n.symbol AND trade_timestamp
            BETWEEN published_at - INTERVAL 15 MINUTE AND published_at + INTERVAL 60 MINUTE)
SELECT symbol, g.minute_offset, articles, count(DISTINCT article_id) AS active_articles,
    count(volume) AS trade_count, coalesce(sum(volume), 0) AS total_volume,
    total_volume / articles AS mean_volume
FROM (SELECT symbol, count(*) AS articles, unnest(range(-15, 60)) AS minute_offset
    FROM news GROUP BY symbol) g
LEFT JOIN counted USING (symbol, minute_offset) GROUP BY 1, 2, 3"""

REACTION_BY_SOURCE = f"""
WITH {TRADES}, {NEWS},
    changes AS (
        SELECT coalesce(source, '') AS source, coalesce(category, '') AS category,
            CAST(price_change_pct AS DOUBLE) AS change
        FROM {windows()})
SELECT ['both', 'source', 'category', 'all'][grouping(source, category) + 1] AS level,
    source, category, count(*) AS articles, count(change) AS measured,
    count(*) FILTER (change > 0) AS rises, avg(abs(change)) AS mean_abs_change,
    median(abs(change)) AS median_abs_change
FROM changes GROUP BY CUBE (source, category)"""

TOP_MARKET_MOVING_NEWS = f"""
WITH {TRADES}, {NEWS}
SELECT event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY abs(price_change_pct) DESC, article_id)
        AS day_rank,
    article_id, symbol, headline, price_change_pct
FROM {windows()} WHERE price_change_pct IS NOT NULL QUALIFY day_rank <= 10"""

NEWS_EPISODES = f"""
WITH {TRADES}, {NEWS},
    marked AS (
        SELECT *, published_at > INTERVAL 75 MINUTE
            + lag(published_at) OVER (PARTITION BY symbol ORDER BY published_at) AS is_break
        FROM news),
    episodes AS (
        SELECT symbol, min(published_at) - INTERVAL 15 MINUTE AS episode_start,
            max(published_at) + INTERVAL 60 MINUTE AS episode_end, count(*) AS news_count,
            first(article_id ORDER BY published_at, article_id) AS first_article_id
        FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY symbol ORDER BY published_at)
            AS episode FROM marked)
        GROUP BY symbol, episode)
SELECT e.*, count(id) AS trade_count, coalesce(sum(volume), 0) AS total_volume, {VWAP} AS vwap
FROM episodes e LEFT JOIN trades t
    ON t.symbol = e.symbol AND trade_timestamp BETWEEN episode_start AND episode_end
GROUP BY ALL"""

TRADE_NEWS_ATTRIBUTION = f"""
WITH {TRADES}, {NEWS}
SELECT t.id AS trade_id, t.symbol, trade_timestamp,
    arg_max(article_id, (published_at, article_id)) AS article_id,
    min(epoch_us(trade_timestamp) - epoch_us(published_at)) AS since_news_us,
    count(published_at) AS open_windows
FROM trades t LEFT JOIN news n ON t.symbol = n.symbol
    AND published_at BETWEEN trade_timestamp - INTERVAL 60 MINUTE AND trade_timestamp
GROUP BY ALL"""

UNEXPLAINED_MOVES = f"""
WITH {TRADES}, {NEWS},
    bars AS (
        SELECT symbol, window_start, {change_pct(units(OPEN_PRICE), units(CLOSE_PRICE))} AS move_pct,
            count(*) AS trade_count
        FROM trades WHERE price > 0 GROUP BY ALL)
SELECT bars.*, max(published_at) FILTER (published_at < window_start) AS previous_news_at,
    min(published_at) FILTER (published_at > window_start) AS next_news_at
FROM bars LEFT JOIN news USING (symbol) WHERE abs(move_pct) >= 0.25 GROUP BY ALL
HAVING count(*) FILTER (published_at >= window_start - INTERVAL 60 MINUTE
    AND published_at < window_start + INTERVAL 5 MINUTE) = 0"""
