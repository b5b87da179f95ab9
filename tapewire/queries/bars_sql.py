"""DuckDB reference SQL for the bar and baseline queries."""

from tapewire.queries.shared_sql import (
    BAR_COLUMNS,
    CLOSE_PRICE,
    OPEN_PRICE,
    TRADES,
    VWAP,
    floor_to,
    to_new_york_time,
    rounded_divide,
)

OHLCV_BARS = f"""
WITH {TRADES}
SELECT symbol, start AS window_start, start + INTERVAL 7 MINUTE AS window_end, {BAR_COLUMNS}
FROM (
    SELECT *, time_bucket(INTERVAL 7 MINUTE, trade_timestamp, {floor_to("trade_timestamp", 60)}) AS start
    FROM trades)
GROUP BY symbol, start"""

BAR_ROLLUPS = f"""
WITH {TRADES}
SELECT symbol, width_minutes, {floor_to("trade_timestamp", "width_minutes")} AS window_start,
    {OPEN_PRICE} AS open_price, {CLOSE_PRICE} AS close_price, max(price) AS high_price, min(price) AS low_price,
    sum(volume) AS total_volume, count(*) AS trade_count,
    count(DISTINCT trades.window_start) AS bar_count, {VWAP} AS vwap
FROM trades, unnest([15, 60, 1440]) widths(width_minutes) GROUP BY 1, 2, 3"""

GAP_FILLED_BARS = f"""
WITH {TRADES},
    bars AS (
        SELECT symbol, window_start, {CLOSE_PRICE} AS close_price, max(trade_timestamp) AS price_time,
            sum(volume) AS volume, count(*) AS trades
        FROM trades GROUP BY ALL),
    grid AS (
        SELECT symbol, unnest(generate_series(min(window_start), max(window_start),
            INTERVAL 5 MINUTE)) AS start
        FROM trades GROUP BY symbol, event_date)
SELECT grid.symbol, start AS window_start, close_price, price_time,
    if(start = bars.window_start, volume, 0) AS total_volume,
    if(start = bars.window_start, trades, 0) AS trade_count, start > bars.window_start AS is_filled
FROM grid ASOF JOIN bars ON grid.symbol = bars.symbol AND start >= bars.window_start"""

RUNNING_VWAP = f"""
WITH {TRADES}
SELECT id AS trade_id, symbol, event_date, count(*) OVER so_far AS trade_number,
    sum(volume) OVER so_far AS day_volume,
    {rounded_divide("sum(p * v) OVER so_far", "sum(v) OVER so_far", 12)} AS day_vwap,
    max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low
FROM trades WINDOW so_far AS (PARTITION BY symbol, event_date ORDER BY trade_timestamp, id)"""

REALIZED_VOLATILITY = f"""
WITH {TRADES},
    closes AS (
        SELECT symbol, event_date, window_start, CAST({CLOSE_PRICE} AS DOUBLE) AS price
        FROM trades WHERE price > 0 GROUP BY ALL),
    steps AS (
        SELECT *, ln(price / lag(price) OVER so_far) AS step, max(price) OVER so_far AS peak
        FROM closes WINDOW so_far AS (PARTITION BY symbol, event_date ORDER BY window_start))
SELECT symbol, event_date, count(*) AS bar_count, sqrt(sum(step * step)) AS volatility,
    max((peak - price) / peak * 100) AS max_drawdown_pct
FROM steps GROUP BY ALL"""


def _z_score(column: str) -> str:
    return f"""CASE WHEN min({column}) OVER baseline < max({column}) OVER baseline
        THEN ({column} - avg({column}) OVER baseline) / stddev_samp({column}) OVER baseline END"""


ABNORMAL_BARS = f"""
WITH {TRADES},
    bars AS (
        SELECT symbol, event_date, window_start, sum(volume) AS total_volume,
            {CLOSE_PRICE} - {OPEN_PRICE} AS price_move
        FROM trades GROUP BY ALL)
SELECT symbol, window_start, total_volume, price_move, count(*) OVER baseline AS baseline_bars,
    {_z_score("total_volume")} AS volume_z, {_z_score("price_move")} AS move_z
FROM bars
WINDOW baseline AS (
    PARTITION BY symbol, event_date ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_bars >= 6 AND (abs(round(volume_z, 6)) > 3 OR abs(round(move_z, 6)) > 3)"""

RELATIVE_VOLUME_SPIKES = f"""
WITH {TRADES},
    bars AS (SELECT symbol, window_start, sum(volume) AS total_volume FROM trades GROUP BY ALL),
    compared AS (
        SELECT *, count(*) OVER peers AS peer_count,
            median(CAST(total_volume AS DECIMAL(30,5))) OVER peers AS usual
        FROM bars
        WINDOW peers AS (
            PARTITION BY symbol, CAST({to_new_york_time("window_start")} AS TIME) ORDER BY window_start
            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT symbol, window_start, total_volume, peer_count, CAST(usual AS DOUBLE) AS baseline_volume,
    total_volume / usual AS ratio
FROM compared WHERE peer_count >= 3 AND usual > 0 AND total_volume >= 5 * usual"""

EWMA_VOLUME_BASELINE = f"""
WITH {TRADES},
    bars AS (
        SELECT symbol, window_start, sum(volume) AS total_volume FROM trades WHERE volume > 0
        GROUP BY ALL),
    histories AS (
        SELECT *, list(CAST(total_volume AS DOUBLE)) OVER (
            PARTITION BY symbol ORDER BY window_start
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
        FROM bars)
SELECT symbol, window_start, total_volume,
    list_reduce(earlier, lambda level, volume: 0.9 * level + 0.1 * volume) AS baseline,
    total_volume / baseline AS ratio
FROM histories"""

PRICE_OUTLIER_TRADES = f"""
WITH {TRADES},
    hourly AS (SELECT *, {floor_to("trade_timestamp", 60)} AS start FROM trades),
    medians AS (
        SELECT symbol, start, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
        FROM hourly WHERE price > 0 GROUP BY ALL HAVING count(*) >= 5)
SELECT id AS trade_id, symbol, trade_timestamp, price, median_price,
    if(price <= 0, 'not_positive', 'far_from_median') AS reason
FROM hourly LEFT JOIN medians USING (symbol, start)
WHERE price <= 0 OR abs(price - median_price) * 20 > median_price"""

INTRADAY_VOLUME_PROFILE = f"""
WITH {TRADES},
    sums AS (
        SELECT symbol, CAST(clock AS DATE) AS date,
            hour(clock) * 60 + minute(clock) // 30 * 30 AS slot_minute, sum(volume) AS volume
        FROM (SELECT *, {to_new_york_time("trade_timestamp")} AS clock FROM trades) GROUP BY ALL),
    filled AS (
        SELECT symbol, slot_minute, coalesce(volume, 0) AS volume
        FROM (SELECT DISTINCT symbol, date FROM sums)
        JOIN (SELECT DISTINCT symbol, slot_minute FROM sums) USING (symbol)
        LEFT JOIN sums USING (symbol, date, slot_minute))
SELECT symbol, slot_minute, count(*) AS day_count, avg(volume) AS mean_volume,
    median(CAST(volume AS DOUBLE)) AS median_volume,
    sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY symbol), 0) AS volume_share
FROM filled GROUP BY symbol, slot_minute"""
