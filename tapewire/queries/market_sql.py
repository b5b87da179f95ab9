"""DuckDB reference SQL for the market queries."""

from tapewire.queries.shared_sql import NEWS, RETURNS, TRADES, floor_to

MARKET_ADJUSTED_REACTION = f"""
WITH {TRADES}, {NEWS}, {RETURNS}
SELECT article_id, count(change) AS intervals, sum(change) AS symbol_return,
    sum(market) AS market_return, sum(change) - sum(market) AS abnormal_return
FROM (SELECT *, {floor_to("published_at", 5)} AS start FROM news) n
LEFT JOIN returns r ON r.symbol = n.symbol
    AND window_start BETWEEN start AND start + INTERVAL 55 MINUTE
GROUP BY ALL"""

MARKET_BETA = f"""
WITH {TRADES}, {RETURNS}
SELECT symbol, count(*) AS intervals,
    CASE WHEN count(DISTINCT market) > 1 THEN regr_intercept(change, market) END AS alpha,
    CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(change, market) END AS beta,
    CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT change) > 1
        THEN corr(change, market) ^ 2 END AS r_squared
FROM returns GROUP BY symbol HAVING intervals >= 12"""

RETURN_CORRELATIONS = f"""
WITH {TRADES}, {RETURNS}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS intervals,
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
        THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.window_start = b.window_start AND a.symbol < b.symbol
GROUP BY ALL HAVING intervals >= 12"""
