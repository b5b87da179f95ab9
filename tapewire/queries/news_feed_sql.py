"""DuckDB reference SQL for the news feed queries."""

from tapewire.queries.shared_sql import RESPONSES

_ARTICLE_COLUMNS = (
    "article_id, symbol, headline, summary, source, url, published_at, category"
)

NEWS_SOURCE = f"WITH {RESPONSES} SELECT seq, pos, polled_at, symbol, article AS payload FROM copies"

NEWS_TAG_SYMBOL = f"""
WITH {RESPONSES} SELECT seq, pos, symbol, raw_json FROM copies WHERE article_id IS NOT NULL"""

NEWS_DEDUP = (
    f"WITH {RESPONSES} SELECT polled_at, article_id, seq, pos, symbol FROM first_copies"
)

NEWS_VALIDATE = f"""
WITH {RESPONSES} SELECT polled_at, article_id, reason IS NULL AS is_valid, reason FROM first_copies"""

NEWS_NORMALIZE = (
    f"WITH {RESPONSES} SELECT polled_at, {_ARTICLE_COLUMNS}, raw_json FROM kept"
)

NEWS_INSERT_IGNORE = f"""
WITH {RESPONSES}
SELECT (SELECT coalesce(max(id), 0) FROM raw_news)
        + row_number() OVER (ORDER BY polled_at, seq, pos) AS id,
    article_id, symbol, headline, polled_at AS ingested_at
FROM first_kept ANTI JOIN raw_news USING (article_id)"""

INGEST_NEWS = f"""
WITH {RESPONSES}
SELECT {_ARTICLE_COLUMNS}, raw_json, polled_at AS ingested_at
FROM first_kept ANTI JOIN raw_news USING (article_id)"""

NEWS_JSON_ARCHIVE = f"""
WITH {RESPONSES}
SELECT CAST(polled_at AS DATE) AS ingest_date, symbol, article_id, headline, published_at,
    raw_json AS body
FROM kept QUALIFY polled_at = max(polled_at) OVER (PARTITION BY ingest_date, symbol, article_id)"""

NEWS_REJECTS = f"""
WITH {RESPONSES}
SELECT seq, pos, symbol, article_id, reason,
    (SELECT count(*) FROM copies c WHERE c.polled_at = f.polled_at AND c.article_id = f.article_id
        AND c.reason IS NULL) AS hidden_copies
FROM first_copies f WHERE reason IS NOT NULL
UNION ALL SELECT seq, pos, symbol, NULL, reason, 0 FROM copies WHERE article_id IS NULL
UNION ALL SELECT seq, -1, symbol, NULL, 'unreadable_response', 0 FROM responses
    WHERE json_type(answer) IS DISTINCT FROM 'ARRAY'"""

NEWS_INGEST_COUNTS = f"""
WITH {RESPONSES},
    events AS (
        SELECT polled_at, symbol, 'response' AS kind FROM responses
        UNION ALL SELECT polled_at, symbol, 'received' FROM copies
        UNION ALL SELECT polled_at, symbol, coalesce(reason, 'fits') FROM kept
        UNION ALL SELECT polled_at, symbol, 'inserted'
            FROM first_kept ANTI JOIN raw_news USING (article_id))
SELECT polled_at, symbol, count(*) FILTER (kind = 'response') AS responses,
    count(*) FILTER (kind = 'received') AS received,
    count(*) FILTER (kind IN ('fits', 'too_long')) AS kept,
    count(*) FILTER (kind = 'too_long') AS too_long, count(*) FILTER (kind = 'inserted') AS inserted,
    kept - too_long - inserted AS skipped
FROM events GROUP BY polled_at, symbol"""

NEWS_DATE_RANGE = f"""
WITH {RESPONSES},
    dated AS (
        SELECT symbol, CAST(polled_at AS DATE) AS poll_date,
            poll_date - CAST(published_at AS DATE) AS age_days,
            row_number() OVER (PARTITION BY article_id ORDER BY polled_at, seq, pos) = 1
                AND article_id NOT IN (SELECT article_id FROM raw_news) AS is_new
        FROM copies WHERE article_id IS NOT NULL AND published_at IS NOT NULL)
SELECT poll_date, symbol, age_days, age_days BETWEEN 0 AND 2 AS in_range, count(*) AS copies,
    count(*) FILTER (is_new) AS new_articles
FROM dated GROUP BY ALL"""
