"""DuckDB reference SQL for the article queries."""

from tapewire.queries.shared_sql import NEWS, RESPONSES


def _lower(text: str) -> str:
    """Lowercase `text`, keeping the dot of a capital dotted I.

    Unicode's full case mapping preserves the dot, but DuckDB's `lower` drops it.
    """
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


_WORDS = r"unnest(regexp_extract_all(headline, '\pL{4,}'))"

NEWS_NEWEST_FIRST = f"""
WITH {NEWS} SELECT id, symbol, published_at, headline FROM news ORDER BY published_at DESC, id DESC"""

RAW_JSON_FIELD_PROFILE = f"""
WITH {NEWS},
    objects AS (
        SELECT article_id, published_at, TRY_CAST(raw_json AS JSON) AS article FROM news
        WHERE json_type(article) = 'OBJECT'),
    fields AS (
        SELECT article_id, published_at, member.key AS field, arg_max(member.type, member.id) AS kind
        FROM objects, json_each(article) member GROUP BY ALL)
SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS articles, min(published_at) AS first_published, max(published_at) AS last_published
FROM fields GROUP BY ALL"""

ARTICLE_REVISIONS = f"""
WITH {NEWS}, {RESPONSES},
    latest AS (
        SELECT * FROM copies WHERE reason IS NULL OR reason = 'too_long'
        QUALIFY row_number() OVER (
            PARTITION BY article_id ORDER BY polled_at DESC, seq DESC, pos DESC) = 1)
SELECT article_id, n.headline AS stored_headline, l.headline AS latest_headline,
    n.published_at AS stored_published_at, l.published_at AS latest_published_at,
    coalesce(n.summary, '') <> coalesce(l.summary, '') AS summary_changed
FROM news n JOIN latest l USING (article_id)
WHERE summary_changed OR n.headline <> l.headline OR n.published_at <> l.published_at"""

ARTICLE_SYMBOL_LINKS = f"""
WITH {RESPONSES},
    articles AS (
        SELECT article_id, first(symbol ORDER BY polled_at, seq) AS first_symbol,
            count(DISTINCT symbol) AS symbol_count
        FROM copies GROUP BY ALL)
SELECT article_id, symbol, count(*) AS copies, min(polled_at) AS first_polled_at,
    symbol = first_symbol AS is_first, symbol_count
FROM copies JOIN articles USING (article_id) GROUP BY ALL"""

SYNDICATED_STORIES = rf"""
WITH {NEWS},
    cleaned AS (
        SELECT *, trim(regexp_replace({_lower("headline")}, '[ \t\r\n]+', ' ', 'g'), ' ') AS story
        FROM news)
SELECT first(article_id ORDER BY published_at, article_id) AS first_article_id, symbol, event_date,
    first(headline ORDER BY published_at, article_id) AS headline, count(*) AS copies,
    min(published_at) AS first_published, max(published_at) AS last_published
FROM cleaned WHERE story <> '' GROUP BY symbol, event_date, story HAVING copies > 1"""

APPROX_HEADLINE_TERMS = f"""
WITH {NEWS},
    words AS (
        SELECT *, {_lower(_WORDS)} AS term
        FROM (SELECT *, count(*) OVER (PARTITION BY event_date) AS day_articles FROM news))
SELECT event_date, term, day_articles, count(DISTINCT id) AS mentions
FROM words GROUP BY ALL HAVING mentions * 20 >= day_articles"""
