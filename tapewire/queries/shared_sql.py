"""Building blocks for the DuckDB statements that the tests compare the queries with.

The statements take the direct way, such as a plain range join, and so check the queries' slicing
and pre-aggregation independently. Times are plain UTC timestamps. Amounts are also given as `p`
and `v`, whole numbers of ten-thousandths, so that all arithmetic is exact.
"""


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def to_new_york_time(time: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {time}))"


def floor_to(time: str, minutes: int | str) -> str:
    return f"time_bucket(to_minutes({minutes}), {time}, TIMESTAMP '1970-01-01')"


def ceil_to(time: str, minutes: int) -> str:
    return floor_to(f"{time} + to_minutes({minutes}) - INTERVAL 1 MICROSECOND", minutes)


def units(amount: str) -> str:
    return f"CAST(CAST({amount} AS DECIMAL(32,4)) * 10000 AS HUGEINT)"


def rounded_divide(numerator: str, denominator: str, digits: int) -> str:
    """A ratio of whole numbers that counts ten-thousandths, rounded half away from zero."""
    n = f"({numerator})"
    d = f"nullif({denominator}, 0)"
    rounded = f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"TRY_CAST(TRY_CAST({rounded} AS DECIMAL(30,0)) * 0.0001 AS DECIMAL({digits},4))"


def change_pct(before: str, after: str) -> str:
    return rounded_divide(f"(({after}) - ({before})) * 1000000", before, 18)


def round_to_decimal(amount: str, digits: int) -> str:
    """A double rounded from its shortest spelling."""
    return f"TRY_CAST(TRY_CAST(CAST({amount} AS VARCHAR) AS DECIMAL(38,20)) AS DECIMAL({digits},4))"


def json_integer(document: str, name: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{name}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({document} ->> '$.{name}' AS BIGINT) END"""


def json_string(document: str, name: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{name}') = 'VARCHAR'
        THEN nullif({document} ->> '$.{name}', '') END"""


def json_optional(document: str, name: str) -> str:
    return f"CASE WHEN json_exists({document}, '$.{name}') THEN {document} ->> '$.{name}' ELSE '' END"


def _json_number(name: str) -> str:
    number = f"TRY_CAST(element ->> '$.{name}' AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


VWAP = rounded_divide("sum(p * v)", "sum(v)", 12)
OPEN_PRICE = "first(price ORDER BY trade_timestamp, id)"
CLOSE_PRICE = "last(price ORDER BY trade_timestamp, id)"
RANGE_PCT = f"CASE WHEN min(p) > 0 THEN {change_pct('min(p)', 'max(p)')} ELSE 0 END"
TOTAL_VOLUME = "TRY_CAST(sum(volume) AS DECIMAL(18,4))"
BAR_COLUMNS = f"""
    {OPEN_PRICE} AS open_price, {CLOSE_PRICE} AS close_price, max(price) AS high_price,
    min(price) AS low_price, {TOTAL_VOLUME} AS total_volume, count(*) AS trade_count,
    {VWAP} AS vwap"""
DERIVED_TRADE_COLUMNS = f"""
    {units("price")} AS p, {units("volume")} AS v, CAST(trade_timestamp AS DATE) AS event_date,
    {floor_to("trade_timestamp", 5)} AS window_start"""

TRADE_OBJECT_KEY = "strftime(ingested_at, 'raw/trades/%Y-%m-%d/%H%M%S.parquet')"
ARTICLE_OBJECT_KEY = "concat_ws('/', 'raw/news', CAST(ingested_at AS DATE), symbol, article_id || '.json')"

TRADES = f"""trades AS (
    SELECT *, {DERIVED_TRADE_COLUMNS} FROM (
        SELECT id, symbol, price, volume, {to_utc("trade_timestamp")} AS trade_timestamp, conditions,
            {to_utc("ingested_at")} AS ingested_at
        FROM raw_trades))"""

NEWS = f"""news AS (
    SELECT *, CAST(published_at AS DATE) AS event_date FROM (
        SELECT * REPLACE ({to_utc("published_at")} AS published_at, {to_utc("ingested_at")} AS ingested_at)
        FROM raw_news))"""

_TRADE_VALIDATION_COLUMNS = f"""
    {round_to_decimal("sent_price", 12)} AS price, {round_to_decimal("sent_volume", 18)} AS volume,
    CASE WHEN coalesce(symbol, '') = '' THEN 'missing_symbol'
        WHEN NOT coalesce(isfinite(sent_price), false) THEN 'bad_price'
        WHEN NOT coalesce(isfinite(sent_volume), false) THEN 'bad_volume'
        WHEN trade_timestamp IS NULL THEN 'bad_time'
        WHEN length(symbol) > 10 THEN 'symbol_too_long'
        WHEN price IS NULL OR volume IS NULL THEN 'out_of_range' END AS reason"""

ARCHIVED_TRADES = f"""archived AS (
    SELECT *, {_TRADE_VALIDATION_COLUMNS} FROM (
        SELECT id, symbol, price AS sent_price, volume AS sent_volume, conditions,
            {to_utc("trade_timestamp")} AS trade_timestamp, {to_utc("flushed_at")} AS flushed_at
        FROM trade_archive)),
    restorable AS (
        SELECT * FROM archived WHERE reason IS NULL
        QUALIFY id = min(id) OVER (PARTITION BY symbol, trade_timestamp, price, volume))"""

RAW_SYMBOL = json_string("element", "s")

FRAMES = f"""frames AS (
    SELECT seq, {to_utc("received_at")} AS received_at, value, TRY_CAST(value AS JSON) AS message,
        {floor_to(to_utc("received_at"), 1)} + INTERVAL 1 MINUTE AS flushed_at
    FROM trade_frames),
    exploded AS (
        SELECT seq, received_at, flushed_at, generate_subscripts(data, 1) - 1 AS pos,
            coalesce(unnest(data), 'null') AS element
        FROM (SELECT *, json_extract(message, '$.data[*]') AS data FROM frames
            WHERE (message ->> '$.type') = 'trade')),
    elements AS (
        SELECT *, {_TRADE_VALIDATION_COLUMNS} FROM (
            SELECT *, {RAW_SYMBOL} AS symbol, {_json_number("p")} AS sent_price,
                {_json_number("v")} AS sent_volume, {json_integer("element", "t")} AS epoch_millis,
                CASE WHEN epoch_millis <> 0
                    AND epoch_millis BETWEEN -62135596800000 AND 253402300799999
                    THEN make_timestamp(epoch_millis * 1000) END AS trade_timestamp,
                CASE WHEN json_exists(element, '$.c') THEN TRY_CAST(element -> '$.c' AS VARCHAR[])
                    ELSE [] END AS conditions
            FROM exploded)),
    sent AS (
        SELECT * FROM elements WHERE reason IS NULL OR reason IN ('symbol_too_long', 'out_of_range')),
    first_sent AS (
        SELECT * FROM elements WHERE reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY symbol, trade_timestamp, price, volume ORDER BY seq, pos) = 1)"""

_ARTICLE_FIELDS = f"""
    {json_integer("article", "id")} AS article_id, {json_string("article", "headline")} AS headline,
    {json_integer("article", "datetime")} AS epoch_seconds,
    CASE WHEN epoch_seconds <> 0 AND epoch_seconds BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(epoch_seconds * 1000000) END AS published_at,
    {json_optional("article", "summary")} AS summary, {json_optional("article", "source")} AS source,
    {json_optional("article", "url")} AS url, {json_optional("article", "category")} AS category,
    CASE WHEN article_id IS NULL THEN 'missing_id'
        WHEN headline IS NULL THEN 'missing_headline'
        WHEN published_at IS NULL THEN 'bad_time'
        WHEN length(symbol) > 10 OR length(source) > 100 OR length(category) > 50
        THEN 'too_long' END AS reason"""

RESPONSES = f"""responses AS (
    SELECT seq, {to_utc("polled_at")} AS polled_at, symbol, TRY_CAST(value AS JSON) AS answer
    FROM news_responses),
    copies AS (
        SELECT *, {_ARTICLE_FIELDS},
            json_merge_patch(article, json_object('_symbol', symbol)) AS raw_json
        FROM (
            SELECT seq, polled_at, symbol, generate_subscripts(articles, 1) - 1 AS pos,
                coalesce(unnest(articles), 'null') AS article
            FROM (SELECT *, json_extract(answer, '$[*]') AS articles FROM responses))),
    first_copies AS (
        SELECT * FROM copies WHERE article_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY polled_at, article_id ORDER BY seq, pos) = 1),
    kept AS (SELECT * FROM first_copies WHERE reason IS NULL OR reason = 'too_long'),
    first_kept AS (
        SELECT * FROM kept WHERE reason IS NULL
        QUALIFY polled_at = min(polled_at) OVER (PARTITION BY article_id))"""

ARCHIVED_NEWS = f"""entries AS (
    SELECT *, {_ARTICLE_FIELDS} FROM (
        SELECT object_key, ingest_date, TRY_CAST(body AS JSON) AS article,
            coalesce(article ->> '$._symbol', 'UNKNOWN') AS symbol
        FROM news_archive)),
    earliest_entries AS (
        SELECT entries.* FROM entries LEFT JOIN watchlist USING (symbol) WHERE reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY article_id ORDER BY ingest_date, list_order NULLS LAST, object_key) = 1)"""

RETURNS = f"""closes AS (
    SELECT symbol, window_start, CAST({CLOSE_PRICE} AS DOUBLE) AS price FROM trades WHERE price > 0
    GROUP BY ALL),
    returns AS (
        SELECT now.symbol, now.window_start, ln(now.price / earlier.price) AS change,
            median(ln(now.price / earlier.price)) OVER (PARTITION BY now.window_start) AS market
        FROM closes now JOIN closes earlier ON now.symbol = earlier.symbol
            AND now.window_start = earlier.window_start + INTERVAL 5 MINUTE)"""

PRE_POST_COLUMNS = """pre_trade_count, pre_total_volume, pre_vwap,
    post_trade_count, post_total_volume, post_vwap"""


def windows(
    articles: str = "news", pre: str = "15", post: str = "60", visible: str = "true"
) -> str:
    """Each row `n` of `articles` with the statistics of the trades `t` that are `visible` to it."""

    def sums(side: str, test: str) -> str:
        only = f"FILTER (t.trade_timestamp {test} n.published_at)"
        return f"""count(t.p) {only} AS {side}_trade_count,
            TRY_CAST(coalesce(sum(t.volume) {only}, 0) AS DECIMAL(18,4)) AS {side}_total_volume,
            coalesce(sum(t.v) {only}, 0) AS {side}_v, sum(t.p * t.v) {only} AS {side}_pv"""

    def vwap(side: str) -> str:
        ratio = rounded_divide(f"{side}_pv", f"{side}_v", 12)
        return f"CASE WHEN {side}_v = 0 THEN 0 ELSE {ratio} END AS {side}_vwap"

    return f"""(
        SELECT *, {vwap("pre")}, {vwap("post")},
            CASE WHEN sign(pre_pv) * sign(pre_v) > 0 AND sign(post_pv) * sign(post_v) > 0
                THEN {change_pct("pre_pv * post_v", "post_pv * pre_v")} END AS price_change_pct,
            CASE WHEN pre_v > 0 AND post_v <> 0
                THEN {change_pct("pre_v", "post_v")} END AS volume_change_pct
        FROM (
            SELECT n.*, {sums("pre", "<")}, {sums("post", ">=")}
            FROM {articles} n LEFT JOIN trades t ON t.symbol = n.symbol AND {visible}
                AND t.trade_timestamp BETWEEN n.published_at - to_minutes({pre})
                    AND n.published_at + to_minutes({post})
            GROUP BY ALL))"""


def company_days(trades: str = "trades", news: str = "news") -> str:
    """The daily table of the given trades and articles."""
    return f"""(
        SELECT symbol, event_date, coalesce(news_count, 0) AS news_count, trade_count,
            total_volume, avg_price, price_range_pct, top_headlines
        FROM (
            SELECT symbol, event_date, count(*) AS trade_count, {TOTAL_VOLUME} AS total_volume,
                {rounded_divide("sum(p)", "count(*)", 12)} AS avg_price, {RANGE_PCT} AS price_range_pct
            FROM {trades} GROUP BY ALL)
        LEFT JOIN (
            SELECT symbol, CAST(published_at AS DATE) AS event_date, count(*) AS news_count,
                list(headline ORDER BY published_at DESC, article_id DESC) AS top_headlines
            FROM {news} GROUP BY ALL) USING (symbol, event_date))"""
