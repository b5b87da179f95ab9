"""News content analysis: JSON field profiling, revisions, syndication, frequent terms and mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
)

from tapewire.functions import variants
from tapewire.functions.aggregates import sortable_headline
from tapewire.functions.times import utc_date
from tapewire.operators import graphs, news_feed
from tapewire.operators.dedup import deduplicate_by_key
from tapewire.runtime import checkpoint_to_shared_dir


def profile_json_fields(news: DataFrame) -> DataFrame:
    """Count articles per top-level field and JSON type in `raw_json`, with first and last publish times."""
    fields = explode(variants.members("article")).alias("field", "value")
    return (
        variants.with_parsed_json(news, "raw_json", "article")
        .select("published_at", fields)
        .groupBy("field", variants.json_type("value").alias("json_type"))
        .agg(
            count("*").alias("articles"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
    )


def find_revised_articles(responses: DataFrame, news: DataFrame) -> DataFrame:
    """Return stored articles whose latest fetched version differs in headline, publish time or summary."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "article_id",
            col("headline").alias(f"{prefix}_headline"),
            col("published_at").alias(f"{prefix}_published_at"),
            coalesce("summary", lit("")).alias(f"{prefix}_summary"),
        )

    fetched = news_feed.parse_responses(responses).where(
        news_feed.has_required_fields()
    )
    latest = deduplicate_by_key(
        fetched, ["article_id"], [desc(name) for name in news_feed.ARRIVAL_ORDER]
    )
    changed = {
        name: col(f"stored_{name}") != col(f"latest_{name}")
        for name in ("headline", "published_at", "summary")
    }
    return (
        select_with_prefix(news, "stored")
        .join(select_with_prefix(latest, "latest"), "article_id")
        .where(changed["headline"] | changed["published_at"] | changed["summary"])
        .select(
            "article_id",
            "stored_headline",
            "latest_headline",
            "stored_published_at",
            "latest_published_at",
            changed["summary"].alias("summary_changed"),
        )
    )


def get_article_symbol_links(responses: DataFrame) -> DataFrame:
    """List every symbol that each article was returned for, flagging the first to arrive."""
    article_window = Window.partitionBy("article_id")
    return (
        news_feed.parse_responses(responses)
        .dropna(subset="article_id")
        .groupBy("article_id", "symbol")
        .agg(
            count("*").alias("copies"), F.min(struct("polled_at", "seq")).alias("first")
        )
        .select(
            "article_id",
            "symbol",
            "copies",
            col("first.polled_at").alias("first_polled_at"),
            (col("first") == F.min("first").over(article_window)).alias("is_first"),
            count("*").over(article_window).alias("symbol_count"),
        )
    )


def find_syndicated_stories(news: DataFrame) -> DataFrame:
    """Find duplicate headlines per symbol and day, after normalizing case and whitespace."""
    normalized_headline = trim(regexp_replace(lower("headline"), r"[ \t\r\n]+", " "))
    return (
        news.groupBy(
            "symbol",
            utc_date("published_at").alias("event_date"),
            normalized_headline.alias("story"),
        )
        .agg(
            F.min(sortable_headline()).alias("first"),
            count("*").alias("copies"),
            F.max("published_at").alias("last_published"),
        )
        .where((col("story") != "") & (col("copies") > 1))
        .select(
            col("first.article_id").alias("first_article_id"),
            "symbol",
            "event_date",
            "first.headline",
            "copies",
            col("first.published_at").alias("first_published"),
            "last_published",
        )
    )


def find_frequent_terms(
    news: DataFrame, min_percent: int = 5, min_letters: int = 4
) -> DataFrame:
    """Return the words that appear in at least `min_percent` of a day's headlines.

    Counts are partially aggregated before the shuffle, which makes exact counts as cheap as a sketch.
    """
    words = regexp_extract_all("headline", lit(rf"\p{{L}}{{{min_letters},}}"), 0)
    terms = array_distinct(transform(words, lambda word: lower(word)))
    dated_news = news.withColumn("event_date", utc_date("published_at"))
    daily_counts = dated_news.groupBy("event_date").agg(
        count("*").alias("day_articles")
    )
    return (
        dated_news.select("event_date", explode(terms).alias("term"))
        .groupBy("event_date", "term")
        .agg(count("*").alias("mentions"))
        .join(daily_counts, "event_date")
        .where(col("mentions") * 100 >= col("day_articles") * min_percent)
        .select("event_date", "term", "day_articles", "mentions")
    )


def compute_mention_rank(news: DataFrame) -> DataFrame:
    """Compute PageRank over the graph linking each symbol to the symbols its articles mention."""
    related_symbols = split(variants.string_field("article", "related"), ",")
    mentioned = array_except(
        transform(related_symbols, lambda symbol: trim(symbol)),
        array("symbol", lit("")),
    )
    # An article without mentions keeps a row with a null target, so that its symbol is still a node.
    mentions = checkpoint_to_shared_dir(
        variants.with_parsed_json(news, "raw_json", "article")
        .select(col("symbol").alias("source"), explode_outer(mentioned).alias("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    edges = mentions.dropna(subset="target")
    nodes = (
        edges.select(col("target").alias("node"), "weight")
        .union(mentions.select("source", lit(0)))
        .groupBy("node")
        .agg(F.sum("weight").alias("mentions"))
    )
    return nodes.join(graphs.page_rank(nodes, edges), "node").withColumnRenamed(
        "node", "symbol"
    )
