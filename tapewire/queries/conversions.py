"""Queries that show the input and output of each ingestion conversion, for tracing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json

from tapewire import Dataset
from tapewire.config import DEFAULTS
from tapewire.functions import amounts, variants
from tapewire.functions.times import MINUTE, bar_start, shift, utc_date
from tapewire.operators import news_feed, trade_feed
from tapewire.operators.bars import aggregate_bar_totals
from tapewire.schemas import VOLUME
from tapewire.sources.archives import flush_key, object_key


def time_bucket(
    spark: SparkSession, data_dir: str, *, minutes: int = DEFAULTS.bar_minutes
) -> DataFrame:
    """Return the start and end of each trade's bar window."""
    window_start = bar_start("trade_timestamp", minutes)
    return Dataset(spark, data_dir).trades.select(
        "id",
        window_start.alias("window_start"),
        shift(window_start, minutes * MINUTE).alias("window_end"),
    )


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's UTC event date, used for daily aggregation."""
    trade_date = utc_date("trade_timestamp").alias("event_date")
    return Dataset(spark, data_dir).trades.select("id", "trade_timestamp", trade_date)


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's pre-window start and post-window end."""
    return Dataset(spark, data_dir).news.select(
        "article_id",
        shift("published_at", -DEFAULTS.pre_minutes * MINUTE).alias("pre_start"),
        "published_at",
        shift("published_at", DEFAULTS.post_minutes * MINUTE).alias("post_end"),
    )


def epoch_millis_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed trade's epoch milliseconds and parsed timestamp."""
    trades = trade_feed.parse_frames(Dataset(spark, data_dir).frames).dropna(
        subset="pos"
    )
    return trades.select("seq", "pos", "epoch_millis", "trade_timestamp")


def epoch_seconds_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed article's epoch seconds and parsed timestamp."""
    articles = news_feed.parse_responses(Dataset(spark, data_dir).responses).dropna(
        subset="pos"
    )
    return articles.select("seq", "pos", "epoch_seconds", "published_at")


def archive_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition and object key under which each stored trade and article was first archived."""
    dataset = Dataset(spark, data_dir)
    ingest_date = utc_date("ingested_at")
    trades = dataset.trades.select(
        lit("trades"), "id", ingest_date, "symbol", flush_key("ingested_at")
    )
    articles = dataset.news.select(
        lit("news"),
        "id",
        ingest_date,
        "symbol",
        object_key(ingest_date, "symbol", "article_id"),
    )
    return trades.union(articles).toDF(
        "feed", "id", "ingest_date", "symbol", "object_key"
    )


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's mean trade size and VWAP. VWAP is null when total volume is 0."""
    return aggregate_bar_totals(Dataset(spark, data_dir).trades).select(
        "symbol",
        "window_start",
        amounts.divide("volume", "trade_count", VOLUME).alias("mean_size"),
        amounts.vwap().alias("vwap"),
    )


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article fields that exist only in `raw_json`.

    Missing fields default to an empty string, and JSON nulls stay null.
    """
    parsed = variants.with_parsed_json(
        Dataset(spark, data_dir).news, "raw_json", "article"
    )
    return parsed.select(
        "article_id",
        *[
            variants.field_or_default("article", name, "string", lit("")).alias(name)
            for name in ("related", "image")
        ],
    )


def json_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each trade's condition codes to JSON, as stored in a database column."""
    return Dataset(spark, data_dir).trades.select(
        "id", to_json("conditions").alias("payload")
    )


def decimal_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived trade's price and volume before and after rounding to the raw table's scale."""
    return Dataset(spark, data_dir).archived_trades.select(
        col("seq").alias("archive_id"),
        "price",
        amounts.to_price("price").alias("rounded_price"),
        "volume",
        amounts.to_volume("volume").alias("rounded_volume"),
    )
