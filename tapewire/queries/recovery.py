"""Queries that rebuild and repair tables from the archives and the landed feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tapewire import Dataset, Settings, Warehouse
from tapewire.operators import audits, news_feed
from tapewire.operators.event_windows import side_stat_columns
from tapewire.plans import maintenance, recovery
from tapewire.queries.news_feed import ARTICLE_COLUMNS
from tapewire.schemas import TRADE_KEY
from tapewire.sources.archives import flush_key

WIDE_WINDOW_SETTINGS = Settings(pre_minutes=30, post_minutes=120)


def restore_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived trades to the raw table and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, trades=dataset.trades)
    recovery.restore_trades(warehouse, dataset.archived_trades)
    return warehouse.raw_trades.added().select(
        *TRADE_KEY, "conditions", col("seq").alias("archive_id"), "ingested_at"
    )


def restore_raw_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived articles to the raw table and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, news=dataset.news)
    recovery.restore_news(warehouse, dataset.archived_news, dataset.watchlist)
    return warehouse.raw_news.added().select(*ARTICLE_COLUMNS, "object_key")


def replay_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = WIDE_WINDOW_SETTINGS,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild every table from the archives alone and return each article's recomputed event window."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    recovery.replay_archives(
        warehouse,
        dataset.archived_trades,
        dataset.archived_news,
        dataset.watchlist,
        settings,
        dates=dates,
    )
    articles = warehouse.raw_news.read().select(
        col("id").alias("news_id"), "article_id"
    )
    return articles.join(warehouse.news_trade_windows.read(), "news_id").select(
        "article_id",
        "symbol",
        "published_at",
        *side_stat_columns("pre"),
        *side_stat_columns("post"),
    )


def feeds_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table from the landed trade and news feeds and return the daily company events."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    recovery.build_from_feeds(
        warehouse, dataset.frames, dataset.responses, dataset.watchlist
    )
    return warehouse.company_events.read().drop("id", "created_at")


def compact_trade_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the trade archive by trade date and return a manifest of the new files."""
    warehouse = Warehouse.scratch(spark)
    recovery.compact_trade_archive(warehouse, Dataset(spark, data_dir).archived_trades)
    return audits.build_archive_manifest(warehouse.compact_trade_archive.read())


def backfill_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both archives from the raw tables and summarize the added rows per object."""
    dataset = Dataset(spark, data_dir)
    archives = {
        "archived_trades": dataset.archived_trades,
        "archived_news": dataset.archived_news,
    }
    warehouse = Warehouse.scratch(
        spark, trades=dataset.trades, news=dataset.news, **archives
    )
    maintenance.backfill_archives(warehouse)
    trades = warehouse.trade_archive.added().select(
        flush_key("flushed_at"), lit("trades"), "trade_timestamp"
    )
    entries = news_feed.parse_archive(warehouse.news_archive.added()).select(
        "object_key", "article_id"
    )
    articles = entries.join(dataset.news, "article_id")
    backfilled = trades.union(
        articles.select("object_key", lit("news"), "published_at")
    )
    return (
        backfilled.toDF("object_key", "feed", "time")
        .groupBy("object_key", "feed")
        .agg(count("*"), F.min("time"), F.max("time"))
        .toDF("object_key", "feed", "added_rows", "first_time", "last_time")
    )
