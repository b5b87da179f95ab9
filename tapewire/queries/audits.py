"""Audit queries for ingestion latency, completeness and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewire import Dataset
from tapewire.operators import audits, news_feed, sketches


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingestion latency statistics for trades and articles."""
    dataset = Dataset(spark, data_dir)
    return audits.compute_ingestion_latency(dataset.trades, dataset.news)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade feed outage and its overlap with market hours."""
    return audits.detect_feed_outages(Dataset(spark, data_dir).trades)


def out_of_order_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order trade counts and maximum lag per symbol and ingest date."""
    return audits.measure_out_of_order_arrivals(Dataset(spark, data_dir).trades)


def news_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived article with the stored one and report the reason for any mismatch."""
    dataset = Dataset(spark, data_dir)
    return news_feed.audit_archive_entries(dataset.archived_news, dataset.news)


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw trades table against its archive."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_archive(dataset.trades, dataset.archived_trades)


def stale_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars left stale by trades that arrived too late for the hourly refresh."""
    return audits.find_stale_bars(Dataset(spark, data_dir).trades)


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of archived trades, per flush date and overall."""
    return sketches.distinct_trades(Dataset(spark, data_dir).archived_trades)
