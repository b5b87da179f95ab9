"""Queries on article content and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tapewire import Dataset
from tapewire.operators import stories


def news_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all articles by publication time, newest first."""
    articles = Dataset(spark, data_dir).news.select(
        "id", "symbol", "published_at", "headline"
    )
    return articles.orderBy(desc("published_at"), desc("id"))


def raw_json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the vendor's JSON to detect schema drift."""
    return stories.profile_json_fields(Dataset(spark, data_dir).news)


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that the vendor revised after ingestion."""
    dataset = Dataset(spark, data_dir)
    return stories.find_revised_articles(dataset.responses, dataset.news)


def article_symbol_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every symbol each article was fetched for; the raw table keeps only the first."""
    return stories.get_article_symbol_links(Dataset(spark, data_dir).responses)


def syndicated_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stories that are stored under multiple article IDs."""
    return stories.find_syndicated_stories(Dataset(spark, data_dir).news)


def approx_headline_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent headline terms for each day."""
    return stories.find_frequent_terms(Dataset(spark, data_dir).news)


def co_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's centrality from its mentions in other companies' news."""
    return stories.compute_mention_rank(Dataset(spark, data_dir).news)
