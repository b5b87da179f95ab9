"""Queries that train models on earlier data and score the full history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapewire import Dataset, Warehouse
from tapewire.models import activity, articles, forecasts
from tapewire.operators.event_windows import with_reaction_stats
from tapewire.plans import sentiment
from tapewire.queries.moments import TEST_FROM


def news_sentiment(
    spark: SparkSession, data_dir: str, *, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train and save the sentiment model, and return the stored scores joined with human labels."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, news=dataset.news)
    model = sentiment.train_sentiment(
        warehouse, dataset.labels, test_from, f"{warehouse.root}/models/sentiment"
    )
    sentiment.score_new_articles(warehouse, model)
    return (
        articles.with_sentiment_labels(dataset.news, dataset.labels, test_from)
        .join(warehouse.news_sentiment.read(), "article_id")
        .select("article_id", "data_split", "label", "sentiment", "confidence")
    )


def news_category_fill(
    spark: SparkSession, data_dir: str, *, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Return each article's category, imputing missing vendor categories with predictions."""
    return articles.fill_categories(Dataset(spark, data_dir).news, test_from)


def news_topics(
    spark: SparkSession, data_dir: str, *, num_topics: int = 8
) -> DataFrame:
    """Extract news topics and return each topic's top terms and market reaction."""
    dataset = Dataset(spark, data_dir)
    article_texts = dataset.news.select(
        "article_id", "symbol", "published_at", "headline", "summary"
    )
    return articles.summarise_reactions_by_topic(
        with_reaction_stats(
            articles.with_topics(article_texts, num_topics), dataset.trades
        )
    )


def reaction_direction_model(
    spark: SparkSession, data_dir: str, *, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict the probability, as of publication, of a price increase after each article."""
    dataset = Dataset(spark, data_dir)
    return forecasts.predict_reaction_direction(dataset.news, dataset.trades, test_from)


def bar_volume_forecast(
    spark: SparkSession, data_dir: str, *, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Return each bar's actual volume and a forecast based on data from before the bar started."""
    dataset = Dataset(spark, data_dir)
    return forecasts.forecast_bar_volume(dataset.trades, dataset.news, test_from)


def symbol_activity_clusters(
    spark: SparkSession, data_dir: str, *, num_clusters: int = 4
) -> DataFrame:
    """Cluster actively traded symbols by their hourly trading profile."""
    return activity.cluster_by_activity(Dataset(spark, data_dir).trades, num_clusters)


def bar_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's anomaly score and most anomalous feature."""
    return activity.score_bar_anomalies(Dataset(spark, data_dir).trades)
