"""Train a sentiment model on reader labels and maintain the table of article scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tapewire.models.articles import with_sentiment_labels
from tapewire.models.text import TextClassifier
from tapewire.sources.warehouse import Warehouse


def train_sentiment(
    warehouse: Warehouse, labels: DataFrame, cutoff: datetime, path: str
) -> TextClassifier:
    """Train on labelled articles published before `cutoff` and save the model to a new `path`."""
    labelled = with_sentiment_labels(warehouse.raw_news.read(), labels, cutoff)
    model = TextClassifier.fit(labelled.where("data_split = 'train'"), "label")
    model.save(path)
    return model


def score_new_articles(warehouse: Warehouse, model: TextClassifier) -> None:
    """Append a score for each unscored article, defaulting to neutral if the model is untrained."""
    unscored = warehouse.raw_news.read().join(
        warehouse.news_sentiment.read(), "article_id", "left_anti"
    )
    sentiment = coalesce("predicted", lit("neutral"))
    warehouse.news_sentiment.append(
        model.score(unscored).withColumn("sentiment", sentiment)
    )
