"""Sentiment labelling, category imputation and topic modelling for articles."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tapewire.functions.times import timestamp_literal
from tapewire.models.text import (
    TextClassifier,
    build_hashing_tf,
    warn_if_not_converged,
    words,
)
from tapewire.operators.ordered import top_n_per_group
from tapewire.runtime import checkpoint_to_shared_dir, repartition_for_parallelism

SENTIMENTS = ("positive", "neutral", "negative")


def _assign_data_split(
    is_labelled: Column, test_from: datetime, unlabelled_split: str
) -> Column:
    time_split = when(
        col("published_at") < timestamp_literal(test_from), "train"
    ).otherwise("test")
    return when(is_labelled, time_split).otherwise(unlabelled_split)


def with_sentiment_labels(
    news: DataFrame, labels: DataFrame, test_from: datetime
) -> DataFrame:
    """Add each article's `label` (null unless all annotators agree) and `data_split`."""
    consensus_labels = (
        labels.where(col("sentiment").isin(*SENTIMENTS))
        .groupBy("article_id")
        .agg(
            when(F.min("sentiment") == F.max("sentiment"), F.min("sentiment")).alias(
                "label"
            )
        )
    )
    split = _assign_data_split(col("label").isNotNull(), test_from, "unlabelled")
    return news.join(consensus_labels, "article_id", "left").withColumn(
        "data_split", split
    )


def fill_categories(news: DataFrame, test_from: datetime) -> DataFrame:
    """Train on articles before `test_from`, predict every article's category, and impute missing ones."""
    articles = news.withColumn(
        "data_split", _assign_data_split(col("category") != "", test_from, "missing")
    )
    model = TextClassifier.fit(articles.where("data_split = 'train'"), "category")
    filled = when(col("data_split") == "missing", col("predicted")).otherwise(
        col("category")
    )
    return model.score(articles).select(
        "article_id",
        "data_split",
        "category",
        col("predicted").alias("predicted_category"),
        filled.alias("filled_category"),
    )


def _get_top_terms(articles: DataFrame, terms_per_topic: int) -> DataFrame:
    """Return each topic's top terms, favouring those frequent in the topic and rare in others."""
    counts = (
        articles.select("topic_id", explode("terms").alias("term"))
        .groupBy("topic_id", "term")
        .count()
    )
    weighted_terms = counts.withColumn(
        "weight", col("count") ** 2 / F.sum("count").over(Window.partitionBy("term"))
    )
    top_terms = top_n_per_group(
        weighted_terms, ["topic_id"], [desc("weight"), "term"], terms_per_topic, "place"
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))
    return top_terms.groupBy("topic_id").agg(sorted_terms.term.alias("top_terms"))


def with_topics(
    news: DataFrame,
    num_topics: int,
    terms_per_topic: int = 8,
    seed: int = 0,
    most_steps: int = 1000,
) -> DataFrame:
    """Add each article's `topic_id` and `top_terms`, using spherical k-means on IDF-weighted terms.

    Both columns are null for articles that contain only stop words.
    """
    stop_words = F.split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    terms = array_except(words("headline", "summary"), stop_words).alias("terms")
    tokenised = checkpoint_to_shared_dir(
        repartition_for_parallelism(news, "article_id")
        .select("article_id", terms)
        .where(size("terms") > 0)
    )
    if tokenised.isEmpty():
        null_col = lit(None)
        return news.withColumns(
            {
                "topic_id": null_col.cast("int"),
                "top_terms": null_col.cast("array<string>"),
            }
        )
    # Add an empty document so that terms found in every article still have a non-zero IDF.
    idf_corpus = tokenised.select("terms").union(
        news.sparkSession.sql("SELECT array()")
    )
    tfidf_pipeline = Pipeline(
        stages=[
            build_hashing_tf(tokenised, "counts"),
            IDF(inputCol="counts", outputCol="features"),
        ]
    )
    features = tfidf_pipeline.fit(idf_corpus).transform(tokenised)
    kmeans = KMeans(
        k=num_topics,
        distanceMeasure="cosine",
        maxIter=most_steps,
        seed=seed,
        predictionCol="topic_id",
    )
    model = kmeans.fit(features)
    warn_if_not_converged("topic model", model.summary.numIter, most_steps)
    assignments = checkpoint_to_shared_dir(
        model.transform(features).select("article_id", "terms", "topic_id")
    )
    article_topics = assignments.drop("terms").join(
        broadcast(_get_top_terms(assignments, terms_per_topic)), "topic_id"
    )
    return news.join(article_topics, "article_id", "left")


def summarise_reactions_by_topic(reactions: DataFrame) -> DataFrame:
    """Aggregate article counts and `price_change_pct` statistics by topic."""
    change = col("price_change_pct").cast("double")
    return reactions.groupBy("topic_id", "top_terms").agg(
        count("*").alias("articles"),
        count(change).alias("measured"),
        count_if(change > 0).alias("rises"),
        avg(change).alias("mean_change"),
        avg(F.abs(change)).alias("mean_abs_change"),
    )
