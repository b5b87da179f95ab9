"""Bag-of-words features and text classification for articles. The vocabulary is never truncated."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    exp,
    explode,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    transform,
    try_element_at,
    when,
)

from tapewire.operators.ordered import array_literal
from tapewire.runtime import broadcast_if_small, checkpoint_to_shared_dir

log = logging.getLogger(__name__)

# Added to every article, so its counts give the number of articles per class.
_SENTINEL_TERM = "#article"

_BUCKETS_PER_TERM = 16
_MAX_BUCKETS = 1 << 20


def words(*text_cols: str) -> Column:
    """Return the distinct lower-case words in the given columns. Nulls are treated as empty."""
    text = lower(concat_ws(" ", *text_cols))
    return array_distinct(regexp_extract_all(text, lit(r"\p{L}+"), 0))


def with_terms(news: DataFrame) -> DataFrame:
    """Add `terms`. Headline words are the most informative, so they are also added as prefixed terms."""
    headline_terms = transform(
        words("headline"), lambda word: concat(lit("headline:"), word)
    )
    return news.withColumn(
        "terms",
        concat(words("headline", "summary"), headline_terms, lit([_SENTINEL_TERM])),
    )


def build_hashing_tf(training_data: DataFrame, output_col: str) -> HashingTF:
    """Build a HashingTF for `terms`, sized to keep collisions rare until it reaches `_MAX_BUCKETS`."""
    terms = training_data.select(explode("terms").alias("term"))
    vocab_size = terms.agg(approx_count_distinct("term")).first()[0]
    num_buckets = min(1 << (vocab_size * _BUCKETS_PER_TERM).bit_length(), _MAX_BUCKETS)
    return HashingTF(inputCol="terms", outputCol=output_col, numFeatures=num_buckets)


def warn_if_not_converged(model_name: str, num_iter: int, max_iter: int) -> None:
    if num_iter >= max_iter:
        log.warning(
            "The %s had not converged after its limit of %d steps", model_name, max_iter
        )


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes classifier over headline and summary, trained in a single aggregation.

    The model is a table of `articles` counts by `term` and `label`. Scoring joins articles to this
    table, so the vocabulary can be of any size.
    """

    counts: DataFrame

    @classmethod
    def fit(cls, training_data: DataFrame, label_col: str) -> TextClassifier:
        occurrences = with_terms(training_data).select(
            explode("terms").alias("term"), col(label_col).alias("label")
        )
        return cls(
            checkpoint_to_shared_dir(
                occurrences.groupBy("term", "label").agg(count("*").alias("articles"))
            )
        )

    @classmethod
    def load(cls, path: str) -> TextClassifier:
        return cls(SparkSession.active().read.parquet(path))

    def save(self, path: str) -> None:
        """Write the model to `path`, which must not already exist."""
        self.counts.write.parquet(path)

    def score(self, news: DataFrame) -> DataFrame:
        """Add `predicted` and its `confidence`. A model with no training data predicts null."""
        article_count = F.sum(when(col("term") == _SENTINEL_TERM, col("articles")))
        class_stats = sorted(
            self.counts.groupBy("label").agg(article_count, F.sum("articles")).collect()
        )
        if not class_stats:
            return news.withColumns(
                {"predicted": lit(None).cast("string"), "confidence": lit(0.0)}
            )
        counts_by_label = map_from_entries(
            collect_list(struct("label", "articles"))
        ).alias("by_label")
        vocabulary = self.counts.groupBy("term").agg(counts_by_label)
        vocab_size = vocabulary.count()

        def joint_log_likelihood(
            label: str, num_articles: int, num_terms: int
        ) -> Column:
            term_count = coalesce(try_element_at("by_label", lit(label)), lit(0))
            return math.log(num_articles) + F.sum(
                F.log((term_count + 1) / (num_terms + vocab_size))
            )

        max_score = array_max("odds")
        confidence = 1 / aggregate(
            "odds", lit(0.0), lambda acc, x: acc + exp(x - max_score)
        )
        labels = array_literal([label for label, *_ in class_stats], "array<string>")
        scored = (
            with_terms(news)
            .select("article_id", explode("terms").alias("term"))
            .join(broadcast_if_small(vocabulary), "term")
            .groupBy("article_id")
            .agg(
                array(*[joint_log_likelihood(*stats) for stats in class_stats]).alias(
                    "odds"
                )
            )
            .select(
                "article_id",
                element_at(labels, array_position("odds", max_score).cast("int")).alias(
                    "predicted"
                ),
                confidence.alias("confidence"),
            )
        )
        return news.join(scored, "article_id")
