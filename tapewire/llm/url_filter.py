"""Allow or block URLs using explicit rules, falling back to a lexical model.

The model is a logistic regression on hashed character n-grams of host and path. Features and
scores are built-in SQL expressions with the weights as a literal, so classifying a table takes a
single scan of its URL column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tapewire.llm.columns import ascii_lower, let, null_to_empty
from tapewire.operators.ordered import array_literal

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_TOLERANCE = 1e-6


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def _hash_ngrams(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of all n-grams.

    Host and path share one feature space, so a word has the same effect in either.
    """

    def hash_ngrams_of_length(characters: Column, length: int) -> Column:
        def hash_ngram(_: Column, start: Column) -> Column:
            return pmod(
                F.hash(*[get(characters, start + offset) for offset in range(length)]),
                lit(num_buckets),
            )

        return transform(F.slice(characters, length, size(characters)), hash_ngram)

    return let(
        split(concat(lit("."), host, ascii_lower(path), lit("/")), ""),
        lambda characters: array_distinct(
            concat(*[hash_ngrams_of_length(characters, n) for n in _NGRAM_LENGTHS])
        ),
    )


@dataclass
class UrlModel:
    """Logistic regression with one weight per hash bucket. Feature vectors are L2-normalised."""

    weights: list[float]
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = array_literal(self.weights, "array<double>")

        def compute_margin(buckets: Column) -> Column:
            weight_sum = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + get(weights, bucket)
            )
            return self.bias + weight_sum / sqrt(greatest(size(buckets), lit(1)))

        return 1 / (
            1 + exp(-let(_hash_ngrams(host, path, len(self.weights)), compute_margin))
        )


def _minimise_log_loss(
    features: list[list[int]], labels: np.ndarray, num_buckets: int, penalty: float
) -> np.ndarray:
    """Run Nesterov accelerated gradient descent to convergence. The last weight is the bias."""
    rows = np.repeat(
        np.arange(len(features)), [len(indices) + 1 for indices in features]
    )
    columns = np.array(
        [bucket for indices in features for bucket in (*indices, num_buckets)], int
    )
    values = np.where(
        columns == num_buckets,
        1.0,
        np.maximum(np.bincount(rows) - 1.0, 1.0)[rows] ** -0.5,
    )
    # Rows have a squared norm of at most 2, which bounds the loss's curvature.
    curvature = 0.5 + penalty
    momentum = (curvature**0.5 - penalty**0.5) / (curvature**0.5 + penalty**0.5)
    weights = lookahead = np.zeros(num_buckets + 1)
    while True:
        errors = (
            1 / (1 + np.exp(-np.bincount(rows, lookahead[columns] * values))) - labels
        )
        gradient = np.bincount(columns, errors[rows] * values, num_buckets + 1) / max(
            len(labels), 1
        )
        gradient += penalty * lookahead
        if np.linalg.norm(gradient) < _TOLERANCE:
            return lookahead
        previous_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + momentum * (weights - previous_weights)


def fit_url_model(
    labelled_urls: DataFrame,
    *,
    max_rows: int = 20_000,
    num_buckets: int = 1 << 15,
    penalty: float = 1e-4,
) -> UrlModel:
    """Fit the model on a table of `url` and boolean `blocked`, sampling at most `max_rows` rows.

    Rows with nulls and duplicate rows are dropped. With no training rows, the model predicts a
    probability of 0.5 for every URL.
    """
    sample = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "blocked")
    )
    rows = (
        sample.limit(max_rows)
        .select(_hash_ngrams(*_parse_host_and_path("url"), num_buckets), "blocked")
        .collect()
    )
    labels = np.array([blocked for _, blocked in rows], float)
    *weights, bias = (
        _minimise_log_loss(
            [indices for indices, _ in rows], labels, num_buckets, penalty
        )
        .round(4)
        .tolist()
    )
    return UrlModel(weights, bias)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, matched `rule`, `block_probability` and `verdict`.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a URL is
    blocked when its probability exceeds `threshold`. The host is lower-cased (ASCII only) and keeps
    any port. A null URL or one without "://" has an empty host and path. URLs are never truncated.
    Existing columns with the output names are overwritten; other columns and duplicate rows are kept.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(rule.fits(host, path), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    matched_rule = coalesce(*rule_matches, lit(None).cast("array<string>"))
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(dict(zip(("host", "path"), _parse_host_and_path("url"))))
        .withColumns(
            {
                "rule": matched_rule[0],
                "block_probability": model.block_probability(host, path),
            }
        )
        .withColumn("verdict", coalesce(matched_rule[1], model_verdict))
    )
