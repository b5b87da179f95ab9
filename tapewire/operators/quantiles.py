"""Exact quantiles for groups of any size, computed from histograms instead of collected values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log1p, signum, when

from tapewire.runtime import broadcast_if_small, checkpoint_to_shared_dir

# Given a value's inclusive cumulative weight and the group total, returns whether a quantile is reached.
QuantilePredicate = Callable[[Column, Column], Column]

_BUCKETS_PER_LOG_UNIT = 1024


def lower_quantile(percent: int) -> QuantilePredicate:
    """Return a predicate for cumulative weight reaching `percent` of the total; 50 is the lower median."""
    return lambda cumulative, total: cumulative * 100 >= total * percent


def upper_quantile(percent: int) -> QuantilePredicate:
    """Like `lower_quantile`, but the weight must strictly exceed `percent`; 50 is the upper median."""
    return lambda cumulative, total: cumulative * 100 > total * percent


def _build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    return (
        df.groupBy(*group_cols, value_col)
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_through", F.sum("_weight").over(group_window.orderBy(value_col)))
        .withColumn("total_weight", F.sum("_weight").over(group_window))
    )


def _extract_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, QuantilePredicate],
) -> DataFrame:
    cumulative = col("_through")
    total = col("total_weight")
    return histogram.groupBy(*group_cols, "total_weight").agg(
        *[
            F.min(when(is_reached(cumulative, total), col(value_col))).alias(name)
            for name, is_reached in quantiles.items()
        ]
    )


def compute_histogram_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, QuantilePredicate],
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's `total_weight` and quantiles in one pass, for discrete values such as prices.

    A task processes only a group's distinct values, whose count levels off well before the row count.
    """
    histogram = _build_histogram(
        df, group_cols, value_col, col(weight) if weight else lit(1)
    )
    return _extract_quantiles(histogram, group_cols, value_col, quantiles)


def compute_two_pass_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, QuantilePredicate],
    weight: str | None = None,
) -> DataFrame:
    """Like `compute_histogram_quantiles`, but in two passes, for high-cardinality values.

    The first pass builds a histogram of buckets about 0.1% wide. The second processes only the
    buckets that contain a quantile.
    """
    row_weight = col(weight) if weight else lit(1)
    bucket = signum(value_col) * floor(log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = df.withColumn("_bucket", bucket.cast("int"))
    weight_below = col("_below")
    cumulative = col("_through")
    total = col("total_weight")
    contains_quantile = [
        is_reached(cumulative, total) & ~is_reached(weight_below, total)
        for is_reached in quantiles.values()
    ]
    quantile_buckets = (
        _build_histogram(bucketed, group_cols, "_bucket", row_weight)
        .withColumn("_below", cumulative - col("_weight"))
        .where(reduce(or_, contains_quantile))
        .select(*group_cols, "_bucket", "_below", total.alias("_total"))
    )
    candidates = bucketed.join(
        broadcast_if_small(checkpoint_to_shared_dir(quantile_buckets)),
        [*group_cols, "_bucket"],
    )
    histogram = _build_histogram(
        candidates, [*group_cols, "_below", "_total"], value_col, row_weight
    ).withColumns(
        {"_through": weight_below + cumulative, "total_weight": col("_total")}
    )
    return _extract_quantiles(histogram, group_cols, value_col, quantiles)
