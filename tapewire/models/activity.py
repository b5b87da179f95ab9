"""Unsupervised models of trading activity: symbol clustering and bar anomaly detection."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    floor,
    get,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    var_pop,
    zip_with,
)

from tapewire.config import DEFAULTS
from tapewire.functions import exchange
from tapewire.operators.bars import aggregate_bar_totals
from tapewire.operators.ordered import array_literal
from tapewire.runtime import checkpoint_to_shared_dir

_HOURS_PER_DAY = 24
# A relative change in k-means cost below this is rounding error, not a cluster reassignment.
_CONVERGENCE_TOLERANCE = 1e-12

_ANOMALY_FEATURES = ("volume", "trade_count", "range", "return")
# Chi-square quantiles for four degrees of freedom, at 99% and at 99.99%.
_INLIER_THRESHOLD = 13.28
_ANOMALY_THRESHOLD = 23.51
# Prior weight, in bars, for shrinking each symbol's mean and variance towards the market's.
_PRIOR_BARS = 10


def build_hourly_profiles(trades: DataFrame, min_trades: int) -> DataFrame:
    """Return each symbol's `profile`: the share of its trades in each hour of the exchange day.

    Symbols with fewer than `min_trades` trades are dropped.
    """
    hour = (
        floor(exchange.local_minute("trade_timestamp") / 60).cast("int").alias("hour")
    )
    hourly_shares = transform(
        sequence(lit(0), lit(_HOURS_PER_DAY - 1)),
        lambda hour_of_day: coalesce(try_element_at("counts", hour_of_day), lit(0))
        / col("trade_count"),
    )
    return (
        trades.groupBy("symbol", hour)
        .count()
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("trade_count"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("counts"),
        )
        .where(col("trade_count") >= min_trades)
        .select("symbol", "trade_count", hourly_shares.alias("profile"))
    )


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _assign_clusters(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    cluster_costs = transform(
        array_literal(centroids, "array<array<double>>"),
        lambda centroid, i: struct(
            _squared_distance(centroid).alias("cost"), i.alias("cluster_id")
        ),
    )
    return profiles.select("*", inline(array(array_min(cluster_costs))))


def cluster_by_activity(
    trades: DataFrame, num_clusters: int = 4, min_trades: int = 100
) -> DataFrame:
    """Cluster symbols by their hourly profiles with k-means.

    Farthest-first initialisation makes the result deterministic. Iteration stops when assignments
    converge or an update would leave a cluster empty. Only centroids are collected to the driver.
    """
    profiles = checkpoint_to_shared_dir(build_hourly_profiles(trades, min_trades))
    centroids = [row.profile for row in profiles.orderBy("symbol").take(1)]
    while 0 < len(centroids) < num_clusters:
        farthest = (
            _assign_clusters(profiles, centroids)
            .orderBy(desc("cost"), "symbol")
            .first()
        )
        if farthest.cost == 0:
            break
        centroids.append(farthest.profile)

    mean_profile = array(
        *[avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)]
    ).alias("mean")
    means, cost = centroids, float("inf")
    while True:
        cluster_stats = (
            _assign_clusters(profiles, means)
            .groupBy("cluster_id")
            .agg(mean_profile, F.sum("cost").alias("cost"))
        )
        clusters = sorted(cluster_stats.collect())
        if len(clusters) < len(means):
            break
        centroids = means
        means = [cluster.mean for cluster in clusters]
        previous_cost = cost
        cost = sum(cluster.cost for cluster in clusters)
        if cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            break
    cluster_mean = get(array_literal(means, "array<array<double>>"), "cluster_id")
    return _assign_clusters(profiles, centroids).select(
        "symbol",
        "trade_count",
        "cluster_id",
        sqrt(_squared_distance(cluster_mean)).alias("distance"),
    )


def _standardise_bars(trades: DataFrame, minutes: int) -> DataFrame:
    """Return per-symbol z-scores of each bar's four log-scaled features."""

    def scale_price_change(end_col: str, start_col: str) -> Column:
        price_level = greatest(F.abs("high_price"), F.abs("low_price")).cast("double")
        return asinh(
            coalesce(try_divide(col(end_col) - col(start_col), price_level), lit(0))
            * 1e3
        )

    bars = checkpoint_to_shared_dir(
        aggregate_bar_totals(trades, minutes).select(
            "symbol",
            "window_start",
            asinh("volume").alias("volume"),
            log("trade_count").alias("trade_count"),
            scale_price_change("high_price", "low_price").alias("range"),
            scale_price_change("last_trade.price", "first_trade.price").alias("return"),
        )
    )
    market_stats = bars.agg(
        *[struct(avg(name), var_pop(name)).alias(name) for name in _ANOMALY_FEATURES]
    ).first()
    symbol_window = Window.partitionBy("symbol")
    symbol_weight = count("*").over(symbol_window) / (
        count("*").over(symbol_window) + _PRIOR_BARS
    )

    def standardise(name: str) -> Column:
        mean = symbol_weight * avg(name).over(symbol_window) + (
            1 - symbol_weight
        ) * lit(market_stats[name][0])
        variance = symbol_weight * var_pop(name).over(symbol_window) + (
            1 - symbol_weight
        ) * lit(market_stats[name][1])
        return coalesce(try_divide(col(name) - mean, sqrt(variance)), lit(0.0))

    return bars.select(
        "symbol",
        "window_start",
        *[standardise(n).alias(f"{n}_z") for n in _ANOMALY_FEATURES],
    )


def _squared_mahalanobis_distance(
    training_data: DataFrame, feature_cols: list[str]
) -> Column:
    """Build the squared Mahalanobis distance expression from the mean and covariance of `training_data`."""
    covariances = [covar_pop(a, b) for a in feature_cols for b in feature_cols]
    moments = np.nan_to_num(
        np.array(
            training_data.agg(*map(avg, feature_cols), *covariances).first(),
            dtype=float,
        )
    )
    dim = len(feature_cols)
    precision = np.linalg.inv(moments[dim:].reshape(dim, dim) + 1e-6 * np.eye(dim))
    whitening = np.linalg.cholesky(precision).T
    centred = [col(name) - float(mean) for name, mean in zip(feature_cols, moments)]
    whitened = [
        sum(float(weight) * feature for weight, feature in zip(row, centred))
        for row in whitening
    ]
    return sum(component**2 for component in whitened)


def score_bar_anomalies(
    trades: DataFrame, minutes: int = DEFAULTS.bar_minutes
) -> DataFrame:
    """Compute each bar's anomaly score from its volume, trade count, range and return.

    A multivariate normal distribution is fitted to the four features, then refitted on the inliers
    so that outliers can't inflate the covariance. The score is the Mahalanobis distance.
    """
    bars = checkpoint_to_shared_dir(_standardise_bars(trades, minutes))
    feature_cols = [f"{name}_z" for name in _ANOMALY_FEATURES]
    inliers = bars.where(
        _squared_mahalanobis_distance(bars, feature_cols) <= _INLIER_THRESHOLD
    )
    factors = [
        struct(F.abs(f"{n}_z").alias("size"), lit(n).alias("factor"))
        for n in _ANOMALY_FEATURES
    ]
    return bars.withColumn(
        "anomaly_score", sqrt(_squared_mahalanobis_distance(inliers, feature_cols))
    ).withColumns(
        {
            "is_anomaly": col("anomaly_score") ** 2 > _ANOMALY_THRESHOLD,
            "main_factor": greatest(*factors).factor,
        }
    )
