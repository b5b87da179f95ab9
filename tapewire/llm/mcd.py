"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

A concentration step (Rousseeuw and Van Driessen, 1999) recomputes the mean and covariance from the
rows nearest to the current estimate, which never increases the determinant. Each step aggregates
moments into fine-grained distance bins and sums the nearest bins, giving the last one a fractional
weight. This reduces a group of any size to a few hundred rows before it reaches a single task.

Features must be scaled so that one unit is the smallest meaningful spread. Each covariance is
regularized by adding the identity matrix, so a mostly constant feature can't make it singular.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    expr,
    floor,
    get,
    least,
    lit,
    log,
    log2,
    median,
    posexplode,
    rint,
    sequence,
    transform,
    when,
)

from tapewire.llm.columns import struct
from tapewire.runtime import checkpoint_to_shared_dir

# Quantize to this grid so that moments are whole numbers and their sums don't depend on row order.
_GRID_RESOLUTION = 64
_BINS_PER_DOUBLING = 16
# An estimate has converged once a step reduces its log-determinant by less than this.
_TOLERANCE = 1e-3
_MAX_BROADCAST_ESTIMATES = 50_000


def chi_square_cdf(value: float, dof: int) -> float:
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1)
        for n in range(int(value) + 100)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_mahalanobis_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of `point` given the `centre` and `precision` columns."""
    terms = (
        f"{1 + (row != column)} * precision[{row * n_features + column}]"
        f" * (point[{row}] - centre[{row}]) * (point[{column}] - centre[{column}])"
        for row, column in combinations_with_replacement(range(n_features), 2)
    )
    return expr(" + ".join(terms))


def _invert_matrix(matrix: Column, dim: int) -> Column:
    """Return the `negated` inverse and `log_det` of a flattened positive definite matrix via the sweep operator."""

    def sweep(state: Column, pivot: Column) -> Column:
        entries = state["negated"]
        pivot_value = get(entries, pivot * (dim + 1))

        def update_entry(entry: Column, index: Column) -> Column:
            row = (index / dim).cast("int")
            column = index % dim
            cross_term = get(entries, row * dim + pivot) * get(
                entries, pivot * dim + column
            )
            return (
                when((row == pivot) & (column == pivot), -1 / pivot_value)
                .when((row == pivot) | (column == pivot), entry / pivot_value)
                .otherwise(entry - cross_term / pivot_value)
            )

        return struct(
            negated=transform(entries, update_entry),
            log_det=state["log_det"] + log(pivot_value),
        )

    initial_state = struct(negated=matrix, log_det=lit(0.0))
    return aggregate(sequence(lit(0), lit(dim - 1)), initial_state, sweep)


def _init_estimates(points: DataFrame, n_features: int, min_rows: int) -> DataFrame:
    """Initialize two spherical estimates, at the median and the mean, per group with at least `min_rows` rows."""
    medians = [median(f"x{n}") / _GRID_RESOLUTION for n in range(n_features)]
    means = [F.sum(f"x{n}") / count("*") / _GRID_RESOLUTION for n in range(n_features)]
    identity = [
        lit(float(row == column))
        for row, column in product(range(n_features), repeat=2)
    ]
    return (
        points.groupBy("group")
        .agg(
            count("*").alias("rows"),
            array(array(*medians), array(*means)).alias("centres"),
        )
        .where(col("rows") >= min_rows)
        .select("group", posexplode("centres").alias("guess", "centre"))
        .withColumns(
            {
                "precision": array(*identity),
                "log_det": lit(math.inf),
                "moving": lit(True),
            }
        )
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, n_features: int, support: float
) -> DataFrame:
    """Refit each estimate on the `support` fraction of rows nearest to it."""
    moments = {f"s{n}": f"x{n}" for n in range(n_features)}
    moments |= {
        f"s{a}_{b}": f"x{a} * x{b}"
        for a, b in combinations_with_replacement(range(n_features), 2)
    }
    distance_bin = floor(
        log2(1 + squared_mahalanobis_distance(n_features)) * _BINS_PER_DOUBLING
    )
    bins = (
        points.join(estimates, "group")
        .groupBy("group", "guess", distance_bin.alias("bin"))
        .agg(
            count("*").alias("rows"),
            F.max("log_det").alias("before"),
            *[
                expr(f"sum(double({term}))").alias(name)
                for name, term in moments.items()
            ],
        )
    )
    estimate_window = Window.partitionBy("group", "guess")
    preceding_rows = F.sum("rows").over(estimate_window.orderBy("bin")) - col("rows")
    support_size = F.sum("rows").over(estimate_window) * support
    means = (
        bins.withColumn(
            "share", least((support_size - preceding_rows) / col("rows"), lit(1.0))
        )
        .where("share > 0")
        .groupBy("group", "guess", "before")
        .agg(
            *[
                expr(f"sum(share * {name}) / sum(share * rows)").alias(name)
                for name in moments
            ]
        )
    )
    covariance = [
        expr(
            f"(s{min(a, b)}_{max(a, b)} - s{a} * s{b}) / {_GRID_RESOLUTION**2} + {int(a == b)}"
        )
        for a, b in product(range(n_features), repeat=2)
    ]
    return means.withColumn(
        "swept", _invert_matrix(array(*covariance), n_features)
    ).select(
        "group",
        "guess",
        array(*[col(f"s{n}") / _GRID_RESOLUTION for n in range(n_features)]).alias(
            "centre"
        ),
        transform("swept.negated", lambda entry: -entry).alias("precision"),
        "swept.log_det",
        (col("swept.log_det") < col("before") - _TOLERANCE).alias("moving"),
    )


def joinable(estimates: DataFrame, row_count: int) -> DataFrame:
    """Broadcast `estimates` if `row_count` is small. Otherwise rely on a shuffle join with skew handling."""
    return broadcast(estimates) if row_count <= _MAX_BROADCAST_ESTIMATES else estimates


def fit_robust_estimates(
    points: DataFrame, n_features: int, support: float, min_rows: int
) -> DataFrame:
    """Estimate the `centre` and flattened `precision` matrix of each `group` with at least `min_rows` rows.

    Uses every row's `point`, an array of `n_features` numbers, without sampling. The covariance comes
    from the most concentrated `support` fraction of points, with a consistency correction for normal data.
    """
    points = points.withColumns(
        {f"x{n}": rint(col("point")[n] * _GRID_RESOLUTION) for n in range(n_features)}
    )
    estimates = checkpoint_to_shared_dir(_init_estimates(points, n_features, min_rows))
    while n_unconverged := (unconverged := estimates.where("moving")).count():
        updated = _run_concentration_step(
            points, joinable(unconverged, n_unconverged), n_features, support
        )
        estimates = checkpoint_to_shared_dir(
            updated.unionByName(estimates.where("NOT moving")).hint("rebalance")
        )
    correction = (
        chi_square_cdf(chi_square_quantile(support, n_features), n_features + 2)
        / support
    )
    best_estimate = F.min(F.struct("log_det", "guess", "centre", "precision")).alias(
        "best"
    )
    precision = transform("best.precision", lambda entry: entry * correction).alias(
        "precision"
    )
    return checkpoint_to_shared_dir(
        estimates.groupBy("group")
        .agg(best_estimate)
        .select("group", "best.centre", precision)
    )
