"""Running totals and row numbers over groups that are too large for one task.

Rows are range-partitioned into slices by sort key. Each slice is scanned independently, and a
one-row summary per slice supplies the aggregates of preceding slices. This spreads a heavily
skewed symbol across all slices.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    greatest,
    least,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import DecimalType

SLICE_COLUMN = "_slice"

_ROWS_PER_SLICE = 1_000_000
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 20


def _numeric_sort_key(df: DataFrame, order_cols: Sequence[str]) -> list[Column]:
    """Return the sort columns as integers. Each must be an integer or timestamp column."""
    dtypes = dict(df.dtypes)
    return [
        unix_micros(name) if dtypes[name] == "timestamp" else col(name)
        for name in order_cols
    ]


def array_literal(values: list, data_type: str) -> Column:
    """Encode a nested list as a single constant, since `F.lit` builds one expression per element."""
    return from_json(lit(json.dumps(values)), data_type)


def sample_slice_boundaries(
    df: DataFrame, order_cols: Sequence[str], at_most: int | None = None
) -> list[tuple[int, ...]]:
    """Return sort key boundaries that split `df` into slices of roughly equal size.

    Boundaries come from a bounded-size sample. A poor sample can cause skew but never affects
    correctness. Pass `at_most`, an upper bound on the row count, to avoid counting the rows.
    """
    row_count = at_most or df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_slices = min(max(row_count // _ROWS_PER_SLICE, 4 * parallelism), _MAX_SLICES)
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1))
    sampled = df.select(*_numeric_sort_key(df, order_cols)).sample(fraction, seed=0)
    sorted_keys = sorted(map(tuple, sampled.collect()))
    return sorted_keys[::_SAMPLES_PER_SLICE]


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    max_boundaries: int,
    is_past_boundary: Callable[[Column], Column],
) -> DataFrame:
    """Add each row's bucket index: the number of sorted boundaries it is past, up to `max_boundaries`.

    `is_past_boundary` tests the row against the boundary at a given index. The binary search uses
    one projection per step so that it stays within Spark's code generation.
    """
    bucket_index = lit(0)
    for bit in reversed(range(max(max_boundaries, 1).bit_length())):
        candidate = bucket_index + (1 << bit)
        df = df.withColumn(
            output_col,
            when(is_past_boundary(candidate - 1), candidate).otherwise(bucket_index),
        )
        bucket_index = col(output_col)
    return df


def with_slice_id(
    df: DataFrame, order_cols: Sequence[str], boundaries: list[tuple[int, ...]]
) -> DataFrame:
    """Add `SLICE_COLUMN`, the number of boundaries at or before the row's sort key."""
    boundary_arrays = [
        array_literal([boundary[i] for boundary in boundaries], "array<bigint>")
        for i in range(len(order_cols))
    ]
    *leading_keys, (last_value, last_boundary_array) = zip(
        _numeric_sort_key(df, order_cols), boundary_arrays
    )

    def is_past_boundary(index: Column) -> Column:
        condition = last_value >= get(last_boundary_array, index)
        for value, boundary_array in reversed(leading_keys):
            boundary = get(boundary_array, index)
            condition = when(value == boundary, condition).otherwise(value > boundary)
        return condition

    return with_bucket_index(df, SLICE_COLUMN, len(boundaries), is_past_boundary)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: dict[str, tuple[Callable[[Column | str], Column], Column | str]],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates per group. Each aggregate applies `F.sum`, `F.min` or `F.max` to a value.

    `df` must have a `SLICE_COLUMN` that is non-decreasing when sorted by `order_cols`.
    """
    prior_slices_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            ]
        )
        .select(
            *group_cols,
            SLICE_COLUMN,
            *[
                agg_func(name).over(prior_slices_window).alias(f"_carried_{name}")
                for name, (agg_func, _) in aggregates.items()
            ],
        )
    )
    slice_window = (
        Window.partitionBy(*group_cols, SLICE_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    local_aggs = df.withColumns(
        {
            name: agg_func(value).over(slice_window)
            for name, (agg_func, value) in aggregates.items()
        }
    )

    def merge_partials(name: str, agg_func: Callable) -> Column:
        partials = [col(name), col(f"_carried_{name}")]
        if agg_func is not F.sum:
            return {F.min: least, F.max: greatest}[agg_func](*partials)
        data_type = local_aggs.schema[name].dataType
        if isinstance(data_type, DecimalType):
            # At precision 38, Spark would reduce the scale by one to make room for the addition.
            data_type = DecimalType(37, data_type.scale)
        local_sum, prefix_sum = (
            coalesce(partial, lit(0)).cast(data_type) for partial in partials
        )
        return local_sum + prefix_sum

    return (
        local_aggs.join(prefix_aggs, [*group_cols, SLICE_COLUMN], "left")
        .withColumns(
            {
                name: merge_partials(name, agg_func)
                for name, (agg_func, _) in aggregates.items()
            }
        )
        .drop(SLICE_COLUMN, *[f"_carried_{name}" for name in aggregates])
    )


def assign_row_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    *,
    after: int = 0,
    at_most: int | None = None,
) -> tuple[DataFrame, int]:
    """Assign global row numbers starting at `after + 1`, and return the result and its row count.

    `order_cols` must form a unique sort key.
    """
    boundaries = sample_slice_boundaries(df, order_cols, at_most)
    sliced = with_slice_id(df, order_cols, boundaries)
    slice_sizes = dict(sliced.groupBy(SLICE_COLUMN).count().collect())
    offsets = list(
        accumulate(
            (slice_sizes.get(i, 0) for i in range(len(boundaries))), initial=after
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order_cols)
    )
    global_row_number = (
        get(array_literal(offsets, "array<bigint>"), SLICE_COLUMN) + local_row_number
    )
    return sliced.withColumn(output_col, global_row_number).drop(SLICE_COLUMN), sum(
        slice_sizes.values()
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number in `rank_col`.

    Spark applies the limit within each input partition before it shuffles, so a huge group
    contributes only a few rows per partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)
