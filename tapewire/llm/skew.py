"""Join rows to per-key aggregates without sending all rows of a hot key to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def _reset_partitioning(df: DataFrame, join_key: str) -> DataFrame:
    """Apply a no-op to `join_key` so the planner no longer treats the rows as partitioned by it."""
    return df.withColumn(join_key, greatest(join_key, join_key))


def skew_aware_join(
    df: DataFrame, summary: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a `summary` with one row per `join_key`, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides were shuffled for it and nothing
    relies on its output partitioning. An aggregate on the same key before or after the join would
    violate one of these conditions.
    """
    return _reset_partitioning(
        df.join(_reset_partitioning(summary, join_key), join_key, how), join_key
    )
