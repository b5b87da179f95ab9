"""Deduplication within a batch and against existing records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from tapewire import runtime
from tapewire.operators.ordered import top_n_per_group


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Rows are partially deduplicated before the shuffle, even for skewed keys."""
    return top_n_per_group(df, key_cols, order_by, 1, "_place").drop("_place")


def get_new_records(
    batch: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Return the first row for each key in `batch` that isn't in `existing`.

    `row_count` is the size of the batch. A small batch's keys are broadcast to prefilter
    `existing`, so that only its matching keys are shuffled.
    """
    existing_keys = existing.select(*key_cols)
    if row_count <= runtime.BROADCAST_ROWS:
        existing_keys = existing_keys.join(
            broadcast(batch.select(*key_cols)), list(key_cols), "left_semi"
        )
    return deduplicate_by_key(batch, key_cols, order_by).join(
        existing_keys, list(key_cols), "left_anti"
    )
