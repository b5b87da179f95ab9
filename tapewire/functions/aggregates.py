"""Aggregate expressions over trades and articles, shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    max_by,
    min_by,
    shiftright,
    sort_array,
    struct,
    unix_micros,
)

# Sort key for exchange order. The id follows arrival order and breaks timestamp ties.
TRADE_ORDER = ("trade_timestamp", "id")


def sortable_trade(order_by: Sequence[str] = TRADE_ORDER) -> Column:
    """Build a struct of sort key and price, so that `min` gives the open and `max` the close."""
    return struct(*order_by, "price")


def first_and_last_trade(
    order_by: Sequence[str] | None = None,
) -> tuple[Column, Column]:
    """Return the timestamp and price of a group's first and last trade in exchange order.

    By default, timestamp and id are packed into one numeric key so Spark can use hash aggregation.
    With `order_by`, the results are full `sortable_trade` structs. These can be merged with later
    results that have the same timestamp, but force a sort-based aggregation.
    """
    if order_by:
        return F.min(sortable_trade(order_by)), F.max(sortable_trade(order_by))
    sort_key = unix_micros("trade_timestamp") * lit(Decimal(2**64)) + col("id")
    return tuple(
        struct(
            agg_fn("trade_timestamp").alias("trade_timestamp"),
            agg_by_fn("price", sort_key).alias("price"),
        )
        for agg_fn, agg_by_fn in ((F.min, min_by), (F.max, max_by))
    )


def sortable_headline() -> Column:
    """Build a struct of sort key and headline, so that `max` gives the latest headline."""
    return struct("published_at", "article_id", "headline")


def trade_sums() -> list[Column]:
    """Return `trade_count`, `volume` and `notional`, the exact, additive aggregates for a VWAP."""
    return [
        count("*").alias("trade_count"),
        F.sum("volume").alias("volume"),
        F.sum(col("price") * col("volume")).alias("notional"),
    ]


def price_extremes() -> list[Column]:
    return [F.max("price").alias("high_price"), F.min("price").alias("low_price")]


def merged_extremes() -> list[Column]:
    return [
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name and returning 0 for empty or all-null input."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]


def twice_median(values: Column) -> Column:
    """Return twice a nonempty array's median by summing its two middle values (exact for decimals)."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return get(sorted_values, shiftright(size - 1, 1)) + get(
        sorted_values, shiftright(size, 1)
    )
