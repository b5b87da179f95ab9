"""Batch reads of stored trades for multiple symbols and time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tapewire.operators.extent import Extent
from tapewire.operators.intervals import filter_trades_in_ranges
from tapewire.runtime import checkpoint_to_shared_dir
from tapewire.sources.warehouse import Warehouse


def read_ranges(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return one row per stored trade in any requested range, with the number of matching `requests`.

    Each request has a `symbol` and inclusive `from_time` and `through_time` bounds. Requests with
    nulls or reversed bounds are ignored. Only the dates and hours that overlap a request are read.
    """
    start = col("from_time")
    end = col("through_time")
    requests = checkpoint_to_shared_dir(
        requests.where(isnotnull("symbol") & (start <= end))
    )
    return filter_trades_in_ranges(
        warehouse.raw_trades.within(Extent.spanning(requests, start, end)), requests
    )
