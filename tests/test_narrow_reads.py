"""Tests that recurring jobs read only the data their batch touches, regardless of history size."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds

from tapewire.operators import event_windows
from tapewire.operators.extent import Extent
from tapewire.plans.ranges import read_ranges
from tapewire.queries import curation
from tests.compare import assert_rows
from tests.rows import article, at, table, trade
from tests.test_scaling import get_physical_plan

pytestmark = pytest.mark.concurrent

START = at("2024-01-01 00:00")


def hour(offset: float):
    return START + timedelta(hours=offset)


def populated_trades(spark, warehouse):
    """Populate and return the raw trades table with six days of hourly trades for two symbols."""
    rows = [
        trade(2 * n + k, symbol, hour(n), 1, 1)
        for n in range(144)
        for k, symbol in enumerate(["A", "B'"])
    ]
    warehouse.raw_trades.append(table(spark, "raw_trades", rows))
    return warehouse.raw_trades


def get_scanned_days(df: DataFrame) -> set[int]:
    return {int(path.split("/")[-2][-2:]) for path in df.inputFiles()}


def test_late_trade_or_article_does_not_scan_intervening_hours(spark, warehouse):
    raw_trades = populated_trades(spark, warehouse)
    batch_df = table(
        spark,
        "raw_trades",
        [trade(1, "B'", hour(10), 1, 1), trade(2, "A", hour(82), 1, 1)],
    )
    news_df = table(
        spark, "raw_news", [article(1, "B'", hour(9.5)), article(2, "A", hour(81.5))]
    )
    for extent in (
        Extent.of(batch_df, "trade_timestamp"),
        event_windows.get_required_trade_extent(news_df),
    ):
        result_df = raw_trades.within(extent)
        assert get_scanned_days(result_df) == {
            1,
            4,
        } and "PushedFilters: [Or(And(" in get_physical_plan(result_df)
        assert_rows(
            result_df.select("symbol", "trade_timestamp"),
            [("B'", hour(10)), ("A", hour(82))],
        )
    assert raw_trades.insert_new(batch_df, ["id"]) == 0


def test_many_ranges_are_pushed_down_and_return_only_matching_rows(spark, warehouse):
    expected = [("B'" if n % 2 else "A", hour(n)) for n in range(0, 144, 5)]
    batch_df = table(
        spark, "raw_trades", [trade(0, symbol, time, 1, 1) for symbol, time in expected]
    )
    result_df = populated_trades(spark, warehouse).within(
        Extent.of(batch_df, "trade_timestamp")
    )
    assert "PushedFilters: [Or(And(" in get_physical_plan(result_df)
    assert_rows(result_df.select("symbol", "trade_timestamp"), expected)


def test_sparse_timestamps_produce_bounded_filter_covering_all_rows(spark):
    df = spark.range(20_000).select(
        (col("id") % 50).cast("string").alias("symbol"),
        timestamp_seconds(col("id") ** 2.5).alias("time"),
    )
    extent = Extent.of(df, "time")
    assert (
        len(extent.ranges) < 50
        and df.where(extent.covers("time")).count() == extent.rows == 20_000
    )


def test_ingestion_health_pushes_down_filter(spark, exports):
    plan = get_physical_plan(curation.ingestion_health(spark, exports["awkward"]))
    assert "GreaterThanOrEqual(ingested_at" in plan


def test_overlapping_requests_are_counted_without_duplicating_rows(spark, warehouse):
    populated_trades(spark, warehouse)
    ranges = [
        ("A", 1, 3),
        ("A", 3, 4),
        ("A", 3, 3),
        ("A", 3, 3),
        ("B'", 120, 120.5),
        ("a", 1, 3),
        ("A", 60, 50),
    ]
    rows = [
        trade(0, symbol, hour(start), 1, 1, stored=hour(end))
        for symbol, start, end in ranges
    ]
    requests_df = table(spark, "raw_trades", rows).select(
        "symbol", "trade_timestamp", "ingested_at"
    )
    result_df = read_ranges(
        warehouse, requests_df.toDF("symbol", "from_time", "through_time")
    )
    assert get_scanned_days(result_df) == {1, 6}
    assert_rows(
        result_df.select("id", "requests"), [(2, 1), (4, 1), (6, 4), (8, 1), (241, 1)]
    )
