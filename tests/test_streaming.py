"""Tests for streaming with redelivery, varying batch sizes and wall-clock time."""

from __future__ import annotations
from threading import Event

import pytest

from tapewire import Dataset
from tapewire.sources import feeds
from tapewire.streaming import drill, ingestion, lifecycle, live
from tests.compare import assert_rows
from tests.rows import article, at, trade_frame, trade_payload, table, trade


@pytest.mark.concurrent
def test_simulated_outages_fail_each_sink_once(spark, exports, warehouse):
    failed_sinks = drill.ingest_with_simulated_outages(
        warehouse, Dataset(spark, exports["awkward"]).frames, batches=2
    )
    assert failed_sinks == ["raw_trades", "trade_archive"]


def test_shutdown_flushes_pending_input(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landed")
    stop_event = Event()
    table(
        spark,
        "trade_frames",
        [trade_frame(1, "10:00", trade_payload("A", "10:00", 1, 1))],
    ).write.json(landing_dir)
    stop_event.set()
    lifecycle.run_until_stopped(
        ingestion.ingest_trades(
            feeds.read_frame_stream(spark, landing_dir, "json"), warehouse
        ),
        3600,
        stop_event,
    )
    assert_rows(
        warehouse.raw_trades.read().select("id", "ingested_at"), [(1, at("10:01"))]
    )
    assert not spark.streams.active


@pytest.mark.concurrent
def test_restored_trade_merges_two_uptime_sessions(spark, warehouse):
    for trade_id, time in enumerate(["23:50", "2024-01-03 00:06", "23:58", "23:45"]):
        warehouse.raw_trades.insert_new(
            table(spark, "raw_trades", [trade(trade_id, "A", time, 1, 1)]), ["id"]
        )
        lifecycle.drain(live.follow(warehouse, "uptime"))
    sessions_df = (
        live.get_live_table(warehouse, "uptime")
        .read()
        .select("first_ingested", "last_ingested", "trade_count")
    )
    assert_rows(sessions_df, [(at("23:45"), at("2024-01-03 00:06"), 4)])


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("bars", ["open_price", "close_price"], [(10, 11)]),
        ("prices", ["last_price", "day_trades"], [(11, 2)]),
        ("windows", ["article_id", "price_change_pct"], [(1, 10), (2, None)]),
        ("company_days", ["trade_count", "top_headlines"], [(2, ["second", "first"])]),
        ("alerts", ["news_count", "price_range_pct"], [(2, 10)] * 4),
        ("feed_health", ["trade_count", "is_due"], [(1, True), (2, True), (1, False)]),
        ("uptime", ["trade_count", "last_ingested"], [(2, at("10:09"))]),
    ],
)
def test_live_tables_reflect_warehouse_inserts(
    spark, warehouse, name, columns, expected
):
    batches = [
        (trade(1, "A", "10:02", 11, 1), article(1, "A", "10:01", "first")),
        (
            trade(2, "A", "10:00", 10, 1, stored="10:09"),
            article(2, "A", "10:08", "second"),
        ),
    ]
    for new_trade, new_article in batches:
        warehouse.raw_trades.insert_new(table(spark, "raw_trades", [new_trade]), ["id"])
        warehouse.raw_news.insert_new(table(spark, "raw_news", [new_article]), ["id"])
        lifecycle.drain(live.follow(warehouse, name))
    assert_rows(live.get_live_table(warehouse, name).read().select(*columns), expected)
