"""Tests for maintenance jobs and recovery from interrupted partition overwrites. All messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tapewire import Dataset, Warehouse
from tapewire.operators import trade_feed
from tapewire.plans import curation, maintenance, recovery
from tapewire.plans.ingestion import ingest_trade_frames, ingest_news_responses
from tapewire.sources import feeds
from tapewire.sources.tables import Table
from tapewire.streaming import lifecycle, live
from tapewire.streaming.drill import outage
from tests.compare import assert_rows, collect_records
from tests.rows import (
    article,
    at,
    article_payload,
    trade_frame,
    news_response,
    trade_payload,
    table,
    trade,
)
from tests.test_ingestion import local, snapshot

pytestmark = pytest.mark.concurrent

NEXT_DAY = "2024-01-03 10:00"


@contextmanager
def dying_mid_swap(stored: Table) -> Iterator[None]:
    """Make the next overwrite fail after deleting the old files and before writing new ones."""

    def delete_files_and_fail(*_) -> None:
        for file in local(stored.path).glob("*=2024-01-02/**/part-*"):
            file.unlink()
        raise RuntimeError("died mid-swap")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="died mid-swap"
    ):
        patch.setattr(stored, "_write", delete_files_and_fail)
        yield


def insert_trades(spark, warehouse, *rows: dict) -> None:
    for row in rows:
        warehouse.raw_trades.insert_new(table(spark, "raw_trades", [row]), ["id"])


def test_bars_outside_lookback_survive_interrupted_overwrite(spark, warehouse):
    insert_trades(
        spark, warehouse, trade(1, "A", "01:00", 1, 1), trade(2, "A", "10:00", 2, 1)
    )
    curation.refresh_bars(warehouse, at("02:00"))
    with dying_mid_swap(warehouse.trade_summaries):
        curation.refresh_bars(warehouse, at("11:00"))
    assert_rows(warehouse.trade_summaries.read().select("vwap"), [(1,), (2,)])
    curation.refresh_bars(Warehouse(spark, warehouse.root), at("11:00"))
    assert_rows(
        spark.read.parquet(warehouse.trade_summaries.path).select("vwap"), [(1,), (2,)]
    )


def test_archives_survive_interrupted_overwrite(spark, warehouse):
    def ingest_trades(*prices: int) -> None:
        frames = [
            trade_frame(seq, "10:00", trade_payload("A", "10:00", price, 1))
            for seq, price in enumerate(prices)
        ]
        ingest_trade_frames(warehouse, table(spark, "trade_frames", frames))

    def ingest_poll(seq: int) -> None:
        response = news_response(seq, f"1{seq}:00", "A", article_payload(seq))
        ingest_news_responses(warehouse, table(spark, "news_responses", [response]))

    ingest_trades(1, 2)
    with dying_mid_swap(warehouse.trade_archive):
        ingest_trades(3)
    ingest_trades(3)
    assert_rows(
        spark.read.parquet(warehouse.trade_archive.path).select("price"),
        [(3.0,), (2.0,)],
    )

    ingest_poll(1)
    with dying_mid_swap(warehouse.news_archive._table):
        ingest_poll(2)
    ingest_poll(2)
    assert_rows(
        spark.read.json(f"{warehouse.root}/archive/news").select("article_id"),
        [(1,), (2,)],
    )


def test_compaction_rewrites_only_past_partitions_with_new_rows(spark, warehouse):
    raw_table = warehouse.raw_trades
    insert_trades(
        spark,
        warehouse,
        *[trade(n, "A", time, n, 1) for n, time in enumerate(["10:00", NEXT_DAY] * 2)],
    )
    expected_rows = [
        tuple(row.values())
        for row in collect_records(raw_table.read().drop("compaction"))
    ]
    with dying_mid_swap(raw_table):
        maintenance.compact_raw_trades(warehouse, at(NEXT_DAY))
    assert maintenance.compact_raw_trades(warehouse, at(NEXT_DAY)) == []
    assert [len(raw_table.file_sizes(day)) for day in ("2024-01-02", "2024-01-03")] == [
        1,
        2,
    ]
    assert_rows(raw_table.read().drop("compaction"), expected_rows)

    assert maintenance.compact_raw_trades(
        warehouse, at("2024-01-04 00:00"), file_bytes=1
    ) == ["2024-01-03"]
    assert len(raw_table.file_sizes("2024-01-03")) <= 2
    insert_trades(spark, warehouse, trade(9, "LATE", "09:00", 1, 1))
    assert maintenance.compact_raw_trades(warehouse, at("2024-01-04 00:00")) == [
        "2024-01-02"
    ]
    assert raw_table.read().count() == 5


def test_existing_and_new_streams_count_compacted_rows_once(spark, warehouse):
    def drain_and_get_count(table_name: str, column: str) -> int:
        lifecycle.drain(live.follow(warehouse, table_name))
        return live.get_live_table(warehouse, table_name).read().first()[column]

    insert_trades(spark, warehouse, trade(1, "A", "10:00", 1, 1))
    assert drain_and_get_count("bars", "trade_count") == 1
    insert_trades(spark, warehouse, trade(2, "A", "10:01", 1, 1))
    assert maintenance.compact_raw_trades(warehouse, at(NEXT_DAY)) == []
    assert drain_and_get_count("bars", "trade_count") == 2
    assert maintenance.compact_raw_trades(warehouse, at(NEXT_DAY)) == ["2024-01-02"]
    insert_trades(spark, warehouse, trade(3, "A", "10:02", 1, 1))
    assert (
        drain_and_get_count("bars", "trade_count")
        == drain_and_get_count("prices", "day_trades")
        == 3
    )


def test_quarantine_recovery_can_be_retried_after_failure(spark, warehouse):
    trades = [
        trade_payload(symbol, "10:00", 1, 1)
        for symbol in ("A", " a", "b ", "B", "C", "  ")
    ]
    trades.append(trade_payload("b", "10:00", 2, 1) | {"t": 5.0})
    frames = [trade_frame(1, "10:00", *trades), trade_frame(2, "10:00", text="{")]
    ingest_trade_frames(
        warehouse,
        table(spark, "trade_frames", frames),
        feeds.create_watchlist(spark, ["A"]),
    )

    def recover():
        return maintenance.recover_quarantine(
            warehouse, feeds.create_watchlist(spark, ["A", "B"]), trade_feed.tidied
        )

    with outage(warehouse, "trade_archive"), pytest.raises(ConnectionError):
        recover()
    outcomes_df = (
        recover().where("outcome <> 'rejected'").select("pos", "outcome", "symbol")
    )
    assert_rows(
        outcomes_df,
        [(1, "duplicate", "A"), (2, "recovered", "B"), (3, "duplicate", "B")],
    )
    assert_rows(recover().select("outcome"), [("rejected",)] * 4)
    assert_rows(
        warehouse.raw_trades.read().select("id", "symbol"), [(1, "A"), (2, "B")]
    )
    assert_rows(warehouse.trade_archive.read().select("pos"), [(0,), (1,), (2,), (3,)])
    assert_rows(
        warehouse.trade_quarantine.read().select("pos", "reason"),
        [
            (4, "untracked"),
            (5, "missing_symbol"),
            (6, "bad_time"),
            (-1, "unreadable_frame"),
        ],
    )


def test_restores_raw_tables_from_backfilled_archives(spark):
    news_rows = [
        article(
            1,
            "A",
            "10:00",
            "née",
            raw_json='{"id": 9, "image": "kept"}',
            summary=None,
            source="wire",
        ),
        article(2, "a/b", "10:00", raw_json="{cut off"),
    ]
    news_df = table(spark, "raw_news", news_rows)
    trades_df = table(spark, "raw_trades", [trade(7, "A", "10:00", "1.2345", 1)])
    warehouse = Warehouse.scratch(spark, trades=trades_df, news=news_df)
    restored_warehouse = Warehouse.scratch(spark)
    maintenance.backfill_archives(warehouse)
    recovery.restore_trades(restored_warehouse, warehouse.trade_archive.read())
    recovery.restore_news(
        restored_warehouse,
        warehouse.news_archive.read(),
        feeds.create_watchlist(spark, ["A"]),
    )
    for raw_table, expected_df in zip(
        restored_warehouse.raw_tables,
        (trades_df.drop("id"), news_df.drop("id", "raw_json", "ingested_at")),
    ):
        assert_rows(
            raw_table.read().select(*expected_df.columns),
            [tuple(row.values()) for row in collect_records(expected_df)],
        )
    assert (
        json.loads(
            restored_warehouse.raw_news.read().where("article_id = 1").first().raw_json
        )["image"]
        == "kept"
    )


def test_archive_backfill_is_idempotent(spark, exports):
    dataset = Dataset(spark, exports["awkward"])
    archives = {
        "archived_trades": dataset.archived_trades,
        "archived_news": dataset.archived_news,
    }
    warehouse = Warehouse.scratch(
        spark, trades=dataset.trades, news=dataset.news, **archives
    )
    snapshots = []
    for _ in range(2):
        maintenance.backfill_archives(warehouse)
        snapshots.append(snapshot(warehouse.trade_archive, warehouse.news_archive))
    assert snapshots[0] == snapshots[1]
    assert warehouse.trade_archive.read().select("seq").distinct().count() == len(
        snapshots[0][0]
    )
