"""Tests for ingestion and recovery on small feeds. All messages, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal as D
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PythonException

from tapewire import Dataset, Settings, Warehouse
from tapewire.operators import trade_feed
from tapewire.plans import recovery
from tapewire.plans.ingestion import ingest_trade_frames, ingest_news_responses
from tapewire.sources import feeds
from tapewire.streaming.drill import outage
from tests.compare import assert_rows, collect_records
from tests.rows import (
    at,
    article_payload,
    trade_frame,
    news_response,
    trade_payload,
    table,
    trade,
)

pytestmark = pytest.mark.concurrent

FRAMES = [
    trade_frame(
        1,
        "10:00:10",
        trade_payload("A", "10:00", 1.00001, 5, c=["first"]),
        trade_payload("A", "10:00", "x", 5),
    ),
    trade_frame(
        2,
        "10:01:00",
        trade_payload("A", "10:00", 1.00002, 5, c=["again"]),
        trade_payload("B", "10:00", "1.5", 0),
    ),
    trade_frame(3, "10:01:30", text='{"type":"trade","data":[{"s":'),
    trade_frame(
        4,
        "2024-01-03 09:00",
        trade_payload("A", "09:00", 2, 1, c=None),
        trade_payload("ELEVENCHARS", "09:00", 2, 1),
    ),
]
POLLS = [
    news_response(
        1,
        "10:30",
        "A",
        article_payload(7, "née 📈", odd=[1]),
        article_payload(8, ""),
        article_payload(0, summary=None),
    ),
    news_response(2, "10:30", "B", article_payload(7), article_payload(8, "hidden")),
    news_response(
        3,
        "11:00",
        "A",
        article_payload(7, "edited", "2024-01-01 10:00"),
        article_payload(8, "second try"),
    ),
]


def local(path: str) -> Path:
    return Path(urlparse(path).path)


def snapshot(*tables) -> list[list[str]]:
    return [
        sorted(map(repr, collect_records(source_table.read().drop("created_at"))))
        for source_table in tables
    ]


def test_frames_are_routed_to_raw_table_archive_and_quarantine(spark):
    existing_trades_df = table(spark, "raw_trades", [trade(40, "Z", "08:00", 1, 1)])
    warehouse = Warehouse.scratch(spark, trades=existing_trades_df)
    ingest_trade_frames(warehouse, table(spark, "trade_frames", FRAMES))
    assert_rows(
        warehouse.raw_trades.added().select(
            "id", "symbol", "price", "conditions", "ingested_at"
        ),
        [
            (41, "A", 1, ["first"], at("10:01")),
            (42, "B", D("1.5"), [], at("10:02")),
            (43, "A", 2, None, at("2024-01-03 09:01")),
        ],
    )
    assert_rows(
        warehouse.trade_archive.read().select("price", "ingest_date"),
        [(price, date(2024, 1, 2)) for price in (1.00001, 1.00002, 1.5)]
        + [(2.0, date(2024, 1, 3))] * 2,
    )
    assert_rows(
        warehouse.trade_quarantine.read().select("seq", "pos", "reason"),
        [(1, 1, "bad_price"), (3, -1, "unreadable_frame"), (4, 1, "symbol_too_long")],
    )


@pytest.mark.parametrize(
    ("broken", "other", "rows"),
    [("raw_trades", "trade_archive", 5), ("trade_archive", "raw_trades", 3)],
)
def test_sink_failure_is_isolated_and_retry_adds_no_duplicates(
    spark, warehouse, broken, other, rows
):
    frames_df = table(spark, "trade_frames", FRAMES)
    with outage(warehouse, broken), pytest.raises(ConnectionError):
        ingest_trade_frames(warehouse, frames_df)
    assert (
        getattr(warehouse, broken).read().count(),
        getattr(warehouse, other).read().count(),
    ) == (0, rows)
    ingest_trade_frames(warehouse, frames_df)
    sinks = (warehouse.raw_trades, warehouse.trade_archive, warehouse.trade_quarantine)
    assert [sink.read().count() for sink in sinks] == [3, 5, 3]


def test_batch_without_trades_writes_nothing(spark, warehouse):
    ingest_trade_frames(
        warehouse,
        table(spark, "trade_frames", [trade_frame(1, "10:00", text='{"type":"ping"}')]),
    )
    assert not local(warehouse.root).exists()


def test_overwriting_flush_preserves_other_flushes(spark, warehouse):
    def archive_frames(*frames):
        parsed_df = trade_feed.parse_frames(table(spark, "trade_frames", list(frames)))
        warehouse.trade_archive.record(
            trade_feed.get_well_formed_trades(parsed_df, Settings().flush_interval)
        )
        return set(local(warehouse.trade_archive.path).rglob("*.parquet"))

    first_files = archive_frames(
        trade_frame(1, "10:00", trade_payload("A", "10:00", 1, 1))
    )
    assert (
        archive_frames(trade_frame(2, "10:01", trade_payload("A", "10:01", 2, 1)))
        > first_files
    )
    archive_frames(trade_frame(1, "10:00", trade_payload("A", "10:00", 3, 1)))
    assert_rows(
        warehouse.trade_archive.read().select("seq", "price"), [(1, 3.0), (2, 2.0)]
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"type":"trade","data":[NaN]}',
        '{"type":"ping",}',
        '{"type":"ping"},1',
        '{"type":"ping"}] x',
    ],
)
def test_malformed_json_is_rejected(spark, text):
    parsed_df = trade_feed.parse_frames(
        table(spark, "trade_frames", [trade_frame(1, "10:00", text=text)])
    )
    assert_rows(
        trade_feed.rejects(parsed_df).select("reason", "payload"),
        [("unreadable_frame", text)],
    )


def test_news_ingestion_keeps_first_version_and_archives_latest(spark, warehouse):
    ingest_news_responses(warehouse, table(spark, "news_responses", POLLS))
    assert_rows(
        warehouse.raw_news.read().select(
            "id", "article_id", "symbol", "headline", "summary", "ingested_at"
        ),
        [
            (1, 7, "A", "née 📈", "", at("10:30")),
            (2, 0, "A", "news", None, at("10:30")),
            (3, 8, "A", "second try", "", at("11:00")),
        ],
    )
    payloads_by_key = {
        row["object_key"]: json.loads(row["body"])
        for row in collect_records(warehouse.news_archive.read())
    }
    assert payloads_by_key["raw/news/2024-01-02/A/7.json"] == article_payload(
        7, "edited", "2024-01-01 10:00", _symbol="A"
    )
    assert len(payloads_by_key) == 3
    assert_rows(
        warehouse.news_quarantine.read().select(
            "article_id", "reason", "hidden_copies", "payload"
        ),
        [(8, "missing_headline", 1, json.dumps(article_payload(8, "")))],
    )


def test_incremental_polls_with_retry_match_single_batch(spark, warehouse):
    def snapshot_news_tables(target):
        return snapshot(target.raw_news, target.news_archive, target.news_quarantine)

    batch_warehouse = Warehouse.scratch(spark)
    ingest_news_responses(batch_warehouse, table(spark, "news_responses", POLLS))
    ingest_news_responses(warehouse, table(spark, "news_responses", POLLS[:2]))
    files = local(warehouse.root).glob(
        "archive/news/ingest_date=2024-01-02/symbol=A/*.json"
    )
    assert "née 📈" in "".join(file.read_text("utf-8") for file in files)
    for poll in (POLLS[2:], POLLS[:2]):
        ingest_news_responses(
            Warehouse(spark, warehouse.root), table(spark, "news_responses", poll)
        )
    assert snapshot_news_tables(warehouse) == snapshot_news_tables(batch_warehouse)


def test_rebuilds_warehouse_from_archives(spark, warehouse):
    def snapshot_aggregates(target):
        return snapshot(target.trade_summaries, target.company_events)

    def snapshot_raw_and_windows(target):
        return snapshot(target.raw_trades, target.raw_news, target.news_trade_windows)

    watchlist = feeds.create_watchlist(spark, ["A", "B"])
    feed_dfs = table(spark, "trade_frames", FRAMES), table(
        spark, "news_responses", POLLS[:2]
    )
    assert (
        recovery.build_from_feeds(warehouse, *feed_dfs, watchlist).first().checks_passed
    )
    initial_snapshot = snapshot_aggregates(warehouse), snapshot_raw_and_windows(
        warehouse
    )
    recovery.build_from_feeds(warehouse, *feed_dfs, watchlist)
    assert (
        snapshot_aggregates(warehouse),
        snapshot_raw_and_windows(warehouse),
    ) == initial_snapshot

    archive_dfs = warehouse.trade_archive.read(), warehouse.news_archive.read()
    rebuilt_warehouse = Warehouse.scratch(spark)
    single_day_warehouse = Warehouse.scratch(spark)
    recovery.replay_archives(
        rebuilt_warehouse, *archive_dfs, watchlist, Settings(pre_minutes=60)
    )
    assert snapshot_aggregates(rebuilt_warehouse) == snapshot_aggregates(warehouse)
    assert_rows(
        rebuilt_warehouse.news_trade_windows.read().select(
            "pre_window_minutes", "pre_trade_count"
        ),
        [(60, 1)] * 2,
    )
    recovery.replay_archives(
        single_day_warehouse, *archive_dfs, watchlist, dates=[date(2024, 1, 3)]
    )
    assert (
        single_day_warehouse.raw_trades.read().count(),
        single_day_warehouse.raw_news.read().count(),
    ) == (1, 0)


def test_restore_and_compaction_are_idempotent(spark, exports):
    dataset = Dataset(spark, exports["awkward"])
    warehouse = Warehouse.scratch(spark, trades=dataset.trades, news=dataset.news)
    tables = (
        warehouse.raw_trades,
        warehouse.raw_news,
        warehouse.trade_archive_quarantine,
        warehouse.news_archive_quarantine,
        warehouse.compact_trade_archive,
    )
    snapshots = []
    for _ in range(2):
        recovery.restore_trades(warehouse, dataset.archived_trades)
        recovery.restore_news(warehouse, dataset.archived_news, dataset.watchlist)
        recovery.compact_trade_archive(warehouse, dataset.archived_trades)
        snapshots.append(snapshot(*tables))
    assert snapshots[0] == snapshots[1] and all(snapshots[0])
    for raw_table in tables[:2]:
        assert (
            raw_table.read().select("id").distinct().count() == raw_table.read().count()
        )


def test_poll_requests_each_symbol_with_two_day_lookback(spark):
    responses_df = feeds.poll_news(
        feeds.create_watchlist(spark, ["B", "A"]),
        lambda *request: " ".join(map(str, request)),
        at("00:30"),
    )
    assert [row.value for row in responses_df.orderBy("seq").collect()] == [
        "B 2023-12-31 2024-01-02",
        "A 2023-12-31 2024-01-02",
    ]


def test_poll_propagates_request_failure(spark):
    def raise_connection_error(*request):
        raise ConnectionError("refused")

    with pytest.raises(PythonException, match="refused"):
        feeds.poll_news(
            feeds.create_watchlist(spark, ["A"]), raise_connection_error, at("00:30")
        ).collect()


def test_high_precision_amounts_are_rounded_from_nearest_double(spark, warehouse):
    volumes = ["12345678901234.5678", "12345678901234.5679", "99999999999999.9999"]
    trades = [trade_payload("A", "10:00", 1, volume) for volume in volumes]
    ingest_trade_frames(
        warehouse, table(spark, "trade_frames", [trade_frame(1, "10:00", *trades)])
    )
    assert_rows(
        warehouse.raw_trades.read().select("volume"), [(D("12345678901234.5680"),)]
    )
    assert_rows(
        warehouse.trade_quarantine.read().select("pos", "reason"), [(2, "out_of_range")]
    )


def test_article_dated_after_year_9999_is_quarantined(spark, warehouse):
    max_epoch_seconds = 253_402_300_799
    articles = [
        article_payload(1, datetime=max_epoch_seconds),
        article_payload(2, datetime=max_epoch_seconds + 1),
    ]
    ingest_news_responses(
        warehouse,
        table(spark, "news_responses", [news_response(1, "10:30", "A", *articles)]),
    )
    assert_rows(
        warehouse.raw_news.read().select("published_at"), [(at("9999-12-31 23:59:59"),)]
    )
    assert_rows(
        warehouse.news_quarantine.read().select("article_id", "reason"),
        [(2, "bad_time")],
    )


def test_reingesting_unchanged_flush_does_not_rewrite_files(spark, warehouse):
    def ingest_and_list_files(frames: list[dict]) -> set[Path]:
        ingest_trade_frames(warehouse, table(spark, "trade_frames", frames))
        return set(local(warehouse.trade_archive.path).rglob("*.parquet"))

    assert (
        ingest_and_list_files(FRAMES[:1])
        < (archive_files := ingest_and_list_files(FRAMES[:2]))
        == ingest_and_list_files(FRAMES[:2])
    )
    assert len(archive_files) == 2 and warehouse.trade_archive.read().count() == 3
