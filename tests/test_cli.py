"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json
import sys
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import cloudpickle

from tapewire import Warehouse
from tapewire.cli import main
from tapewire.queries.catalog import parse_options, discover_queries
from tapewire.streaming.live import get_live_table
from tests.compare import assert_rows
from tests.rows import (
    at,
    article_payload,
    trade_frame,
    news_response,
    trade_payload,
    table,
    trade,
    write_export,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def vendor(symbol, first_date, last_date) -> str:
    """Return a stub news vendor response containing one article."""
    return json.dumps(
        [{"id": 2, "headline": f"polled {last_date}", "datetime": 1704189660}]
    )


def test_ingest_curate_check_and_replay(spark, tmp_path, monkeypatch, capsys):
    frames_path, responses_path, root, replay_root = (
        str(tmp_path / name) for name in ("frames", "responses", "root", "copy")
    )
    trades = [
        trade_payload("A", "09:58", 10, 1),
        trade_payload("A", "10:08", 11, 3),
        trade_payload("UNLISTED", "10:00", 1, 1),
    ]
    table(spark, "trade_frames", [trade_frame(1, "10:09", *trades)]).write.parquet(
        frames_path
    )
    table(
        spark,
        "news_responses",
        [news_response(1, "10:05", "A", article_payload(1, "landed"))],
    ).write.parquet(responses_path)
    monkeypatch.setenv("TRADE_SYMBOLS", "A")
    as_of_args = ["--as-of", "2024-01-02T10:30"]

    main(["ingest-trades", root, "--frames", frames_path, "--once"], spark)
    main(["ingest-news", root, "--responses", responses_path], spark)
    assert Warehouse(spark, root).raw_news.read().count() == 1
    main(
        [
            "ingest-news",
            root,
            "--responses",
            responses_path,
            "--poll",
            "2024-01-02T10:05",
        ],
        spark,
    )
    main(["poll-news", root, "--fetch", f"{__name__}:vendor", *as_of_args], spark)
    main(["curate", root, *as_of_args], spark)
    main(["health", root, *as_of_args], spark)
    assert "is_stale" in capsys.readouterr().out
    main(
        ["sql", root, "SELECT symbol, COUNT(*) AS n FROM raw_trades GROUP BY symbol"],
        spark,
    )
    assert "|A     |2  |" in capsys.readouterr().out
    company_events_df = Warehouse(spark, root).company_events.read()
    assert_rows(
        company_events_df.select("symbol", "trade_count", "top_headlines"),
        [("A", 2, ["polled 2024-01-02", "landed"])],
    )

    main(["follow", root, "--table", "prices", "--once"], spark)
    new_frames_df = table(
        spark,
        "trade_frames",
        [trade_frame(2, "10:40", trade_payload("A", "10:39", 12, 1))],
    )
    new_frames_df.write.parquet(frames_path, "append")
    main(["ingest-trades", root, "--frames", frames_path, "--once"], spark)
    main(["follow", root, "--table", "prices", "--once"], spark)
    assert_rows(
        get_live_table(Warehouse(spark, root), "prices")
        .read()
        .select("last_price", "day_trades"),
        [(12, 3)],
    )

    main(
        ["replay", replay_root, "--from-warehouse", root, "--post-minutes", "7"], spark
    )
    windows_df = Warehouse(spark, replay_root).news_trade_windows.read()
    assert_rows(
        windows_df.select("post_window_minutes", "price_change_pct"),
        [(7, None), (7, 10)],
    )


@pytest.mark.concurrent
def test_build_and_maintenance_commands(spark, tmp_path):
    frames_path, responses_path, labels_path, root = (
        str(tmp_path / name) for name in ("frames", "polls", "labels", "root")
    )
    table(
        spark,
        "trade_frames",
        [trade_frame(1, "10:01", trade_payload("AAPL", "10:00", 10, 1))],
    ).write.json(frames_path)
    table(
        spark, "news_responses", [news_response(1, "10:05", "AAPL", article_payload(1))]
    ).write.json(responses_path)
    table(
        spark, "news_labels", [{"article_id": 1, "sentiment": "positive"}]
    ).write.parquet(labels_path)
    main(
        [
            "build",
            root,
            "--frames",
            frames_path,
            "--responses",
            responses_path,
            "--format",
            "json",
        ],
        spark,
    )

    late_frame = trade_frame(
        2, "2024-01-09 10:00", trade_payload("AAPL", "10:02", 20, 1)
    )
    table(spark, "trade_frames", [late_frame]).write.json(frames_path, "append")
    main(
        [
            "ingest-trades",
            root,
            "--frames",
            frames_path,
            "--format=json",
            "--max-bytes=65536",
            "--once",
        ],
        spark,
    )
    main(["absorb-late", root, "--since", "2024-01-03"], spark)
    main(["repair-windows", root], spark)
    main(["compact", root, "--dates", "2024-01-02"], spark)
    for command in (
        "compact-raw",
        "recover-quarantine",
        "backfill-archives",
        "audit-archive",
    ):
        main([command, root], spark)
    request = {
        "symbol": "AAPL",
        "from_time": "2024-01-02T10:01:00Z",
        "through_time": "2024-01-02T10:02:00Z",
    }
    (requests_path := tmp_path / "requests.json").write_text(json.dumps(request))
    main(
        [
            "read-ranges",
            root,
            f"--requests={requests_path}",
            "--format=json",
            f"--output={root}/found",
        ],
        spark,
    )
    assert_rows(
        spark.read.parquet(f"{root}/found").select("price", "requests"), [(20, 1)]
    )
    main(
        ["sentiment", root, "--model", f"{root}/model", "--labels", labels_path], spark
    )

    warehouse = Warehouse(spark, root)
    assert_rows(warehouse.sql("SELECT vwap FROM trade_summaries"), [(15,)])
    assert_rows(warehouse.sql("SELECT post_vwap FROM news_trade_windows"), [(15,)])
    assert_rows(warehouse.sql("SELECT sentiment FROM news_sentiment"), [("positive",)])
    assert_rows(
        warehouse.compact_trade_archive.read()
        .groupBy("trade_date")
        .count()
        .select("count"),
        [(2,)],
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8")
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in query_docs
    ] == []


@pytest.mark.concurrent
def test_query_writes_to_output_path(spark, exports, tmp_path):
    output_path = str(tmp_path / "counts")
    main(
        [
            "query",
            "trade_counts_by_symbol",
            exports["awkward"],
            "--output",
            output_path,
        ],
        spark,
    )
    assert (
        spark.read.parquet(output_path).where("symbol = 'FLAT'").first().trade_count
        == 20
    )


@pytest.mark.concurrent
def test_query_accepts_run_times_and_bar_width(spark, tmp_path):
    rows = [
        trade(1, "A", "10:01", 1, 1),
        trade(2, "A", "10:20", 1, 1),
        trade(3, "A", "11:01", 1, 1),
    ]
    export_path = write_export(tmp_path, raw_trades=rows)
    output_path = str(tmp_path / "bars")
    options = ["--set", "runs=2024-01-02T10:10,2024-01-02T11:00", "--bar-minutes", "30"]
    main(
        ["query", "trade_summaries", export_path, "--output", output_path, *options],
        spark,
    )
    assert_rows(
        spark.read.parquet(output_path).select("window_end", "trade_count"),
        [(at("10:30"), 2)],
    )
    with pytest.raises(ValueError, match="no option 'limit'"):
        main(["query", "trade_summaries", export_path, "--set", "limit=3"], spark)


def test_options_are_parsed_by_type():
    queries = discover_queries()
    assert parse_options(queries["window_width_sweep"], ["widths=5:15,30:60"]) == {
        "widths": [(5, 15), (30, 60)]
    }
    assert parse_options(queries["replay_archive"], ["dates=2024-01-02"]) == {
        "dates": [date(2024, 1, 2)]
    }
    assert parse_options(queries["lookback_filter"], ["lookback=1.5"]) == {
        "lookback": timedelta(minutes=90)
    }
