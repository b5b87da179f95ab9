"""Tests for object archives that store one file per trade flush and one per article."""

from __future__ import annotations

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapewire import Warehouse
from tapewire.cli import main
from tapewire.sources import object_archive
from tests.compare import assert_rows
from tests.rows import at, article_payload


@pytest.mark.concurrent
def test_reads_and_restores_archived_objects(spark, tmp_path):
    trades_dir = tmp_path / "raw/trades/2024-01-02"
    news_dir = tmp_path / "raw/news/2024-01-02/A B+"
    for directory in (trades_dir, news_dir):
        directory.mkdir(parents=True)
    timestamps = pa.array([at("10:00:00.123")] * 2, pa.timestamp("ns", "UTC"))
    for name, prices, conditions in (
        ("100100", [1.0, 2.0], [[], []]),
        ("100200", [2.0, 3.0], [["1"], None]),
    ):
        columns = {
            "symbol": ["A"] * 2,
            "price": prices,
            "volume": [5.0] * 2,
            "trade_timestamp": timestamps,
        }
        pq.write_table(
            pa.table(columns | {"conditions": conditions}),
            trades_dir / f"{name}.parquet",
        )
    body = json.dumps(
        article_payload(7, "née", _symbol="A B+"), ensure_ascii=False, indent=1
    )
    (news_dir / "7.json").write_text(body, "utf-8")

    assert_rows(
        object_archive.read_archived_articles(spark, str(tmp_path)),
        [("raw/news/2024-01-02/A B+/7.json", date(2024, 1, 2), "A B+", body)],
    )
    warehouse = Warehouse.scratch(spark)
    main(["restore", warehouse.root, "--from-objects", str(tmp_path)], spark)
    assert_rows(
        warehouse.raw_trades.read().select(
            "id", "price", "conditions", "trade_timestamp", "ingested_at"
        ),
        [
            (1, 1, [], at("10:00:00.123"), at("10:01")),
            (2, 2, [], at("10:00:00.123"), at("10:01")),
            (3, 3, None, at("10:00:00.123"), at("10:02")),
        ],
    )
    assert_rows(
        warehouse.raw_news.read().select("article_id", "symbol", "headline"),
        [(7, "A B+", "née")],
    )
