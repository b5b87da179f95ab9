"""Tests for sort order and point-in-time correctness against hand-computed results."""

from __future__ import annotations

import pytest

from tapewire.operators import event_windows
from tapewire.queries import stories
from tests.compare import assert_rows
from tests.rows import article, at, table, trade, write_export

pytestmark = pytest.mark.concurrent


def test_articles_are_listed_newest_first(spark, tmp_path):
    times = ["10:00", "12:00", "09:00", "12:00"]
    export_path = write_export(
        tmp_path, raw_news=[article(n, "A", time) for n, time in enumerate(times)]
    )
    assert [
        row[0] for row in stories.news_newest_first(spark, export_path).collect()
    ] == [3, 1, 0, 2]


def test_point_in_time_windows_exclude_trades_ingested_after_run(spark):
    trades = [
        trade(1, "A", "09:50", 10, 1),
        trade(2, "A", "10:10", 11, 1, stored="11:00"),
        trade(3, "A", "10:20", 14, 2, stored="11:00:00.000001"),
    ]
    news = [
        article(1, "A", "10:00", stored="10:30"),
        article(2, "A", "10:00", stored="11:30"),
    ]
    windows_df = event_windows.build_point_in_time_windows(
        table(spark, "raw_news", news), table(spark, "raw_trades", trades)
    )
    assert_rows(
        windows_df.select(
            "news_id", "created_at", "post_trade_count", "price_change_pct"
        ),
        [(1, at("11:00"), 1, 10), (2, at("12:00"), 2, 30)],
    )
