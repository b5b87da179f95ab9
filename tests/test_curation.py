"""Tests for the curated tables: hand-computed results and rerun behaviour."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import DataFrame

from tapewire import Settings, Warehouse
from tapewire.operators import bars, daily, event_windows, quality
from tapewire.plans import curation
from tapewire.streaming.drill import outage
from tests.compare import assert_rows, collect_records
from tests.rows import article, at, table, trade

pytestmark = pytest.mark.concurrent

TRADES = [
    trade(1, "AAPL", "09:44:59.999", 99, 10),
    trade(2, "AAPL", "09:45:00", 100, 10),
    trade(3, "AAPL", "09:59:59.999", 102, 30),
    trade(4, "AAPL", "10:00:00", 103, 20),
    trade(5, "AAPL", "10:00:00", 104, 20),
    trade(6, "AAPL", "10:04:59.999", 101, 40),
    trade(7, "AAPL", "11:00:00", 105, 20),
    trade(8, "AAPL", "11:00:00.001", 110, 5),
    trade(9, "MSFT", "09:50:00", 200, 10),
    trade(10, "MSFT", "10:10:00", 201, 0),
    trade(11, "AMZN", "12:00:00", 100, 101),
    trade(12, "AMZN", "12:00:01", "100.0001", 100),
    trade(13, "ZERO", "12:00:00", 0, 1),
    trade(14, "ZERO", "12:01:00", 5, 1),
]
NEWS = [
    article(1, "AAPL", "10:00", "a"),
    article(2, "MSFT", "10:00", "b"),
    article(3, "AAPL", "15:00", "c"),
    article(4, "TSLA", "10:00", "d"),
]


def raw_dfs(spark) -> tuple[DataFrame, DataFrame]:
    return table(spark, "raw_trades", TRADES), table(spark, "raw_news", NEWS)


def populated_warehouse(spark) -> Warehouse:
    trades_df, news_df = raw_dfs(spark)
    return Warehouse.scratch(spark, trades=trades_df, news=news_df)


def contents(warehouse: Warehouse) -> list[list[dict]]:
    tables = (
        warehouse.trade_summaries,
        warehouse.news_trade_windows,
        warehouse.company_events,
    )
    return [
        collect_records(curated_table.read().orderBy("id")) for curated_table in tables
    ]


def test_bars(spark):
    trades_df, _ = raw_dfs(spark)
    assert_rows(
        bars.bars(trades_df).drop("window_end"),
        [
            ("AAPL", at("09:40"), 99, 99, 99, 99, 10, 1, 99),
            ("AAPL", at("09:45"), 100, 100, 100, 100, 10, 1, 100),
            ("AAPL", at("09:55"), 102, 102, 102, 102, 30, 1, 102),
            ("AAPL", at("10:00"), 103, 101, 104, 101, 80, 3, D("102.25")),
            ("AAPL", at("11:00"), 105, 110, 110, 105, 25, 2, 106),
            ("MSFT", at("09:50"), 200, 200, 200, 200, 10, 1, 200),
            ("MSFT", at("10:10"), 201, 201, 201, 201, 0, 1, None),
            ("AMZN", at("12:00"), 100, D("100.0001"), D("100.0001"), 100, 201, 2, 100),
            ("ZERO", at("12:00"), 0, 5, 5, 0, 2, 2, D("2.5")),
        ],
    )


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        (7, [("10:56", "11:03"), ("11:00", "11:07")]),
        (90, [("10:00", "11:30"), ("11:00", "12:30")]),
    ],
)
def test_bars_restart_on_the_hour(spark, minutes, expected):
    trades_df = table(
        spark,
        "raw_trades",
        [trade(1, "A", "10:58", 1, 1), trade(2, "A", "11:01", 1, 1)],
    )
    bounds_df = bars.bars(trades_df, minutes).select("window_start", "window_end")
    assert_rows(bounds_df, [(at(start), at(end)) for start, end in expected])


def test_news_windows(spark):
    trades_df, news_df = raw_dfs(spark)
    assert_rows(
        event_windows.build_news_windows(news_df, trades_df).select(
            "news_id", *event_windows.window_stat_columns()
        ),
        [
            (1, 2, 40, D("101.5"), 4, 100, D("102.8"), D("1.2808"), 150),
            (2, 1, 10, 200, 1, 0, 0, None, None),
            (3, 0, 0, 0, 0, 0, 0, None, None),
            (4, 0, 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_zero_width_windows_include_only_trades_at_publication_time(spark):
    trades_df, news_df = raw_dfs(spark)
    windows_df = event_windows.build_news_windows(
        news_df, trades_df, Settings(pre_minutes=0, post_minutes=0)
    )
    counts_df = windows_df.select("news_id", "pre_trade_count", "post_trade_count")
    assert_rows(counts_df, [(1, 0, 2), (2, 0, 0), (3, 0, 0), (4, 0, 0)])


def test_company_days(spark):
    trades_df, news_df = raw_dfs(spark)
    assert_rows(
        daily.company_days(trades_df, news_df).drop("event_date"),
        [
            ("AAPL", 2, 8, 155, 103, D("11.1111"), ["c", "a"]),
            ("MSFT", 1, 2, 10, D("200.5"), D("0.5"), ["b"]),
            ("AMZN", 0, 2, 201, D("100.0001"), D("0.0001"), None),
            ("ZERO", 0, 2, 2, D("2.5"), 0, None),
        ],
    )


@pytest.mark.parametrize(("align", "in_bar", "in_day"), [(True, 3, 8), (False, 1, 2)])
def test_cutoff_truncates_aggregates_only_when_unaligned(spark, align, in_bar, in_day):
    warehouse = populated_warehouse(spark)
    settings = Settings(align_cutoff=align)
    curation.refresh_bars(warehouse, at("11:30"), backfill=True)
    curation.refresh_bars(warehouse, at("12:02"), settings)
    curation.refresh_company_events(warehouse, at("23:00"), backfill=True)
    curation.refresh_company_events(warehouse, at("2024-01-04 10:30"), settings)
    bars_by_key = {
        (row["symbol"], row["window_start"]): row
        for row in collect_records(warehouse.trade_summaries.read())
    }
    assert bars_by_key["AAPL", at("10:00")]["trade_count"] == in_bar
    assert bars_by_key["AAPL", at("09:55")]["created_at"] == at("11:30")
    assert (
        warehouse.company_events.read().where("symbol = 'AAPL'").first().trade_count
        == in_day
    )


def test_require_complete_defers_open_windows(spark):
    warehouse = populated_warehouse(spark)
    settings = Settings(require_complete=True)
    curation.append_news_windows(warehouse, at("11:00:59"), settings)
    assert warehouse.news_trade_windows.read().isEmpty()
    curation.append_news_windows(warehouse, at("11:01"), settings)
    assert (
        warehouse.news_trade_windows.read()
        .where("news_id = 1")
        .first()
        .post_trade_count
        == 4
    )


def test_incomplete_window_is_unchanged_until_repaired(spark):
    warehouse = populated_warehouse(spark)

    def read_counts():
        return warehouse.news_trade_windows.read().select(
            "news_id", "post_trade_count", "created_at"
        )

    unchanged_rows = [(2, 1, at("10:30")), (3, 0, at("16:00")), (4, 0, at("10:30"))]
    curation.append_news_windows(warehouse, at("10:30"))
    curation.append_news_windows(warehouse, at("16:00"))
    assert_rows(read_counts(), [(1, 3, at("10:30")), *unchanged_rows])
    assert curation.repair_news_windows(
        warehouse, at("17:00"), published_from=at("10:01")
    ).isEmpty()
    repaired_df = curation.repair_news_windows(
        warehouse, at("17:00"), published_from=at("10:00")
    )
    assert_rows(
        repaired_df.select("news_id", "old_post_count", "new_post_count"), [(1, 3, 4)]
    )
    assert curation.repair_news_windows(warehouse, at("18:00")).isEmpty()
    assert_rows(read_counts(), [(1, 4, at("17:00")), *unchanged_rows])


def test_reprocesses_late_arrivals_outside_lookback(spark):
    week_later = "2024-01-09 10:00"
    trades_df = table(
        spark,
        "raw_trades",
        [*TRADES, trade(20, "AAPL", "10:01", 90, 20, stored=week_later)],
    )
    news_df = table(
        spark, "raw_news", [*NEWS, article(9, "AMZN", "08:00", "e", stored=week_later)]
    )
    warehouse = Warehouse.scratch(spark, trades=trades_df, news=news_df)
    curation.refresh_bars(warehouse, at("16:00"), backfill=True)
    curation.refresh_company_events(warehouse, at("16:00"), backfill=True)
    curation.reprocess_late_arrivals(warehouse, at("16:00"), at(week_later))
    for actual_df, expected_df, rebuilt_symbols in (
        (warehouse.trade_summaries.read(), bars.bars(trades_df), ["AAPL"]),
        (
            warehouse.company_events.read(),
            daily.company_days(trades_df, news_df),
            ["AAPL", "AMZN"],
        ),
    ):
        assert_rows(
            actual_df.select(*expected_df.columns),
            [tuple(row.values()) for row in collect_records(expected_df)],
        )
        assert (
            sorted(
                row["symbol"]
                for row in collect_records(actual_df)
                if row["created_at"] == at(week_later)
            )
            == rebuilt_symbols
        )


def test_curate_is_idempotent_across_failures_and_reruns(spark):
    warehouse = populated_warehouse(spark)
    baseline_warehouse = populated_warehouse(spark)
    expected_report = collect_records(
        curation.curate(baseline_warehouse, at("16:00"), backfill=True)
    )
    with outage(warehouse, "company_events"), pytest.raises(ConnectionError):
        curation.curate(warehouse, at("16:00"), backfill=True)
    assert (
        collect_records(curation.curate(warehouse, at("16:00"), backfill=True))
        == expected_report
    )
    assert contents(warehouse) == contents(baseline_warehouse)

    curation.curate(warehouse, at("17:00"), backfill=True)
    ids = [[row["id"] for row in rows] for rows in contents(warehouse)]
    assert ids == [
        sorted({row["id"] for row in rows}) for rows in contents(baseline_warehouse)
    ]


def test_backlog_ranks_articles_without_windows_newest_first(spark):
    _, news_df = raw_dfs(spark)
    windows_df = spark.createDataFrame([(2,), (None,)], "news_id bigint")
    backlog_df = event_windows.get_window_backlog(news_df, windows_df, at("16:00"))
    assert_rows(
        backlog_df.select("news_id", "queue_position", "is_ready"),
        [(3, 1, False), (4, 2, True), (1, 3, True)],
    )


def test_window_violations(spark):
    _, news_df = raw_dfs(spark)
    windows_df = spark.createDataFrame(
        [(1,), (2,), (2,), (9,), (None,), (None,)], "article_id bigint"
    )
    assert_rows(
        quality.find_window_violations(windows_df, news_df, "article_id"),
        [(2, 2, False), (9, 1, True)],
    )


def test_settings_load_from_environment():
    settings = Settings.from_environment(
        {"TRADE_SYMBOLS": "A, B", "PRE_WINDOW_MINUTES": "30"}
    )
    assert (settings.symbols, settings.pre_minutes, settings.post_minutes) == (
        ("A", " B"),
        30,
        60,
    )
    with pytest.raises(ValueError, match="bar_minutes"):
        Settings.from_environment({"SUMMARY_WINDOW_MINUTES": "0"})
