"""Tests for keyed tables, including handling of files left behind by a crashed application."""

from __future__ import annotations

from pathlib import Path

import pytest

from tapewire.sources.raw_tables import RawTable
from tapewire.sources.tables import Table
from tapewire.sources.warehouse import RAW_TRADES
from tests.compare import assert_rows
from tests.rows import table, trade

pytestmark = pytest.mark.concurrent

MONDAY = "2024-01-01 10:00"
TUESDAY = "2024-01-02 10:00"


def trades(spark, *rows):
    return table(spark, "raw_trades", list(rows))


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    target_table = Table(spark, str(tmp_path / "table"), RAW_TRADES)
    assert target_table.read().isEmpty()
    timestamps_by_id = {1: MONDAY, 2: TUESDAY, 3: TUESDAY}
    target_table.upsert(
        trades(
            spark,
            *[
                trade(n, "A", timestamp, n, 1)
                for n, timestamp in timestamps_by_id.items()
            ],
        )
    )
    monday_files = list_data_files(tmp_path / "table/trade_date=2024-01-01")
    target_table.upsert(
        trades(spark, trade(30, "A", TUESDAY, 3, 1), trade(40, "A", TUESDAY, 4, 1))
    )
    target_table.upsert(trades(spark))
    assert_rows(
        target_table.read().select("id", "price"), [(1, 1), (2, 2), (30, 3), (40, 4)]
    )
    assert monday_files and monday_files <= list_data_files(tmp_path)


def test_task_output_from_crashed_write_is_never_published(spark, tmp_path):
    batch_df = trades(spark, trade(1, "A", MONDAY, 1, 1))
    batch_df.write.parquet(
        str(tmp_path / "_temporary/0/task_1_0001_m_000000/trade_date=2024-01-01")
    )
    raw_trades = RawTable(spark, str(tmp_path), RAW_TRADES)
    assert raw_trades.insert_new(batch_df, ["id"]) == 1
    assert raw_trades.read().count() == 1


@pytest.mark.parametrize(("note", "next_id"), [("50\n", 51), ("5", 2), ("", 2)])
def test_ids_resume_after_reserved_id_unless_marker_is_truncated(
    spark, tmp_path, note, next_id
):
    raw_trades = RawTable(spark, str(tmp_path), RAW_TRADES)
    raw_trades.append(trades(spark, trade(1, "A", MONDAY, 1, 1)))
    (tmp_path / "_last_id").write_text(note)
    raw_trades.insert_new(
        trades(spark, trade(7, "A", MONDAY, 1, 1), trade(8, "B", MONDAY, 1, 1)), ["id"]
    )
    assert_rows(raw_trades.read().select("id", "symbol"), [(1, "A"), (next_id, "B")])
