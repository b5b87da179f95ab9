"""Tests for physical plans and for large-input code paths, forced to run on small inputs."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    randn,
    spark_partition_id,
    timestamp_seconds,
)

from tapewire import Dataset, runtime
from tapewire.operators import baselines, graphs, intervals, market, ordered, ticks
from tapewire.plans import maintenance
from tapewire.queries import bars, days, market_sql, reactions, stories
from tapewire.sources import tables
from tests.compare import assert_matches_sql, assert_rows, get_reference_sql
from tests.rows import at, table, trade
from tests.test_against_brute_force import page_rank
from tests.test_ingestion import local


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="class")
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runtime, "BROADCAST_ROWS", 0)
        yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("query", [reactions.news_reaction, reactions.time_to_reaction])
def test_dense_hours_with_subsecond_probes_match_reference_sql(
    spark, exports, monkeypatch, query
):
    monkeypatch.setattr(ticks, "_MOST_PROBES_PER_HOUR", 0)
    assert_matches_sql(
        query(spark, exports["awkward"]), exports["awkward"], get_reference_sql(query)
    )


def test_bars_use_single_shuffle_with_partial_aggregation(spark, exports):
    plan = get_physical_plan(bars.ohlcv_bars(spark, exports["sample"]))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan.split("Exchange")[1]
    assert "Sort" not in plan


@pytest.mark.parametrize(
    "query",
    [reactions.time_to_reaction, reactions.news_reaction, stories.co_mention_rank],
)
def test_checkpointed_plans_avoid_python_and_unscalable_operators(
    spark, exports, monkeypatch, query
):
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    query(spark, exports["awkward"])
    assert not re.search(
        "Python|Pandas|NestedLoop|Cartesian|SinglePartition", "".join(plans)
    )


@pytest.mark.concurrent
def test_dense_hour_does_not_affect_ticks_of_other_symbols(spark):
    def make_events(
        symbol: str, count: int, time_col: str, step_seconds: float
    ) -> DataFrame:
        return spark.range(count).select(
            lit(symbol).alias("symbol"),
            timestamp_seconds(col("id") * step_seconds + 5).alias(time_col),
        )

    trades_df = make_events("CALM", 9000, "trade_timestamp", 1).union(
        make_events("HOT", 9000, "trade_timestamp", 1)
    )
    anchors_df = make_events("CALM", 1, "time", 1).union(
        make_events("HOT", 5000, "time", 0.5)
    )
    ticks_df = ticks.aggregate_ticks(
        anchors_df, trades_df, "time", [timedelta(), timedelta(minutes=1)], []
    )
    assert_rows(ticks_df.groupBy("symbol").count(), [("CALM", 2), ("HOT", 3595)])


@pytest.mark.concurrent
def test_partitions_are_sized_by_probe_count_not_anchor_size(spark):
    anchors_df = spark.range(16_000, numPartitions=1).select(
        lit("A").alias("symbol"), timestamp_seconds(col("id") * 60).alias("time")
    )
    trades_df = table(spark, "raw_trades", [trade(1, "A", "1970-01-02 10:00", 1, 1)])
    sums_df = intervals.cumulative_sums_at_offsets(
        anchors_df, trades_df, "time", [timedelta(minutes=n) for n in range(75)]
    )
    partition_sizes = [
        row["count"] for row in sums_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000 * 75 and max(partition_sizes) <= 500_000


@pytest.mark.concurrent
def test_global_median_sorts_only_median_buckets(spark, exports):
    plan = get_physical_plan(reactions.reaction_by_source(spark, exports["awkward"]))
    windows = re.findall(r"windowspecdefinition\([^(]*", plan)
    assert windows and all("_below" in window for window in windows)


def test_lookback_prunes_partitions_and_row_groups(spark, warehouse):
    rows = [trade(day, "A", f"2024-01-0{day} 10:00", 1, 1) for day in (1, 2, 3)]
    warehouse.raw_trades.append(table(spark, "raw_trades", rows))
    recent_df = warehouse.raw_trades.since(at("09:00"))
    scanned_partitions = {path.split("/")[-2] for path in recent_df.inputFiles()}
    assert scanned_partitions == {"trade_date=2024-01-02", "trade_date=2024-01-03"}
    assert "GreaterThanOrEqual(trade_timestamp" in get_physical_plan(recent_df)


@pytest.mark.parametrize("file_count", [1, 2])
def test_compaction_sorts_large_file_in_small_partitions(
    spark, warehouse, monkeypatch, file_count
):
    raw_trades = warehouse.raw_trades
    rng = random.Random(5)
    rows = [
        trade(n, rng.choice("ABC"), at("01:00") + timedelta(minutes=n), 1, 1)
        for n in range(1200)
    ]
    for batch_index in range(3):
        raw_trades.append(table(spark, "raw_trades", rows[batch_index::3]))
    original_save = DataFrameWriter.save
    sort_partition_sizes = []

    def save_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plan = get_physical_plan(writer._df)
        # The writer adds an implicit sort unless the final step sets the partition column to a literal.
        if "Sort" in plan or "2024-01-02 AS trade_date" not in plan.splitlines()[0]:
            sort_partition_sizes.extend(
                Counter(writer._df.select(spark_partition_id()).collect()).values()
            )
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(tables, "ROWS_PER_SORT", 100, raising=False)
    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    target_file_bytes = sum(raw_trades.file_sizes("2024-01-02")) // file_count + 1
    maintenance.compact_raw_trades(warehouse, at("2024-01-03 00:00"), target_file_bytes)
    assert max(sort_partition_sizes) <= 200

    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in sorted(local(raw_trades.path).glob("*=*/part-*"))
    ]
    rows.sort(key=lambda row: (row["id"] // 60, row["symbol"], row["id"]))
    assert [trade_id for ids in ids_per_file for trade_id in ids] == [
        row["id"] for row in rows
    ]
    assert [len(ids) for ids in ids_per_file] == pytest.approx(
        [1200 / file_count] * file_count, rel=0.2
    )


def test_slices_split_rows_with_identical_timestamps(spark):
    df = spark.range(60_000).withColumn(
        "time", timestamp_seconds(greatest("id", lit(40_000)))
    )
    sort_cols = ["time", "id"]
    sizes_df = (
        ordered.with_slice_id(
            df, sort_cols, ordered.sample_slice_boundaries(df, sort_cols)
        )
        .groupBy(ordered.SLICE_COLUMN)
        .count()
    )
    assert (
        sizes_df.agg(F.max("count")).first()[0]
        < 3 * 60_000 / sizes_df.count()
        <= 60_000
    )
    numbered_df, row_count = ordered.assign_row_numbers(
        df, sort_cols, "number", after=-1
    )
    assert row_count == 60_000 and numbered_df.where("number <> id").isEmpty()


def test_correlations_match_reference_sql_across_tiles_and_chunks(
    spark, exports, monkeypatch
):
    monkeypatch.setattr(market, "_INTERVALS_PER_CHUNK", 500)
    returns_df = market.compute_interval_returns(
        Dataset(spark, exports["sample"]).trades
    )
    correlations_df = market.compute_correlations(returns_df, symbols_per_tile=8)
    assert_matches_sql(
        correlations_df, exports["sample"], market_sql.RETURN_CORRELATIONS
    )


@pytest.mark.concurrent
def test_correlation_is_numerically_stable_for_near_constant_returns(spark):
    prices = {
        "STEADY": [500 + Decimal(n) / 1000 for n in range(15)]
        + [500 + 90 * (n % 3) for n in range(40)],
        "WOBBLY": [50 + 7 * n % 5 for n in range(15)],
    }
    rows = [
        trade(n, symbol, at("10:00") + timedelta(minutes=5 * n), price, 1)
        for symbol, series in prices.items()
        for n, price in enumerate(series)
    ]
    steady_returns, volatile_returns = (
        np.log(np.divide(*np.array([series[1:15], series[:14]], float)))
        for series in prices.values()
    )
    (result,) = market.compute_correlations(
        market.compute_interval_returns(table(spark, "raw_trades", rows))
    ).collect()
    assert result.correlation == pytest.approx(
        np.corrcoef(steady_returns, volatile_returns)[0, 1], abs=1e-9
    )


@pytest.mark.concurrent
def test_tile_pair_yields_one_peer_candidate_per_symbol(spark):
    returns_df = spark.range(200 * 12).select(
        (col("id") % 200).cast("string").alias("symbol"),
        timestamp_seconds(floor(col("id") / 200) * 300).alias("window_start"),
        randn(0).alias("return"),
    )
    assert market.compute_correlations(returns_df, closest_only=True).count() <= 4 * 200


@pytest.mark.concurrent
def test_clipping_continues_when_outliers_exceed_tail_size(spark):
    volumes = [
        *range(300),
        *[3**power for power in range(8, 14)],
        -9000,
        -9000,
        *[10**13] * 2,
    ]
    rows = [
        trade(n, "A", at("00:00") + timedelta(minutes=5 * n), 1, v)
        for n, v in enumerate(volumes)
    ]
    trades_df = table(spark, "raw_trades", rows)
    (expected,) = baselines.compute_clipped_volume_stats(trades_df).collect()
    assert expected.kept_bars == 300 and expected.rounds > 3
    assert_rows(baselines.compute_clipped_volume_stats(trades_df, tail=3), [expected])


@pytest.mark.concurrent
def test_page_rank_matches_reference_with_cycles_and_dangling_nodes(spark):
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(30)]
    weights = Counter((rng.choice(nodes[:8]), rng.choice(nodes)) for _ in range(80))
    weights.update([("n27", "n28"), ("n28", "n29"), ("n29", "n27")])
    edges_df = spark.createDataFrame(
        [(*edge, n) for edge, n in weights.items()], ["source", "target", "weight"]
    )
    scores_df = graphs.page_rank(
        spark.createDataFrame(nodes, "string").toDF("node"), edges_df
    )
    assert_rows(scores_df, list(zip(nodes, page_rank(nodes, weights))))


@pytest.mark.concurrent
def test_long_chains_are_fully_traversed(spark):
    nodes_df = spark.range(300)
    parents_df = nodes_df.selectExpr("id AS node", "greatest(id - 1, 0) AS parent")
    assert_rows(graphs.find_roots(parents_df), [(node_id, 0) for node_id in range(300)])
    successors_df = nodes_df.selectExpr(
        "id AS node", "if(id < 297, id + 3, NULL) AS next", "id = 1 AS reached"
    )
    assert_rows(
        graphs.find_reachable_nodes(successors_df, 100),
        [(node_id,) for node_id in range(1, 300, 3)],
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("weight", [0.1, 0.9])
def test_ewma_baseline_carries_across_chunks(spark, weight):
    rng = random.Random(4)
    volumes = [
        rng.choice([0.0001, 5, 1e12]) if n % 1000 < 200 else 0.0001 for n in range(5000)
    ]
    rows = [
        trade(n, "A", at("00:00") + timedelta(minutes=5 * n), 1, v)
        for n, v in enumerate(volumes)
    ]
    result_df = baselines.compute_ewma_volume(
        table(spark, "raw_trades", rows), weight
    ).orderBy("window_start")
    expected = pd.Series(volumes).ewm(alpha=weight, adjust=False).mean()
    assert [row.baseline for row in result_df.collect()][1:] == pytest.approx(
        list(expected)[:-1], rel=1e-10
    )


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_is_optional_only_in_local_mode():
    assert (
        runtime.get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///a"})
        )
        == "hdfs:///a"
    )
    assert Path(runtime.get_shared_dir(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_session("yarn", {}))
