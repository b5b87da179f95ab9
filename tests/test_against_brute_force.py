"""Test queries with no SQL equivalent against Python reference implementations on the same data."""

from __future__ import annotations

import json
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest

from tapewire.queries import audits, bars, days, market, market_sql, reactions, stories
from tests.compare import assert_rows, collect_records, run_duckdb_query
from tests.rows import read_export

pytestmark = pytest.mark.concurrent

HOUR = timedelta(hours=1)


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_backtest(spark, folder):
    valid_trades = [
        row for row in read_export(folder, "raw_trades") if row["price"] > 0
    ]
    trades_by_symbol = group_rows(
        sorted(
            (t["trade_timestamp"], t["id"], t["price"], t["symbol"])
            for t in valid_trades
        ),
        lambda t: t[3],
    )
    signals = [
        (max(row["published_at"], row["ingested_at"]), row["article_id"], row["symbol"])
        for row in read_export(folder, "raw_news")
    ]
    expected, last_exit = [], {}
    for signal_time, article_id, symbol in sorted(signals):
        later_trades = [
            trade for trade in trades_by_symbol[symbol] if trade[0] > signal_time
        ]
        no_open_position = symbol not in last_exit or (
            last_exit[symbol] and signal_time > last_exit[symbol]
        )
        if not (
            no_open_position
            and later_trades
            and later_trades[0][0] <= signal_time + HOUR
        ):
            continue
        entry_time, _, entry_price, _ = later_trades[0]
        exits = (
            (
                time,
                price,
                ((price - entry_price) / entry_price * 100).quantize(
                    Decimal("0.0001"), ROUND_HALF_UP
                ),
            )
            for time, _, price, _ in later_trades[1:]
            if abs(price - entry_price) * 100 >= entry_price
            or time >= entry_time + HOUR
        )
        first_exit = next(exits, (None, None, None))
        last_exit[symbol] = first_exit[0]
        expected.append(
            (article_id, symbol, signal_time, entry_time, entry_price, *first_exit)
        )
    assert_rows(reactions.news_backtest(spark, folder), expected)


def test_clipped_volume(spark, folder):
    volumes = defaultdict(Counter)
    for row in read_export(folder, "raw_trades"):
        time = row["trade_timestamp"]
        volumes[row["symbol"]][time.date(), time.hour, time.minute // 5] += Fraction(
            row["volume"]
        )
    expected = []
    for symbol, volume_by_bar in volumes.items():
        inliers, iterations = list(volume_by_bar.values()), 0
        while len(inliers) > 1:
            mean, variance = statistics.mean(inliers), statistics.variance(inliers)
            next_inliers = [
                volume for volume in inliers if (volume - mean) ** 2 <= 9 * variance
            ]
            if next_inliers == inliers:
                break
            inliers, iterations = next_inliers, iterations + 1
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        expected.append(
            (
                symbol,
                len(volume_by_bar),
                len(inliers),
                iterations,
                float(statistics.mean(inliers)),
                stddev,
            )
        )
    assert_rows(bars.clipped_volume_baseline(spark, folder), expected)


def test_peer_groups(spark, folder):
    symbols = {
        row["symbol"] for row in read_export(folder, "raw_trades") if row["price"] > 0
    }
    candidates = defaultdict(list)
    for a, b, _, correlation in run_duckdb_query(
        folder, market_sql.RETURN_CORRELATIONS
    )[1]:
        if round(correlation or 0, 6) > 0:
            candidates[a].append((-round(correlation, 6), b))
            candidates[b].append((-round(correlation, 6), a))
    nearest_peers = {symbol: min(peers)[1] for symbol, peers in candidates.items()}
    groups = {symbol: {symbol} for symbol in symbols}
    for symbol, peer in nearest_peers.items():
        merged = groups[symbol] | groups[peer]
        groups |= dict.fromkeys(merged, merged)
    expected = [
        (name, nearest_peers.get(name), min(group), len(group))
        for name, group in groups.items()
    ]
    assert_rows(market.peer_groups(spark, folder), expected)


def page_rank(nodes: list, weights: Counter) -> np.ndarray:
    """Compute PageRank scores by solving the linear system directly."""
    if not nodes:
        return np.empty(0)
    adjacency = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], dtype=float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    return np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions, np.full(len(nodes), 0.15 / len(nodes))
    )


def test_mention_rank(spark, folder):
    weights, symbols = Counter(), set()
    for row in read_export(folder, "raw_news"):
        try:
            tokens = json.loads(row["raw_json"])["related"].split(",")
        except (AttributeError, KeyError, TypeError, ValueError):
            tokens = []
        mentioned = {token.strip(" ") for token in tokens} - {"", row["symbol"]}
        weights.update((row["symbol"], target) for target in mentioned)
        symbols |= mentioned | {row["symbol"]}
    nodes = sorted(symbols)
    mention_counts = [sum(weights[source, node] for source in nodes) for node in nodes]
    assert_rows(
        stories.co_mention_rank(spark, folder),
        list(zip(nodes, mention_counts, page_rank(nodes, weights))),
    )


def test_trade_size_quantiles_are_within_half_a_percent(spark, folder):
    trades = read_export(folder, "raw_trades")
    groups = group_rows(
        trades, lambda row: (row["symbol"], row["trade_timestamp"].date())
    )
    groups |= group_rows(trades, lambda row: (row["symbol"], None))
    estimates = collect_records(days.approx_trade_size_quantiles(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        volumes = [
            trade["volume"] for trade in groups[row["symbol"], row["event_date"]]
        ]
        assert row["trade_count"] == len(volumes)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert sum(volume < row[column] for volume in volumes) <= (
                quantile + 0.005
            ) * len(volumes)
            assert sum(volume <= row[column] for volume in volumes) >= (
                quantile - 0.005
            ) * len(volumes)


def test_distinct_trades_are_within_one_percent(spark, folder):
    archived = read_export(folder, "trade_archive")
    groups = group_rows(archived, lambda row: row["flushed_at"].date()) | {
        None: archived
    }
    estimates = collect_records(audits.approx_distinct_trades(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        trades = groups[row["ingest_date"]]
        keys = {
            (t["symbol"], t["trade_timestamp"], repr(t["price"]), t["volume"])
            for t in trades
        }
        assert row["row_count"] == len(trades)
        assert row["distinct_trades"] == pytest.approx(len(keys), rel=0.01, abs=2)
