"""Backtest of a buy-on-news strategy, with at most one open position per symbol.

Whether an article opens a position depends on every earlier position. Entries and exits are
therefore computed independently for all articles first. Each candidate is then linked to the first
article known after its exit, and the positions are those reachable from a symbol's first candidate.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, struct, unix_micros

from tapewire.functions.amounts import percent_change
from tapewire.functions.times import HOUR, MICROSECOND, floor_micros, shift
from tapewire.operators import graphs
from tapewire.operators.bars import filter_positive_prices
from tapewire.operators.ordered import SLICE_COLUMN, with_running_aggregates
from tapewire.operators.price_path import PricePath
from tapewire.operators.ticks import Span
from tapewire.runtime import checkpoint_to_shared_dir


def _time_and_price(trade: Column, prefix: str) -> list[Column]:
    return [
        trade.trade_timestamp.alias(f"{prefix}_time"),
        trade.price.alias(f"{prefix}_price"),
    ]


def _find_entries(
    news: DataFrame, trades: DataFrame, max_entry_delay: timedelta
) -> DataFrame:
    """Match each article to the first trade within `max_entry_delay` after it becomes known.

    Articles with the same symbol and `known_at` are deduplicated, keeping the lowest `article_id`.
    """
    known_at = greatest("published_at", "ingested_at").alias("known_at")
    signals = checkpoint_to_shared_dir(
        news.groupBy("symbol", known_at).agg(F.min("article_id").alias("article_id"))
    )
    return (
        PricePath(signals, trades, "known_at", [MICROSECOND], looking_back=False)
        .nearest(signals, shift("known_at", MICROSECOND))
        .select(
            "article_id", "symbol", "known_at", *_time_and_price(col("trade"), "entry")
        )
        .where(col("entry_time") <= shift("known_at", max_entry_delay))
    )


def _with_exits(
    entries: DataFrame,
    trades: DataFrame,
    move_threshold: Decimal,
    holding_period: timedelta,
) -> DataFrame:
    # An entry is the first trade at its timestamp, so no trade in this span precedes it.
    holding_span = Span(timedelta(), holding_period)
    price_path = PricePath(
        entries, trades, "entry_time", holding_span, looking_back=False, by_minute=True
    )
    breakouts = price_path.first_breakout(
        entries, holding_span, "entry_price", move_threshold
    )
    return (
        price_path.nearest(entries, shift("entry_time", holding_period))
        .join(breakouts.select("article_id", "breakout"), "article_id", "left")
        .select(
            *entries.columns, *_time_and_price(coalesce("breakout", "trade"), "exit")
        )
    )


def _link_successors(candidates: DataFrame) -> DataFrame:
    """Link each candidate to its symbol's first candidate known after the exit, and flag start nodes."""
    signal = struct("known_at", "article_id")
    signals = candidates.select(
        "symbol", col("known_at").alias("at"), signal.alias("signal")
    )
    exits = candidates.dropna(subset="exit_time").select(
        "symbol", col("exit_time").alias("at"), col("article_id").alias("node")
    )
    # In descending time order, an exit sorts before articles with the same timestamp, so it can't link to them.
    negated_time = -unix_micros("at")
    events = signals.unionByName(exits, allowMissingColumns=True).withColumns(
        {
            "at": negated_time,
            "is_offer": col("node").isNull(),
            SLICE_COLUMN: floor_micros(negated_time, HOUR),
        }
    )
    next_signals = with_running_aggregates(
        events, ["symbol"], ["at", "is_offer"], {"signal": (F.min, "signal")}
    )
    successors = next_signals.where(~col("is_offer")).select(
        "node", col("signal.article_id").alias("next")
    )
    start_nodes = candidates.groupBy("symbol").agg(
        F.min(signal).article_id.alias("node")
    )
    return (
        candidates.select(col("article_id").alias("node"))
        .join(successors, "node", "left")
        .join(start_nodes, "node", "left")
        .select("node", "next", col("symbol").isNotNull().alias("reached"))
    )


def backtest_buy_on_news(
    news: DataFrame,
    trades: DataFrame,
    *,
    move_threshold: Decimal = Decimal("0.01"),
    holding_period: timedelta = HOUR,
    max_entry_delay: timedelta = HOUR,
) -> DataFrame:
    """Return positions opened at the first trade within `max_entry_delay` of an article becoming known.

    A position closes once the price has moved by the fraction `move_threshold`, or after `holding_period`.
    """
    trades = filter_positive_prices(trades)
    entries = checkpoint_to_shared_dir(_find_entries(news, trades, max_entry_delay))
    candidates = checkpoint_to_shared_dir(
        _with_exits(entries, trades, move_threshold, holding_period)
    )
    max_path_length = (
        candidates.groupBy("symbol").count().agg(F.max("count")).first()[0] or 0
    )
    opening_articles = graphs.find_reachable_nodes(
        _link_successors(candidates), max_path_length
    ).toDF("article_id")
    positions = candidates.join(opening_articles, "article_id")
    return positions.withColumn(
        "return_pct", percent_change("entry_price", "exit_price")
    )
