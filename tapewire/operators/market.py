"""Symbol returns, market betas, pairwise correlations and peer groups."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    median,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    size,
    struct,
    unix_seconds,
    when,
)

from tapewire.config import DEFAULTS, Settings
from tapewire.functions.kernels import select_most_correlated_pairs, correlate_tiles
from tapewire.functions.times import (
    MICROSECOND,
    MINUTE,
    bar_start,
    shift,
    time_sequence,
)
from tapewire.operators import graphs
from tapewire.operators.bars import aggregate_bar_totals, filter_positive_prices
from tapewire.runtime import checkpoint_to_shared_dir

MIN_INTERVALS = 12

_PEER_PLACES = 6
_FEWEST_TILES = 4
_SYMBOLS_PER_TILE = 128
_RETURNS_PER_TILE = 2_000_000
_INTERVALS_PER_CHUNK = 4096


def compute_interval_returns(
    trades: DataFrame, minutes: int = DEFAULTS.bar_minutes
) -> DataFrame:
    """Compute the close-to-close log `return` between consecutive intervals that both have trades."""
    symbol_window = Window.partitionBy("symbol").orderBy("window_start")
    close = col("last_trade.price").cast("double")
    previous_bar_start = bar_start(shift("window_start", -MICROSECOND), minutes)
    is_consecutive = lag("window_start").over(symbol_window) == previous_bar_start
    log_return = when(is_consecutive, log(close / lag(close).over(symbol_window)))
    return (
        aggregate_bar_totals(filter_positive_prices(trades), minutes)
        .select("symbol", "window_start", log_return.alias("return"))
        .dropna(subset="return")
    )


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add `market`, the interval's median return. Each interval has at most one row per symbol."""
    return returns.withColumn(
        "market", median("return").over(Window.partitionBy("window_start"))
    )


def compute_betas(returns: DataFrame, min_intervals: int = MIN_INTERVALS) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on the market return."""

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    both_have_variance = has_variance("market") & has_variance("return")
    return (
        with_market_return(returns)
        .groupBy("symbol")
        .agg(
            count("*").alias("intervals"),
            when(has_variance("market"), regr_intercept("return", "market")).alias(
                "alpha"
            ),
            when(has_variance("market"), regr_slope("return", "market")).alias("beta"),
            when(both_have_variance, regr_r2("return", "market")).alias("r_squared"),
        )
        .where(col("intervals") >= min_intervals)
    )


def compute_adjusted_reactions(
    news: DataFrame, trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each article's post-window return minus the market return over the same intervals."""
    bar_width = settings.bar_minutes * MINUTE
    join_keys = ["symbol", "first_interval"]
    articles = news.withColumn(
        "first_interval", bar_start("published_at", settings.bar_minutes)
    )
    window_end = shift("first_interval", settings.post_minutes * MINUTE - MICROSECOND)
    window_returns = (
        articles.select(*join_keys)
        .distinct()
        .withColumn(
            "window_start",
            explode(time_sequence("first_interval", window_end, bar_width)),
        )
        .join(
            with_market_return(compute_interval_returns(trades, settings.bar_minutes)),
            ["symbol", "window_start"],
        )
        .groupBy(*join_keys)
        .agg(
            count("*").cast("int").alias("intervals"),
            F.sum("return").alias("symbol_return"),
            F.sum("market").alias("market_return"),
        )
    )
    return articles.join(window_returns, join_keys, "left").select(
        "article_id",
        coalesce("intervals", lit(0)).alias("intervals"),
        "symbol_return",
        "market_return",
        (col("symbol_return") - col("market_return")).alias("abnormal_return"),
    )


def compute_correlations(
    returns: DataFrame,
    *,
    minutes: int = DEFAULTS.bar_minutes,
    min_intervals: int = MIN_INTERVALS,
    symbols_per_tile: int = _SYMBOLS_PER_TILE,
    closest_only: bool = False,
) -> DataFrame:
    """Compute pairwise symbol correlations over the intervals where both symbols have a return.

    To avoid self-joining returns or shuffling symbol pairs, symbols are hash-partitioned into enough
    tiles to keep each one small, and each task multiplies the matrices of two tiles. With
    `closest_only`, a task returns at most the most correlated pair for each of its symbols.
    """

    def correlate(tile_pair: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        pairs = correlate_tiles(tile_pair, pdf, min_intervals)
        return (
            select_most_correlated_pairs(pairs, _PEER_PLACES) if closest_only else pairs
        )

    interval_index = floor(unix_seconds("window_start") / (minutes * 60))
    slot = pmod(interval_index, lit(_INTERVALS_PER_CHUNK)).cast("int")
    series = checkpoint_to_shared_dir(
        returns.groupBy(
            "symbol", floor(interval_index / _INTERVALS_PER_CHUNK).alias("chunk")
        )
        .agg(
            collect_list(
                struct(slot.alias("slots"), col("return").alias("returns"))
            ).alias("at")
        )
        .select("symbol", "chunk", "at.slots", "at.returns")
    )
    num_symbols, num_returns = (
        series.agg(count_distinct("symbol"), F.sum(size("slots"))).fillna(0).first()
    )
    num_tiles = math.ceil(
        max(
            _FEWEST_TILES,
            num_symbols / symbols_per_tile,
            num_returns / _RETURNS_PER_TILE,
        )
    )
    return (
        series.withColumn("tile", pmod(F.hash("symbol"), lit(num_tiles)))
        .withColumn("other", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {"first": least("tile", "other"), "second": greatest("tile", "other")}
        )
        .groupBy("first", "second")
        .applyInPandas(
            correlate, "left string, right string, intervals bigint, correlation double"
        )
        .select(
            least("left", "right").alias("symbol_a"),
            greatest("left", "right").alias("symbol_b"),
            "intervals",
            "correlation",
        )
    )


def find_peer_groups(symbols: DataFrame, correlations: DataFrame) -> DataFrame:
    """Find each symbol's most correlated peer and its connected component in the resulting graph."""
    bidirectional_edges = array(
        struct(col("symbol_a").alias("symbol"), col("symbol_b").alias("peer")),
        struct(col("symbol_b").alias("symbol"), col("symbol_a").alias("peer")),
    )
    closest_peers = (
        correlations.select(
            (-F.round("correlation", _PEER_PLACES)).alias("distance"),
            inline(bidirectional_edges),
        )
        .where(col("distance") < 0)
        .groupBy("symbol")
        .agg(F.min(struct("distance", "peer")).peer.alias("closest_peer"))
    )
    peers = checkpoint_to_shared_dir(symbols.join(closest_peers, "symbol", "left"))
    # Distance is symmetric and tie-breaking is consistent, so every path ends in a pair of mutual
    # nearest neighbours. Making the lower symbol a root breaks that cycle and leaves a forest.
    peer_lookup = peers.toDF("closest_peer", "peer_of_peer")
    is_root = (col("peer_of_peer") == col("symbol")) & (
        col("symbol") < col("closest_peer")
    )
    forest = peers.join(peer_lookup, "closest_peer").select(
        col("symbol").alias("node"),
        when(is_root, col("symbol")).otherwise(col("closest_peer")).alias("parent"),
    )
    members = peers.join(
        graphs.find_roots(forest).toDF("symbol", "root"), "symbol", "left"
    ).withColumn("root", coalesce("root", "symbol"))
    groups = members.groupBy("root").agg(
        F.min("symbol").alias("group_symbol"), count("*").alias("group_size")
    )
    return members.join(groups, "root").drop("root")
