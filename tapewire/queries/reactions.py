"""Queries that measure the market reaction to each article using all stored trades."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tapewire import Dataset, Settings
from tapewire.config import DEFAULTS
from tapewire.operators import backtest, event_study, event_windows
from tapewire.operators.event_windows import EVENT_KEY, side_stat_columns
from tapewire.operators.intervals import Span


def _load_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return event_windows.with_reaction_stats(dataset.news, dataset.trades)


def _compute_side_stats(
    spark: SparkSession, data_dir: str, side: str, span: Span
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    stat_columns = side_stat_columns(side)
    articles = event_windows.with_span_totals(
        dataset.news, dataset.trades, {side: span}
    )
    return articles.withColumns(stat_columns).select("article_id", *stat_columns)


def pre_window_join(
    spark: SparkSession, data_dir: str, *, minutes: int = DEFAULTS.pre_minutes
) -> DataFrame:
    """Return trade statistics for the window before each article's publication."""
    return _compute_side_stats(spark, data_dir, "pre", event_windows.pre_span(minutes))


def post_window_join(
    spark: SparkSession, data_dir: str, *, minutes: int = DEFAULTS.post_minutes
) -> DataFrame:
    """Return trade statistics for the window starting at each article's publication."""
    return _compute_side_stats(
        spark, data_dir, "post", event_windows.post_span(minutes)
    )


def event_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade count, volume and VWAP for each article's pre and post windows."""
    return _load_reactions(spark, data_dir).select(
        "article_id", *side_stat_columns("pre"), *side_stat_columns("post")
    )


def price_change_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage change in VWAP between each article's pre and post windows."""
    return _load_reactions(spark, data_dir).select(
        "article_id", "pre_vwap", "post_vwap", "price_change_pct"
    )


def volume_change_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's pre-to-post percentage change in volume, not adjusted for unequal window widths."""
    return _load_reactions(spark, data_dir).select(
        "article_id", "pre_total_volume", "post_total_volume", "volume_change_pct"
    )


def news_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article with its symbol's price and volume changes."""
    return _load_reactions(spark, data_dir).select(
        "article_id",
        *EVENT_KEY,
        "headline",
        "source",
        "pre_trade_count",
        "post_trade_count",
        "price_change_pct",
        "volume_change_pct",
    )


def event_centered_trades(
    spark: SparkSession, data_dir: str, *, pre_minutes: int = 1, post_minutes: int = 1
) -> DataFrame:
    """Return the individual trades in each article's event window."""
    dataset = Dataset(spark, data_dir)
    settings = Settings(pre_minutes=pre_minutes, post_minutes=post_minutes)
    return event_windows.get_window_trades(dataset.news, dataset.trades, settings)


def window_width_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    widths: Sequence[tuple[int, int]] = ((5, 5), (15, 60), (60, 240)),
) -> DataFrame:
    """Compute each article's reaction for every (pre, post) pair of window widths, in minutes."""
    dataset = Dataset(spark, data_dir)
    return event_windows.sweep_window_widths(dataset.news, dataset.trades, widths)


def reaction_horizons(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = (1, 5, 15, 60)
) -> DataFrame:
    """Compute returns from the last price before each article to the given horizons, in minutes."""
    dataset = Dataset(spark, data_dir)
    return event_study.compute_horizon_returns(dataset.news, dataset.trades, horizons)


def time_to_reaction(
    spark: SparkSession, data_dir: str, *, move: Decimal = Decimal("0.005")
) -> DataFrame:
    """Compute the time from each article to the first relative price change of at least `move`."""
    dataset = Dataset(spark, data_dir)
    return event_study.compute_time_to_reaction(dataset.news, dataset.trades, move)


def event_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's trades by minute offset from article publication."""
    dataset = Dataset(spark, data_dir)
    return event_study.compute_minute_profile(dataset.news, dataset.trades)


def reaction_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price reactions by news source and category."""
    return event_study.aggregate_reactions_by_source(_load_reactions(spark, data_dir))


def top_market_moving_news(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return each day's top articles by absolute price change."""
    return event_study.get_top_reactions(_load_reactions(spark, data_dir), limit)


def news_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping event windows into episodes and aggregate their trades without double counting."""
    dataset = Dataset(spark, data_dir)
    return event_study.build_news_episodes(dataset.news, dataset.trades)


def trade_news_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each trade to its symbol's latest article in the preceding hour, if any."""
    dataset = Dataset(spark, data_dir)
    return event_study.attribute_trades(dataset.trades, dataset.news)


def unexplained_moves(
    spark: SparkSession, data_dir: str, *, min_move_pct: Decimal = Decimal("0.25")
) -> DataFrame:
    """Return bars with a price move of at least `min_move_pct` and no recent news."""
    dataset = Dataset(spark, data_dir)
    return event_study.find_unexplained_moves(
        dataset.trades, dataset.news, min_move_pct
    )


def news_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions from a buy-on-news backtest, with at most one open position per symbol."""
    dataset = Dataset(spark, data_dir)
    return backtest.backtest_buy_on_news(dataset.news, dataset.trades)
