"""Trade statistics for a symbol before and after each article is published.

The pre window excludes the publication time. The post window starts at publication and includes
both endpoints. A trade is counted for every article whose windows contain it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tapewire.config import DEFAULTS, Settings
from tapewire.functions.amounts import (
    to_volume,
    volume_change_pct,
    vwap,
    vwap_change_pct,
)
from tapewire.functions.times import (
    HOUR,
    MINUTE,
    ceil_time,
    timestamp_literal,
    micros_between,
)
from tapewire.operators.extent import Extent
from tapewire.operators.intervals import compute_span_totals, join_trades_in_span
from tapewire.operators.ordered import assign_row_numbers
from tapewire.operators.ticks import Span
from tapewire.runtime import checkpoint_to_shared_dir
from tapewire.schemas import PRICE

EVENT_KEY = ["symbol", "published_at"]


def pre_span(minutes: int) -> Span:
    return Span(-minutes * MINUTE, timedelta())


def post_span(minutes: int) -> Span:
    return Span.closed(timedelta(), minutes * MINUTE)


def with_span_totals(
    news: DataFrame,
    trades: DataFrame,
    spans: dict[str, Span],
    known_by: str | None = None,
) -> DataFrame:
    """Add each span's trade totals to every article, computing them once per distinct event key."""
    join_keys = [*EVENT_KEY, known_by] if known_by else EVENT_KEY
    events = checkpoint_to_shared_dir(news.select(*join_keys).distinct())
    return news.join(
        compute_span_totals(events, trades, "published_at", spans, known_by), join_keys
    )


def with_window_totals(
    news: DataFrame, trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `pre` and `post` struct columns with each window's unrounded totals."""
    return with_span_totals(news, trades, _window_spans(settings))


def _window_spans(settings: Settings) -> dict[str, Span]:
    return {
        "pre": pre_span(settings.pre_minutes),
        "post": post_span(settings.post_minutes),
    }


def side_stat_columns(side: str) -> dict[str, Column]:
    """Return trade count, volume and VWAP columns for the `side` struct. Empty windows yield 0."""
    totals = col(side)
    return {
        f"{side}_trade_count": totals.trade_count,
        f"{side}_total_volume": to_volume(totals.volume),
        f"{side}_vwap": when(totals.volume == 0, lit(0).cast(PRICE)).otherwise(
            vwap(totals.notional, totals.volume)
        ),
    }


def window_stat_columns() -> dict[str, Column]:
    """Return statistics for the `pre` and `post` totals and the percentage changes between them."""
    pre, post = col("pre"), col("post")
    return {
        **side_stat_columns("pre"),
        **side_stat_columns("post"),
        "price_change_pct": vwap_change_pct(pre, post),
        "volume_change_pct": volume_change_pct(pre.volume, post.volume),
    }


def with_reaction_stats(
    news: DataFrame, trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the columns from `window_stat_columns` to every article."""
    return (
        with_window_totals(news, trades, settings)
        .withColumns(window_stat_columns())
        .drop("pre", "post")
    )


def _to_window_rows(
    totals_df: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    columns = {
        "pre_window_minutes": lit(settings.pre_minutes),
        "post_window_minutes": lit(settings.post_minutes),
        **window_stat_columns(),
    }
    return totals_df.withColumns(columns).select(
        col("id").alias("news_id"), *EVENT_KEY, *columns, *extra_cols
    )


def build_news_windows(
    news: DataFrame, trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the window table, with one row per article."""
    return _to_window_rows(with_window_totals(news, trades, settings), settings)


def build_point_in_time_windows(
    news: DataFrame, trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each window as of `created_at`, the first hourly run after its article was ingested."""
    hourly_news = news.withColumn("created_at", ceil_time("ingested_at", HOUR))
    hourly_trades = trades.withColumn("ingested_at", ceil_time("ingested_at", HOUR))
    totals_df = with_span_totals(
        hourly_news, hourly_trades, _window_spans(settings), known_by="created_at"
    )
    return _to_window_rows(totals_df, settings, "created_at")


def get_required_trade_extent(news: DataFrame, settings: Settings = DEFAULTS) -> Extent:
    """Return the symbols and time ranges covered by the articles' windows."""
    return Extent.of(
        news,
        "published_at",
        settings.pre_minutes * MINUTE,
        settings.post_minutes * MINUTE,
    )


def get_pending_articles(news: DataFrame, windows: DataFrame) -> DataFrame:
    """Return articles that have no window yet, regardless of age."""
    return news.join(windows.select(col("news_id").alias("id")), "id", "left_anti")


def is_window_complete(as_of: datetime, settings: Settings = DEFAULTS) -> Column:
    """Check whether an article's post window has closed and its trades have been flushed."""
    return col("published_at") <= timestamp_literal(
        as_of - settings.window_settles_after
    )


def get_window_backlog(
    news: DataFrame, windows: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return pending articles with their queue position (newest first) and an `is_ready` flag."""
    pending = checkpoint_to_shared_dir(
        get_pending_articles(news.select("id", *EVENT_KEY), windows)
    )
    oldest_first, count = assign_row_numbers(pending, ["published_at", "id"], "number")
    return oldest_first.select(
        col("id").alias("news_id"),
        *EVENT_KEY,
        (count + 1 - col("number")).alias("queue_position"),
        is_window_complete(as_of, settings).alias("is_ready"),
    )


def sweep_window_widths(
    news: DataFrame, trades: DataFrame, widths: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute article statistics for each (pre, post) width pair in a single pass over the trades."""
    spans = {f"pre_{pre}": pre_span(pre) for pre, _ in widths}
    spans |= {f"post_{post}": post_span(post) for _, post in widths}
    width_structs = [
        struct(
            lit(pre).alias("pre_window_minutes"),
            lit(post).alias("post_window_minutes"),
            col(f"pre_{pre}").alias("pre"),
            col(f"post_{post}").alias("post"),
        )
        for pre, post in widths
    ]
    return (
        with_span_totals(news, trades, spans)
        .select("article_id", inline(array(*width_structs)))
        .withColumns(window_stat_columns())
        .drop("pre", "post", "volume_change_pct")
    )


def get_window_trades(
    news: DataFrame, trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the individual trades in each article's windows."""
    span = Span(
        pre_span(settings.pre_minutes).start, post_span(settings.post_minutes).stop
    )
    offset = micros_between("published_at", "trade_timestamp")
    return join_trades_in_span(
        news.select("article_id", *EVENT_KEY), trades, "published_at", span
    ).select(
        "article_id",
        col("id").alias("trade_id"),
        "symbol",
        when(offset < 0, "pre").otherwise("post").alias("side"),
        offset.alias("offset_us"),
        "price",
        "volume",
    )
