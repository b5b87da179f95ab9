"""Event studies of how prices and volumes respond to news."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lead,
    lit,
    signum,
    struct,
    try_divide,
    when,
)

from tapewire.config import DEFAULTS, Settings
from tapewire.functions.aggregates import TRADE_ORDER, sum_columns, trade_sums
from tapewire.functions.amounts import percent_change, vwap
from tapewire.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    bar_start,
    floor_time,
    micros_between,
    shift,
    time_sequence,
    utc_date,
)
from tapewire.operators import intervals, quantiles
from tapewire.operators.bars import aggregate_bar_totals, filter_positive_prices
from tapewire.operators.event_windows import EVENT_KEY, post_span
from tapewire.operators.ordered import (
    SLICE_COLUMN,
    sample_slice_boundaries,
    with_running_aggregates,
    top_n_per_group,
    with_slice_id,
)
from tapewire.operators.price_path import PricePath
from tapewire.runtime import broadcast_if_small, checkpoint_to_shared_dir
from tapewire.schemas import VOLUME_SUM


def compute_horizon_returns(
    news: DataFrame, trades: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute the price as of each article's publication and the return at each horizon, given in minutes."""
    offsets = {
        None: timedelta(),
        **{minutes: post_span(minutes).stop for minutes in horizons},
    }
    cutoffs = [
        struct(
            lit(minutes).cast("int").alias("horizon"),
            shift("published_at", offset).alias("edge"),
        )
        for minutes, offset in offsets.items()
    ]
    events = checkpoint_to_shared_dir(news.select(*EVENT_KEY).distinct())
    price_path = PricePath(
        events,
        filter_positive_prices(trades),
        "published_at",
        list(offsets.values()),
        looking_back=True,
    )
    is_base = col("horizon").isNull()
    trade = col("trade")
    horizon_result = struct(
        col("horizon").alias("horizon_minutes"),
        when(trade.trade_timestamp >= col("published_at"), trade.price).alias(
            "horizon_price"
        ),
    )
    prices = (
        price_path.nearest(events.select("*", inline(array(*cutoffs))), col("edge"))
        .groupBy(*EVENT_KEY)
        .agg(
            F.max(when(is_base, trade)).alias("base"),
            collect_list(when(~is_base, horizon_result)).alias("horizons"),
        )
    )
    return (
        news.join(prices, EVENT_KEY)
        .select("article_id", "base", inline("horizons"))
        .select(
            "article_id",
            "horizon_minutes",
            col("base.trade_timestamp").alias("base_time"),
            col("base.price").alias("base_price"),
            "horizon_price",
            percent_change("base.price", "horizon_price").alias("return_pct"),
        )
    )


def compute_time_to_reaction(
    news: DataFrame,
    trades: DataFrame,
    move_threshold: Decimal,
    minutes: int = DEFAULTS.post_minutes,
) -> DataFrame:
    """Compute the time from each article until the price first moves by the fraction `move_threshold`.

    Also report the direction of the move and the high and low of the post-event window.
    """
    events = checkpoint_to_shared_dir(news.select(*EVENT_KEY).distinct())
    span = post_span(minutes)
    price_path = PricePath(
        events,
        filter_positive_prices(trades),
        "published_at",
        span,
        looking_back=True,
        by_minute=True,
    )
    asof_trades = price_path.nearest(events, col("published_at"))
    base_prices = checkpoint_to_shared_dir(
        asof_trades.select(*EVENT_KEY, col("trade.price").alias("base_price"))
    )
    breakouts = price_path.first_breakout(
        base_prices, span, "base_price", move_threshold
    ).drop("base_price")
    outcomes = price_path.extremes(base_prices, span).join(breakouts, EVENT_KEY, "left")
    return news.join(outcomes, EVENT_KEY).select(
        "article_id",
        "base_price",
        col("high_price").alias("post_high"),
        col("low_price").alias("post_low"),
        micros_between("published_at", "breakout.trade_timestamp").alias("reaction_us"),
        signum(col("breakout.price") - col("base_price"))
        .cast("int")
        .alias("direction"),
    )


def compute_minute_profile(
    news: DataFrame, trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate trading activity per symbol and minute offset from publication, summed over articles."""
    offsets = [
        minute * MINUTE
        for minute in range(-settings.pre_minutes, settings.post_minutes + 1)
    ]
    events = checkpoint_to_shared_dir(
        news.groupBy(*EVENT_KEY).agg(count("*").alias("articles"))
    )
    offset_window = Window.partitionBy(*EVENT_KEY, SLICE_COLUMN).orderBy("edge")
    article_count = col("articles")
    trade_count = col("trade_count")
    volume = col("volume")
    return (
        intervals.cumulative_sums_at_offsets(events, trades, "published_at", offsets)
        .withColumns(
            {
                name: lead(name).over(offset_window) - col(name)
                for name in ("trade_count", "volume")
            }
        )
        .where(trade_count.isNotNull())
        .groupBy("symbol", (col("edge") - settings.pre_minutes).alias("minute_offset"))
        .agg(
            F.sum(article_count).alias("articles"),
            F.sum(when(trade_count > 0, article_count).otherwise(0)).alias(
                "active_articles"
            ),
            F.sum(trade_count * article_count).alias("trade_count"),
            F.sum(volume * article_count).try_cast(VOLUME_SUM).alias("total_volume"),
        )
        .withColumn("mean_volume", col("total_volume").cast("double") / article_count)
    )


def aggregate_reactions_by_source(reactions: DataFrame) -> DataFrame:
    """Summarize absolute `price_change_pct` by source and category, with subtotals and a grand total."""
    grouping_sets = {
        "both": ["source", "category"],
        "source": ["source"],
        "category": ["category"],
        "all": [],
    }
    # Null struct fields compare as equal, so a struct is a null-safe join key for the subtotals.
    group_keys = [
        struct(
            lit(level).alias("level"),
            *[
                (
                    coalesce(name, lit(""))
                    if name in group_cols
                    else lit(None).cast("string")
                ).alias(name)
                for name in grouping_sets["both"]
            ],
        )
        for level, group_cols in grouping_sets.items()
    ]
    histogram = checkpoint_to_shared_dir(
        reactions.withColumn("group", explode(array(*group_keys)))
        .groupBy("group", F.abs("price_change_pct").alias("size"))
        .agg(
            count("*").alias("articles"),
            count_if(col("price_change_pct") > 0).alias("rises"),
        )
    )
    median_bounds = {
        "lower": quantiles.lower_quantile(50),
        "upper": quantiles.upper_quantile(50),
    }
    is_measured = col("size").isNotNull()
    medians = quantiles.compute_two_pass_quantiles(
        histogram.where(is_measured), ["group"], "size", median_bounds, "articles"
    )
    # Emit a grand total row even when there are no articles.
    grand_total = reactions.sparkSession.range(1, numPartitions=1).select(
        group_keys[-1].alias("group")
    )
    return (
        histogram.withColumn("measured", when(is_measured, col("articles")))
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("group")
        .agg(
            *sum_columns("articles", "measured", "rises"),
            F.sum(col("size") * col("articles")).cast("double").alias("size_sum"),
        )
        .join(medians, "group", "left")
        .select(
            "group.*",
            "articles",
            "measured",
            "rises",
            try_divide("size_sum", "measured").alias("mean_abs_change"),
            ((col("lower") + col("upper")).cast("double") / 2).alias(
                "median_abs_change"
            ),
        )
    )


def get_top_reactions(reactions: DataFrame, limit: int) -> DataFrame:
    """Return each day's top articles by absolute `price_change_pct`."""
    measured_reactions = reactions.where(
        col("price_change_pct").isNotNull()
    ).withColumn("event_date", utc_date("published_at"))
    order_by = [F.abs("price_change_pct").desc(), "article_id"]
    return top_n_per_group(
        measured_reactions, ["event_date"], order_by, limit, "day_rank"
    ).select(
        "event_date", "day_rank", "article_id", "symbol", "headline", "price_change_pct"
    )


def build_news_episodes(
    news: DataFrame, trades: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge overlapping or adjacent article windows into episodes and aggregate the trades in each."""
    pre = settings.pre_minutes * MINUTE
    post = settings.post_minutes * MINUTE
    # Articles within one bucket of this width always belong to the same episode.
    buckets = news.groupBy(
        "symbol", floor_time("published_at", max(pre + post, MICROSECOND))
    ).agg(
        F.min(struct("published_at", "article_id")).alias("first"),
        F.max("published_at").alias("last"),
        count("*").alias("news_count"),
    )
    episodes = checkpoint_to_shared_dir(
        intervals.with_island(buckets, "first.published_at", "last", pre + post)
        .groupBy("symbol", "island")
        .agg(
            shift(F.min("first").published_at, -pre).alias("episode_start"),
            shift(F.max("last"), post).alias("episode_end"),
            *sum_columns("news_count"),
            F.min("first").article_id.alias("first_article_id"),
        )
        .drop("island")
    )
    # A symbol's episodes don't overlap, so the range join can't duplicate trades.
    episode_key = ["symbol", "episode_start"]
    trade_time = col("trade_timestamp")
    hours = explode(
        time_sequence(floor_time("episode_start", HOUR), "episode_end", HOUR)
    ).alias("hour")
    episode_totals = (
        trades.withColumn("hour", floor_time(trade_time, HOUR))
        .join(
            broadcast_if_small(episodes.select(*episode_key, "episode_end", hours)),
            ["symbol", "hour"],
        )
        .where(trade_time.between(col("episode_start"), col("episode_end")))
        .groupBy(*episode_key)
        .agg(*trade_sums())
    )
    return episodes.join(episode_totals, episode_key, "left").select(
        *episodes.columns,
        coalesce("trade_count", lit(0)).alias("trade_count"),
        coalesce("volume", lit(0)).alias("total_volume"),
        vwap().alias("vwap"),
    )


def attribute_trades(
    trades: DataFrame, news: DataFrame, minutes: int = DEFAULTS.post_minutes
) -> DataFrame:
    """Annotate each trade with the number of post-event windows containing it and their latest article.

    Uses a sweep line: window starts and ends are sorted with the trades, and a running sum
    counts the open windows.
    """
    order_by = ["trade_timestamp", "is_trade", "id"]
    ticks = trades.select("symbol", *TRADE_ORDER, lit(1).alias("is_trade"))
    article = struct("published_at", "article_id")
    window_end = shift("published_at", post_span(minutes).stop)
    boundaries = [
        struct(
            col("published_at").alias("trade_timestamp"), col("count").alias("opened")
        ),
        struct(window_end.alias("trade_timestamp"), (-col("count")).alias("opened")),
    ]
    window_deltas = (
        news.groupBy(*EVENT_KEY)
        .agg(count("*").alias("count"), F.max("article_id").alias("article_id"))
        .select("symbol", article.alias("article"), inline(array(*boundaries)))
        .withColumns({"is_trade": lit(0), "id": lit(0)})
    )
    timeline = with_slice_id(
        ticks.unionByName(window_deltas, allowMissingColumns=True),
        order_by,
        sample_slice_boundaries(ticks, order_by),
    )
    aggregates = {"open_windows": (F.sum, "opened"), "article": (F.max, "article")}
    latest_article = when(col("open_windows") > 0, col("article"))
    return (
        with_running_aggregates(timeline, ["symbol"], order_by, aggregates)
        .where(col("is_trade") == 1)
        .select(
            col("id").alias("trade_id"),
            "symbol",
            "trade_timestamp",
            latest_article.article_id.alias("article_id"),
            micros_between(latest_article.published_at, "trade_timestamp").alias(
                "since_news_us"
            ),
            "open_windows",
        )
    )


def find_unexplained_moves(
    trades: DataFrame,
    news: DataFrame,
    min_move_pct: Decimal,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find bars with a large price move and no news during the bar or the preceding `post_minutes`.

    Each row includes the publication times of the previous and next articles.
    """
    moves = (
        aggregate_bar_totals(filter_positive_prices(trades), settings.bar_minutes)
        .withColumn("move_pct", percent_change("first_trade.price", "last_trade.price"))
        .where(F.abs("move_pct") >= min_move_pct)
        .select("symbol", "window_start", "move_pct", "trade_count")
    )
    window_start = bar_start("published_at", settings.bar_minutes).alias("window_start")
    news_by_bar = news.groupBy("symbol", window_start).agg(
        F.max("published_at").alias("previous_news_at"),
        F.min("published_at").alias("next_news_at"),
    )
    symbol_window = Window.partitionBy("symbol")
    has_recent_news = col("previous_news_at") >= shift(
        "window_start", -settings.post_minutes * MINUTE
    )
    return (
        moves.unionByName(news_by_bar, allowMissingColumns=True)
        .withColumns(
            {
                "previous_news_at": F.max("previous_news_at").over(
                    symbol_window.orderBy("window_start")
                ),
                "next_news_at": F.min("next_news_at").over(
                    symbol_window.orderBy(desc("window_start"))
                ),
            }
        )
        .where(col("move_pct").isNotNull() & ~has_recent_news.eqNullSafe(True))
    )
