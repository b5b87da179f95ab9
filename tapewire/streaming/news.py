"""Streaming tables built from the trade and news streams, regardless of which arrives first."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, flatten, lit
from pyspark.sql.streaming import DataStreamWriter

from tapewire import schemas
from tapewire.config import DEFAULTS, Settings
from tapewire.functions.aggregates import merged_extremes, price_extremes, sum_columns
from tapewire.functions.amounts import price_range_pct
from tapewire.functions.times import HOUR, MINUTE, floor_time, shift, time_sequence
from tapewire.operators import daily, event_windows
from tapewire.operators.extent import Extent
from tapewire.runtime import checkpoint_to_shared_dir
from tapewire.schemas import DAY_KEY, PERCENT, PRICE, VOLUME, VOLUME_SUM
from tapewire.sources.tables import TableSpec, Table
from tapewire.streaming.state import (
    accumulate,
    each_batch,
    punctual,
    watermarked_by_arrival,
)

LIVE_WINDOWS = TableSpec(
    f"article_id bigint, symbol string, published_at timestamp, {schemas.WINDOW_STATISTICS}",
    key=("article_id",),
    folders=("published_date",),
    dated_by="published_at",
    order=("symbol", "published_at"),
)
SEEN_TRADES = TableSpec(
    f"symbol string, trade_timestamp timestamp, price {PRICE}, volume {VOLUME}, "
    "ingested_at timestamp, batch_id bigint",
    key=schemas.TRADE_KEY,
    folders=("trade_date", "batch_id"),
    dated_by="trade_timestamp",
    hourly=True,
)
LIVE_DAYS = TableSpec(
    f"{schemas.COMPANY_DAY}, volume {VOLUME_SUM}, price_sum decimal(28,4), high_price {PRICE}, "
    f"low_price {PRICE}, batch_id bigint, "
    "headlines array<struct<published_at timestamp, article_id bigint, headline string>>",
    key=DAY_KEY,
    folders=("event_date",),
)
ALERTS = TableSpec(
    "symbol string, window_start timestamp, news_count bigint, trade_count bigint, "
    f"price_range_pct {PERCENT}",
    key=("symbol", "window_start"),
    folders=("window_date",),
    dated_by="window_start",
)

_ARTICLE_COLUMNS = ("article_id", "symbol", "published_at")


def _union_trades_and_news(
    trades: DataFrame, news: DataFrame, *news_columns: str
) -> DataFrame:
    return trades.select(*schemas.TRADE_KEY, "ingested_at").unionByName(
        news.select(*_ARTICLE_COLUMNS, *news_columns), allowMissingColumns=True
    )


def _split_trades_and_news(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return batch_df.where("article_id IS NULL"), batch_df.where(
        "article_id IS NOT NULL"
    )


def _find_affected_articles(
    windows: Table, trades: DataFrame, settings: Settings
) -> DataFrame:
    """Return stored articles whose event windows may contain any of the trades, matched by hour."""
    earliest = floor_time(shift("hour", -settings.post_minutes * MINUTE), HOUR)
    latest = shift("hour", HOUR + settings.pre_minutes * MINUTE)
    candidate_hours = (
        trades.select("symbol", floor_time("trade_timestamp", HOUR).alias("hour"))
        .distinct()
        .select("symbol", explode(time_sequence(earliest, latest, HOUR)).alias("hour"))
    )
    return (
        windows.within(Extent.of(candidate_hours, "hour", after=HOUR))
        .withColumn("hour", floor_time("published_at", HOUR))
        .join(candidate_hours, ["symbol", "hour"], "left_semi")
        .select(*_ARTICLE_COLUMNS)
    )


def live_windows(
    trades: DataFrame,
    news: DataFrame,
    windows: Table,
    stored_trades: Table,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Maintain a `LIVE_WINDOWS` table, upserting new articles and those affected by new trades.

    An article may arrive days after its trades. A stream-stream join would have to buffer and join
    all of those trades in its state, so they are looked up in `stored_trades` instead. That is
    either the trade stream's source table or a `SEEN_TRADES` table that this job populates.
    """

    def drop_late_trades(df: DataFrame) -> DataFrame:
        return punctual(df, "trade_timestamp", "ingested_at", settings.bar_lookback)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_trades, new_articles = _split_trades_and_news(batch_df)
        if stored_trades.layout == SEEN_TRADES:
            stored_trades.replace_folders(
                new_trades.withColumn("batch_id", lit(batch_id))
            )
        to_refresh = new_articles.select(*_ARTICLE_COLUMNS).union(
            _find_affected_articles(windows, new_trades, settings)
        )
        articles = checkpoint_to_shared_dir(to_refresh.distinct())
        trade_extent = event_windows.get_required_trade_extent(articles, settings)
        if trade_extent.rows:
            candidate_trades = drop_late_trades(stored_trades.within(trade_extent))
            windows.upsert(
                event_windows.with_reaction_stats(articles, candidate_trades, settings)
            )

    recent_news = punctual(
        news, "published_at", "ingested_at", timedelta(days=settings.poll_lookback_days)
    )
    return each_batch(
        _union_trades_and_news(drop_late_trades(trades), recent_news),
        windows.checkpoint,
        process_batch,
    )


def live_company_days(
    trades: DataFrame, news: DataFrame, table: Table
) -> DataStreamWriter:
    """Maintain a `LIVE_DAYS` table. A day with news but no trades yet has a trade count of 0."""
    additive_columns = ("trade_count", "volume", "price_sum", "news_count")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        new_trades, new_articles = _split_trades_and_news(batch_df)
        daily_trades = daily.aggregate_daily_trades(new_trades)
        daily_news = daily.aggregate_daily_news(new_articles)
        return daily_trades.unionByName(daily_news, allowMissingColumns=True)

    def merge_aggregates(partial_aggregates: DataFrame) -> DataFrame:
        merged = partial_aggregates.groupBy(*DAY_KEY).agg(
            *sum_columns(*additive_columns),
            *merged_extremes(),
            flatten(collect_list("headlines")).alias("headlines"),
            F.max("batch_id").alias("batch_id"),
        )
        return merged.withColumns(
            {**daily.trade_stat_columns(), "top_headlines": daily.top_headlines()}
        )

    return accumulate(
        _union_trades_and_news(trades, news, "headline"),
        table,
        aggregate_batch,
        merge_aggregates,
    )


def screen_alerts(
    trades: DataFrame,
    news: DataFrame,
    table: Table,
    *,
    min_news: int = 2,
    min_range_pct: float = 1,
    window_minutes: int = 60,
    step_minutes: int = 15,
    lateness: timedelta = timedelta(hours=2),
) -> DataStreamWriter:
    """Maintain an `ALERTS` table of sliding windows that meet the news count and price range thresholds.

    Neither metric can decrease, so an alert is emitted immediately and updated as more data arrives.
    """

    def prepare_events(
        stream: DataFrame, valid_df: DataFrame, time_column: str, value_column: str
    ) -> DataFrame:
        on_time_df = punctual(valid_df, time_column, "ingested_at", lateness)
        events = on_time_df.select(
            "symbol", col(time_column).alias("time"), value_column
        )
        return watermarked_by_arrival(
            events, "time", stream.select("ingested_at"), lateness
        )

    window = F.window("time", f"{window_minutes} minutes", f"{step_minutes} minutes")
    alerts = (
        prepare_events(trades, trades.where("price > 0"), "trade_timestamp", "price")
        .unionByName(
            prepare_events(news, news, "published_at", "article_id"),
            allowMissingColumns=True,
        )
        .groupBy("symbol", window)
        .agg(
            count("article_id").alias("news_count"),
            count("price").alias("trade_count"),
            *price_extremes(),
        )
        .withColumns(
            {"window_start": col("window.start"), "price_range_pct": price_range_pct()}
        )
        .where(
            (col("news_count") >= min_news) & (col("price_range_pct") >= min_range_pct)
        )
    )
    return each_batch(
        alerts, table.checkpoint, lambda batch_df, _: table.upsert(batch_df)
    )
