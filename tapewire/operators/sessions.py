"""Trade and news aggregations by exchange-local date and session, rather than by UTC date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    lag,
    lit,
    size,
    try_divide,
    when,
)

from tapewire.functions import exchange
from tapewire.functions.aggregates import (
    first_and_last_trade,
    sortable_headline,
    sum_columns,
    trade_sums,
    twice_median,
)
from tapewire.functions.amounts import percent_change, vwap
from tapewire.functions.times import MINUTE
from tapewire.operators.bars import filter_positive_prices
from tapewire.schemas import VOLUME_SUM


def summarize_sessions(trades: DataFrame, news: DataFrame) -> DataFrame:
    """Aggregate trade metrics and article counts per symbol, exchange date and session."""

    def session_columns(time_col: str) -> list[Column]:
        return [
            col("symbol"),
            exchange.local_date(time_col).alias("session_date"),
            exchange.session_name(time_col).alias("session_name"),
        ]

    join_keys = ["symbol", "session_date", "session_name"]
    trade_totals = trades.groupBy(*session_columns("trade_timestamp")).agg(
        *trade_sums()
    )
    news_counts = news.groupBy(*session_columns("published_at")).agg(
        count("*").alias("news_count")
    )
    return trade_totals.join(news_counts, join_keys, "full").select(
        *join_keys,
        coalesce("trade_count", lit(0)).alias("trade_count"),
        coalesce("volume", lit(0)).alias("total_volume"),
        vwap().alias("vwap"),
        coalesce("news_count", lit(0)).alias("news_count"),
    )


def compute_overnight_gaps(trades: DataFrame, news: DataFrame) -> DataFrame:
    """Compute each regular session's opening gap, with the news since the symbol's previous close."""
    pre_market, regular_hours, after_hours = range(3)
    minute = exchange.local_minute("published_at")
    phase = (
        when(minute < exchange.MARKET_OPEN // MINUTE, pre_market)
        .when(minute < exchange.MARKET_CLOSE // MINUTE, regular_hours)
        .otherwise(after_hours)
    )
    news_by_phase = news.groupBy(
        "symbol",
        exchange.local_date("published_at").alias("date"),
        phase.alias("phase"),
    ).agg(count("*").alias("news_count"), F.max(sortable_headline()).alias("latest"))
    first_trade, last_trade = first_and_last_trade()
    sessions = (
        filter_positive_prices(trades)
        .where(exchange.session_name("trade_timestamp") == "regular")
        .groupBy("symbol", exchange.local_date("trade_timestamp").alias("date"))
        .agg(
            first_trade.price.alias("open_price"), last_trade.price.alias("close_price")
        )
        .withColumns({"phase": lit(regular_hours), "session_date": col("date")})
    )
    lookahead_window = Window.partitionBy("symbol").orderBy(desc("date"), desc("phase"))
    during_session = (col("date") == col("session_date")) & (
        col("phase") == regular_hours
    )
    date_window = Window.partitionBy("symbol").orderBy("session_date")
    return (
        sessions.unionByName(news_by_phase, allowMissingColumns=True)
        .withColumn("session_date", F.min("session_date").over(lookahead_window))
        .where(col("news_count").isNull() | ~during_session)
        .groupBy("symbol", "session_date")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("open_price", "close_price", "latest")
            ],
            *sum_columns("news_count"),
        )
        .withColumns(
            {
                "previous_date": lag("session_date").over(date_window),
                "previous_close": lag("close_price").over(date_window),
            }
        )
        .where(col("previous_date").isNotNull())
        .select(
            "symbol",
            "session_date",
            "previous_date",
            "previous_close",
            "open_price",
            percent_change("previous_close", "open_price").alias("gap_pct"),
            "news_count",
            col("latest.headline").alias("latest_headline"),
        )
    )


def compute_volume_profile(trades: DataFrame, slot_minutes: int) -> DataFrame:
    """Compute each symbol's typical volume per slot of the exchange day. Slots with no trades count as 0."""
    minute = exchange.local_minute("trade_timestamp")
    slot_volumes = trades.groupBy(
        "symbol",
        exchange.local_date("trade_timestamp").alias("date"),
        (minute - minute % slot_minutes).alias("slot_minute"),
    ).agg(*sum_columns("volume"))
    symbol_window = Window.partitionBy("symbol")
    missing_days = (col("day_count") - size("daily")).cast("int")
    padded_volumes = concat(
        "daily", array_repeat(lit(0).cast(VOLUME_SUM), missing_days)
    )
    volume = col("volume").cast("double")
    return (
        slot_volumes.withColumn(
            "day_count", size(collect_set("date").over(symbol_window)).cast("bigint")
        )
        .groupBy("symbol", "slot_minute", "day_count")
        .agg(*sum_columns("volume"), collect_list("volume").alias("daily"))
        .select(
            "symbol",
            "slot_minute",
            "day_count",
            (volume / col("day_count")).alias("mean_volume"),
            (twice_median(padded_volumes).cast("double") / 2).alias("median_volume"),
            try_divide(
                volume, F.sum("volume").over(symbol_window).cast("double")
            ).alias("volume_share"),
        )
    )
