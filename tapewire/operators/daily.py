"""Trade and news aggregates per company day (one symbol on one UTC date)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    posexplode_outer,
    sort_array,
    when,
)

from tapewire.functions.aggregates import (
    first_and_last_trade,
    sortable_headline,
    price_extremes,
    trade_sums,
)
from tapewire.functions.amounts import (
    divide,
    percent_change,
    price_range_pct,
    to_volume,
)
from tapewire.functions.times import utc_date
from tapewire.operators.bars import filter_positive_prices
from tapewire.operators.ordered import top_n_per_group
from tapewire.schemas import DAY_KEY, PRICE


def _group_by_symbol_day(df: DataFrame, time_col: str, *extra_keys: str) -> GroupedData:
    return df.groupBy("symbol", utc_date(time_col).alias("event_date"), *extra_keys)


def aggregate_daily_trades(trades: DataFrame) -> DataFrame:
    """Aggregate unrounded totals per symbol and date. Spark prunes unused aggregates."""
    price_sum = F.sum("price").alias("price_sum")
    return _group_by_symbol_day(trades, "trade_timestamp").agg(
        *trade_sums(), *price_extremes(), price_sum
    )


def get_open_close_prices(trades: DataFrame) -> DataFrame:
    first_trade, last_trade = first_and_last_trade()
    return _group_by_symbol_day(trades, "trade_timestamp").agg(
        first_trade.price.alias("open_price"), last_trade.price.alias("close_price")
    )


def aggregate_daily_news(news: DataFrame) -> DataFrame:
    """Aggregate `news_count`, `latest_headline` and unsorted `headlines` per symbol and date."""
    return _group_by_symbol_day(news, "published_at").agg(
        count("*").alias("news_count"),
        F.max(sortable_headline()).headline.alias("latest_headline"),
        collect_list(sortable_headline()).alias("headlines"),
    )


def trade_stat_columns() -> dict[str, Column]:
    """Return the output trade statistics derived from daily totals. The mean price is unweighted."""
    return {
        "trade_count": col("trade_count"),
        "total_volume": to_volume("volume"),
        "avg_price": divide("price_sum", "trade_count", PRICE),
        "price_range_pct": price_range_pct(),
    }


def top_headlines() -> Column:
    """Return all of a day's headlines, newest first, or null if there are none."""
    return when(col("news_count") > 0, sort_array("headlines", asc=False).headline)


def _with_daily_news(daily_stats: DataFrame, news: DataFrame) -> DataFrame:
    return daily_stats.join(aggregate_daily_news(news), list(DAY_KEY), "left").fillna(
        {"news_count": 0}
    )


def company_days(trades: DataFrame, news: DataFrame) -> DataFrame:
    """Build the daily summary table. Days with news but no trades are omitted."""
    columns = {**trade_stat_columns(), "top_headlines": top_headlines()}
    return (
        _with_daily_news(aggregate_daily_trades(trades), news)
        .withColumns(columns)
        .select(*DAY_KEY, "news_count", *columns)
    )


def screen_company_days(
    trades: DataFrame, news: DataFrame, min_news: int, min_range_pct: float
) -> DataFrame:
    """Return the company days that meet both the news count and price range thresholds."""
    return (
        _with_daily_news(aggregate_daily_trades(trades), news)
        .withColumns(trade_stat_columns())
        .where(
            (col("news_count") >= min_news) & (col("price_range_pct") >= min_range_pct)
        )
        .select(
            *DAY_KEY,
            "news_count",
            "trade_count",
            "total_volume",
            "price_range_pct",
            "latest_headline",
        )
    )


def get_top_movers(trades: DataFrame, news: DataFrame, limit: int) -> DataFrame:
    """Return each day's top gainers and losers by close-to-close change, with their news counts."""
    previous_close = lag("close_price").over(
        Window.partitionBy("symbol").orderBy("event_date")
    )
    change = col("change_pct")
    moves = (
        get_open_close_prices(filter_positive_prices(trades))
        .withColumn("previous_close", previous_close)
        .withColumn("change_pct", percent_change("previous_close", "close_price"))
        .where(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
    )
    ranked = top_n_per_group(
        moves,
        ["event_date", "side"],
        [F.abs(change).desc(), "symbol"],
        limit,
        "day_rank",
    )
    return _with_daily_news(ranked, news).select(
        "event_date",
        "side",
        "day_rank",
        "symbol",
        "close_price",
        "previous_close",
        "change_pct",
        "news_count",
    )


def aggregate_by_condition(trades: DataFrame) -> DataFrame:
    """Aggregate trades per symbol, date and condition code. Trades without a code are grouped under null."""
    codes = posexplode_outer(array_distinct(array_compact("conditions")))
    # Count only each trade's first exploded row so trades with several codes aren't double-counted.
    daily_trade_count = F.sum("first_rows").over(Window.partitionBy(*DAY_KEY))
    return (
        _group_by_symbol_day(
            trades.select("*", codes.alias("place", "code")), "trade_timestamp", "code"
        )
        .agg(
            count("*").alias("trade_count"),
            F.sum("volume").alias("total_volume"),
            count_if(coalesce("place", lit(0)) == 0).alias("first_rows"),
        )
        .withColumn("trade_share", col("trade_count") / daily_trade_count)
        .drop("first_rows")
    )
