"""Audits of trade and news ingestion, and of the effects of late data and feed failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tapewire.config import DEFAULTS, Settings
from tapewire.functions import exchange
from tapewire.functions.aggregates import sortable_trade, sum_columns
from tapewire.functions.amounts import to_price, to_volume
from tapewire.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    bar_start,
    floor_time,
    micros_between,
    shift,
    time_sequence,
    utc_date,
)
from tapewire.operators import quantiles
from tapewire.operators.bars import aggregate_bar_totals
from tapewire.operators.ordered import (
    sample_slice_boundaries,
    with_running_aggregates,
    with_slice_id,
)
from tapewire.operators.trade_feed import reject_reason
from tapewire.runtime import broadcast_if_small, checkpoint_to_shared_dir

# Ingestion SLAs: the maximum allowed delay between event time and ingestion time.
TRADE_DEADLINE = timedelta(seconds=60)
NEWS_DEADLINE = timedelta(minutes=30)


def compute_ingestion_latency(trades: DataFrame, news: DataFrame) -> DataFrame:
    """Compute late row counts and exact latency percentiles per feed and ingestion date."""

    def select_delays(
        df: DataFrame, feed: str, time_col: str, deadline: timedelta
    ) -> DataFrame:
        delay = micros_between(time_col, "ingested_at")
        return df.select(
            lit(feed).alias("feed"),
            utc_date("ingested_at").alias("ingest_date"),
            delay.alias("delay"),
            (delay > deadline // MICROSECOND).alias("is_late"),
        )

    delays = select_delays(trades, "trades", "trade_timestamp", TRADE_DEADLINE).union(
        select_delays(news, "news", "published_at", NEWS_DEADLINE)
    )
    group_keys = ["feed", "ingest_date"]
    percentiles = {
        f"p{percent}_us": quantiles.lower_quantile(percent) for percent in (50, 95, 99)
    }
    counts = delays.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        count_if(col("delay") < 0).alias("early_rows"),
        count_if("is_late").alias("late_rows"),
        F.max("delay").alias("max_us"),
    )
    return counts.join(
        quantiles.compute_two_pass_quantiles(delays, group_keys, "delay", percentiles),
        group_keys,
    ).select(
        *group_keys, "row_count", "early_rows", "late_rows", *percentiles, "max_us"
    )


def _find_ingestion_gaps(trades: DataFrame, threshold: timedelta) -> DataFrame:
    """Find gaps longer than `threshold` between ingestion times, within and across days."""
    # A bucket of width `threshold` can't contain such a gap, so each day reduces to a bounded number of rows.
    buckets = trades.groupBy(
        utc_date("ingested_at").alias("date"), floor_time("ingested_at", threshold)
    ).agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
    ranges = sort_array(collect_list(struct("first", "last"))).alias("ranges")
    daily_ranges = checkpoint_to_shared_dir(
        buckets.groupBy("date").agg(
            ranges, F.min("first").alias("first"), F.max("last").alias("last")
        )
    )
    gap_bounds = transform(
        "ranges",
        lambda x, i: struct(
            x.last.alias("gap_start"), get("ranges", i + 1).first.alias("gap_end")
        ),
    )
    gaps = (
        daily_ranges.select("ranges")
        .union(daily_ranges.agg(ranges))
        .select(inline(gap_bounds))
    )
    return gaps.where(col("gap_end") > shift("gap_start", threshold))


def detect_feed_outages(trades: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find ingestion gaps longer than the staleness threshold and count the trades delayed by each."""
    gaps = _find_ingestion_gaps(trades, settings.stale_minutes * MINUTE)
    start = col("gap_start")
    end = col("gap_end")
    trade_time = col("trade_timestamp")
    gap_hours = gaps.withColumn(
        "hour", explode(time_sequence(floor_time(start, HOUR), end, HOUR))
    )
    delayed_counts = (
        trades.withColumn("hour", floor_time(trade_time, HOUR))
        .join(broadcast_if_small(gap_hours), "hour")
        .where(
            (trade_time > start) & (trade_time < shift(end, -settings.flush_interval))
        )
        .groupBy("gap_start")
        .agg(count("*").alias("delayed_trades"))
    )
    market_seconds = exchange.regular_micros_between(start, end) / (
        SECOND // MICROSECOND
    )
    return (
        gaps.withColumn("market_seconds", market_seconds)
        .join(delayed_counts, "gap_start", "left")
        .fillna({"delayed_trades": 0})
    )


def measure_out_of_order_arrivals(trades: DataFrame) -> DataFrame:
    """Measure how far trades lag the latest event time already seen, per symbol and ingestion date."""
    lag = greatest(micros_between("trade_timestamp", "newest"), lit(0))
    sliced_trades = with_slice_id(
        trades, ["id"], sample_slice_boundaries(trades, ["id"])
    )
    aggregates = {"newest": (F.max, "trade_timestamp")}
    return (
        with_running_aggregates(
            sliced_trades, ["symbol"], ["id"], aggregates, include_current=False
        )
        .groupBy("symbol", utc_date("ingested_at").alias("ingest_date"))
        .agg(
            count("*").alias("trade_count"),
            count_if(lag > 0).alias("out_of_order"),
            count_if(lag > timedelta(hours=2) // MICROSECOND).alias("over_2_hours"),
            count_if(lag > timedelta(days=2) // MICROSECOND).alias("over_2_days"),
            F.max(lag).alias("max_lag_us"),
        )
    )


def reconcile_archive(trades: DataFrame, archived: DataFrame) -> DataFrame:
    """Count the trades found only in the table, only in the archive or in both, per symbol and date."""
    passes_validation = reject_reason().isNull()
    archive_rows = archived.select(
        "symbol",
        "trade_timestamp",
        when(passes_validation, to_price("price")).alias("price"),
        when(passes_validation, to_volume("volume")).alias("volume"),
        lit(True).alias("is_archived"),
    )
    table_rows = trades.select(
        "symbol", "trade_timestamp", "price", "volume", lit(False)
    )
    is_valid = col("price").isNotNull()
    archive_count = col("copies")
    is_stored = col("is_stored")
    return (
        archive_rows.union(table_rows)
        .groupBy("symbol", "trade_timestamp", "price", "volume")
        .agg(
            count_if("is_archived").alias("copies"),
            bool_or(~col("is_archived")).alias("is_stored"),
        )
        .withColumns(
            {
                "archive_repeats": when(
                    is_valid & (archive_count > 1), archive_count - 1
                ),
                "unfit_rows": when(~is_valid, archive_count),
            }
        )
        .groupBy("symbol", utc_date("trade_timestamp").alias("trade_date"))
        .agg(
            count_if(is_stored & (archive_count > 0)).alias("in_both"),
            count_if(archive_count == 0).alias("table_only"),
            count_if(is_valid & ~is_stored).alias("archive_only"),
            *sum_columns("archive_repeats", "unfit_rows"),
        )
    )


def find_stale_bars(trades: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find bars with trades ingested after the last hourly refresh whose lookback covered the bar."""

    def last_refresh_time(window_start: Column | str) -> Column:
        return floor_time(shift(window_start, settings.bar_lookback), HOUR)

    is_on_time = col("ingested_at") <= last_refresh_time(
        bar_start("trade_timestamp", settings.bar_minutes)
    )
    bar_totals = aggregate_bar_totals(
        trades.withColumn("in_time", is_on_time),
        settings.bar_minutes,
        count_if("in_time").alias("stored_count"),
        F.sum(when(col("in_time"), col("volume")).otherwise(0)).alias("stored_volume"),
        F.max(when(col("in_time"), sortable_trade())).price.alias("stored_close"),
    )
    return bar_totals.where(col("stored_count") < col("trade_count")).select(
        "symbol",
        "window_start",
        last_refresh_time("window_start").alias("last_refresh"),
        "stored_count",
        col("trade_count").alias("true_count"),
        "stored_volume",
        col("volume").alias("true_volume"),
        "stored_close",
        col("last_trade.price").alias("true_close"),
    )


def build_archive_manifest(compacted: DataFrame) -> DataFrame:
    """Summarize an archive partitioned by `trade_date`, with one row per date and symbol."""
    return compacted.groupBy("trade_date", "symbol").agg(
        count("*").alias("row_count"),
        count_distinct("flushed_at").alias("flush_count"),
        count_if(utc_date("flushed_at") != col("trade_date")).alias("moved_rows"),
        F.min("trade_timestamp").alias("first_trade"),
        F.max("trade_timestamp").alias("last_trade"),
    )
