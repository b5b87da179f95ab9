"""Single-pass quantiles and distinct counts, using sketches and histograms to keep partial results small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    xxhash64,
)

from tapewire.functions.aggregates import sum_columns
from tapewire.functions.amounts import to_volume
from tapewire.functions.times import utc_date
from tapewire.operators import quantiles
from tapewire.operators.bars import filter_positive_prices
from tapewire.schemas import DAY_KEY, TRADE_KEY, UNITS_PER_SHARE, VOLUME_SUM

# 2**18 HyperLogLog registers give a standard error of 0.2%.
_REGISTER_BITS = 18
# A KLL sketch of this size has a rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2000
# Sketches are merged in this many groups first, so that no task receives one from every partition.
_MERGE_GROUPS = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("group", spark_partition_id() % _MERGE_GROUPS)


def estimate_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 trade sizes per symbol and day, plus a per-symbol rollup with a null date.

    The sketches store integer volume units, so every estimate is an observed trade size.
    """
    ranks = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    volume_units = (col("volume") * UNITS_PER_SHARE).cast("bigint")
    partial_sketches = (
        _with_merge_group(trades)
        .groupBy("symbol", utc_date("trade_timestamp").alias("event_date"), "group")
        .agg(kll_sketch_agg_bigint(volume_units, _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    merged_sketch = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias(
        "sketch"
    )

    def estimate_size(rank: float) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(rank))
        return to_volume(estimate.cast("decimal(20,0)") / UNITS_PER_SHARE)

    sketches = partial_sketches.groupingSets([list(DAY_KEY), ["symbol"]], *DAY_KEY).agg(
        merged_sketch
    )
    return sketches.select(
        *DAY_KEY,
        kll_sketch_get_n_bigint("sketch").alias("trade_count"),
        *[estimate_size(rank).alias(name) for name, rank in ranks.items()],
    )


def compute_price_bands(trades: DataFrame) -> DataFrame:
    """Compute the volume-weighted 5th, 50th and 95th price percentiles per symbol and day."""
    dated_trades = (
        filter_positive_prices(trades)
        .where("volume > 0")
        .withColumn("event_date", utc_date("trade_timestamp"))
    )
    bands = {
        "low_band": quantiles.lower_quantile(5),
        "mid_price": quantiles.lower_quantile(50),
        "high_band": quantiles.lower_quantile(95),
    }
    return quantiles.compute_histogram_quantiles(
        dated_trades, DAY_KEY, "price", bands, weight="volume"
    ).select(
        *DAY_KEY, col("total_weight").try_cast(VOLUME_SUM).alias("total_volume"), *bands
    )


def distinct_trades(archived: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trades per flush date, plus a grand total with a null date."""
    partial_sketches = (
        _with_merge_group(archived)
        .groupBy(utc_date("flushed_at").alias("ingest_date"), "group")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*TRADE_KEY), _REGISTER_BITS).alias("sketch"),
        )
    )
    merge_aggregates = [
        *sum_columns("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    daily_sketches = partial_sketches.groupBy("ingest_date").agg(*merge_aggregates)
    return daily_sketches.unionByName(
        daily_sketches.agg(*merge_aggregates), allowMissingColumns=True
    ).select(
        "ingest_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("distinct_trades"),
    )
