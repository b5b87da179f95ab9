"""Continuous monitoring of the trade feed, overall and per symbol.

Health checks expect rows in ingestion order. Uptime sessions handle out-of-order rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tapewire.config import DEFAULTS, Settings
from tapewire.functions.aggregates import sum_columns
from tapewire.functions.times import MINUTE, ceil_time, floor_time, shift, time_sequence
from tapewire.operators.intervals import with_island
from tapewire.runtime import checkpoint_to_shared_dir
from tapewire.sources.tables import TableSpec, Table
from tapewire.streaming.state import accumulate, each_batch

HEALTH_CHECKS = TableSpec(
    "as_of timestamp, trade_count bigint, latest_trade timestamp, latest_ingested timestamp, "
    "is_stale boolean, is_due boolean, batch_id bigint",
    key=("as_of",),
    folders=("check_date",),
    dated_by="as_of",
)
UPTIME_SESSIONS = TableSpec(
    "symbol string, first_ingested timestamp, last_ingested timestamp, trade_count bigint, "
    "batch_id bigint",
    key=("symbol", "last_ingested"),
    folders=("last_date",),
    dated_by="last_ingested",
    shown="trade_count > 0",
)


def feed_health(
    trades: DataFrame,
    table: Table,
    settings: Settings = DEFAULTS,
    *,
    interval: timedelta = 5 * MINUTE,
    heartbeat: DataFrame | None = None,
) -> DataStreamWriter:
    """Maintain a `HEALTH_CHECKS` table with one row per check, including checks with no trades.

    A trade also counts towards future checks, whose rows stay hidden until `is_due` is true. A
    `heartbeat` stream with a `timestamp` column, such as Spark's rate source, marks checks as
    due even when no trades arrive.
    """
    threshold = settings.stale_minutes * MINUTE
    if threshold < interval:
        raise ValueError("Checks must come at least once per staleness threshold")
    events = trades.select("ingested_at", "trade_timestamp")
    if heartbeat is not None:
        events = events.union(
            heartbeat.select(floor_time("timestamp", interval), lit(None))
        )
    latest_aggs = [
        F.max(name).alias(name) for name in ("latest_trade", "latest_ingested")
    ]

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        is_trade = col("trade_timestamp").isNotNull()
        buckets = batch.groupBy(
            ceil_time("ingested_at", interval).alias("first_check"),
            floor_time(shift("ingested_at", threshold), interval).alias("last_check"),
        ).agg(
            count_if(is_trade).alias("trade_count"),
            F.max("trade_timestamp").alias("latest_trade"),
            F.max(when(is_trade, col("ingested_at"))).alias("latest_ingested"),
        )
        check_counts = buckets.withColumn(
            "as_of", explode(time_sequence("first_check", "last_check", interval))
        )
        last_due = table.read().where("is_due").agg(F.max("as_of"))
        due_checks = (
            buckets.select("first_check")
            .union(last_due)
            .agg(
                F.min("first_check").alias("first"), F.max("first_check").alias("last")
            )
            .select(explode(time_sequence("first", "last", interval)).alias("as_of"))
            .withColumn("is_due", lit(True))
        )
        return check_counts.unionByName(due_checks, allowMissingColumns=True)

    def merge_checks(checks: DataFrame) -> DataFrame:
        merged = checks.groupBy("as_of").agg(
            *sum_columns("trade_count"),
            *latest_aggs,
            (count_if("is_due") > 0).alias("is_due"),
            F.max("batch_id").alias("batch_id"),
        )
        return merged.withColumn("is_stale", col("trade_count") == 0)

    return accumulate(events, table, aggregate_batch, merge_checks)


def symbol_uptime(
    trades: DataFrame, table: Table, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Sessionize each symbol's trades into an `UPTIME_SESSIONS` table, with the staleness threshold as the gap."""
    gap = settings.stale_minutes * MINUTE

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Rows in the same time bucket of width `gap` always belong to the same session.
        buckets = batch.groupBy(
            "symbol", floor_time("ingested_at", gap).alias("cell")
        ).agg(
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
            count("*").alias("trade_count"),
        )
        incoming = checkpoint_to_shared_dir(buckets.drop("cell"))
        earliest = incoming.agg(F.min("first_ingested")).toArrow()[0][0].as_py()
        if earliest is None:
            return
        intervals = table.since(earliest - gap).unionByName(
            incoming, allowMissingColumns=True
        )
        intervals = with_island(intervals, "first_ingested", "last_ingested", gap)
        sessions = (
            intervals.groupBy("symbol", "island")
            .agg(
                F.min("first_ingested").alias("first_ingested"),
                F.max("last_ingested").alias("last_ingested"),
                *sum_columns("trade_count"),
                bool_or(col("batch_id").isNull()).alias("has_grown"),
                (count_if(col("batch_id") >= batch_id) > 0).alias("is_done"),
            )
            .where(col("has_grown") & ~col("is_done"))
        )
        # Stored sessions that were merged into a longer one are soft-deleted in the same write.
        session_ends = sessions.select(
            "symbol", "island", col("last_ingested").alias("end")
        )
        superseded = intervals.join(session_ends, ["symbol", "island"]).where(
            "batch_id IS NOT NULL AND last_ingested < end"
        )
        tombstones = superseded.select(*table.layout.key, lit(0).alias("trade_count"))
        changes = sessions.unionByName(tombstones, allowMissingColumns=True)
        table.upsert(changes.withColumn("batch_id", lit(batch_id)))

    return each_batch(
        trades.select("symbol", "ingested_at"), table.checkpoint, process_batch
    )
