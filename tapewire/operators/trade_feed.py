"""Parse the trade feed's JSON frames into validated, typed trades.

Parsing and validation need no shuffle, and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    posexplode_outer,
    struct,
    to_json,
    translate,
    trim,
    when,
)

from tapewire.functions import variants
from tapewire.functions.aggregates import sum_columns
from tapewire.functions.amounts import to_price, to_volume
from tapewire.functions.times import from_epoch_millis, next_flush
from tapewire.operators.dedup import get_new_records
from tapewire.operators.extent import Extent
from tapewire.runtime import (
    broadcast_if_small,
    checkpoint_to_shared_dir,
    repartition_for_parallelism,
)
from tapewire.schemas import MAX_SYMBOL_LENGTH, TRADE_KEY

# Arrival order: frame sequence number, then position within the frame.
ARRIVAL = ("seq", "pos")

# Rejection reasons that exclude a trade from the raw table, but not from the archive.
_TABLE_LIMIT_REASONS = ("symbol_too_long", "out_of_range")


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode each frame into one row: `is_trade`, its `data` array, and its raw text if `unreadable`."""
    is_trade = variants.field("message", "type", "string").eqNullSafe("trade")
    return variants.with_parsed_json(
        repartition_for_parallelism(frames, "seq"), "value", "message"
    ).select(
        "seq",
        "received_at",
        is_trade.alias("is_trade"),
        when(is_trade, variants.field("message", "data", "array<variant>")).alias(
            "data"
        ),
        when(~variants.is_object("value", "message"), col("value")).alias("unreadable"),
    )


def reject_reason() -> Column:
    """Return the first validation rule that an unrounded trade fails, or null if it is valid."""

    def is_invalid_amount(amount_col: str) -> Column:
        return ~coalesce(F.abs(amount_col) < float("inf"), lit(False))

    return (
        when(coalesce(length("symbol"), lit(0)) == 0, "missing_symbol")
        .when(is_invalid_amount("price"), "bad_price")
        .when(is_invalid_amount("volume"), "bad_volume")
        .when(col("trade_timestamp").isNull(), "bad_time")
        .when(length("symbol") > MAX_SYMBOL_LENGTH, "symbol_too_long")
        .when(to_price("price").isNull() | to_volume("volume").isNull(), "out_of_range")
    )


def as_spelled(symbol: Column) -> Column:
    return symbol


def tidied(symbol: Column) -> Column:
    """Normalize a symbol by trimming spaces and uppercasing ASCII letters."""
    return translate(trim(symbol), string.ascii_lowercase, string.ascii_uppercase)


def parse_frames(
    frames: DataFrame, normalize_symbol: Callable[[Column], Column] = as_spelled
) -> DataFrame:
    """Parse frames into one row per trade, with its `pos` in the frame and a `reason` if rejected.

    A frame without trades keeps one row with a null `pos`, so that it can still be counted.
    `normalize_symbol` is applied before validation.
    """
    elements = decode_frames(frames).select(
        "seq",
        "received_at",
        "unreadable",
        posexplode_outer("data").alias("pos", "element"),
    )
    typed = variants.with_columns_once(
        elements,
        symbol=normalize_symbol(variants.string_field("element", "s")),
        price=variants.number_field("element", "p"),
        volume=variants.number_field("element", "v"),
        epoch_millis=variants.integer_field("element", "t"),
        conditions=variants.field_or_default("element", "c", "array<string>", array()),
    )
    cleaned = typed.withColumns(
        {
            "symbol": nullif("symbol", lit("")),
            "trade_timestamp": from_epoch_millis(col("epoch_millis")),
        }
    )
    return variants.with_columns_once(cleaned, reason=reject_reason())


def flag_untracked_trades(parsed: DataFrame, watchlist: DataFrame | None) -> DataFrame:
    """Add `is_tracked`, and set `reason` to "untracked" for otherwise valid trades not on the watchlist."""
    if watchlist is None:
        return parsed.withColumn("is_tracked", lit(True))
    tracked_symbols = watchlist.select(
        "symbol", lit(True).alias("is_tracked")
    ).distinct()
    reason = coalesce("reason", when(isnull("is_tracked"), "untracked"))
    return parsed.join(
        broadcast_if_small(tracked_symbols), "symbol", "left"
    ).withColumn("reason", reason)


def clear_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Null out the JSON payload of valid trades, since it makes up most of a parsed row's size."""
    return parsed.withColumn("element", when(col("reason").isNotNull(), col("element")))


def rejects(parsed: DataFrame) -> DataFrame:
    """Return rejected trades and unreadable frames (`pos` -1), with their text as `payload`."""
    is_unreadable = col("unreadable").isNotNull()
    is_rejected = col("pos").isNotNull() & col("reason").isNotNull()
    return parsed.where(is_unreadable | is_rejected).select(
        "seq",
        coalesce("pos", lit(-1)).alias("pos"),
        "received_at",
        when(is_unreadable, "unreadable_frame")
        .otherwise(col("reason"))
        .alias("reason"),
        coalesce("unreadable", to_json("element")).alias("payload"),
    )


def parse_quarantined(
    quarantined: DataFrame,
    watchlist: DataFrame | None,
    normalize_symbol: Callable[[Column], Column],
) -> DataFrame:
    """Revalidate the output of `rejects`, one frame per trade, keeping the old reason as `earlier_reason`."""
    wrapped_payload = concat(lit('{"type":"trade","data":['), "payload", lit("]}"))
    frames = quarantined.select(
        struct(*ARRIVAL, "payload", col("reason").alias("earlier_reason")).alias("seq"),
        "received_at",
        when(col("pos") < 0, col("payload")).otherwise(wrapped_payload).alias("value"),
    )
    revalidated = flag_untracked_trades(
        parse_frames(frames, normalize_symbol), watchlist
    ).drop("pos", "element")
    # A timestamp sent as 5.0 was serialized as 5, and must not now be accepted as an integer.
    keep_earlier_reason = isnotnull("unreadable") | (
        col("earlier_reason") == "bad_time"
    )
    reason = when(keep_earlier_reason, col("earlier_reason")).otherwise(col("reason"))
    return revalidated.select("seq.*", *revalidated.drop("seq").columns).withColumn(
        "reason", reason
    )


def get_well_formed_trades(parsed: DataFrame, flush_interval: timedelta) -> DataFrame:
    """Return well-formed trades with their flush time, without rounding or deduplicating them."""
    return (
        parsed.where(col("reason").isNull() | col("reason").isin(*_TABLE_LIMIT_REASONS))
        .withColumn("flushed_at", next_flush("received_at", flush_interval))
        .drop("element", "unreadable", "epoch_millis")
    )


def to_raw_trades(trades: DataFrame) -> DataFrame:
    """Return trades with no rejection `reason`, with price and volume rounded for the raw table."""
    return trades.where(col("reason").isNull()).withColumns(
        {"price": to_price("price"), "volume": to_volume("volume")}
    )


def filter_by_watchlist(df: DataFrame, watchlist: DataFrame | None) -> DataFrame:
    """Keep rows whose symbol exactly matches a watchlist entry, or all rows if `watchlist` is None."""
    if watchlist is None:
        return df
    return df.join(
        broadcast_if_small(watchlist.select("symbol")), "symbol", "left_semi"
    )


def find_unarchived_trades(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Return stored trades with no archived match after rounding, converted to the archive's format."""
    amount_cols = ("price", "volume")
    rounded_cols = {
        f"rounded_{name}": col(name).try_cast("decimal(38,4)") for name in amount_cols
    }
    stored_as_double = stored.withColumns(
        {name: col(name).cast("double") for name in amount_cols}
    )
    return (
        stored_as_double.withColumns(rounded_cols)
        .join(
            archived.withColumns(rounded_cols),
            ["symbol", "trade_timestamp", *rounded_cols],
            "left_anti",
        )
        .select("id", *TRADE_KEY, "conditions", col("ingested_at").alias("flushed_at"))
    )


def compute_flush_counts(
    frames: DataFrame,
    watchlist: DataFrame,
    stored: DataFrame,
    flush_interval: timedelta,
) -> DataFrame:
    """Count the trades received, kept, dropped, inserted and skipped in each flush."""
    is_valid = col("reason").isNull()
    # Dropped trades and empty frames have null keys, so they aggregate into one row per flush.
    counts_by_key = checkpoint_to_shared_dir(
        flag_untracked_trades(parse_frames(frames), watchlist)
        .withColumns({"price": to_price("price"), "volume": to_volume("volume")})
        .groupBy(
            next_flush("received_at", flush_interval).alias("flushed_at"),
            *[when(is_valid, col(name)).alias(name) for name in TRADE_KEY],
        )
        .agg(
            count_if(coalesce("pos", lit(0)) == 0).alias("frames"),
            count("pos").alias("received"),
            count_if(is_valid).alias("kept"),
            F.min("seq").alias("seq"),
        )
    )
    candidates = counts_by_key.where(col("kept") > 0)
    extent = Extent.of(candidates, "trade_timestamp")
    stored_in_range = stored.where(extent.covers("trade_timestamp"))
    inserted = get_new_records(
        candidates, stored_in_range, TRADE_KEY, ["seq"], extent.rows
    ).select("flushed_at", lit(1).alias("inserted"))
    return (
        counts_by_key.unionByName(inserted, allowMissingColumns=True)
        .groupBy("flushed_at")
        .agg(*sum_columns("frames", "received", "kept", "inserted"))
        .select(
            "flushed_at",
            "frames",
            "received",
            "kept",
            (col("received") - col("kept")).alias("dropped"),
            "inserted",
            (col("kept") - col("inserted")).alias("skipped"),
        )
    )
