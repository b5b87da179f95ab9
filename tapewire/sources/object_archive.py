"""Readers for the object archives written by a single-node collector.

Trades are stored in `raw/trades/DATE/HHMMSS.parquet`, one file per flush, and articles in
`raw/news/DATE/SYMBOL/ID.json`. Both are read into the schemas that restore and replay expect.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    timestamp_seconds,
    to_timestamp,
    unix_seconds,
    url_decode,
)

_FLUSH_KEY_PATTERN = r"(\d{4}-\d\d-\d\d/\d{6})\.parquet$"
_ARTICLE_KEY_PATTERN = r"raw/news/(\d{4}-\d\d-\d\d)/(.*)/[^/]*\.json$"

_ARCHIVED_TRADE_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "price": pa.float64(),
        "volume": pa.float64(),
        "trade_timestamp": pa.timestamp("us", "UTC"),
        "conditions": pa.list_(pa.string()),
    }
)


def read_archived_trades(spark: SparkSession, root: str) -> DataFrame:
    """Read all archived trades, with their flush sequence number and row position in the file.

    Each file's schema was inferred at write time. Types vary between files and include nanosecond
    timestamps, which Spark's Parquet reader rejects, so tasks convert one file at a time.
    """

    def parse_parquet_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seq, content in zip(batch["seq"], batch["content"]):
                table = pq.read_table(
                    content.as_buffer(), columns=_ARCHIVED_TRADE_SCHEMA.names
                ).cast(_ARCHIVED_TRADE_SCHEMA)
                positions = pa.array(range(len(table)), pa.int32())
                numbered = table.append_column(
                    "seq", pa.repeat(seq, len(table))
                ).append_column("pos", positions)
                yield from numbered.to_batches()

    flush_time = concat(regexp_extract("path", _FLUSH_KEY_PATTERN, 1), lit("Z"))
    return (
        spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
        .load(f"{root}/raw/trades", "binaryFile")
        .select(
            unix_seconds(to_timestamp(flush_time, "yyyy-MM-dd/HHmmssX")).alias("seq"),
            "content",
        )
        .mapInArrow(
            parse_parquet_files,
            "symbol string, price double, volume double, trade_timestamp timestamp, "
            "conditions array<string>, seq bigint, pos int",
        )
        .withColumn("flushed_at", timestamp_seconds("seq"))
    )


def read_archived_articles(spark: SparkSession, root: str) -> DataFrame:
    """Read all archived articles into the `schemas.NEWS_ARCHIVE` schema."""
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))

    def extract_from_path(group: int) -> Column:
        return regexp_extract(path, _ARTICLE_KEY_PATTERN, group)

    objects = spark.read.text(
        f"{root}/raw/news",
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    return objects.select(
        extract_from_path(0).alias("object_key"),
        extract_from_path(1).cast("date").alias("ingest_date"),
        extract_from_path(2).alias("symbol"),
        col("value").alias("body"),
    )
