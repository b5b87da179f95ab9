"""Content-based row keys for joining results computed on narrow projections back to their documents.

IDs may be null or duplicated, and row positions change when a task is retried. A content hash
avoids both problems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

_TIMESTAMP_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def row_key(docs: DataFrame) -> Column:
    """Return a non-null 16-byte hash of all columns that identifies a row by its content."""
    non_text_columns = [_quoted_column(name) for name in docs.columns if name != "text"]
    row_json = to_json(
        struct(struct(*non_text_columns), xxhash64("text"), isnull("text")),
        _TIMESTAMP_FORMAT_OPTIONS,
    )
    return coalesce(unhex(md5(row_json)), lit(b""))


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Return each row's `key`, with its columns nested in a `row` struct to avoid name collisions."""
    return docs.select(row_key(docs).alias("key"), struct("*").alias("row"))


def deduplicate_with_row_key(docs: DataFrame) -> DataFrame:
    """Apply `wrap_with_row_key` and deduplicate by key. Each task drops its own duplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        wrap_with_row_key(docs)
        .withColumn("nth", row_number)
        .where("nth = 1")
        .drop("nth")
    )


def unwrap_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `extra_columns`, replacing any columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in names],
        *[column.alias(name) for name, column in extra_columns.items()],
    )
