"""Archive object keys and the news archive, stored as JSON Lines partitioned by poll date and symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    format_string,
    parse_json,
    substring,
    to_json,
    unix_micros,
    url_encode,
    when,
)

from tapewire.functions.times import utc_clock, utc_date
from tapewire.operators.dedup import deduplicate_by_key
from tapewire.sources.tables import TableSpec, Table

_MAX_PARTITION_NAME_LENGTH = 64

_TABLE_SPEC = TableSpec(
    "article_id bigint, requested_for string, polled_micros bigint, article variant, "
    "ingest_date date, symbol string",
    key=("ingest_date", "requested_for", "article_id"),
    folders=("ingest_date", "symbol"),
    format="json",
    many_folders=True,
)


def object_key(
    date: Column | str, symbol: Column | str, article_id: Column | str
) -> Column:
    """Build the object key for an archived article."""
    return format_string("raw/news/%s/%s/%d.json", concat(date), symbol, article_id)


def flush_key(flushed_at: Column | str) -> Column:
    """Build the object key for an archived batch of trades from its UTC flush date and time."""
    flush_date = concat(utc_date(flushed_at))
    return format_string(
        "raw/trades/%s/%02d%02d%02d.parquet", flush_date, *utc_clock(flushed_at)
    )


class NewsArchive:
    """Stores the latest fetched version of each article per poll date and symbol.

    `history` holds earlier entries, which are read in place. Entries written to this archive take
    precedence over historical entries with the same object key.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ) -> None:
        self._table = Table(spark, path, _TABLE_SPEC)
        self._history = history

    def store(self, articles: DataFrame) -> None:
        """Upsert articles, which must include `ingest_date`, `polled_at` and `raw_json`.

        Each record stores its poll time, so replaying an old poll can't overwrite a newer version.
        """
        # Symbols are free text, so sanitize the partition value and keep the original in `requested_for`.
        records = articles.select(
            "article_id",
            col("symbol").alias("requested_for"),
            unix_micros("polled_at").alias("polled_micros"),
            parse_json("raw_json").alias("article"),
            "ingest_date",
            when(col("symbol") == "", "_")
            .otherwise(substring(url_encode("symbol"), 1, _MAX_PARTITION_NAME_LENGTH))
            .alias("symbol"),
        )

        def keep_latest(versions: DataFrame) -> DataFrame:
            return deduplicate_by_key(
                versions, _TABLE_SPEC.key, [desc("polled_micros")]
            )

        if self._table.exists():
            self._table.merge(
                records,
                lambda existing, updates: keep_latest(existing.unionByName(updates)),
            )
        else:
            self._table.append(keep_latest(records))

    def read(self) -> DataFrame:
        """Return all entries, including history, with the `schemas.NEWS_ARCHIVE` schema."""
        added_entries = self.added()
        if self._history is None:
            return added_entries
        return added_entries.unionByName(
            self._history.join(added_entries, "object_key", "left_anti")
        )

    def added(self) -> DataFrame:
        """Return the entries written to this archive, excluding history."""
        return self._table.read().select(
            object_key("ingest_date", "requested_for", "article_id").alias(
                "object_key"
            ),
            "ingest_date",
            col("requested_for").alias("symbol"),
            to_json("article").alias("body"),
        )
