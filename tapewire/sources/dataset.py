"""Read-only access to an exported dataset with one Parquet file or directory per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapewire import schemas


class Dataset:
    """Reads `<folder>/<table>.parquet` using the declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    @cached_property
    def trades(self) -> DataFrame:
        return self._read("raw_trades", schemas.RAW_TRADES)

    @cached_property
    def news(self) -> DataFrame:
        return self._read("raw_news", schemas.RAW_NEWS)

    @cached_property
    def frames(self) -> DataFrame:
        return self._read("trade_frames", schemas.TRADE_FRAMES)

    @cached_property
    def responses(self) -> DataFrame:
        return self._read("news_responses", schemas.NEWS_RESPONSES)

    @cached_property
    def archived_trades(self) -> DataFrame:
        """Archived trades, each treated as a single-trade frame because exports assign one ID per trade."""
        df = self._read("trade_archive", f"id bigint, {schemas.SOURCE_TRADE}")
        return df.withColumnRenamed("id", "seq").withColumn("pos", lit(0))

    @cached_property
    def archived_news(self) -> DataFrame:
        return self._read("news_archive", schemas.NEWS_ARCHIVE)

    @cached_property
    def labels(self) -> DataFrame:
        return self._read("news_labels", schemas.NEWS_LABELS)

    @cached_property
    def watchlist(self) -> DataFrame:
        return self._read("watchlist", schemas.WATCHLIST)
