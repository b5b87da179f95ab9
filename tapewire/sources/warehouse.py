"""Raw, curated, archive and quarantine tables under a single root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewire import schemas
from tapewire.runtime import new_scratch_path
from tapewire.sources.archives import NewsArchive
from tapewire.sources.raw_tables import RawTable
from tapewire.sources.tables import TableSpec, Table

# Raw tables add lineage columns to the base schema: the source frame and position within it for
# a trade, and the archive object key for a restored article.
RAW_TRADES = TableSpec(
    f"{schemas.RAW_TRADES}, seq bigint, pos int, compaction int",
    key=schemas.TRADE_KEY,
    folders=("trade_date",),
    dated_by="trade_timestamp",
    hourly=True,
    stamped_by="ingested_at",
)
RAW_NEWS = TableSpec(
    f"{schemas.RAW_NEWS}, object_key string, compaction int",
    key=("article_id",),
    folders=("published_date",),
    dated_by="published_at",
    order=("symbol", "published_at"),
    stamped_by="ingested_at",
)
TRADE_SUMMARIES = TableSpec(
    schemas.TRADE_SUMMARIES,
    key=schemas.BAR_KEY,
    folders=("window_date",),
    dated_by="window_start",
    stamped_by="created_at",
)
NEWS_TRADE_WINDOWS = TableSpec(
    schemas.NEWS_TRADE_WINDOWS,
    key=("news_id",),
    folders=("published_date",),
    dated_by="published_at",
    order=("symbol", "published_at"),
    stamped_by="created_at",
)
COMPANY_EVENTS = TableSpec(
    schemas.COMPANY_EVENTS,
    key=schemas.DAY_KEY,
    folders=("event_date",),
    stamped_by="created_at",
)
NEWS_SENTIMENT = TableSpec(
    "article_id bigint, published_at timestamp, sentiment string, confidence double",
    key=("article_id",),
    folders=("published_date",),
    dated_by="published_at",
)
TRADE_ARCHIVE = TableSpec(
    f"seq bigint, pos int, {schemas.SOURCE_TRADE}",
    key=("seq", "pos"),
    folders=("ingest_date",),
    dated_by="flushed_at",
)
COMPACT_TRADE_ARCHIVE = TableSpec(
    TRADE_ARCHIVE.columns,
    key=("seq", "pos"),
    folders=("trade_date",),
    dated_by="trade_timestamp",
    order=("symbol", "trade_timestamp"),
)
TRADE_QUARANTINE = TableSpec(
    "seq bigint, pos int, received_at timestamp, reason string, payload string",
    key=("seq", "pos"),
    folders=("ingest_date",),
    dated_by="received_at",
    shown="reason IS NOT NULL",
)
NEWS_QUARANTINE = TableSpec(
    "seq bigint, pos int, polled_at timestamp, symbol string, article_id bigint, reason string, "
    "hidden_copies bigint, payload string",
    key=("seq", "pos"),
    folders=("ingest_date",),
    dated_by="polled_at",
)
TRADE_ARCHIVE_QUARANTINE = TableSpec(
    f"{TRADE_ARCHIVE.columns}, reason string",
    key=("seq", "pos"),
    folders=("ingest_date",),
    dated_by="flushed_at",
)
NEWS_ARCHIVE_QUARANTINE = TableSpec(
    f"{schemas.NEWS_ARCHIVE}, reason string",
    key=("object_key",),
    folders=("ingest_date",),
)
DATABASE_QUARANTINE = TableSpec(
    "table_name string, row_key string, column_name string, true_value string, created_at timestamp",
    key=("table_name", "row_key", "column_name", "created_at"),
    folders=("created_date",),
    dated_by="created_at",
)

_SQL_TABLES = (
    "raw_trades",
    "raw_news",
    "trade_summaries",
    "news_trade_windows",
    "company_events",
    "news_sentiment",
)


class Warehouse:
    """All tables that the jobs write. Directories are created on first write.

    `trades` and `news` provide existing raw data, and `archived_trades` and `archived_news`
    provide existing archives. All of them are read in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        trades: DataFrame | None = None,
        news: DataFrame | None = None,
        archived_trades: DataFrame | None = None,
        archived_news: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.raw_trades = RawTable(spark, f"{root}/raw/trades", RAW_TRADES, trades)
        self.raw_news = RawTable(spark, f"{root}/raw/news", RAW_NEWS, news)
        self.raw_tables = (self.raw_trades, self.raw_news)
        self.trade_summaries = self.table("curated/trade_summaries", TRADE_SUMMARIES)
        self.news_trade_windows = self.table(
            "curated/news_trade_windows", NEWS_TRADE_WINDOWS
        )
        self.company_events = self.table("curated/company_events", COMPANY_EVENTS)
        self.news_sentiment = self.table("curated/news_sentiment", NEWS_SENTIMENT)
        self.trade_archive = Table(
            spark, f"{root}/archive/trades", TRADE_ARCHIVE, archived_trades
        )
        self.compact_trade_archive = self.table(
            "archive/trades_by_date", COMPACT_TRADE_ARCHIVE
        )
        self.news_archive = NewsArchive(spark, f"{root}/archive/news", archived_news)
        self.trade_quarantine = self.table("quarantine/trade_feed", TRADE_QUARANTINE)
        self.news_quarantine = self.table("quarantine/news_feed", NEWS_QUARANTINE)
        self.trade_archive_quarantine = self.table(
            "quarantine/trade_archive", TRADE_ARCHIVE_QUARANTINE
        )
        self.news_archive_quarantine = self.table(
            "quarantine/news_archive", NEWS_ARCHIVE_QUARANTINE
        )
        self.database_quarantine = self.table(
            "quarantine/database", DATABASE_QUARANTINE
        )

    @classmethod
    def scratch(cls, spark: SparkSession, **existing: DataFrame) -> Warehouse:
        """Create a warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), **existing)

    def table(self, relative_path: str, layout: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{relative_path}", layout)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL, registering the raw and curated tables it references as temp views."""
        for name in _SQL_TABLES:
            if name in statement.lower():
                getattr(self, name).read().createOrReplaceTempView(name)
        return self.spark.sql(statement)
