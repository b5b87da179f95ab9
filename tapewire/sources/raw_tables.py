"""Append-only raw tables, written by ingestion and consumed by live streams."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, substring_index

from tapewire.operators.dedup import get_new_records
from tapewire.operators.extent import Extent
from tapewire.operators.ordered import assign_row_numbers
from tapewire.runtime import checkpoint_to_shared_dir
from tapewire.sources import files
from tapewire.sources.tables import Table

log = logging.getLogger(__name__)


def _read_committed_files(consumer: Table) -> DataFrame:
    """Return the source file names in the committed batches of the stream that maintains `consumer`."""
    spark = consumer.spark
    checkpoint = consumer.checkpoint
    batch_ids = [
        int(name)
        for name in files.list_dir(spark, f"{checkpoint}/commits")
        if name.isdigit()
    ]
    if not batch_ids:
        return spark.sql("SELECT '' AS file LIMIT 0")
    entries = spark.read.json(f"{checkpoint}/sources/*", "path string, batchId bigint")
    committed = entries.where(col("batchId") <= max(batch_ids))
    return committed.select(substring_index("path", "/", -1).alias("file"))


class RawTable(Table):
    """A table that deduplicates by key, keeping the first row, and assigns IDs in arrival order.

    The `compaction` column holds the ID of the last compaction that rewrote a row, or null if none has.
    """

    def insert_new(self, df: DataFrame, order_by: Sequence[str]) -> int:
        """Append the first row for each new key and return the number of rows inserted.

        `order_by` names integer or timestamp columns that define the arrival order without ties.
        """
        df = self._after_recovery(df)
        key = self.layout.key
        time_col = self.layout.dated_by
        extent = Extent.of(df, time_col)
        if not extent.rows:
            return 0
        # A key that excludes the timestamp may be in any date partition, so pruning isn't possible.
        stored = self.within(extent) if time_col in key else self.read()
        new_rows = checkpoint_to_shared_dir(
            get_new_records(df, stored, key, order_by, extent.rows)
        )
        last_id_file = files.JsonStateFile(self.spark, f"{self.path}/_last_id")
        last_id = last_id_file.read() or self.read().agg(F.max("id")).first()[0] or 0
        with_ids, count = assign_row_numbers(
            new_rows, order_by, "id", after=last_id, at_most=extent.rows
        )
        if count:
            # Reserve IDs before writing, so a failed write leaves a gap rather than duplicate IDs.
            last_id_file.write(last_id + count)
            self._note_stamps(self._stamps_of(new_rows))
            self._write(with_ids, "append")
        log.info(
            "Inserted %d rows into %s and skipped %d repeats",
            count,
            self.path,
            extent.rows - count,
        )
        return count

    def _last_compaction(self) -> int:
        return self.added().agg(F.max("compaction")).first()[0] or 0

    def stream(self, consumer: Table) -> DataFrame:
        """Stream each row written to this table exactly once to the query that maintains `consumer`.

        Rows compacted after the query first started are skipped, as it has already read them.
        """
        files.make_dir(self.spark, self.path)
        start_file = files.JsonStateFile(
            self.spark, f"{consumer.path}/_start_in_{self.path.rpartition('/')[2]}"
        )
        if start_file.read() is None:
            if self._replacement.read():
                raise RuntimeError(
                    f"Finish the compaction of {self.path} before starting a new stream on it"
                )
            start_file.write(self._last_compaction())
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        df = reader.load(self.path, self.layout.format, self.layout.columns)
        return df.where(
            isnull("compaction") | (col("compaction") <= start_file.read())
        ).drop("compaction")

    def _dates_to_compact(self, before: date, consumers: Sequence[Table]) -> list[str]:
        """Return earlier dates with uncompacted rows, except those with files a consumer hasn't read."""
        paths = [
            path
            for value, path in self._folders(self.path).items()
            if value < before.isoformat()
        ]
        if not paths:
            return []
        df = self.spark.read.load(
            paths, self.layout.format, self._empty.schema, basePath=self.path
        )
        file_name = col("_metadata.file_name")
        day = col(self.layout.folders[0]).cast("string")
        uncompacted = (
            df.where("compaction IS NULL")
            .select(file_name.alias("file"), day.alias("day"))
            .distinct()
        )

        def collect_dates(files_df: DataFrame) -> set[str]:
            return {row.day for row in files_df.select("day").distinct().collect()}

        eligible_dates = collect_dates(uncompacted)
        for consumer in consumers:
            if unread := collect_dates(
                uncompacted.join(_read_committed_files(consumer), "file", "left_anti")
            ):
                log.warning(
                    "Not compacting %s until %s has caught up",
                    sorted(unread),
                    consumer.path,
                )
                eligible_dates -= unread
        return sorted(eligible_dates)

    def compact(
        self, before: date, file_bytes: int, consumers: Sequence[Table] = ()
    ) -> list[str]:
        """Compact earlier date partitions in place into files of about `file_bytes`; return their dates."""
        self._finish_replacement()
        dates = self._dates_to_compact(before, consumers)
        counter_file = files.JsonStateFile(self.spark, f"{self.path}/_last_compaction")
        compaction_id = counter_file.read() or self._last_compaction()
        for compaction_id, day in enumerate(dates, compaction_id + 1):
            counter_file.write(compaction_id)
            sizes = self.file_sizes(day)
            df = self.added(day.__eq__).withColumn("compaction", lit(compaction_id))
            self.replace_folders(
                df, tasks=min(math.ceil(sum(sizes) / file_bytes), len(sizes))
            )
            log.info("Compacted the %d files of %s in %s", len(sizes), day, self.path)
        return dates

    def file_sizes(self, day: str) -> list[int]:
        """Return the size in bytes of each data file in a date partition."""
        return files.data_file_sizes(
            self.spark, f"{self.path}/{self.layout.folders[0]}={day}"
        )
