"""Keyed, partitioned tables with idempotent inserts and upserts.

Each write is a single Spark job whose files become visible on commit, so a lost executor leaves no
partial output. Partitions are overwritten from a staged copy, so an application crash loses no data
either: readers use that copy until the next write completes the overwrite. Concurrent writers are
not supported.
"""

from __future__ import annotations

import math
import secrets
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, unix_micros

from tapewire.functions.times import (
    HOUR,
    as_utc,
    epoch_micros,
    floor_time,
    timestamp_literal,
    utc_date,
)
from tapewire.operators.extent import Extent
from tapewire.runtime import checkpoint_to_shared_dir
from tapewire.session import configure
from tapewire.sources import files

PartitionFilter = Callable[[str], bool]

# Sorting takes many times the rows' on-disk size, so large files are sorted in chunks.
ROWS_PER_SORT = 1_000_000


def _accept_all_partitions(_: str) -> bool:
    return True


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and partition columns (`folders`).

    If `dated_by` names a timestamp column, the first partition column is its UTC date, derived
    automatically. Any other partition column must be in `columns`. Files are sorted by that
    timestamp's hour if `hourly` is set, then by `order` and then by the key.

    `stamped_by` names the write timestamp column, used to find new rows without scanning old
    partitions. To soft-delete a row, upsert a tombstone that fails the `shown` predicate.
    """

    columns: str
    key: tuple[str, ...]
    folders: tuple[str, ...]
    dated_by: str | None = None
    order: tuple[str, ...] = ()
    format: str = "parquet"
    many_folders: bool = False
    hourly: bool = False
    stamped_by: str | None = None
    shown: str = "true"


class Table:
    """A table at `path`, which reads as empty until it is first written.

    `history` holds rows stored before this table existed. They are read in place as part of the
    table, and are never copied or modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        history: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._history = None if history is None else self._conformed(history)
        self._replacement = files.JsonStateFile(spark, f"{path}/_replacement")
        self._latest_stamps = files.JsonStateFile(spark, f"{path}/_latest_stamps")

    @cached_property
    def _empty(self) -> DataFrame:
        columns = self.layout.columns
        if self.layout.dated_by:
            columns += f", {self.layout.folders[0]} date"
        return self.spark.sql(
            f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{columns}>>)) LIMIT 0"
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema, filling missing columns with null."""
        if self.layout.dated_by:
            df = df.withColumn(self.layout.folders[0], utc_date(self.layout.dated_by))
        return df.to(self._empty.schema)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream that maintains this table. Readers ignore it."""
        return f"{self.path}/_checkpoint"

    def _folders(self, root: str) -> dict[str, str]:
        """Map each top-level partition value to its path."""
        prefix = f"{self.layout.folders[0]}="
        names = [
            name for name in files.list_dir(self.spark, root) if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{root}/{name}" for name in names}

    def exists(self) -> bool:
        return bool(self._folders(self.path) or self._replacement.read())

    def _load(
        self, root: str, wanted: PartitionFilter = _accept_all_partitions
    ) -> DataFrame:
        """Read the top-level partitions that match `wanted`, without listing files in the others."""
        paths = [path for value, path in self._folders(root).items() if wanted(value)]
        if not paths:
            return self._empty
        stored = self.spark.read.load(
            paths, self.layout.format, self._empty.schema, basePath=root
        )
        return stored.select(*self._empty.columns)

    def added(self, wanted: PartitionFilter = _accept_all_partitions) -> DataFrame:
        """Return the rows written to this table, excluding `history`."""
        df = self._load(self.path, wanted)
        partition_cols = list(self.layout.folders)
        if pending := self._replacement.read():
            staged = self._load(f"{self.path}/{pending['copy']}", wanted)
            df = staged.unionByName(
                df.join(
                    staged.select(*partition_cols).distinct(),
                    partition_cols,
                    "left_anti",
                )
            )
        return df if df is self._empty else df.where(self.layout.shown)

    def _scan(self, wanted: PartitionFilter = _accept_all_partitions) -> DataFrame:
        written = self.added(wanted)
        if self._history is None:
            return written
        return self._history if written is self._empty else self._history.union(written)

    def read(self) -> DataFrame:
        return self._scan()

    def since(self, cutoff: datetime | None) -> DataFrame:
        """Return rows with a `dated_by` timestamp at or after `cutoff`, or all rows if it is None."""
        if cutoff is None:
            return self.read()
        first_date = as_utc(cutoff).date().isoformat()
        recent = self._scan(lambda date: date >= first_date)
        return recent.where(col(self.layout.dated_by) >= timestamp_literal(cutoff))

    def within(self, extent: Extent) -> DataFrame:
        """Return the rows within a batch's time ranges."""
        return self._scan(extent.touches).where(extent.covers(self.layout.dated_by))

    def written_since(self, cutoff: datetime) -> DataFrame:
        """Return rows from any partition with a write timestamp at or after `cutoff`."""
        write_times = self._latest_stamps.read() or {}
        cutoff_micros = epoch_micros(cutoff)
        candidates = self._scan(
            lambda value: write_times.get(value, cutoff_micros) >= cutoff_micros
        )
        return candidates.where(
            col(self.layout.stamped_by) >= timestamp_literal(cutoff)
        )

    def _stamps_of(self, df: DataFrame) -> dict[str, int]:
        """Map each top-level partition value in `df` to its latest write timestamp."""
        write_time = (
            unix_micros(self.layout.stamped_by) if self.layout.stamped_by else lit(0)
        )
        by_partition = self._conformed(df).groupBy(
            col(self.layout.folders[0]).cast("string")
        )
        return dict(by_partition.agg(coalesce(F.max(write_time), lit(0))).collect())

    def _note_stamps(self, write_times: dict[str, int]) -> None:
        """Save write timestamps before their rows are written. Lost state is rebuilt from the table."""
        if not self.layout.stamped_by:
            return
        saved = self._latest_stamps.read() or (
            self._stamps_of(self.added()) if self.exists() else {}
        )
        updated = {
            value: max(micros, saved.get(value, micros))
            for value, micros in write_times.items()
        }
        self._latest_stamps.write(saved | updated)

    def _file_order(self) -> list[Column | str]:
        layout = self.layout
        hour = [floor_time(layout.dated_by, HOUR)] if layout.hourly else []
        data_cols = [
            name
            for name in dict.fromkeys([*layout.order, *layout.key])
            if name not in layout.folders
        ]
        return [*layout.folders, *hour, *data_cols]

    def _sorted_by_folder(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        sort_cols = self._file_order()
        # Both branches split a large partition across tasks. Rebalancing avoids sampling, but it
        # requires adaptive execution and would send a small write's many partitions to one task.
        if (
            self.layout.many_folders
            or spark.conf.get("spark.sql.adaptive.enabled") != "true"
        ):
            df = df.repartitionByRange(
                spark.sparkContext.defaultParallelism, *sort_cols
            )
        else:
            df = df.hint("rebalance", *self.layout.folders)
        return df.sortWithinPartitions(*sort_cols)

    def _sorted_in_pieces(self, df: DataFrame, tasks: int) -> DataFrame:
        """Range-partition into a multiple of `tasks` sorted chunks, each up to about `ROWS_PER_SORT` rows."""
        num_chunks = tasks * max(math.ceil(df.count() / tasks / ROWS_PER_SORT), 1)
        sort_cols = self._file_order()
        return df.repartitionByRange(num_chunks, *sort_cols).sortWithinPartitions(
            *sort_cols
        )

    def _joined_pieces(self, value: str, path: str, tasks: int) -> DataFrame:
        """Union staged files in order into at most `tasks` tasks. A single scan would order them by size."""
        partition_col = self.layout.folders[0]
        layout = self.layout
        names = [
            name
            for name in files.list_dir(self.spark, path)
            if name.startswith("part-")
        ]
        names.sort(key=lambda name: (int(name.split("-")[1]), name))
        chunks = [
            self.spark.read.load(f"{path}/{name}", layout.format, layout.columns)
            for name in names
        ]
        combined = reduce(lambda acc, chunk: acc.union(chunk), chunks).coalesce(tasks)
        # The writer sorts each task's rows by the partition column unless the last step makes it a constant.
        return combined.withColumn(
            partition_col,
            lit(value).try_cast(self._empty.schema[partition_col].dataType),
        )

    def _write(self, df: DataFrame, mode: str, is_sorted: bool = False) -> None:
        configure(df.sparkSession)
        if not is_sorted:
            df = self._sorted_by_folder(self._conformed(df))
        options = {
            "partitionOverwriteMode": "dynamic",
            # With a shared attempt ID, the commit would also publish task output from a failed write.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
        }
        df.write.options(**options).save(
            self.path, self.layout.format, mode, list(self.layout.folders)
        )

    def _finish_replacement(self) -> None:
        if pending := self._replacement.read():
            staging_path = f"{self.path}/{pending['copy']}"
            if tasks := pending["tasks"]:
                for value, path in self._folders(staging_path).items():
                    self._write(
                        self._joined_pieces(value, path, tasks), "overwrite", True
                    )
            else:
                self._write(self._load(staging_path), "overwrite")
            self._replacement.write(None)

    def _after_recovery(self, df: DataFrame) -> DataFrame:
        """Finish any interrupted overwrite, checkpointing `df` first in case it reads the affected files."""
        if self._replacement.read():
            df = checkpoint_to_shared_dir(df)
            self._finish_replacement()
        return df

    def append(self, df: DataFrame) -> None:
        df = self._after_recovery(df)
        if self.layout.stamped_by and (self.exists() or self._latest_stamps.read()):
            df = checkpoint_to_shared_dir(df)
            self._note_stamps(self._stamps_of(df))
        self._write(df, "append")

    def replace_folders(self, df: DataFrame, tasks: int | None = None) -> None:
        """Atomically overwrite the partitions present in `df`.

        Other partitions are unchanged. `tasks` caps the number of files per date partition. When
        it is set, rows are staged in small sorted chunks, so no task has to hold a whole file.
        """
        df = self._conformed(self._after_recovery(df))
        staging_dir = f"_staged/{uuid.uuid4().hex}"
        configure(df.sparkSession)
        if tasks:
            df = self._sorted_in_pieces(df, tasks)
        df.write.save(
            f"{self.path}/{staging_dir}",
            self.layout.format,
            partitionBy=self.layout.folders[0],
        )
        self._replacement.write({"copy": staging_dir, "tasks": tasks})
        self._finish_replacement()
        files.remove(self.spark, f"{self.path}/{staging_dir}")

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in `df` with `combine(stored, incoming)`."""
        partition_cols = list(self.layout.folders)
        incoming = checkpoint_to_shared_dir(self._conformed(df))
        self._finish_replacement()
        affected_partitions = self._stamps_of(incoming)
        if not affected_partitions:
            return
        self._note_stamps(affected_partitions)
        stored = self.added(lambda value: value in affected_partitions)
        if len(partition_cols) > 1:
            # The IN filter prunes partitions, and the semi join keeps only the affected combinations.
            subpartition_filter = col(partition_cols[1]).isin(
                incoming.agg(collect_set(partition_cols[1])).first()[0]
            )
            stored = stored.where(subpartition_filter).join(
                incoming.select(*partition_cols).distinct(), partition_cols, "left_semi"
            )
        self.replace_folders(combine(stored, incoming))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique in `df` and must not change partition."""
        key = list(self.layout.key)
        if self.exists():
            self.merge(
                df,
                lambda stored, incoming: stored.join(
                    incoming, key, "left_anti"
                ).unionByName(incoming),
            )
        else:
            self.append(df)

    def record(self, df: DataFrame) -> None:
        """Upsert into a log table, appending new rows and rewriting files only if a row has changed."""
        if not self.exists():
            if not df.isEmpty():
                self.append(df)
            return
        df = self._after_recovery(df)
        key = list(self.layout.key)
        extent = Extent.of(df, self.layout.dated_by, by_symbol=False)
        if not extent.rows:
            return
        stored = self.within(extent)
        if _keys_are_disjoint(stored, df, key):
            self.append(df)
        elif not (
            changes := checkpoint_to_shared_dir(self._conformed(df).subtract(stored))
        ).isEmpty():
            write = (
                self.append if _keys_are_disjoint(stored, changes, key) else self.upsert
            )
            write(changes)


def _keys_are_disjoint(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> bool:
    return stored.join(incoming, key, "left_semi").isEmpty()
