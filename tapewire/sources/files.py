"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from __future__ import annotations

import json
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def data_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return the size in bytes of each file in a directory, excluding hidden files that Spark skips."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [
        entry.getLen()
        for entry in entries
        if not entry.getPath().getName().startswith((".", "_"))
    ]


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended for directories the caller has just created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def make_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Do nothing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        fs.deleteOnExit(hadoop_path)


@dataclass(frozen=True)
class JsonStateFile:
    """A state file holding a single small JSON value."""

    spark: SparkSession
    path: str

    def write(self, value: Any) -> None:
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        with closing(fs.create(hadoop_path)) as file:
            file.writeBytes(f"{json.dumps(value)}\n")

    def read(self) -> Any:
        """Return the stored value, or None if the file is missing or partially written."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        if not fs.exists(hadoop_path):
            return None
        try:
            with closing(fs.open(hadoop_path)) as file:
                line = bytes(file.readAllBytes())
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in (
                "ChecksumException",
                "EOFException",
            ):
                return None
            raise
        return json.loads(line) if line.endswith(b"\n") else None
