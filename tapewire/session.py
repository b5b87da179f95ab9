"""Build and configure Spark sessions with the settings that the library requires."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_REQUIRED_CONF = {
    # An object with duplicate keys is still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up the intermediate results that streaming jobs checkpoint in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # State for hours of open windows does not fit on the heap, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs run the same plans every batch, so cache the generated code and keep explain output short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in _REQUIRED_CONF.items():
        spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("tapewire").config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
