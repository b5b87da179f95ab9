"""Helpers for multi-step jobs: shared scratch space, checkpoints, broadcasts and parallel steps."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tapewire.sources import files

log = logging.getLogger(__name__)

# Maximum row count for a broadcast, assuming a few narrow columns.
BROADCAST_ROWS = 2_000_000

_OVERRIDING = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder under `spark.checkpoint.dir` that every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tapewire-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. It is cleaned up when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/scratch"
    files.make_temp_dir(spark, scratch_dir)
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def overridden(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. Keep the block short, as it holds a global lock."""
    with _OVERRIDING:
        original_conf = {name: spark.conf.get(name, None) for name in conf}
        try:
            for name, value in conf.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a batch scan with few splits so that expensive per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, key)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow join input and add a broadcast hint if it has at most `BROADCAST_ROWS` rows.

    Spark overestimates the size of an aggregate over a large table, and would shuffle the other
    side of the join before runtime statistics are available. Larger inputs are returned without
    a hint. Checkpoint `df` first if it is expensive to compute.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def run_concurrently(spark: SparkSession, **steps: Callable[[], object]) -> None:
    """Run independent steps concurrently, waiting for all of them before raising the first failure."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    for name, future in futures.items():
        if future.exception():
            log.error("Step '%s' failed: %s", name, future.exception())
    for future in futures.values():
        future.result()
