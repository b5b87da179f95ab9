"""Helpers to run a streaming query until it catches up or receives a stop signal."""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_SECONDS = 1


def write_parquet_stream(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream to Parquet files at `path` with exactly-once semantics."""
    options = {"path": path, "checkpointLocation": f"{path}/_checkpoint"}
    return stream.writeStream.format("parquet").options(**options)


def drain(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _await_current_batch(query: StreamingQuery) -> None:
    def get_last_batch_id() -> int | None:
        return query.lastProgress and query.lastProgress.batchId

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        query.awaitTermination(_POLL_SECONDS)


def run_until_stopped(
    writer: DataStreamWriter, trigger_seconds: int, stop_event: Event
) -> None:
    """Trigger a micro-batch every `trigger_seconds` until `stop_event` is set, then drain pending data."""
    query = writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    try:
        while query.isActive and not stop_event.is_set():
            query.awaitTermination(_POLL_SECONDS)
        _await_current_batch(query)
    finally:
        query.stop()
    if not stop_event.is_set() and query.exception():
        raise query.exception()
    drain(writer)
