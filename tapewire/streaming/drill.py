"""Fault injection on real frames, to verify that ingestion recovers when either sink fails."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tapewire.sources.warehouse import Warehouse
from tapewire.streaming.ingestion import ingest_trades
from tapewire.streaming.replay import DEFAULT_BATCHES, Replay

log = logging.getLogger(__name__)

_OUTAGE_MESSAGE = "sink is switched off for a drill"


class _FailingSink:
    def __getattr__(self, name: str):
        raise ConnectionError(_OUTAGE_MESSAGE)


@contextmanager
def outage(warehouse: Warehouse, sink: str) -> Iterator[None]:
    """Temporarily replace a warehouse table with a stub that raises on every access."""
    table = getattr(warehouse, sink)
    setattr(warehouse, sink, _FailingSink())
    try:
        yield
    finally:
        setattr(warehouse, sink, table)


def ingest_with_simulated_outages(
    warehouse: Warehouse, frames: DataFrame, batches: int = DEFAULT_BATCHES
) -> list[str]:
    """Ingest stored frames, failing the raw table and then the archive for one batch each.

    The stream is restarted after each failure. Returns the names of the sinks that failed.
    """
    replay = Replay([frames], "received_at", batches)
    writer = ingest_trades(*replay.streams, warehouse)
    pending_sinks = ["raw_trades", "trade_archive"]
    failed_sinks = []
    for batch in replay.land():
        if pending_sinks:
            try:
                with outage(warehouse, pending_sinks[0]):
                    replay.drain(writer)
            except StreamingQueryException as error:
                if _OUTAGE_MESSAGE not in str(error):
                    raise
                failed_sinks.append(pending_sinks.pop(0))
                log.info(
                    "Restarting after %s failed in batch %d", failed_sinks[-1], batch
                )
        replay.drain(writer)
    return failed_sinks
