"""Event routing as a stream into a table partitioned by route.

The stream remembers which event ids it has seen, so a redelivered event gives
no second row, whatever its time and whichever batch it lands in. Of several
copies in one batch the one that arrived first counts. Each batch is written
under its number: one that is replayed after a failure looks for its own rows
only, however long the table has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.events import route_rows
from .common import append_batch, first_copies


def routing_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(route_rows(batch).drop("llegada"), sink, batch_id, "event_id", ["route"])

    return write


def route_stream(events: DataFrame, sink: str):
    """The stream writer routing ``events`` into ``sink``; start it with a
    checkpoint location and a trigger."""
    seen = first_copies(events, "event_id", ["llegada", "ts", "source", "detail_type", "detail"])
    return seen.writeStream.outputMode("update").foreachBatch(routing_batch(sink))
