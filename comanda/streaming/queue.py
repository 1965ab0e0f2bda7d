"""Work-queue messages consumed as a stream into the order state log.

The stream remembers the message ids it has seen and passes on the first copy
of each. Every micro-batch parses its messages, appends valid updates to the
log and the rest, with their reason, to a quarantine table. Intervals are
derived from the whole log when read, so a later message closes the row before
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.events import close_state_log, queue_updates
from ..sources.snapshots import materialize
from .common import append_batch, first_copies


def queue_batch(log: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(queue_updates(batch), "comanda", "queue_updates")
        good = updates.where(F.col("motivo").isNull()).select("mensaje_id", "id_pedido", "estado", "hora_inicio")
        bad = updates.where(F.col("motivo").isNotNull()).select("mensaje_id", "recibido", "cuerpo", "motivo")
        append_batch(good, log, batch_id, "mensaje_id")
        append_batch(bad, quarantine, batch_id, "mensaje_id")

    return write


def queue_stream(messages: DataFrame, log: str, quarantine: str):
    seen = first_copies(messages, "mensaje_id", ["recibido", "cola", "cuerpo"])
    return seen.writeStream.outputMode("update").foreachBatch(queue_batch(log, quarantine))


def logged_intervals(log_rows: DataFrame) -> DataFrame:
    return close_state_log(log_rows)
