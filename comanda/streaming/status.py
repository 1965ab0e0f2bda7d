"""Current state per order, kept up to date from the history stream.

Each micro-batch reduces its rows to the newest non-marker visit per order
(the greatest ``(hora_inicio, estado_id, estado)``, so repeated rows and any
arrival order give the same answer) and appends them under its batch number.
``merge_states`` then folds new batches into a table with one row per order.
The stream itself keeps no state, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.history import is_marker
from ..sources.tables import distinct_rows

STATE_COLUMNS = "pedido_id string, hora_inicio timestamp, estado_id string, estado string, lote long"


def current_state_stream(history: DataFrame):
    visits = history.where(~is_marker()).select("pedido_id", "hora_inicio", "estado_id", "estado")
    return visits.writeStream


def _newest(rows: DataFrame, *more: str) -> DataFrame:
    best = rows.groupBy("pedido_id").agg(F.max(F.struct("hora_inicio", "estado_id", "estado", *more)).alias("c"))
    return best.select("pedido_id", "c.*")


def status_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        _newest(batch).withColumn("lote", F.lit(batch_id)).write.mode("append").partitionBy("lote").parquet(sink)

    return write


def merge_states(merged: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per order from the merged table and the batches appended since;
    only those batches are read."""
    last = merged.agg(F.max("lote")).first()[0]
    new = batches if last is None else batches.where(F.col("lote") > last)
    columns = ["pedido_id", "hora_inicio", "estado_id", "estado", F.col("lote").cast("long").alias("lote")]
    return _newest(merged.select(*columns).unionByName(new.select(*columns)), "lote")


def refreshed_orders(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Stored orders with the newest state of the stream; others keep theirs."""
    base = distinct_rows(orders.select("local_id", "pedido_id", "estado"), "pedidos")
    current = _newest(states).select("pedido_id", F.col("estado").alias("_actual"))
    return base.join(current, "pedido_id", "left").select(
        "local_id",
        "pedido_id",
        F.col("estado").alias("estado_anterior"),
        F.coalesce("_actual", "estado").alias("estado"),
    )
