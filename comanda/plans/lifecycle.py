"""Lifecycle replay jobs over the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import lifecycle as L
from ..sources import snapshots as X
from ..sources.sinks import append_new
from ..sources.tables import load
from .reports import EXPORT_TIME


def lifecycle_replay(spark: SparkSession, root: str) -> DataFrame:
    """The state history replayed from the whole event log as of the export time."""
    return L.replay_lifecycle(load(spark, root, "eventos"), EXPORT_TIME)


def lifecycle_outbox(spark: SparkSession, root: str) -> DataFrame:
    """The messages owed by the replayed history; new ones are appended to the
    outbox table, partitioned by destination."""
    messages = X.materialize(L.lifecycle_outbox(lifecycle_replay(spark, root)), "comanda", "runs")
    outbox = f"{X.shared_dir(spark)}/comanda/jobs/lifecycle_outbox/{X.safe_name(root)}/mensajes"
    append_new(messages, outbox, ["pedido_id", "estado_id"], partition_by=["destino"])
    return messages


def ignored_events(spark: SparkSession, root: str) -> DataFrame:
    return L.ignored_events(load(spark, root, "eventos"), EXPORT_TIME)


def replay_vs_recorded_diff(spark: SparkSession, root: str) -> DataFrame:
    replayed = L.replay_lifecycle(load(spark, root, "eventos"), EXPORT_TIME)
    return L.replay_vs_recorded(replayed, load(spark, root, "historial_estados"))
