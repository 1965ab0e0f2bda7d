"""Streaming jobs run over everything available now, then read back.

Each job keeps its checkpoint and sink under the shared folder, one folder
per dataset: a rerun resumes from the checkpoint, finds no new input and
returns the same table; new files in the source folder are picked up by the
next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.lifecycle import close_replayed
from ..sources import snapshots as X
from ..sources.sinks import current_version, write_version
from ..sources.tables import SCHEMAS, load
from ..streaming import answers as SA
from ..streaming import lifecycle as SL
from ..streaming import queue as SQ
from ..streaming import routing as SR
from ..streaming import status as SS
from ..streaming.common import path_exists, run_until_idle, table_stream

ROUTED_COLUMNS = ["event_id", "ts", "route", "pedido_id", "local_id", "detail_type", "status", "empleado_id"]
ACTION_SCHEMA = "event_id string, ts timestamp, pedido_id string, detail_type string"
ANSWER_SCHEMA = "event_id string, hora_inicio timestamp, estado_id string, estado string"


def _base(spark: SparkSession, job: str, root: str) -> str:
    return f"{X.shared_dir(spark)}/comanda/streams/{job}/{X.safe_name(root)}"


def _source(spark: SparkSession, root: str, name: str) -> DataFrame:
    # A pattern, as it matches a table saved as a folder and one that is a single file.
    return table_stream(spark, f"{root}/{name}[.]parquet", SCHEMAS[name])


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def event_routing_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _base(spark, "routing", root)
    run_until_idle(SR.route_stream(_source(spark, root, "eventos"), f"{base}/table"), f"{base}/checkpoint")
    schema = (
        "event_id string, ts timestamp, pedido_id string, local_id string, detail_type string,"
        " status string, empleado_id string, route string"
    )
    return _read(spark, f"{base}/table", schema).select(*ROUTED_COLUMNS)


def order_status_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _base(spark, "status", root)
    writer = SS.current_state_stream(_source(spark, root, "historial_estados")).foreachBatch(
        SS.status_batch(f"{base}/table")
    )
    run_until_idle(writer, f"{base}/checkpoint")
    merged = current_version(spark, base, "estados")
    if merged is None:
        merged = spark.createDataFrame([], SS.STATE_COLUMNS)
    states = SS.merge_states(merged, _read(spark, f"{base}/table", SS.STATE_COLUMNS))
    path = write_version(states, base, "estados")
    return SS.refreshed_orders(load(spark, root, "pedidos"), spark.read.parquet(path))


def queue_state_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _base(spark, "queue", root)
    writer = SQ.queue_stream(_source(spark, root, "mensajes_cola"), f"{base}/log", f"{base}/quarantine")
    run_until_idle(writer, f"{base}/checkpoint")
    log = _read(spark, f"{base}/log", "mensaje_id string, id_pedido string, estado string, hora_inicio timestamp")
    return SQ.logged_intervals(log)


def lifecycle_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _base(spark, "order_lifecycles", root)
    writer = SL.lifecycle_stream(_source(spark, root, "eventos")).format("parquet").option("path", f"{base}/table")
    run_until_idle(writer, f"{base}/checkpoint")
    rows = _read(spark, f"{base}/table", SL.OUTPUT_SCHEMA)
    return close_replayed(rows)


def answered_actions(spark: SparkSession, root: str) -> DataFrame:
    """Staff and customer actions with the state change that each one caused.

    Routing gives each event once; the table it fills is then read as a stream
    of actions, next to the stream of state changes.
    """
    base = _base(spark, "answers", root)
    run_until_idle(SR.route_stream(_source(spark, root, "eventos"), f"{base}/routed"), f"{base}/routing")
    routed = f"{base}/routed/route=callback"
    actions = table_stream(spark, f"{routed}/lote=*", ACTION_SCHEMA)
    matches = SA.possible_answers(actions, _source(spark, root, "historial_estados"))
    run_until_idle(matches.writeStream.format("parquet").option("path", f"{base}/answers"), f"{base}/matching")
    return SA.answered_actions(_read(spark, routed, ACTION_SCHEMA), _read(spark, f"{base}/answers", ANSWER_SCHEMA))
