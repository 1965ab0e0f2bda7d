"""Replay of the order state machine over the event log.

The workflow opens ``procesando`` on an order-created event; every routed
callback then moves the order one step, whatever its type.  A rejection
(``RECHAZADO``) while cooking or on the way writes a zero-length retry
marker and re-enters the state, until the shared budget of rejections runs
out; every waiting state fails after ``timeout_s`` seconds without a
callback (exactly ``timeout_s`` is still in time).  ``recibido`` and
``fallido`` are terminal.

``TRANSITIONS`` and ``REJECTION_MARKERS`` are the one rule set; the batch
fold below turns them into Column expressions and the streaming tracker
applies them in Python, so both runtimes follow the same table.

Scale: an order's run ends after at most ``MAX_USEFUL_CALLBACKS`` callbacks
(six advances plus the tolerated rejections), so only the first ones per
order can change anything.  Those are picked with a per-order ``rank <= k``
window, which Spark evaluates as a partial top-k in every task before the
shuffle; the fold then runs over a bounded array per order entirely inside
the JVM.  Later callbacks are reported as ignored without entering the fold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.states import RETRY_ACTOR, TERMINAL_STATES
from ..sources.snapshots import materialize
from .events import ACCEPTED, REJECTED, route_events
from .ranking import next_within, running_within

# Waiting state -> the state any routed callback moves it to.
TRANSITIONS = {
    "procesando": "en_preparacion",
    "en_preparacion": "cocina_completa",
    "cocina_completa": "empaquetando",
    "empaquetando": "pedido_en_camino",
    "pedido_en_camino": "entrega_delivery",
    "entrega_delivery": "recibido",
}

# States where a rejection is a retry, and the state written on the marker.
REJECTION_MARKERS = {"en_preparacion": "procesando", "pedido_en_camino": "enviando"}

START_STATE = "procesando"
FAILED = "fallido"
SYSTEM_ACTOR = "SYSTEM"
DEFAULT_TIMEOUT_S = 900
DEFAULT_MAX_RETRIES = 3


def max_useful_callbacks(max_retries: int = DEFAULT_MAX_RETRIES) -> int:
    """Callbacks an order can consume before it is terminal: one per advance
    plus the rejections that do not fail it."""
    return len(TRANSITIONS) + max_retries


ROW_TYPE = (
    "struct<estado:string,hora_inicio:timestamp,empleado:string,retry_count:int,"
    "causa:string,event_id:string,marcador:boolean>"
)
STATE_TYPE = (
    f"struct<estado:string,entered:timestamp,retries:int,done:boolean,rows:array<{ROW_TYPE}>>"
)


def _map(d: dict[str, str]) -> Column:
    pairs = []
    for k, v in d.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _row(estado, hora, empleado, retries, causa, event_id, marker: bool) -> Column:
    """One history row of the fold: state, start, actor, retries so far,
    failure cause, triggering event and whether it is a retry marker."""
    return F.struct(
        _c(estado).cast("string"),
        _c(hora).cast("timestamp"),
        _c(empleado).cast("string"),
        _c(retries).cast("int"),
        _c(causa).cast("string"),
        _c(event_id).cast("string"),
        F.lit(marker),
    ).cast(ROW_TYPE)


def _fold_step(timeout_s: int | None, max_retries: int):
    nxt = _map(TRANSITIONS)
    markers = _map(REJECTION_MARKERS)

    def step(acc: Column, e: Column) -> Column:
        estado = acc["estado"]
        entered = acc["entered"]
        retries = acc["retries"]
        rows = acc["rows"]
        deadline = F.timestamp_add("SECOND", F.lit(timeout_s or 0), entered)
        late = F.lit(False) if timeout_s is None else (e["ts"] > deadline)
        rejected = (e["status"] == F.lit(REJECTED)) & markers[estado].isNotNull()
        new_retries = retries + F.lit(1)
        target = nxt[estado]
        timeout_state = F.struct(
            F.lit(FAILED).alias("estado"),
            deadline.alias("entered"),
            retries.alias("retries"),
            F.lit(True).alias("done"),
            F.concat(rows, F.array(_row(FAILED, deadline, SYSTEM_ACTOR, retries, "timeout", None, False))).alias("rows"),
        )
        retry_state = F.struct(
            estado.alias("estado"),
            e["ts"].alias("entered"),
            new_retries.alias("retries"),
            F.lit(False).alias("done"),
            F.concat(
                rows,
                F.array(
                    _row(markers[estado], e["ts"], RETRY_ACTOR, new_retries, None, e["event_id"], True),
                    _row(estado, e["ts"], e["actor"], new_retries, None, e["event_id"], False),
                ),
            ).alias("rows"),
        )
        exhausted_state = F.struct(
            F.lit(FAILED).alias("estado"),
            e["ts"].alias("entered"),
            new_retries.alias("retries"),
            F.lit(True).alias("done"),
            F.concat(
                rows,
                F.array(
                    _row(markers[estado], e["ts"], RETRY_ACTOR, new_retries, None, e["event_id"], True),
                    _row(FAILED, e["ts"], SYSTEM_ACTOR, new_retries, "rejections", e["event_id"], False),
                ),
            ).alias("rows"),
        )
        advance_state = F.struct(
            target.alias("estado"),
            e["ts"].alias("entered"),
            retries.alias("retries"),
            target.isin(*TERMINAL_STATES).alias("done"),
            F.concat(rows, F.array(_row(target, e["ts"], e["actor"], retries, None, e["event_id"], False))).alias("rows"),
        )
        return (
            F.when(acc["done"], acc)
            .when(late, timeout_state)
            .when(rejected & (new_retries <= F.lit(max_retries)), retry_state)
            .when(rejected, exhausted_state)
            .otherwise(advance_state)
        ).cast(STATE_TYPE)

    return step


def _finish(as_of: dt.datetime | None, timeout_s: int | None):
    """Close the run: fail a still-waiting order whose deadline passed before
    ``as_of``, then give every row its end (see ``_close_in_array``)."""

    def finish(acc: Column) -> Column:
        if as_of is None or timeout_s is None:
            return _close_in_array(acc["rows"])
        deadline = F.timestamp_add("SECOND", F.lit(timeout_s), acc["entered"])
        stalled = ~acc["done"] & (F.lit(as_of).cast("timestamp") > deadline)
        rows = F.when(
            stalled,
            F.concat(acc["rows"], F.array(_row(FAILED, deadline, SYSTEM_ACTOR, acc["retries"], "timeout", None, False))),
        ).otherwise(acc["rows"])
        return _close_in_array(rows)

    return finish


def order_runs(events: DataFrame, as_of: dt.datetime | None = None, max_retries: int = DEFAULT_MAX_RETRIES) -> tuple[DataFrame, DataFrame]:
    """Split the routed log into the run inputs and the ignored callbacks.

    Returns ``(runs, ignored)``: ``runs`` has one row per started order with
    its first create and the sorted array of at most
    ``max_useful_callbacks`` callbacks; ``ignored`` lists callbacks that can
    never change an order (unknown order, before its creation, or beyond the
    useful bound) with a ``motivo``.
    """
    routed = route_events(events).where(F.col("route").isin("start", "callback"))
    if as_of is not None:
        routed = routed.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    # Starts and callbacks both come from the deduplicated log; writing it
    # once to the shared folder keeps the event-id shuffle from running once
    # per branch and cuts the lineage for executor loss.
    routed = materialize(routed, "comanda", "routed")
    starts = (
        routed.where(F.col("route") == "start")
        .groupBy("pedido_id")
        .agg(F.min(F.struct("ts", "event_id", "local_id")).alias("_s"))
        .select("pedido_id", F.col("_s.ts").alias("_start"), F.col("_s.event_id").alias("_start_id"), F.col("_s.local_id").alias("local_id"))
    )
    calls = routed.where(F.col("route") == "callback").select(
        "event_id", "ts", "pedido_id", "detail_type", "status", F.col("empleado_id").alias("actor")
    )
    known = calls.join(starts.select("pedido_id", "_start"), "pedido_id", "left")
    unknown = known.where(F.col("_start").isNull() | (F.col("ts") < F.col("_start")))
    usable = known.where(F.col("_start").isNotNull() & (F.col("ts") >= F.col("_start")))
    w = Window.partitionBy("pedido_id").orderBy("ts", "event_id")
    limit = max_useful_callbacks(max_retries)
    ranked = usable.withColumn("_rank", F.row_number().over(w))
    head = ranked.where(F.col("_rank") <= limit)
    beyond = ranked.where(F.col("_rank") > limit)
    per_order = head.groupBy("pedido_id").agg(
        F.array_sort(F.collect_list(F.struct("ts", "event_id", "status", "actor"))).alias("callbacks")
    )
    runs = starts.join(per_order, "pedido_id", "left").withColumn(
        "callbacks", F.coalesce("callbacks", F.array().cast("array<struct<ts:timestamp,event_id:string,status:string,actor:string>>"))
    )
    ignored = unknown.select("event_id", "pedido_id", "ts", "detail_type", F.lit("unknown_order").alias("motivo")).unionByName(
        beyond.select("event_id", "pedido_id", "ts", "detail_type", F.lit("finished").alias("motivo"))
    )
    return runs, ignored.unionByName(head.select("event_id", "pedido_id", "ts", "detail_type", F.lit(None).cast("string").alias("motivo")))


def fold_runs(
    runs: DataFrame,
    as_of: dt.datetime | None = None,
    timeout_s: int | None = DEFAULT_TIMEOUT_S,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> DataFrame:
    """Fold each run's callbacks through the state machine; one row per
    history row with its 1-based ``seq`` and zero-padded ``estado_id``."""
    init = F.struct(
        F.lit(START_STATE).alias("estado"),
        F.col("_start").alias("entered"),
        F.lit(0).alias("retries"),
        F.lit(False).alias("done"),
        F.array(_row(START_STATE, F.col("_start"), SYSTEM_ACTOR, F.lit(0), None, F.col("_start_id"), False)).alias("rows"),
    ).cast(STATE_TYPE)
    folded = runs.select(
        "pedido_id",
        "local_id",
        F.aggregate("callbacks", init, _fold_step(timeout_s, max_retries), _finish(as_of, timeout_s)).alias("_rows"),
    )
    # A run always holds its create row, so the outer form yields the same
    # rows; it also keeps Spark from adding a size() filter that would
    # evaluate the fold a second time.
    rows = folded.select("pedido_id", "local_id", F.posexplode_outer("_rows").alias("_i", "_r"))
    return rows.select(
        "pedido_id",
        (F.col("_i") + 1).cast("int").alias("seq"),
        F.lpad((F.col("_i") + 1).cast("string"), 4, "0").alias("estado_id"),
        F.col("_r.estado").alias("estado"),
        F.col("_r.hora_inicio").alias("hora_inicio"),
        F.col("_r.hora_fin").alias("hora_fin"),
        F.col("_r.empleado").alias("empleado"),
        "local_id",
        F.col("_r.retry_count").alias("retry_count"),
        F.col("_r.causa").alias("causa"),
        F.col("_r.event_id").alias("event_id"),
        F.col("_r.marcador").alias("marcador"),
    )


def _close_in_array(rows: Column) -> Column:
    """Add ``hora_fin`` to each row of one order's run, looking at the next
    row of the same array (no sort or window needed): terminal rows and
    markers end where they start, a row followed by a marker stays open,
    the newest row stays open, every other row ends where the next begins."""

    def close(r: Column, i: Column) -> Column:
        nxt = F.try_element_at(rows, i + F.lit(2))
        fin = (
            F.when(r["estado"].isin(*TERMINAL_STATES) | r["marcador"], r["hora_inicio"])
            .when(F.coalesce(nxt["marcador"], F.lit(False)), F.lit(None).cast("timestamp"))
            .otherwise(nxt["hora_inicio"])
        )
        return F.struct(
            r["estado"].alias("estado"),
            r["hora_inicio"].alias("hora_inicio"),
            fin.alias("hora_fin"),
            r["empleado"].alias("empleado"),
            r["retry_count"].alias("retry_count"),
            r["causa"].alias("causa"),
            r["event_id"].alias("event_id"),
            r["marcador"].alias("marcador"),
        )

    return F.transform(rows, close)


def _with_details(rows: DataFrame) -> DataFrame:
    details = F.when(F.col("causa").isNotNull(), F.col("causa")).otherwise(
        F.to_json(F.struct("local_id", "retry_count"))
    )
    return rows.select(
        "pedido_id", "estado_id", "seq", "estado", "hora_inicio", "hora_fin", "empleado",
        "local_id", "retry_count", "causa", details.alias("details"), "event_id",
    )


def close_replayed(rows: DataFrame) -> DataFrame:
    """Add ``hora_fin`` to an appended log of run rows (a stream sink):
    terminal rows and markers end where they start, a row followed by a
    marker stays open (it was rejected), the newest row stays open, every
    other row ends where the next begins."""
    rows = next_within(rows, ["pedido_id"], ["seq"], ["hora_inicio", "marcador"])
    nxt = F.col("_next_hora_inicio")
    nxt_marker = F.coalesce(F.col("_next_marcador"), F.lit(False))
    fin = (
        F.when(F.col("estado").isin(*TERMINAL_STATES) | F.col("marcador"), F.col("hora_inicio"))
        .when(nxt_marker, F.lit(None).cast("timestamp"))
        .otherwise(nxt)
    )
    details = F.when(F.col("causa").isNotNull(), F.col("causa")).otherwise(
        F.to_json(F.struct("local_id", "retry_count"))
    )
    return rows.select(
        "pedido_id", "estado_id", "seq", "estado", "hora_inicio", fin.alias("hora_fin"), "empleado",
        "local_id", "retry_count", "causa", details.alias("details"), "event_id",
    )


def replay_lifecycle(
    events: DataFrame,
    as_of: dt.datetime | None,
    timeout_s: int | None = DEFAULT_TIMEOUT_S,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> DataFrame:
    """The whole state history derived from the event log, as of ``as_of``."""
    runs, _ = order_runs(events, as_of, max_retries)
    return _with_details(fold_runs(runs, as_of, timeout_s, max_retries))


def lifecycle_outbox(history: DataFrame) -> DataFrame:
    """Queue messages and notifications owed by a replayed history, at most one
    per row: cooking starts with an order's first row and again after each
    kitchen rejection, delivery with every departure and after each delivery
    rejection, and both ends are notified."""
    retry, estado = F.col("empleado").eqNullSafe(F.lit(RETRY_ACTOR)), F.col("estado")
    accion = (
        F.when(retry & (estado == REJECTION_MARKERS["en_preparacion"]), "COCINAR_RETRY")
        .when(retry & (estado == REJECTION_MARKERS["pedido_en_camino"]), "DELIVERY_RETRY")
        .when(F.col("seq") == 1, "COCINAR")
        .when(estado == "pedido_en_camino", "DELIVERY")
        .when(estado == "recibido", "CorreoAgradecimiento")
        .when(estado == FAILED, "PedidoFallido")
    )
    destino = (
        F.when(F.col("accion").startswith("COCINAR"), "cocina")
        .when(F.col("accion").startswith("DELIVERY"), "delivery")
        .otherwise("notificaciones")
    )
    return history.withColumn("accion", accion).where("accion is not null").select(
        "pedido_id",
        "estado_id",
        destino.alias("destino"),
        "accion",
        "local_id",
        F.when(retry, F.col("retry_count")).alias("retry_count"),
        "causa",
        F.col("hora_inicio").alias("ts"),
    )


def ignored_events(
    events: DataFrame,
    as_of: dt.datetime | None,
    timeout_s: int | None = DEFAULT_TIMEOUT_S,
    max_retries: int = DEFAULT_MAX_RETRIES,
) -> DataFrame:
    """Callbacks that change nothing: ``unknown_order`` (no create, or sent
    before it) or ``finished`` (the order had already ended)."""
    runs, listed = order_runs(events, as_of, max_retries)
    consumed = fold_runs(runs, as_of, timeout_s, max_retries).where(F.col("event_id").isNotNull()).select("event_id").distinct()
    decided = listed.where(F.col("motivo").isNotNull())
    candidates = listed.where(F.col("motivo").isNull()).join(consumed, "event_id", "left_anti")
    return decided.unionByName(candidates.withColumn("motivo", F.lit("finished")))


def replay_vs_recorded(replayed: DataFrame, recorded: DataFrame) -> DataFrame:
    """Orders whose replayed state sequence differs from the recorded one.

    Both sides are numbered per order by ``(hora_inicio, estado_id)`` and
    compared position by position with a full outer join, so no order's
    history is ever gathered into one row.  Only workflow rows (with an
    actor) of the recorded history take part.
    """
    def numbered(df: DataFrame, label: str) -> DataFrame:
        rows = df.select("pedido_id", "hora_inicio", "estado_id", F.col("estado").alias(label))
        counted = running_within(rows, ["pedido_id"], ["hora_inicio", "estado_id"], {"pos": (F.lit(1), "sum")})
        return counted.select("pedido_id", "pos", label)

    workflow = recorded.where(F.col("empleado").isNotNull()).select("pedido_id", "estado_id", "estado", "hora_inicio")
    rec = numbered(workflow.distinct(), "registrado")
    # A replayed run is appended in time order and its estado_id is the
    # zero-padded seq, so seq already is the position in that order.
    rep = replayed.select("pedido_id", F.col("seq").cast("long").alias("pos"), F.col("estado").alias("replay"))
    both = rep.join(rec, ["pedido_id", "pos"], "full_outer")
    per_order = both.groupBy("pedido_id").agg(
        F.count("replay").alias("filas_replay"),
        F.count("registrado").alias("filas_registradas"),
        F.min(F.when(~F.col("replay").eqNullSafe(F.col("registrado")), F.struct("pos", "replay", "registrado"))).alias("_d"),
    )
    return per_order.where(F.col("_d").isNotNull()).select(
        "pedido_id",
        "filas_replay",
        "filas_registradas",
        F.col("_d.pos").alias("primera_diferencia"),
        F.col("_d.replay").alias("estado_replay"),
        F.col("_d.registrado").alias("estado_registrado"),
    )


__all__ = [
    "ACCEPTED",
    "REJECTED",
    "TRANSITIONS",
    "REJECTION_MARKERS",
    "replay_lifecycle",
    "ignored_events",
    "replay_vs_recorded",
]
