"""Event-bus and work-queue operators.

The bus log holds order-created events, staff and customer callbacks and
noise.  Routing, queue parsing and the watermark audit are stateless row
expressions plus one keyed deduplication, so the same functions serve batch
input and streaming micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import jsonfields as J
from ..functions.text import seconds_between, strip_ws
from ..sources.tables import distinct_rows
from .ranking import next_within, running_max_before, running_within

NAMESPACE = "fonda"
START_SOURCE = f"{NAMESPACE}.pedidos"
START_TYPE = "CrearPedido"
MANUAL_SOURCE = f"{NAMESPACE}.manual"

# Sources and detail types the workflow accepts as state callbacks.
CALLBACK_SOURCES = (f"{NAMESPACE}.cocina", f"{NAMESPACE}.delivery", f"{NAMESPACE}.cliente")
CALLBACK_TYPES = (
    "EnPreparacion",
    "CocinaCompleta",
    "Empaquetado",
    "PedidoEnCamino",
    "EntregaDelivery",
    "ConfirmarPedidoCliente",
)

ACCEPTED = "ACEPTADO"
REJECTED = "RECHAZADO"


def first_delivery(events: DataFrame) -> DataFrame:
    """Each ``event_id`` once: the copy that arrived first.

    A partial aggregate keeps one copy per id in every task before the
    shuffle, so heavy redelivery of one id costs nothing extra.
    """
    cols = [c for c in events.columns if c not in ("event_id", "llegada")]
    first = events.groupBy("event_id").agg(F.min(F.struct("llegada", *cols)).alias("_e"))
    return first.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in ["llegada", *cols]])


def _non_empty(c: Column) -> Column:
    return F.coalesce(c != F.lit(""), F.lit(False))


def callback_order_id(detail: Column) -> Column:
    """``order_id`` when it is a non-empty string, else ``pedido_id``."""
    oid = J.string_value(detail, "order_id")
    pid = J.string_value(detail, "pedido_id")
    return F.when(_non_empty(oid), oid).when(_non_empty(pid), pid)


def route_rows(events: DataFrame) -> DataFrame:
    """Route every row as it comes (no deduplication), keeping ``llegada``;
    a stateless projection that streaming micro-batches can use directly.

    The detail is parsed once into its own column and every field is read
    from that value (Spark keeps a parse that is used several times in a
    separate projection instead of repeating it per field).
    """
    d = F.col("_d")
    fields = events.withColumn("_d", J.parse("detail")).select(
        *events.columns,
        J.is_object(d).alias("_obj"),
        J.string_value(d, "pedido_id").alias("_start_id"),
        callback_order_id(d).alias("_cb_id"),
        J.text_value(d, "local_id").alias("_local"),
        F.coalesce(J.text_value(d, "status"), F.lit(ACCEPTED)).alias("_status"),
        F.coalesce(J.text_value(d, "empleado_id"), F.lit("UNKNOWN")).alias("_actor"),
    )
    is_start = (
        F.col("_obj")
        & (F.col("source") == START_SOURCE)
        & (F.col("detail_type") == START_TYPE)
        & _non_empty(F.col("_start_id"))
    )
    is_callback = (
        F.col("_obj")
        & F.col("source").isin(*CALLBACK_SOURCES)
        & F.col("detail_type").isin(*CALLBACK_TYPES)
        & F.col("_cb_id").isNotNull()
    )
    route = F.when(is_start, "start").when(is_callback, "callback").otherwise("unmatched")
    return fields.select(
        "event_id",
        "ts",
        route.alias("route"),
        F.when(is_start, F.col("_start_id")).when(is_callback, F.col("_cb_id")).alias("pedido_id"),
        F.when(is_start, F.col("_local")).alias("local_id"),
        "detail_type",
        F.when(is_callback, F.col("_status")).alias("status"),
        F.when(is_callback, F.col("_actor")).alias("empleado_id"),
        "llegada",
    )


def route_events(events: DataFrame) -> DataFrame:
    """Label each distinct event ``start``, ``callback`` or ``unmatched`` and
    extract its routing fields; unmatched rows carry NULL fields."""
    ev = first_delivery(events.select("event_id", "ts", "source", "detail_type", "detail", "llegada"))
    return route_rows(ev).drop("llegada")


def order_created_events(orders: DataFrame) -> DataFrame:
    """One ``CrearPedido`` event per stored order with its store and its
    named lines.  Stored lines carry a product id and a quantity but no
    name, so the named-line list of a stored order is empty."""
    rows = distinct_rows(orders.select("local_id", "pedido_id", "productos"), "pedidos")
    line_t = T.ArrayType(
        T.StructType([T.StructField("nombre", T.StringType()), T.StructField("cantidad", T.IntegerType())])
    )
    lines = F.coalesce(F.col("productos"), F.array().cast("array<struct<producto_id:string,cantidad:int>>"))
    named = F.transform(
        lines,
        lambda l: F.struct(F.lit(None).cast("string").alias("nombre"), l["cantidad"].alias("cantidad")),
    )
    kept = F.filter(named, lambda l: l["nombre"].isNotNull() & l["cantidad"].isNotNull())
    return rows.select(
        "pedido_id",
        "local_id",
        F.lit(START_SOURCE).alias("source"),
        F.lit(START_TYPE).alias("detail_type"),
        kept.cast(line_t).alias("productos"),
    )


def first_message(messages: DataFrame) -> DataFrame:
    """Each ``mensaje_id`` once, the copy received first."""
    first = messages.groupBy("mensaje_id").agg(F.min(F.struct("recibido", "cola", "cuerpo")).alias("_m"))
    return first.select("mensaje_id", "_m.recibido", "_m.cola", "_m.cuerpo")


QUEUE_SEPARATORS = (",", "|", ":", ";")


def _split_pair(body: Column, sep: str) -> Column:
    pos = F.instr(body, sep)
    left = strip_ws(F.substring_index(body, sep, 1))
    right = strip_ws(body.substr(pos + F.lit(len(sep)), F.length(body) + F.lit(1)))
    pair = F.struct(left.alias("id_pedido"), right.alias("estado"))
    return F.when((pos > 0) & (right != F.lit("")), pair)


def parse_queue_body(body: Column, parsed: Column | None = None) -> Column:
    """``(id_pedido, estado)`` of a raw queue message, or NULL on failure.

    A JSON object with an ``estado`` key gives the text of ``id_pedido``
    ('' when absent) and of ``estado``.  Otherwise each separator is tried in
    turn: split at its first occurrence, trim both sides, and accept when the
    right side is not empty.
    """
    v = J.parse(body) if parsed is None else parsed
    from_json = F.when(
        J.is_object(v) & J.present(v, "estado"),
        F.struct(
            F.coalesce(J.text_value(v, "id_pedido"), F.lit("")).alias("id_pedido"),
            J.text_value(v, "estado").alias("estado"),
        ),
    )
    return F.coalesce(from_json, *[_split_pair(body, s) for s in QUEUE_SEPARATORS])


def parse_queue_messages(messages: DataFrame) -> DataFrame:
    rows = first_message(messages).withColumn("_v", J.parse("cuerpo"))
    parsed = rows.withColumn("_p", parse_queue_body(F.col("cuerpo"), F.col("_v")))
    return parsed.select(
        "mensaje_id",
        F.col("_p.id_pedido").alias("id_pedido"),
        F.col("_p.estado").alias("estado"),
        F.col("_p").isNotNull().alias("valido"),
    )


def queue_updates(messages: DataFrame) -> DataFrame:
    """Parsed, trimmed state updates with a ``motivo`` for the ones set
    aside (``unparseable`` or ``blank``) and the whole-second start time."""
    parsed = (
        first_message(messages)
        .withColumn("_v", J.parse("cuerpo"))
        .withColumn("_p", parse_queue_body(F.col("cuerpo"), F.col("_v")))
    )
    pid = strip_ws(F.col("_p.id_pedido"))
    est = strip_ws(F.col("_p.estado"))
    motivo = (
        F.when(F.col("_p").isNull(), "unparseable")
        .when(F.coalesce(pid == "", F.lit(True)) | F.coalesce(est == "", F.lit(True)), "blank")
    )
    return parsed.select(
        "mensaje_id",
        "cuerpo",
        "recibido",
        pid.alias("id_pedido"),
        est.alias("estado"),
        F.date_trunc("second", F.col("recibido")).alias("hora_inicio"),
        motivo.alias("motivo"),
    )


def close_state_log(log: DataFrame) -> DataFrame:
    """End each logged state where the order's next one begins; terminal
    states end at their own start and the last other state stays open.  The
    next state is found over range partitions, so one busy order never lands
    whole in one task."""
    nxt = next_within(log, ["id_pedido"], ["hora_inicio", "mensaje_id"], ["hora_inicio"])
    fin = F.when(F.col("estado").isin("recibido", "fallido"), F.col("hora_inicio")).otherwise(
        F.col("_next_hora_inicio")
    )
    return nxt.select("mensaje_id", "id_pedido", "estado", "hora_inicio", fin.alias("hora_fin"))


def queue_state_log(messages: DataFrame) -> DataFrame:
    updates = queue_updates(messages).where(F.col("motivo").isNull())
    return close_state_log(updates)


def late_arrivals(events: DataFrame, lateness_s: int = 600) -> DataFrame:
    """Deliveries that arrive behind an event-time watermark.

    Rows are taken in ``(llegada, event_id)`` order; a row's watermark is the
    greatest ``ts`` among the rows before it minus ``lateness_s``.  The
    running maximum is computed over range partitions (never one task).
    """
    rows = events.select("event_id", "llegada", "ts")
    order = [F.col("llegada").asc_nulls_first(), F.col("event_id").asc_nulls_first()]
    seen = running_max_before(rows, "ts", order, "_max_before")
    wm = F.timestamp_add("SECOND", F.lit(-lateness_s), F.col("_max_before"))
    late = seen.withColumn("_wm", wm).where(F.col("ts") < F.col("_wm"))
    return late.select(
        "event_id",
        "llegada",
        "ts",
        seconds_between("ts", "llegada").alias("atraso_segundos"),
        seconds_between("ts", "_wm").alias("detras_segundos"),
    )


def callbacks(events: DataFrame) -> DataFrame:
    """Distinct routed callbacks: ``(event_id, ts, pedido_id, status, empleado_id, detail_type)``."""
    routed = route_events(events)
    return routed.where(F.col("route") == "callback").drop("route", "local_id")


def state_as_of(callbacks_df: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join: each callback gets its order's newest history row that
    began strictly before the callback, with store and retry count from the
    row's details.

    Callbacks and history rows are merged into one time line per order; a
    running maximum of the history rows' ``(hora_inicio, estado_id, ...)``
    carries the newest one forward.  At equal times the callback sorts
    first, so only rows that began strictly earlier are seen.
    """
    hist = distinct_rows(
        history.select("pedido_id", "estado_id", "estado", "hora_inicio", "details"),
        "historial_estados",
    )
    h = hist.select(
        "pedido_id",
        F.col("hora_inicio").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("estado_id").alias("_tie"),
        F.lit(None).cast("string").alias("event_id"),
        F.struct("hora_inicio", "estado_id", "estado", "details").alias("_row"),
    )
    c = callbacks_df.select(
        "pedido_id",
        F.col("ts").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("event_id").alias("_tie"),
        "event_id",
        F.lit(None)
        .cast("struct<hora_inicio:timestamp,estado_id:string,estado:string,details:string>")
        .alias("_row"),
    )
    # The newest row so far is the greatest (hora_inicio, estado_id) struct
    # among history rows earlier in the merged time line; the running maximum
    # is computed over range partitions, so a busy order spans many tasks.
    merged = running_within(
        h.unionByName(c), ["pedido_id"], ["_t", "_kind", "_tie"], {"_prev": (F.col("_row"), "max")}
    )
    out = merged.where(F.col("_kind") == 0).withColumn("_details", J.parse(F.col("_prev.details")))
    details = F.col("_details")
    obj = J.is_object(details)
    return out.select(
        "event_id",
        "pedido_id",
        F.col("_prev.estado_id").alias("estado_id"),
        F.col("_prev.estado").alias("estado"),
        F.when(obj, J.text_value(details, "local_id")).alias("local_id"),
        F.when(obj, J.typed_value(details, "retry_count", "int")).alias("retry_count"),
    )


# Staff and customer actions: route -> (source, detail type, needs employee).
ACTIONS = {
    "empleados/cocina/iniciar": (f"{NAMESPACE}.cocina", "EnPreparacion", True),
    "empleados/cocina/completar": (f"{NAMESPACE}.cocina", "CocinaCompleta", True),
    "empleados/empaque/completar": (f"{NAMESPACE}.cocina", "Empaquetado", True),
    "empleados/delivery/iniciar": (f"{NAMESPACE}.delivery", "PedidoEnCamino", True),
    "empleados/delivery/entregar": (f"{NAMESPACE}.delivery", "EntregaDelivery", True),
    "pedido/confirmar": (f"{NAMESPACE}.cliente", "ConfirmarPedidoCliente", False),
}
GENERIC_ACTION = "eventos/trigger"


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def action_events(requests: DataFrame) -> DataFrame:
    """Validate action requests and turn them into bus events.

    Named routes need a non-empty ``order_id`` and, for staff routes, an
    ``empleado_id`` (customer confirmations act as ``CLIENTE``); they always
    send ``ACEPTADO``.  The generic trigger needs a ``type``, defaults its
    source to the manual source, takes order, actor and status from its
    ``detail`` and stamps ``at`` with the request time.
    """
    routes = [*ACTIONS, GENERIC_ACTION]
    req = requests.where(F.col("ruta").isin(*routes)).select(
        "peticion_id", "ts", "ruta", J.parse("cuerpo").alias("_b")
    )
    b = F.col("_b")
    ruta = F.col("ruta")
    generic = ruta == GENERIC_ACTION
    staff = ruta.isin(*[r for r, (_, _, emp) in ACTIONS.items() if emp])
    oid = J.text_value(b, "order_id")
    emp = J.text_value(b, "empleado_id")
    typ = J.string_value(b, "type")
    detail = J.field(b, "detail")
    error = (
        F.when(~J.is_object(b), "bad_json")
        .when(~generic & ~_non_empty(oid), "missing_order")
        .when(staff & ~_non_empty(emp), "missing_employee")
        .when(generic & ~_non_empty(typ), "missing_type")
    )
    ok = error.isNull()
    named_source = _lookup({r: s for r, (s, _, _) in ACTIONS.items()}, ruta)
    named_type = _lookup({r: t for r, (_, t, _) in ACTIONS.items()}, ruta)
    source = F.when(generic, F.coalesce(J.text_value(b, "source"), F.lit(MANUAL_SOURCE))).otherwise(
        named_source
    )
    named_emp = F.when(staff, emp).otherwise(F.when(_non_empty(emp), emp).otherwise(F.lit("CLIENTE")))
    return req.select(
        "peticion_id",
        error.alias("error"),
        F.when(ok, source).alias("source"),
        F.when(ok, F.when(generic, typ).otherwise(named_type)).alias("detail_type"),
        F.when(ok, F.when(generic, J.text_value(detail, "order_id")).otherwise(oid)).alias("order_id"),
        F.when(ok, F.when(generic, J.text_value(detail, "empleado_id")).otherwise(named_emp)).alias(
            "empleado_id"
        ),
        F.when(
            ok,
            F.when(generic, F.coalesce(J.text_value(detail, "status"), F.lit(ACCEPTED))).otherwise(
                F.lit(ACCEPTED)
            ),
        ).alias("status"),
        F.when(ok & generic, F.col("ts")).alias("at"),
    )


def published_events(actions: DataFrame, requests: DataFrame) -> DataFrame:
    """The bus envelopes of valid actions, ready to append to the event log:
    the event id is derived from the request id so a rerun publishes the
    same ids, and ``detail`` is the JSON the workflow reads."""
    ok = actions.where(F.col("error").isNull()).join(
        requests.select("peticion_id", "ts"), "peticion_id"
    )
    detail = F.to_json(
        F.struct(
            F.col("order_id"),
            F.col("empleado_id"),
            F.col("status"),
            F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("at"),
        )
    )
    return ok.select(
        F.sha2(F.concat(F.lit("evento:"), F.col("peticion_id")), 256).substr(1, 32).alias("event_id"),
        "ts",
        "source",
        "detail_type",
        detail.alias("detail"),
        F.col("ts").alias("llegada"),
    )


def as_utc(ts: dt.datetime) -> Column:
    return F.lit(ts).cast("timestamp")


# Reference SQL, over tables registered under their own names.
_FIRST_EVENTS = """
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY llegada) AS rn
       FROM eventos) WHERE rn = 1),
p AS (SELECT *, try_cast(detail AS JSON) AS d FROM ev),
x AS (SELECT *,
   coalesce(json_type(d) = 'OBJECT', false) AS obj,
   CASE WHEN json_type(d, '$.pedido_id') = 'VARCHAR' THEN json_extract_string(d, '$.pedido_id') END AS sid,
   CASE WHEN json_type(d, '$.order_id') = 'VARCHAR' AND json_extract_string(d, '$.order_id') <> ''
        THEN json_extract_string(d, '$.order_id')
        WHEN json_type(d, '$.pedido_id') = 'VARCHAR' AND json_extract_string(d, '$.pedido_id') <> ''
        THEN json_extract_string(d, '$.pedido_id') END AS cid
   FROM p),
r AS (SELECT *,
   CASE WHEN obj AND source = 'fonda.pedidos' AND detail_type = 'CrearPedido' AND sid <> '' THEN 'start'
        WHEN obj AND source IN ('fonda.cocina', 'fonda.delivery', 'fonda.cliente')
         AND detail_type IN ('EnPreparacion', 'CocinaCompleta', 'Empaquetado', 'PedidoEnCamino',
                             'EntregaDelivery', 'ConfirmarPedidoCliente')
         AND cid IS NOT NULL THEN 'callback'
        ELSE 'unmatched' END AS route FROM x)
"""

ROUTE_EVENTS_SQL = (
    "WITH "
    + _FIRST_EVENTS
    + """
SELECT event_id, ts, route,
  CASE WHEN route = 'start' THEN sid WHEN route = 'callback' THEN cid END AS pedido_id,
  CASE WHEN route = 'start' THEN json_extract_string(d, '$.local_id') END AS local_id,
  detail_type,
  CASE WHEN route = 'callback' THEN coalesce(json_extract_string(d, '$.status'), 'ACEPTADO') END AS status,
  CASE WHEN route = 'callback' THEN coalesce(json_extract_string(d, '$.empleado_id'), 'UNKNOWN') END AS empleado_id
FROM r
"""
)

LATE_ARRIVALS_SQL = """
WITH o AS (SELECT event_id, llegada, ts,
   max(ts) OVER (ORDER BY llegada, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
     - INTERVAL 10 MINUTE AS wm
   FROM eventos)
SELECT event_id, llegada, ts,
  floor(epoch_us(llegada - ts) / 1000000)::BIGINT AS atraso_segundos,
  floor(epoch_us(wm - ts) / 1000000)::BIGINT AS detras_segundos
FROM o WHERE ts < wm
"""

STATE_AS_OF_EVENT_SQL = (
    "WITH "
    + _FIRST_EVENTS
    + """,
cb AS (SELECT event_id, ts, cid AS pedido_id FROM r WHERE route = 'callback'),
h AS (SELECT DISTINCT pedido_id, estado_id, estado, hora_inicio, details FROM historial_estados),
m AS (SELECT cb.event_id, cb.pedido_id, h.estado_id, h.estado, h.details,
   row_number() OVER (PARTITION BY cb.event_id ORDER BY h.hora_inicio DESC, h.estado_id DESC) AS rn
   FROM cb LEFT JOIN h ON h.pedido_id = cb.pedido_id AND h.hora_inicio < cb.ts)
SELECT event_id, pedido_id, estado_id, estado,
  CASE WHEN json_type(try_cast(details AS JSON)) = 'OBJECT' THEN json_extract_string(details, '$.local_id') END AS local_id,
  CASE WHEN json_type(try_cast(details AS JSON)) = 'OBJECT'
       THEN try_cast(json_extract_string(details, '$.retry_count') AS INTEGER) END AS retry_count
FROM m WHERE rn = 1
"""
)


ORDER_CREATED_EVENTS_SQL = """
SELECT DISTINCT pedido_id, local_id, 'fonda.pedidos' AS source, 'CrearPedido' AS detail_type,
  []::STRUCT(nombre VARCHAR, cantidad INTEGER)[] AS productos
FROM pedidos
"""

# Queue bodies: a JSON object with an estado key, else the first separator of
# ',', '|', ':', ';' (in that order) whose trimmed right side is not empty.
_QUEUE_PARSE = r"""
m AS (SELECT mensaje_id, arg_min(recibido, recibido) AS recibido, arg_min(cuerpo, recibido) AS cuerpo
      FROM mensajes_cola GROUP BY mensaje_id),
j AS (SELECT *, try_cast(cuerpo AS JSON) AS v FROM m),
s AS (SELECT *,
  strpos(cuerpo, ',') AS p1, strpos(cuerpo, '|') AS p2, strpos(cuerpo, ':') AS p3, strpos(cuerpo, ';') AS p4
  FROM j),
t AS (SELECT *,
  regexp_replace(substr(cuerpo, p1 + 1), '^\s+|\s+$', '', 'g') AS r1,
  regexp_replace(substr(cuerpo, p2 + 1), '^\s+|\s+$', '', 'g') AS r2,
  regexp_replace(substr(cuerpo, p3 + 1), '^\s+|\s+$', '', 'g') AS r3,
  regexp_replace(substr(cuerpo, p4 + 1), '^\s+|\s+$', '', 'g') AS r4
  FROM s),
parsed AS (SELECT mensaje_id, recibido, CASE
  WHEN json_type(v) = 'OBJECT' AND json_exists(v, '$.estado')
    THEN {'id_pedido': coalesce(json_extract_string(v, '$.id_pedido'), ''), 'estado': json_extract_string(v, '$.estado')}
  WHEN p1 > 0 AND r1 <> '' THEN {'id_pedido': regexp_replace(substr(cuerpo, 1, p1 - 1), '^\s+|\s+$', '', 'g'), 'estado': r1}
  WHEN p2 > 0 AND r2 <> '' THEN {'id_pedido': regexp_replace(substr(cuerpo, 1, p2 - 1), '^\s+|\s+$', '', 'g'), 'estado': r2}
  WHEN p3 > 0 AND r3 <> '' THEN {'id_pedido': regexp_replace(substr(cuerpo, 1, p3 - 1), '^\s+|\s+$', '', 'g'), 'estado': r3}
  WHEN p4 > 0 AND r4 <> '' THEN {'id_pedido': regexp_replace(substr(cuerpo, 1, p4 - 1), '^\s+|\s+$', '', 'g'), 'estado': r4}
  END AS pr FROM t)
"""

PARSE_QUEUE_MESSAGES_SQL = (
    "WITH "
    + _QUEUE_PARSE
    + """
SELECT mensaje_id, pr.id_pedido AS id_pedido, pr.estado AS estado, pr IS NOT NULL AS valido FROM parsed
"""
)

QUEUE_STATE_LOG_SQL = (
    "WITH "
    + _QUEUE_PARSE
    + r""",
k AS (SELECT mensaje_id,
   regexp_replace(pr.id_pedido, '^\s+|\s+$', '', 'g') AS id_pedido,
   regexp_replace(pr.estado, '^\s+|\s+$', '', 'g') AS estado,
   date_trunc('second', recibido) AS hora_inicio
   FROM parsed WHERE pr IS NOT NULL),
g AS (SELECT * FROM k WHERE coalesce(id_pedido, '') <> '' AND coalesce(estado, '') <> '')
SELECT mensaje_id, id_pedido, estado, hora_inicio,
  CASE WHEN estado IN ('recibido', 'fallido') THEN hora_inicio
       ELSE lead(hora_inicio) OVER (PARTITION BY id_pedido ORDER BY hora_inicio, mensaje_id) END AS hora_fin
FROM g
"""
)
