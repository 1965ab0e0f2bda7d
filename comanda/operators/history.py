"""Operators over the order-state history (one row per state visit).

All per-order logic partitions on ``pedido_id`` only.  Stores are few and
large (one may hold a third of all orders), so no window or aggregate here is
ever partitioned by ``local_id`` alone; orders are many and small.

Picking one row per order (first, last, current) never needs the history
deduplicated first: exact copies are interchangeable, so the chosen row is
the same.  Counting operators deduplicate on the table key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonfields as J
from ..functions.states import (
    DELIVERY_MARKER_STATE,
    KITCHEN_MARKER_STATE,
    RETRY_ACTOR,
    TERMINAL_STATES,
    WAITING_STATES,
)
from ..functions.text import minutes_between
from ..sources.tables import distinct_rows
from .ranking import next_within, running_within

ORDER = "pedido_id"


def is_marker(empleado: Column | str = "empleado") -> Column:
    """Retry markers are rows written by the retry handler."""
    c = F.col(empleado) if isinstance(empleado, str) else empleado
    return c.eqNullSafe(F.lit(RETRY_ACTOR))


def _first_key() -> list[Column]:
    return [F.col("hora_inicio").asc_nulls_last(), F.col("estado_id").asc_nulls_last()]


def _last_key() -> list[Column]:
    return [
        F.col("hora_fin").desc_nulls_last(),
        F.col("hora_inicio").desc_nulls_last(),
        F.col("estado_id").desc_nulls_last(),
    ]


def _newest_key() -> list[Column]:
    return [F.col("hora_inicio").desc_nulls_last(), F.col("estado_id").desc_nulls_last()]


def _top_row(df: DataFrame, order_by: list[Column]) -> DataFrame:
    # rank = 1 lets Spark insert a partial per-order limit before the shuffle
    w = Window.partitionBy(ORDER).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_state(history: DataFrame) -> DataFrame:
    """Each order's visit with the earliest start (ties: smaller ``estado_id``)."""
    rows = history.select(ORDER, "estado_id", "estado", "hora_inicio", "hora_fin")
    return _top_row(rows, _first_key())


def last_state(history: DataFrame) -> DataFrame:
    """Each order's visit with the latest end; open visits rank last, ties go
    to the later start and then the greater ``estado_id``."""
    rows = history.select(ORDER, "estado_id", "estado", "hora_inicio", "hora_fin")
    return _top_row(rows, _last_key())


def current_state(history: DataFrame) -> DataFrame:
    """Each order's newest visit, open or closed, with an ``abierto`` flag."""
    rows = history.select(ORDER, "estado_id", "estado", "hora_inicio", "hora_fin", "empleado")
    return _top_row(rows, _newest_key()).withColumn("abierto", F.col("hora_fin").isNull())


def span_ends(history: DataFrame) -> DataFrame:
    """Each order's first visit ``f`` and last-ending visit ``l``.

    One aggregate per order picks both ends at once (the first by the smallest
    ``(hora_inicio, estado_id)``, the last by the largest ``(has end, hora_fin,
    hora_inicio, estado_id)``), instead of two ranked copies joined back.
    """
    return history.groupBy(ORDER).agg(
        F.min(F.struct("hora_inicio", "estado_id", "estado")).alias("f"),
        F.max(
            F.struct(
                F.col("hora_fin").isNotNull().alias("cerrado"),
                "hora_fin",
                "hora_inicio",
                "estado_id",
                "estado",
            )
        ).alias("l"),
    )


def completed_ends(ends: DataFrame) -> DataFrame:
    """Start and end of the orders that ran from ``procesando`` to ``recibido``."""
    return ends.where(
        (F.col("f.estado") == "procesando") & (F.col("l.estado") == "recibido")
    ).select(
        ORDER, F.col("f.hora_inicio").alias("inicio"), F.col("l.hora_fin").alias("fin")
    )


def completed_spans(history: DataFrame) -> DataFrame:
    """Start and end of every order whose first visit is ``procesando`` and
    whose last-ending visit is ``recibido``."""
    return completed_ends(span_ends(history))


def order_stores(orders: DataFrame) -> DataFrame:
    """Distinct ``(pedido_id, local_id)`` pairs of the orders table."""
    return orders.select(ORDER, "local_id").distinct()


def history_with_store(history: DataFrame, orders: DataFrame, local_id: str | None = None) -> DataFrame:
    """History rows with their order's store; history of unknown orders is
    dropped (inner join on ``pedido_id`` alone)."""
    stores = order_stores(orders)
    if local_id:
        stores = stores.where(F.col("local_id") == F.lit(local_id))
    cols = [ORDER, "estado_id", "estado", "hora_inicio", "hora_fin", "empleado"]
    rows = distinct_rows(history.select(*cols), "historial_estados")
    return rows.join(stores, ORDER, "inner").select(
        "local_id", ORDER, "estado_id", "estado", "hora_inicio", "hora_fin", "empleado"
    )


def close_intervals(history: DataFrame) -> DataFrame:
    """Rebuild every visit's end from the start of the visit that follows.

    Terminal visits and retry markers end where they start; a visit followed
    by a retry marker stays open (it was rejected); the last visit stays open
    unless it is terminal or a marker.  The stored ``hora_fin`` is ignored.
    The next visit is found over range partitions, so even an order with a
    huge history is split across tasks.
    """
    rows = history.select(ORDER, "estado_id", "estado", "hora_inicio", "empleado").distinct()
    nxt = next_within(rows, [ORDER], ["hora_inicio", "estado_id"], ["hora_inicio", "empleado"])
    fin = (
        F.when(F.col("estado").isin(*TERMINAL_STATES) | is_marker(), F.col("hora_inicio"))
        .when(is_marker("_next_empleado"), F.lit(None).cast("timestamp"))
        .otherwise(F.col("_next_hora_inicio"))
    )
    return nxt.select(ORDER, "estado_id", "estado", "hora_inicio", fin.alias("hora_fin"))


def intervals_from_durations(steps: DataFrame, orders: DataFrame) -> DataFrame:
    """Lay ``(pedido_id, paso, estado, minutos)`` steps end to end from each
    order's ``created_at``: step 1 starts at creation, each ends ``minutos``
    after it starts and the next starts there."""
    created = orders.select(ORDER, "created_at").distinct()
    laid = running_within(
        steps.join(created, ORDER, "inner"), [ORDER], ["paso"], {"_fin": (F.col("minutos"), "sum")}
    )
    return laid.select(
        ORDER,
        F.col("paso").cast("int").alias("paso"),
        "estado",
        F.timestamp_add("MINUTE", F.col("_fin") - F.col("minutos"), F.col("created_at")).alias(
            "hora_inicio"
        ),
        F.timestamp_add("MINUTE", F.col("_fin"), F.col("created_at")).alias("hora_fin"),
    )


def loader_steps(history: DataFrame) -> DataFrame:
    """Step durations of bulk-loader history (rows without an actor and with
    an end): ``paso`` ranks the order's rows by start, ``minutos`` is each
    visit's whole minutes."""
    rows = (
        history.where(F.col("empleado").isNull() & F.col("hora_fin").isNotNull())
        .select(ORDER, "estado_id", "estado", "hora_inicio", "hora_fin")
        .distinct()
    )
    numbered = running_within(rows, [ORDER], ["hora_inicio", "estado_id"], {"paso": (F.lit(1), "sum")})
    return numbered.select(
        ORDER,
        F.col("paso").cast("int").alias("paso"),
        "estado",
        minutes_between("hora_inicio", "hora_fin").alias("minutos"),
    )


def retry_outcomes(history: DataFrame, max_retries: int = 3) -> DataFrame:
    """Kitchen and delivery rejections per order, their shared count and
    whether the budget ran out (the rejection after ``max_retries`` fails)."""
    # distinct hashes whole rows, so a busy order is spread over many tasks;
    # the per-order counts are then partial aggregates
    rows = history.select(ORDER, "estado_id", "estado", "empleado").distinct()
    marker = is_marker()
    out = rows.groupBy(ORDER).agg(
        F.count_if(marker & (F.col("estado") == KITCHEN_MARKER_STATE)).alias("rechazos_cocina"),
        F.count_if(marker & (F.col("estado") == DELIVERY_MARKER_STATE)).alias("rechazos_delivery"),
    )
    total = F.col("rechazos_cocina") + F.col("rechazos_delivery")
    return out.select(
        ORDER,
        "rechazos_cocina",
        "rechazos_delivery",
        total.alias("total"),
        (total > F.lit(max_retries)).alias("agotado"),
    )


def _newest(history: DataFrame, *cols: str) -> DataFrame:
    """Per order, the fields of the row with the latest ``(hora_inicio, estado_id)``;
    a partial aggregate keeps one row per order per task before the shuffle."""
    return history.groupBy(ORDER).agg(
        F.max(F.struct("hora_inicio", "estado_id", *cols)).alias("c")
    )


def timed_out_orders(
    history: DataFrame, as_of: dt.datetime, timeout_s: int = 900
) -> DataFrame:
    """Orders whose current visit is an open waiting state that began more
    than ``timeout_s`` seconds before ``as_of``, with the failure row owed."""
    cur = _newest(history, "estado", "hora_fin")
    deadline = F.timestamp_add("SECOND", F.lit(timeout_s), F.col("c.hora_inicio"))
    return cur.where(
        F.col("c.hora_fin").isNull()
        & F.col("c.estado").isin(*WAITING_STATES)
        & (deadline < F.lit(as_of).cast("timestamp"))
    ).select(
        ORDER,
        F.col("c.estado").alias("estado_estancado"),
        F.col("c.hora_inicio").alias("desde"),
        deadline.alias("hora_fallo"),
    )


def order_status_refresh(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each stored order's estado set from its current non-marker visit;
    orders without such history keep their stored estado."""
    cur = _newest(history.where(~is_marker()), "estado").select(
        ORDER, F.col("c.estado").alias("_actual")
    )
    base = distinct_rows(orders.select("local_id", ORDER, "estado"), "pedidos")
    return base.join(cur, ORDER, "left").select(
        "local_id",
        ORDER,
        F.col("estado").alias("estado_anterior"),
        F.coalesce("_actual", "estado").alias("estado"),
    )


def work_queue_outbox(history: DataFrame) -> DataFrame:
    """Kitchen and delivery queue messages the workflow sent, derived from the
    workflow's own history rows (rows with an actor)."""
    rows = (
        history.where(F.col("empleado").isNotNull())
        .select(ORDER, "estado_id", "estado", "hora_inicio", "empleado")
        .distinct()
    )
    marker = is_marker()
    ranked = running_within(
        rows,
        [ORDER],
        ["hora_inicio", "estado_id"],
        {"_n": (F.lit(1), "sum"), "_retries": (marker.cast("int"), "sum")},
    )
    kitchen_retry = marker & (F.col("estado") == KITCHEN_MARKER_STATE)
    delivery_retry = marker & (F.col("estado") == DELIVERY_MARKER_STATE)
    action = (
        F.when((F.col("_n") == 1) & (F.col("estado") == "procesando") & ~marker, "COCINAR")
        .when(kitchen_retry, "COCINAR_RETRY")
        .when(F.col("estado") == "pedido_en_camino", "DELIVERY")
        .when(delivery_retry, "DELIVERY_RETRY")
    )
    msgs = ranked.select("*", action.alias("action")).where(F.col("action").isNotNull())
    return msgs.select(
        F.when(F.col("action").startswith("COCINAR"), "cocina").otherwise("delivery").alias("queue"),
        F.col(ORDER).alias("order_id"),
        "action",
        F.when(F.col("action").endswith("_RETRY"), F.col("_retries")).cast("int").alias("retry_count"),
        F.col("hora_inicio").alias("ts"),
    )


def notification_outbox(history: DataFrame, orders: DataFrame) -> DataFrame:
    """A thank-you for each delivered order and an order-failed notice, with
    the store and the plain-text cause, for each failed one."""
    terminal = history.where(
        F.col("empleado").isNotNull() & F.col("estado").isin(*TERMINAL_STATES)
    )
    first = terminal.groupBy(ORDER, "estado").agg(
        F.min(F.struct("hora_inicio", "estado_id", "details")).alias("r")
    )
    parsed = J.parse(F.col("r.details"))
    tipo = F.when(F.col("estado") == "recibido", "CorreoAgradecimiento").otherwise("PedidoFallido")
    causa = F.when(
        (F.col("estado") == "fallido") & ~J.is_object(parsed), F.col("r.details")
    )
    notes = first.select(
        ORDER, tipo.alias("tipo"), causa.alias("causa"), F.col("r.hora_inicio").alias("ts")
    )
    return notes.join(order_stores(orders), ORDER, "left").select(
        ORDER, "tipo", "local_id", "causa", "ts"
    )


# Reference SQL for the operators above, over tables registered under their
# own names; the tests compare each DataFrame plan with it.
_H = "(SELECT DISTINCT pedido_id, estado_id, estado, hora_inicio, hora_fin, empleado, details FROM historial_estados)"

FIRST_STATE_SQL = f"""
SELECT pedido_id, estado_id, estado, hora_inicio, hora_fin FROM (
  SELECT *, row_number() OVER (PARTITION BY pedido_id ORDER BY hora_inicio, estado_id) AS rn FROM {_H})
WHERE rn = 1
"""

LAST_STATE_SQL = f"""
SELECT pedido_id, estado_id, estado, hora_inicio, hora_fin FROM (
  SELECT *, row_number() OVER (PARTITION BY pedido_id
    ORDER BY hora_fin DESC NULLS LAST, hora_inicio DESC, estado_id DESC) AS rn FROM {_H})
WHERE rn = 1
"""

CURRENT_STATE_SQL = f"""
SELECT pedido_id, estado_id, estado, hora_inicio, hora_fin, empleado, hora_fin IS NULL AS abierto FROM (
  SELECT *, row_number() OVER (PARTITION BY pedido_id ORDER BY hora_inicio DESC, estado_id DESC) AS rn
  FROM {_H}) WHERE rn = 1
"""

HISTORY_WITH_STORE_SQL = f"""
SELECT o.local_id, h.pedido_id, h.estado_id, h.estado, h.hora_inicio, h.hora_fin, h.empleado
FROM {_H} h JOIN (SELECT DISTINCT pedido_id, local_id FROM pedidos) o USING (pedido_id)
"""

CLOSE_INTERVALS_SQL = f"""
SELECT pedido_id, estado_id, estado, hora_inicio,
  CASE WHEN estado IN ('recibido', 'fallido') OR empleado IS NOT DISTINCT FROM 'SYSTEM_RETRY' THEN hora_inicio
       WHEN nxt_emp IS NOT DISTINCT FROM 'SYSTEM_RETRY' THEN NULL
       ELSE nxt END AS hora_fin
FROM (SELECT *, lead(hora_inicio) OVER w AS nxt, lead(empleado) OVER w AS nxt_emp
      FROM {_H} WINDOW w AS (PARTITION BY pedido_id ORDER BY hora_inicio, estado_id))
"""

INTERVALS_FROM_DURATIONS_SQL = f"""
WITH s AS (
  SELECT pedido_id, estado,
    row_number() OVER (PARTITION BY pedido_id ORDER BY hora_inicio, estado_id) AS paso,
    date_sub('minute', hora_inicio, hora_fin) AS minutos
  FROM {_H} WHERE empleado IS NULL AND hora_fin IS NOT NULL),
c AS (SELECT DISTINCT pedido_id, created_at FROM pedidos),
j AS (SELECT s.*, c.created_at,
   sum(minutos) OVER (PARTITION BY s.pedido_id ORDER BY paso ROWS UNBOUNDED PRECEDING) AS fin
   FROM s JOIN c USING (pedido_id))
SELECT pedido_id, paso::INTEGER AS paso, estado,
  created_at + to_minutes((fin - minutos)::BIGINT) AS hora_inicio,
  created_at + to_minutes(fin::BIGINT) AS hora_fin
FROM j
"""

RETRY_OUTCOMES_SQL = f"""
SELECT pedido_id, k::BIGINT AS rechazos_cocina, d::BIGINT AS rechazos_delivery,
  (k + d)::BIGINT AS total, (k + d) > 3 AS agotado
FROM (SELECT pedido_id,
  count(*) FILTER (WHERE empleado = 'SYSTEM_RETRY' AND estado = 'procesando') AS k,
  count(*) FILTER (WHERE empleado = 'SYSTEM_RETRY' AND estado = 'enviando') AS d
  FROM {_H} GROUP BY pedido_id)
"""

TIMED_OUT_ORDERS_SQL = f"""
SELECT pedido_id, estado AS estado_estancado, hora_inicio AS desde,
  hora_inicio + INTERVAL 900 SECOND AS hora_fallo
FROM (SELECT *, row_number() OVER (PARTITION BY pedido_id ORDER BY hora_inicio DESC, estado_id DESC) AS rn
      FROM {_H})
WHERE rn = 1 AND hora_fin IS NULL
  AND estado IN ('procesando','en_preparacion','cocina_completa','empaquetando','pedido_en_camino','entrega_delivery')
  AND hora_inicio + INTERVAL 900 SECOND < TIMESTAMPTZ '2025-12-01 00:00:00+00'
"""

ORDER_STATUS_REFRESH_SQL = f"""
WITH cur AS (SELECT pedido_id, estado FROM (
   SELECT *, row_number() OVER (PARTITION BY pedido_id ORDER BY hora_inicio DESC, estado_id DESC) AS rn
   FROM {_H} WHERE empleado IS DISTINCT FROM 'SYSTEM_RETRY') WHERE rn = 1),
o AS (SELECT DISTINCT local_id, pedido_id, estado FROM pedidos)
SELECT o.local_id, o.pedido_id, o.estado AS estado_anterior, coalesce(cur.estado, o.estado) AS estado
FROM o LEFT JOIN cur USING (pedido_id)
"""

WORK_QUEUE_OUTBOX_SQL = f"""
WITH r AS (SELECT *,
   row_number() OVER w AS n,
   sum(CASE WHEN empleado = 'SYSTEM_RETRY' THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS retries
   FROM {_H} WHERE empleado IS NOT NULL
   WINDOW w AS (PARTITION BY pedido_id ORDER BY hora_inicio, estado_id)),
a AS (SELECT *, CASE
   WHEN n = 1 AND estado = 'procesando' AND empleado <> 'SYSTEM_RETRY' THEN 'COCINAR'
   WHEN empleado = 'SYSTEM_RETRY' AND estado = 'procesando' THEN 'COCINAR_RETRY'
   WHEN estado = 'pedido_en_camino' THEN 'DELIVERY'
   WHEN empleado = 'SYSTEM_RETRY' AND estado = 'enviando' THEN 'DELIVERY_RETRY' END AS action FROM r)
SELECT CASE WHEN action LIKE 'COCINAR%' THEN 'cocina' ELSE 'delivery' END AS queue,
  pedido_id AS order_id, action,
  CASE WHEN action LIKE '%_RETRY' THEN retries END::INTEGER AS retry_count, hora_inicio AS ts
FROM a WHERE action IS NOT NULL
"""

NOTIFICATION_OUTBOX_SQL = f"""
WITH t AS (SELECT * FROM (
   SELECT *, row_number() OVER (PARTITION BY pedido_id, estado ORDER BY hora_inicio, estado_id) AS rn
   FROM {_H} WHERE empleado IS NOT NULL AND estado IN ('recibido', 'fallido')) WHERE rn = 1)
SELECT t.pedido_id,
  CASE WHEN t.estado = 'recibido' THEN 'CorreoAgradecimiento' ELSE 'PedidoFallido' END AS tipo,
  o.local_id,
  CASE WHEN t.estado = 'fallido' AND coalesce(json_type(try_cast(t.details AS JSON)), '') <> 'OBJECT'
       THEN t.details END AS causa,
  t.hora_inicio AS ts
FROM t LEFT JOIN (SELECT DISTINCT pedido_id, local_id FROM pedidos) o USING (pedido_id)
"""
