"""Order volume, revenue and fulfilment-time reports.

Every report counts exact repeated rows once.  Aggregates by store run as a
partial aggregate in each task followed by a tiny shuffle of one row per
store and task, so a store holding a third of all orders costs no more than
any other.  Reports take an optional ``local_id``; NULL or empty means every
store, and the value is compared as a Column literal, never spliced into SQL.

Each report has a reference SQL text (``*_SQL``) over tables registered under
their own names, used by the tests to check the DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import hours_between, minutes_between
from ..sources.tables import distinct_rows
from .history import completed_spans, history_with_store, order_stores


def filter_store(df: DataFrame, local_id: str | None = None) -> DataFrame:
    """Keep one store's rows; NULL or empty ``local_id`` keeps every store."""
    if local_id is None or local_id == "":
        return df
    return df.where(F.col("local_id") == F.lit(local_id))


def orders_of_store(orders: DataFrame, local_id: str | None = None) -> DataFrame:
    cols = ["local_id", "pedido_id", "correo", "costo", "estado", "created_at"]
    return filter_store(distinct_rows(orders.select(*cols), "pedidos"), local_id)


ORDERS_OF_STORE_SQL = """
SELECT DISTINCT local_id, pedido_id, correo, costo, estado, created_at
FROM pedidos WHERE local_id = 'LOCAL-001'
"""


def orders_per_store(orders: DataFrame, local_id: str | None = None) -> DataFrame:
    """``(local_id, total_pedidos)``, largest first."""
    rows = filter_store(distinct_rows(orders.select("local_id", "pedido_id"), "pedidos"), local_id)
    return (
        rows.groupBy("local_id")
        .agg(F.count(F.lit(1)).alias("total_pedidos"))
        .orderBy(F.desc("total_pedidos"), "local_id")
    )


ORDERS_PER_STORE_SQL = """
SELECT local_id, count(*)::BIGINT AS total_pedidos
FROM (SELECT DISTINCT local_id, pedido_id FROM pedidos)
GROUP BY local_id ORDER BY total_pedidos DESC, local_id
"""


def revenue_per_store(orders: DataFrame, local_id: str | None = None) -> DataFrame:
    """Order count, exact revenue and mean order value per store, every
    state included, by revenue descending."""
    rows = filter_store(
        distinct_rows(orders.select("local_id", "pedido_id", "costo"), "pedidos"), local_id
    )
    return (
        rows.groupBy("local_id")
        .agg(
            F.count(F.lit(1)).alias("total_pedidos"),
            F.sum("costo").cast("decimal(28,2)").alias("ganancias_totales"),
            F.avg("costo").cast("double").alias("ganancia_promedio"),
        )
        .orderBy(F.desc("ganancias_totales"), "local_id")
    )


REVENUE_PER_STORE_SQL = """
SELECT local_id, count(*)::BIGINT AS total_pedidos,
       sum(costo)::DECIMAL(28,2) AS ganancias_totales,
       avg(costo)::DOUBLE AS ganancia_promedio
FROM (SELECT DISTINCT local_id, pedido_id, costo FROM pedidos)
GROUP BY local_id ORDER BY ganancias_totales DESC, local_id
"""


def order_durations(history: DataFrame, orders: DataFrame, local_id: str | None = None) -> DataFrame:
    """Each completed order with its start, end and whole minutes and hours,
    slowest first.  History of orders absent from ``orders`` is dropped."""
    stores = filter_store(order_stores(orders), local_id)
    spans = completed_spans(history).join(stores, "pedido_id", "inner")
    return spans.select(
        "local_id",
        "pedido_id",
        "inicio",
        "fin",
        minutes_between("inicio", "fin").alias("tiempo_total_minutos"),
        hours_between("inicio", "fin").alias("tiempo_total_horas"),
    ).orderBy(F.desc("tiempo_total_minutos"), "pedido_id")


# Shared CTEs: first visit by (hora_inicio, estado_id), last by hora_fin with
# open visits last, then later hora_inicio, then greater estado_id.
_SPANS_CTE = """
h AS (SELECT DISTINCT pedido_id, estado_id, estado, hora_inicio, hora_fin FROM historial_estados),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pedido_id
        ORDER BY hora_inicio ASC NULLS LAST, estado_id ASC) AS rn FROM h) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pedido_id
        ORDER BY hora_fin DESC NULLS LAST, hora_inicio DESC, estado_id DESC) AS rn FROM h) WHERE rn = 1),
spans AS (SELECT f.pedido_id, f.hora_inicio AS inicio, l.hora_fin AS fin
          FROM f JOIN l USING (pedido_id)
          WHERE f.estado = 'procesando' AND l.estado = 'recibido'),
o AS (SELECT DISTINCT pedido_id, local_id FROM pedidos),
durations AS (SELECT o.local_id, s.pedido_id, s.inicio, s.fin,
          date_sub('minute', s.inicio, s.fin)::BIGINT AS tiempo_total_minutos,
          date_sub('hour', s.inicio, s.fin)::BIGINT AS tiempo_total_horas
          FROM spans s JOIN o USING (pedido_id))
"""

COMPLETED_SPANS_SQL = "WITH " + _SPANS_CTE + "SELECT pedido_id, inicio, fin FROM spans"

ORDER_DURATIONS_SQL = (
    "WITH " + _SPANS_CTE + "SELECT * FROM durations ORDER BY tiempo_total_minutos DESC, pedido_id"
)


def duration_per_store(history: DataFrame, orders: DataFrame, local_id: str | None = None) -> DataFrame:
    """Mean, fastest and slowest whole-minute fulfilment time of completed
    orders per store, by mean descending."""
    d = order_durations(history, orders, local_id)
    return (
        d.groupBy("local_id")
        .agg(
            F.count(F.lit(1)).alias("total_pedidos"),
            F.avg("tiempo_total_minutos").alias("tiempo_promedio_minutos"),
            F.min("tiempo_total_minutos").alias("tiempo_minimo_minutos"),
            F.max("tiempo_total_minutos").alias("tiempo_maximo_minutos"),
        )
        .orderBy(F.desc("tiempo_promedio_minutos"), "local_id")
    )


DURATION_PER_STORE_SQL = (
    "WITH "
    + _SPANS_CTE
    + """
SELECT local_id, count(DISTINCT pedido_id)::BIGINT AS total_pedidos,
       avg(tiempo_total_minutos)::DOUBLE AS tiempo_promedio_minutos,
       min(tiempo_total_minutos) AS tiempo_minimo_minutos,
       max(tiempo_total_minutos) AS tiempo_maximo_minutos
FROM durations GROUP BY local_id ORDER BY tiempo_promedio_minutos DESC, local_id
"""
)


def _visit_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    closed = rows.where(F.col("hora_inicio").isNotNull() & F.col("hora_fin").isNotNull())
    minutes = closed.withColumn("_m", minutes_between("hora_inicio", "hora_fin"))
    return (
        minutes.groupBy(*keys)
        .agg(
            F.count_distinct("pedido_id").alias("total_pedidos"),
            F.avg("_m").alias("tiempo_promedio_minutos"),
            F.min("_m").alias("tiempo_minimo_minutos"),
            F.max("_m").alias("tiempo_maximo_minutos"),
            F.stddev_samp("_m").alias("desviacion_estandar"),
        )
        .orderBy(F.desc("tiempo_promedio_minutos"), *keys)
    )


def state_durations(history: DataFrame) -> DataFrame:
    """Per raw state, over visits with both ends: distinct orders, and mean,
    min, max and sample deviation of whole minutes per visit.  Orphan
    history counts (no join)."""
    rows = distinct_rows(
        history.select("pedido_id", "estado_id", "estado", "hora_inicio", "hora_fin"),
        "historial_estados",
    )
    return _visit_stats(rows, ["estado"])


_VISITS_CTE = """
h AS (SELECT DISTINCT pedido_id, estado_id, estado, hora_inicio, hora_fin FROM historial_estados
      WHERE hora_inicio IS NOT NULL AND hora_fin IS NOT NULL),
v AS (SELECT *, date_sub('minute', hora_inicio, hora_fin)::BIGINT AS m FROM h)
"""

STATE_DURATIONS_SQL = (
    "WITH "
    + _VISITS_CTE
    + """
SELECT estado, count(DISTINCT pedido_id)::BIGINT AS total_pedidos, avg(m)::DOUBLE AS tiempo_promedio_minutos,
       min(m) AS tiempo_minimo_minutos, max(m) AS tiempo_maximo_minutos,
       stddev_samp(m)::DOUBLE AS desviacion_estandar
FROM v GROUP BY estado ORDER BY tiempo_promedio_minutos DESC, estado
"""
)


def store_state_durations(history: DataFrame, orders: DataFrame, local_id: str | None = None) -> DataFrame:
    """``state_durations`` per store, through the orders table, so history of
    unknown orders does not count."""
    rows = history_with_store(history, orders, local_id or None)
    return _visit_stats(rows, ["local_id", "estado"])


STORE_STATE_DURATIONS_SQL = (
    "WITH "
    + _VISITS_CTE
    + """,
o AS (SELECT DISTINCT pedido_id, local_id FROM pedidos)
SELECT o.local_id, estado, count(DISTINCT pedido_id)::BIGINT AS total_pedidos,
       avg(m)::DOUBLE AS tiempo_promedio_minutos,
       min(m) AS tiempo_minimo_minutos, max(m) AS tiempo_maximo_minutos,
       stddev_samp(m)::DOUBLE AS desviacion_estandar
FROM v JOIN o USING (pedido_id) GROUP BY o.local_id, estado
"""
)


def _store_money(orders: DataFrame) -> DataFrame:
    rows = distinct_rows(orders.select("local_id", "pedido_id", "costo", "estado"), "pedidos")
    return rows.groupBy("local_id").agg(
        F.count(F.lit(1)).alias("total_pedidos"),
        F.sum("costo").alias("_sum"),
        F.avg("costo").alias("_avg"),
        F.count_if(F.col("estado") == "recibido").alias("_recibidos"),
    )


def store_summary(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """One KPI row per store of ``stores``: order count, exact revenue and
    mean ticket, zeros for stores without orders."""
    money = _store_money(orders)
    base = stores.select("local_id")
    return base.join(money, "local_id", "left").select(
        "local_id",
        F.coalesce("total_pedidos", F.lit(0)).cast("bigint").alias("total_pedidos"),
        F.coalesce("_sum", F.lit(0)).cast("decimal(28,2)").alias("ganancias_totales"),
        F.coalesce(F.col("_avg").cast("double"), F.lit(0.0)).alias("ganancia_promedio"),
    )


STORE_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT local_id, pedido_id, costo FROM pedidos),
m AS (SELECT local_id, count(*) AS n, sum(costo) AS s, avg(costo) AS a FROM o GROUP BY local_id)
SELECT l.local_id, coalesce(m.n, 0)::BIGINT AS total_pedidos,
       coalesce(m.s, 0)::DECIMAL(28,2) AS ganancias_totales,
       coalesce(m.a::DOUBLE, 0.0) AS ganancia_promedio
FROM locales l LEFT JOIN m USING (local_id)
"""


def store_scorecard(stores: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Per store: order count, revenue, completed orders with their mean
    fulfilment minutes, and the share of orders stored as ``recibido``."""
    money = _store_money(orders)
    timing = duration_per_store(history, orders).select(
        "local_id",
        F.col("total_pedidos").alias("completados"),
        "tiempo_promedio_minutos",
    )
    base = stores.select("local_id")
    total = F.coalesce("total_pedidos", F.lit(0)).cast("bigint")
    rate = F.when(total > 0, F.round(F.lit(100.0) * F.col("_recibidos") / total, 1)).otherwise(0.0)
    return (
        base.join(money, "local_id", "left")
        .join(timing, "local_id", "left")
        .select(
            "local_id",
            total.alias("total_pedidos"),
            F.coalesce("_sum", F.lit(0)).cast("decimal(28,2)").alias("ganancias_totales"),
            F.coalesce("completados", F.lit(0)).cast("bigint").alias("completados"),
            "tiempo_promedio_minutos",
            rate.cast("double").alias("tasa_entrega"),
        )
    )


STORE_SCORECARD_SQL = (
    "WITH "
    + _SPANS_CTE
    + """,
od AS (SELECT DISTINCT local_id, pedido_id, costo, estado FROM pedidos),
m AS (SELECT local_id, count(*) AS n, sum(costo) AS s,
             count(*) FILTER (WHERE estado = 'recibido') AS r FROM od GROUP BY local_id),
t AS (SELECT local_id, count(*) AS c, avg(tiempo_total_minutos)::DOUBLE AS a FROM durations GROUP BY local_id)
SELECT l.local_id, coalesce(m.n, 0)::BIGINT AS total_pedidos,
       coalesce(m.s, 0)::DECIMAL(28,2) AS ganancias_totales,
       coalesce(t.c, 0)::BIGINT AS completados, t.a AS tiempo_promedio_minutos,
       CASE WHEN coalesce(m.n, 0) > 0 THEN round(100.0 * m.r / m.n, 1) ELSE 0.0 END::DOUBLE AS tasa_entrega
FROM locales l LEFT JOIN m USING (local_id) LEFT JOIN t USING (local_id)
"""
)

DURATION_REPORT_PAGE_SQL = (
    "WITH "
    + _SPANS_CTE
    + """,
s AS (SELECT *, row_number() OVER (ORDER BY tiempo_total_minutos DESC, pedido_id) AS posicion,
             count(*) OVER () AS total_items
      FROM durations WHERE local_id = 'LOCAL-001')
SELECT posicion::BIGINT AS posicion, pedido_id, inicio, fin, tiempo_total_minutos, tiempo_total_horas,
  total_items::BIGINT AS total_items,
  CASE WHEN total_items = 0 THEN 1 ELSE ceil(total_items / 100) END::BIGINT AS total_pages,
  2 < CASE WHEN total_items = 0 THEN 1 ELSE ceil(total_items / 100) END AS has_next,
  true AS has_prev
FROM s WHERE posicion BETWEEN 101 AND 200
"""
)
