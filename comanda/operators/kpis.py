"""Dashboard KPIs over the orders table, through the seven state buckets.

Each KPI is one global aggregate: every task folds its orders into a single
partial row, so only one row per task crosses the shuffle whatever the data
size.  Percentages divide on the tiny aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.states import BUCKET_NAMES, bucket_of
from ..sources.tables import distinct_rows


def _orders(orders: DataFrame) -> DataFrame:
    rows = distinct_rows(orders.select("local_id", "pedido_id", "estado", "costo"), "pedidos")
    return rows.withColumn("bucket", bucket_of("estado"))


def _pct(num, den, places: int = 1):
    return F.when(den > 0, F.round(F.lit(100.0) * num / den, places)).otherwise(F.lit(0.0))


def order_kpis(orders: DataFrame) -> DataFrame:
    """Totals by bucket, revenue of delivered orders, delivery rate (%) and
    mean delivered ticket; ratios are 0 on a zero denominator."""
    b = F.col("bucket")
    agg = _orders(orders).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(b == "entregado").alias("entregados"),
        F.count_if(b.isin("en_preparacion", "en_cocina", "empaquetado", "en_delivery")).alias(
            "en_proceso"
        ),
        F.count_if(b == "pendiente").alias("pendientes"),
        F.count_if(b == "cancelado").alias("cancelados"),
        F.sum(F.when(b == "entregado", F.col("costo"))).alias("_ingresos"),
    )
    ingresos = F.coalesce(F.col("_ingresos"), F.lit(0)).cast("decimal(28,2)")
    ticket = F.when(
        F.col("entregados") > 0,
        F.round(ingresos.cast("double") / F.col("entregados"), 2),
    ).otherwise(F.lit(0.0))
    return agg.select(
        "total",
        "entregados",
        "en_proceso",
        "pendientes",
        "cancelados",
        ingresos.alias("ingresos"),
        _pct(F.col("entregados"), F.col("total")).cast("double").alias("tasa_entrega"),
        ticket.cast("double").alias("ticket_promedio"),
    )


_BUCKET_CTE = """
o AS (SELECT DISTINCT local_id, pedido_id, estado, costo FROM pedidos),
b AS (SELECT *, CASE
   WHEN estado = 'procesando' THEN 'pendiente'
   WHEN estado IN ('en_preparacion', 'cocinando') THEN 'en_preparacion'
   WHEN estado = 'cocina_completa' THEN 'en_cocina'
   WHEN estado IN ('empaquetando', 'empacando') THEN 'empaquetado'
   WHEN estado IN ('pedido_en_camino', 'enviando', 'entrega_delivery') THEN 'en_delivery'
   WHEN estado = 'recibido' THEN 'entregado'
   WHEN estado = 'fallido' THEN 'cancelado' END AS bucket FROM o)
"""

ORDER_KPIS_SQL = (
    "WITH "
    + _BUCKET_CTE
    + """,
a AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE bucket = 'entregado') AS entregados,
  count(*) FILTER (WHERE bucket IN ('en_preparacion','en_cocina','empaquetado','en_delivery')) AS en_proceso,
  count(*) FILTER (WHERE bucket = 'pendiente') AS pendientes,
  count(*) FILTER (WHERE bucket = 'cancelado') AS cancelados,
  coalesce(sum(costo) FILTER (WHERE bucket = 'entregado'), 0)::DECIMAL(28,2) AS ingresos FROM b)
SELECT total::BIGINT AS total, entregados::BIGINT AS entregados, en_proceso::BIGINT AS en_proceso,
  pendientes::BIGINT AS pendientes, cancelados::BIGINT AS cancelados, ingresos,
  CASE WHEN total > 0 THEN round(100.0 * entregados / total, 1) ELSE 0 END::DOUBLE AS tasa_entrega,
  CASE WHEN entregados > 0 THEN round(ingresos::DOUBLE / entregados, 2) ELSE 0 END::DOUBLE AS ticket_promedio
FROM a
"""
)


def status_distribution(orders: DataFrame) -> DataFrame:
    """Count and share of orders in each of the seven buckets, zeros
    included: ``pct_total`` over all orders, ``pct_conocidos`` over orders in
    some bucket."""
    b = F.col("bucket")
    counts = [F.count_if(b == name).alias(name) for name in BUCKET_NAMES]
    agg = _orders(orders).agg(
        F.count(F.lit(1)).alias("_total"), F.count_if(b.isNotNull()).alias("_known"), *counts
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in BUCKET_NAMES)
    long = agg.selectExpr(
        "_total", "_known", f"stack({len(BUCKET_NAMES)}, {stack}) AS (bucket, cantidad)"
    )
    return long.select(
        "bucket",
        F.col("cantidad").cast("bigint").alias("cantidad"),
        _pct(F.col("cantidad"), F.col("_total")).cast("double").alias("pct_total"),
        _pct(F.col("cantidad"), F.col("_known")).cast("double").alias("pct_conocidos"),
    )


STATUS_DISTRIBUTION_SQL = (
    "WITH "
    + _BUCKET_CTE
    + """,
names(bucket) AS (VALUES ('pendiente'), ('en_preparacion'), ('en_cocina'), ('empaquetado'),
                          ('en_delivery'), ('entregado'), ('cancelado')),
c AS (SELECT bucket, count(*) AS n FROM b WHERE bucket IS NOT NULL GROUP BY bucket),
t AS (SELECT count(*) AS total, count(bucket) AS known FROM b)
SELECT names.bucket, coalesce(c.n, 0)::BIGINT AS cantidad,
  CASE WHEN t.total > 0 THEN round(100.0 * coalesce(c.n, 0) / t.total, 1) ELSE 0 END::DOUBLE AS pct_total,
  CASE WHEN t.known > 0 THEN round(100.0 * coalesce(c.n, 0) / t.known, 1) ELSE 0 END::DOUBLE AS pct_conocidos
FROM names LEFT JOIN c USING (bucket) CROSS JOIN t
"""
)


def operational_rates(orders: DataFrame) -> DataFrame:
    """Four ``(metric, value, pct)`` rows: delivered, in process (without
    delivery), in delivery and cancelled, each share of all orders."""
    b = F.col("bucket")
    agg = _orders(orders).agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(b == "entregado").alias("entregados"),
        F.count_if(b.isin("en_preparacion", "en_cocina", "empaquetado")).alias("en_proceso"),
        F.count_if(b == "en_delivery").alias("en_delivery"),
        F.count_if(b == "cancelado").alias("cancelados"),
    )
    names = ("entregados", "en_proceso", "en_delivery", "cancelados")
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    long = agg.selectExpr("_total", f"stack({len(names)}, {stack}) AS (metric, value)")
    return long.select(
        "metric",
        F.col("value").cast("bigint").alias("value"),
        _pct(F.col("value"), F.col("_total")).cast("double").alias("pct"),
    )


OPERATIONAL_RATES_SQL = (
    "WITH "
    + _BUCKET_CTE
    + """,
a AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE bucket = 'entregado') AS entregados,
  count(*) FILTER (WHERE bucket IN ('en_preparacion','en_cocina','empaquetado')) AS en_proceso,
  count(*) FILTER (WHERE bucket = 'en_delivery') AS en_delivery,
  count(*) FILTER (WHERE bucket = 'cancelado') AS cancelados FROM b),
u AS (SELECT 'entregados' AS metric, entregados AS value, total FROM a
      UNION ALL SELECT 'en_proceso', en_proceso, total FROM a
      UNION ALL SELECT 'en_delivery', en_delivery, total FROM a
      UNION ALL SELECT 'cancelados', cancelados, total FROM a)
SELECT metric, value::BIGINT AS value,
  CASE WHEN total > 0 THEN round(100.0 * value / total, 1) ELSE 0 END::DOUBLE AS pct FROM u
"""
)
