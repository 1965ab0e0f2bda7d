"""Order pricing against the catalog and guarded stock decrements.

Order lines name a product either by catalog id or, for bulk-loaded orders,
as ``<local_id>#<nombre>``.  Both spellings resolve through one lookup table
keyed by ``(local_id, ref)``, joined on the full key, so a hot product is an
ordinary join key that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import spread_missing_key
from ..sources.snapshots import materialize
from ..sources.tables import distinct_rows
from .ranking import running_within


def product_refs(products: DataFrame) -> DataFrame:
    """``(local_id, _ref) -> (producto_id, precio, stock)`` for both ways a
    line can name a product; the catalog id wins over the name form."""
    p = products.select("local_id", "producto_id", "nombre", "precio", "stock")
    by_id = p.select("local_id", F.col("producto_id").alias("_ref"), F.lit(0).alias("_prio"), "producto_id", "precio", "stock")
    by_name = p.select(
        "local_id",
        F.concat(F.col("local_id"), F.lit("#"), F.col("nombre")).alias("_ref"),
        F.lit(1).alias("_prio"),
        "producto_id",
        "precio",
        "stock",
    )
    refs = by_id.unionByName(by_name).where(F.col("_ref").isNotNull())
    best = refs.groupBy("local_id", "_ref").agg(F.min(F.struct("_prio", "producto_id", "precio", "stock")).alias("_p"))
    return best.select(
        "local_id", "_ref", F.col("_p.producto_id").alias("_pid"), F.col("_p.precio").alias("_precio"),
        F.col("_p.stock").alias("_stock"),
    )


def _order_lines(orders: DataFrame) -> DataFrame:
    """One row per order line with its 1-based position (NULL position for
    orders without lines)."""
    rows = distinct_rows(orders.select("local_id", "pedido_id", "costo", "productos"), "pedidos")
    return rows.select(
        "local_id", "pedido_id", "costo", F.posexplode_outer("productos").alias("_p0", "_line")
    ).select(
        "local_id",
        "pedido_id",
        "costo",
        (F.col("_p0") + 1).alias("p"),
        F.col("_line.producto_id").alias("_ref"),
        F.col("_line.cantidad").alias("cantidad"),
    )


def order_price_check(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Recompute each order's total from its own store's catalog prices and
    compare it with the stored total."""
    lines = _order_lines(orders).withColumn(
        "_ref", spread_missing_key("_ref", F.concat_ws("|", "pedido_id", F.coalesce(F.col("p"), F.lit(0))))
    )
    lines = lines.join(product_refs(products), ["local_id", "_ref"], "left")
    priced = F.col("_pid").isNotNull() & F.col("cantidad").isNotNull()
    out = lines.groupBy("local_id", "pedido_id", "costo").agg(
        F.sum(F.when(priced, F.col("_precio") * F.col("cantidad"))).alias("_sum"),
        F.count_if(F.col("p").isNotNull() & ~priced).alias("lineas_sin_precio"),
    )
    calc = F.round(F.coalesce(F.col("_sum"), F.lit(0)), 2).cast("decimal(28,2)")
    return out.select(
        "local_id",
        "pedido_id",
        "costo",
        calc.alias("precio_calculado"),
        F.col("lineas_sin_precio").cast("int"),
        (F.col("costo") - calc).cast("decimal(29,2)").alias("diferencia"),
    )


ORDER_PRICE_CHECK_SQL = """
WITH o AS (SELECT DISTINCT local_id, pedido_id, costo, productos FROM pedidos),
l AS (SELECT local_id, pedido_id, costo, u.line AS line
      FROM o LEFT JOIN LATERAL (SELECT unnest(o.productos) AS line) u ON true),
refs AS (SELECT local_id, ref, arg_min(precio, prio) AS precio FROM (
   SELECT local_id, producto_id AS ref, 0 AS prio, precio FROM productos
   UNION ALL SELECT local_id, local_id || '#' || nombre, 1, precio FROM productos) GROUP BY local_id, ref),
j AS (SELECT l.*, r.precio, r.ref IS NOT NULL AS matched FROM l
      LEFT JOIN refs r ON r.local_id = l.local_id AND r.ref = l.line.producto_id),
a AS (SELECT local_id, pedido_id, costo,
   coalesce(sum(precio * line.cantidad) FILTER (WHERE matched AND line.cantidad IS NOT NULL), 0) AS s,
   count(*) FILTER (WHERE line IS NOT NULL AND NOT (matched AND line.cantidad IS NOT NULL)) AS n
   FROM j GROUP BY local_id, pedido_id, costo)
SELECT local_id, pedido_id, costo, round(s, 2)::DECIMAL(28,2) AS precio_calculado, n::INTEGER AS lineas_sin_precio,
  (costo - round(s, 2))::DECIMAL(29,2) AS diferencia
FROM a
"""


PRODUCT = ["local_id", "producto_id"]


def _applied(demands: DataFrame) -> DataFrame:
    """``(local_id, producto_id, _applied, _used)`` of demands that a stock can't
    all cover, by rounds of running sums.

    All demands before a product's first refusal are applied.  Stock only
    falls, so of the later ones only smaller quantities can still fit, and go
    on to the next round: there are at most as many rounds as quantities.
    Running sums split a busy product over many tasks.  Where a negative
    quantity gives stock back, all later demands go on.
    """
    at = F.struct("_t", "pedido_id", "p")
    rounds = None
    while True:
        sums = materialize(
            running_within(demands, PRODUCT, ["_t", "pedido_id", "p"], {"_sum": (F.col("cantidad"), "sum")}), "comanda", "demands"
        )
        refusal = F.min(F.struct(at.alias("at"), "cantidad", "_sum")).alias("_no")
        refused = materialize(sums.where("_sum > _stock").groupBy(*PRODUCT).agg(refusal), "comanda", "refusals")
        judged = sums.join(refused, PRODUCT, "left")
        done = judged.where(F.col("_no").isNull() | (at < F.col("_no.at"))).groupBy(*PRODUCT).agg(
            F.count(F.lit(1)).alias("_applied"), F.sum("cantidad").alias("_used")
        )
        rounds = done if rounds is None else rounds.unionByName(done)
        if refused.isEmpty():
            return rounds.groupBy(*PRODUCT).agg(F.sum("_applied").alias("_applied"), F.sum("_used").alias("_used"))
        fits = F.col("_gives_back") | (F.col("cantidad") < F.col("_no.cantidad"))
        left = F.col("_stock") - F.col("_no._sum") + F.col("_no.cantidad")
        demands = judged.where((at > F.col("_no.at")) & fits).withColumn("_stock", left).drop("_sum", "_no")


def cooked_demands(products: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """The lines of orders that finished cooking, as demands for catalog
    products: ``(local_id, producto_id, _t, pedido_id, p, cantidad)``."""
    cooked = history.where(F.col("estado") == "cocina_completa").groupBy("pedido_id").agg(
        F.min("hora_inicio").alias("_t")
    )
    lines = _order_lines(orders).where(F.col("p").isNotNull()).join(cooked, "pedido_id")
    return lines.join(product_refs(products), ["local_id", "_ref"]).select(
        "local_id",
        F.col("_pid").alias("producto_id"),
        "_t",
        "pedido_id",
        "p",
        F.coalesce(F.col("cantidad"), F.lit(1)).cast("bigint").alias("cantidad"),
    )


def take_stock(catalog: DataFrame, demands: DataFrame) -> DataFrame:
    """Take ``demands`` off the stock of ``catalog(local_id, producto_id,
    stock)``, in ``(_t, pedido_id, p)`` order per product, refusing any that
    the remaining stock cannot cover (later ones still apply).

    Products whose total demand fits their stock take every demand with one
    aggregate.  Only over-demanded products need their demands in order.
    """
    demands = materialize(demands, "comanda", "demands")
    totals = demands.groupBy(*PRODUCT).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cantidad").alias("_total"), F.min("cantidad").alias("_least")
    )
    fits = F.coalesce((F.col("_total") <= F.col("stock")) & (F.col("_least") >= 0), F.lit(False))
    plan = materialize(catalog.join(totals, PRODUCT, "left").withColumn("_fits", fits), "comanda", "demands")
    short = plan.where("not _fits and _n > 0 and stock is not null").select(
        *PRODUCT, F.col("stock").cast("bigint").alias("_stock"), (F.col("_least") < 0).alias("_gives_back")
    )
    out = plan.join(_applied(demands.join(short, PRODUCT)), PRODUCT, "left")
    applied = F.coalesce(F.when(F.col("_fits"), F.col("_n")).otherwise(F.col("_applied")), F.lit(0))
    used = F.coalesce(F.when(F.col("_fits"), F.col("_total")).otherwise(F.col("_used")), F.lit(0))
    return out.select(
        *PRODUCT,
        F.col("stock").alias("stock_inicial"),
        (F.col("stock") - used).cast("int").alias("stock_final"),
        applied.cast("bigint").alias("aplicadas"),
        (F.coalesce("_n", F.lit(0)) - applied).cast("bigint").alias("rechazadas"),
    )


def stock_decrement(products: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Subtract the lines of orders that finished cooking from the catalog's stock."""
    catalog = distinct_rows(products.select(*PRODUCT, "stock"), "productos")
    return take_stock(catalog, cooked_demands(products, orders, history))
