"""Staff, kitchen, basket, stock-cover and delivery-time figures, and a check
of references between the tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.states import RETRY_ACTOR
from ..functions.text import minutes_between, normalize_email
from ..sources.tables import distinct_rows
from .history import history_with_store, order_stores
from .ranking import next_within, running_within
from .reports import order_durations
from .stock import product_refs

# Actors of history rows that are no employees.
OTHER_ACTORS = ("SYSTEM", RETRY_ACTOR, "CLIENTE", "UNKNOWN")
KITCHEN_STATES = ("en_preparacion", "cocinando")
DAY_US = 86_400_000_000


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """``(relacion, valor, filas)``: each value that refers to nothing, with the
    number of rows that hold it.  References are counted per value before they
    are looked up, so a value in a third of all rows is one row in the join."""

    def missing(name: str, refs: DataFrame, known: DataFrame) -> DataFrame:
        counts = refs.toDF("valor").where("valor is not null").groupBy("valor").agg(F.count(F.lit(1)).alias("filas"))
        return counts.join(known.toDF("valor"), "valor", "left_anti").select(F.lit(name).alias("relacion"), "valor", "filas")

    def rows(name: str, *columns: str) -> DataFrame:
        return distinct_rows(tables[name].select(*columns), name)

    orders = rows("pedidos", "local_id", "pedido_id", "correo")
    history = rows("historial_estados", "pedido_id", "estado_id", "empleado")
    stores = tables["locales"].select("local_id")
    emails = tables["usuarios"].select(normalize_email("correo"))
    staff_steps = history.where(~F.col("empleado").isin(*OTHER_ACTORS)).select("empleado")
    found = [
        missing("pedidos.local_id", orders.select("local_id"), stores),
        missing("productos.local_id", rows("productos", "local_id", "producto_id").select("local_id"), stores),
        missing("empleados.local_id", rows("empleados", "local_id", "dni").select("local_id"), stores),
        missing("pedidos.correo", orders.select(normalize_email("correo")), emails),
        missing("tokens.user_id", rows("tokens", "token", "user_id").select(normalize_email("user_id")), emails),
        missing("historial_estados.pedido_id", history.select("pedido_id"), tables["pedidos"].select("pedido_id")),
        missing("historial_estados.empleado", staff_steps, tables["empleados"].select("dni")),
    ]
    named = F.array_distinct(F.transform("productos", lambda line: line["producto_id"]))
    lines = rows("pedidos", "local_id", "pedido_id", "productos").select("local_id", F.explode(named).alias("_ref"))
    counts = lines.where("_ref is not null").groupBy("local_id", "_ref").agg(F.count(F.lit(1)).alias("filas"))
    unknown = counts.join(product_refs(tables["productos"]), ["local_id", "_ref"], "left_anti")
    found.append(unknown.select(F.lit("pedidos.productos").alias("relacion"), F.concat_ws("|", "local_id", "_ref").alias("valor"), "filas"))
    return reduce(DataFrame.unionByName, found)


DANGLING_REFERENCES_SQL = r"""
WITH o AS (SELECT DISTINCT local_id, pedido_id, correo, productos FROM pedidos),
h AS (SELECT DISTINCT pedido_id, estado_id, empleado FROM historial_estados),
u AS (SELECT lower(regexp_replace(correo, '^\s+|\s+$', '', 'g')) AS v FROM usuarios),
p AS (SELECT local_id || '|' || producto_id AS v FROM productos
      UNION ALL SELECT local_id || '|' || local_id || '#' || nombre FROM productos),
r AS (
  SELECT 'pedidos.local_id' AS relacion, local_id AS valor FROM o WHERE local_id NOT IN (SELECT local_id FROM locales)
  UNION ALL SELECT 'productos.local_id', local_id FROM (SELECT DISTINCT local_id, producto_id FROM productos)
    WHERE local_id NOT IN (SELECT local_id FROM locales)
  UNION ALL SELECT 'empleados.local_id', local_id FROM (SELECT DISTINCT local_id, dni FROM empleados)
    WHERE local_id NOT IN (SELECT local_id FROM locales)
  UNION ALL SELECT 'pedidos.correo', v FROM (SELECT lower(regexp_replace(correo, '^\s+|\s+$', '', 'g')) AS v FROM o)
    WHERE v NOT IN (SELECT v FROM u)
  UNION ALL SELECT 'tokens.user_id', v FROM (
    SELECT lower(regexp_replace(user_id, '^\s+|\s+$', '', 'g')) AS v FROM (SELECT DISTINCT * FROM tokens))
    WHERE v NOT IN (SELECT v FROM u)
  UNION ALL SELECT 'historial_estados.pedido_id', pedido_id FROM h WHERE pedido_id NOT IN (SELECT pedido_id FROM pedidos)
  UNION ALL SELECT 'historial_estados.empleado', empleado FROM h
    WHERE empleado NOT IN ('SYSTEM', 'SYSTEM_RETRY', 'CLIENTE', 'UNKNOWN') AND empleado NOT IN (SELECT dni FROM empleados)
  UNION ALL SELECT 'pedidos.productos', v FROM (
    SELECT DISTINCT local_id, pedido_id, local_id || '|' || l.line.producto_id AS v
    FROM o, LATERAL (SELECT unnest(o.productos) AS line) l WHERE l.line.producto_id IS NOT NULL)
    WHERE v NOT IN (SELECT v FROM p))
SELECT relacion, valor, count(*) AS filas FROM r GROUP BY relacion, valor
"""


def staff_performance(employees: DataFrame, history: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, steps and mean whole minutes per step of every employee, counted
    in the employee's own store.  Steps are summed up per order first."""
    steps = history_with_store(history.where(~F.col("empleado").isin(*OTHER_ACTORS)), orders)
    minutes = minutes_between("hora_inicio", "hora_fin")
    per_order = steps.groupBy("local_id", "empleado", "pedido_id").agg(
        F.count(F.lit(1)).alias("pasos"), F.sum(minutes).alias("minutos"), F.count("hora_fin").alias("cerrados")
    )
    work = per_order.groupBy("local_id", F.col("empleado").alias("dni")).agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.sum("pasos").alias("pasos"),
        (F.try_divide(F.sum("minutos"), F.sum("cerrados"))).alias("minutos_promedio"),
    )
    staff = distinct_rows(employees.select("local_id", "dni", "role"), "empleados")
    return staff.join(work, ["local_id", "dni"], "left").select(
        "local_id",
        "dni",
        "role",
        F.coalesce("pedidos", F.lit(0)).cast("bigint").alias("pedidos"),
        F.coalesce("pasos", F.lit(0)).cast("bigint").alias("pasos"),
        "minutos_promedio",
    )


STAFF_PERFORMANCE_SQL = """
WITH e AS (SELECT DISTINCT local_id, dni, role FROM empleados),
h AS (SELECT DISTINCT pedido_id, estado_id, hora_inicio, hora_fin, empleado FROM historial_estados),
o AS (SELECT DISTINCT local_id, pedido_id FROM pedidos),
s AS (SELECT o.local_id, h.* FROM h JOIN o USING (pedido_id))
SELECT e.local_id, e.dni, e.role, count(DISTINCT s.pedido_id) AS pedidos, count(s.pedido_id) AS pasos,
  avg(date_sub('minute', s.hora_inicio, s.hora_fin)) AS minutos_promedio
FROM e LEFT JOIN s ON s.local_id = e.local_id AND s.empleado = e.dni GROUP BY e.local_id, e.dni, e.role
"""


def kitchen_peak_load(history: DataFrame, orders: DataFrame, timeout_s: int = 900) -> DataFrame:
    """Per store and UTC day, the most kitchen visits under way at one instant,
    and the first such instant.

    A visit lasts until the order's next history row.  Each is cut at midnight
    into days, and a day's arrivals and departures are netted per instant
    before they are added up in order, so a busy store spans many tasks.
    """
    rows = distinct_rows(history.select("pedido_id", "estado_id", "estado", "hora_inicio", "hora_fin"), "historial_estados")
    visits = next_within(rows, ["pedido_id"], ["hora_inicio", "estado_id"], ["hora_inicio"]).where(F.col("estado").isin(*KITCHEN_STATES))
    end = F.coalesce(F.unix_micros("_next_hora_inicio"), F.unix_micros("hora_fin"), F.unix_micros("hora_inicio") + timeout_s * 1_000_000)
    timed = visits.select("pedido_id", F.unix_micros("hora_inicio").alias("a"), end.alias("b")).where("a < b")
    day = lambda micros: F.floor(micros / F.lit(DAY_US)).cast("int")
    daily = timed.join(order_stores(orders), "pedido_id").select(
        "local_id", "a", "b", F.explode(F.sequence(day(F.col("a")), day(F.col("b") - 1))).alias("_day")
    )
    start = F.greatest("a", F.col("_day") * F.lit(DAY_US))
    stop = F.least("b", (F.col("_day") + 1) * F.lit(DAY_US))
    changes = daily.select(
        "local_id",
        "_day",
        F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("n")), F.struct(stop.alias("at"), F.lit(-1).alias("n")))).alias("_c"),
    )
    net = changes.groupBy("local_id", "_day", F.col("_c.at").alias("_at")).agg(F.sum("_c.n").alias("_n"))
    loads = running_within(net, ["local_id", "_day"], ["_at"], {"_load": (F.col("_n"), "sum")})
    peak = loads.groupBy("local_id", "_day").agg(F.max(F.struct("_load", (-F.col("_at")).alias("_before"))).alias("_p"))
    return peak.select(
        "local_id",
        F.date_from_unix_date("_day").alias("dia"),
        F.col("_p._load").cast("bigint").alias("pico"),
        F.timestamp_micros(-F.col("_p._before")).alias("desde"),
    )


KITCHEN_PEAK_LOAD_SQL = """
WITH h AS (SELECT DISTINCT pedido_id, estado_id, estado, hora_inicio, hora_fin FROM historial_estados),
n AS (SELECT *, lead(hora_inicio) OVER (PARTITION BY pedido_id ORDER BY hora_inicio, estado_id) AS nxt FROM h),
v AS (SELECT o.local_id, n.hora_inicio AS a, coalesce(nxt, hora_fin, hora_inicio + INTERVAL 900 SECOND) AS b
      FROM n JOIN (SELECT DISTINCT local_id, pedido_id FROM pedidos) o USING (pedido_id)
      WHERE estado IN ('en_preparacion', 'cocinando')),
d AS (SELECT local_id, greatest(a, t.d) AS a, least(b, t.d + INTERVAL 1 DAY) AS b, t.d AS d
      FROM v, LATERAL (SELECT unnest(generate_series(date_trunc('day', v.a), v.b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d) t
      WHERE v.a < v.b),
c AS (SELECT local_id, d, a AS t, 1 AS n FROM d UNION ALL SELECT local_id, d, b, -1 FROM d),
s AS (SELECT local_id, d, t, sum(sum(n)) OVER (PARTITION BY local_id, d ORDER BY t) AS load FROM c GROUP BY local_id, d, t)
SELECT local_id, d::DATE AS dia, max(load)::BIGINT AS pico, arg_max(t, (load, -epoch_us(t))) AS desde FROM s GROUP BY local_id, d
"""


def reorder_report(products: DataFrame, orders: DataFrame, as_of: dt.datetime, days: int = 28) -> DataFrame:
    """Units of each product sold in the ``days`` before ``as_of``, failed orders
    left out, and how many days the present stock lasts at that pace."""
    created = F.col("created_at")
    recent = orders.where(
        (created >= F.lit(as_of - dt.timedelta(days=days))) & (created <= F.lit(as_of)) & (F.col("estado") != "fallido")
    )
    lines = distinct_rows(recent.select("local_id", "pedido_id", "productos"), "pedidos").select("local_id", F.explode("productos").alias("l"))
    sold = lines.groupBy("local_id", F.col("l.producto_id").alias("_ref")).agg(F.sum("l.cantidad").alias("n")).where("_ref is not null")
    per_product = sold.join(product_refs(products), ["local_id", "_ref"]).groupBy("local_id", F.col("_pid").alias("producto_id")).agg(F.sum("n").alias("n"))
    catalog = distinct_rows(products.select("local_id", "producto_id", "stock"), "productos")
    units = F.coalesce("n", F.lit(0)).cast("bigint")
    return catalog.join(per_product, ["local_id", "producto_id"], "left").select(
        "local_id", "producto_id", "stock", units.alias("vendidas"),
        F.when(units != 0, F.col("stock") / (units / days)).alias("dias_cobertura"),
    )


_REFS_CTE = """
refs AS (SELECT local_id, ref, arg_min(producto_id, prio) AS producto_id FROM (
   SELECT local_id, producto_id AS ref, 0 AS prio, producto_id FROM productos
   UNION ALL SELECT local_id, local_id || '#' || nombre, 1, producto_id FROM productos) GROUP BY local_id, ref),
"""

REORDER_REPORT_SQL = "WITH" + _REFS_CTE + """
o AS (SELECT DISTINCT local_id, pedido_id, productos FROM pedidos WHERE estado <> 'fallido'
      AND created_at BETWEEN TIMESTAMPTZ '2025-11-03 00:00:00+00' AND TIMESTAMPTZ '2025-12-01 00:00:00+00'),
l AS (SELECT o.local_id, u.line FROM o, LATERAL (SELECT unnest(o.productos) AS line) u),
s AS (SELECT l.local_id, r.producto_id, sum(l.line.cantidad) AS n FROM l
      JOIN refs r ON r.local_id = l.local_id AND r.ref = l.line.producto_id GROUP BY ALL)
SELECT p.local_id, p.producto_id, p.stock, coalesce(n, 0)::BIGINT AS vendidas,
  CASE WHEN coalesce(n, 0) <> 0 THEN p.stock / (n::DOUBLE / 28) END AS dias_cobertura
FROM (SELECT DISTINCT local_id, producto_id, stock FROM productos) p LEFT JOIN s USING (local_id, producto_id)
"""


def products_bought_together(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of a store's products found in a common order, with how much
    more often than by chance (``lift``).  Pairs are made inside each order."""
    named = F.array_distinct(F.transform("productos", lambda line: line["producto_id"]))
    lines = distinct_rows(orders.select("local_id", "pedido_id", "productos"), "pedidos").select(
        "local_id", "pedido_id", F.explode(named).alias("_ref")
    )
    matched = lines.where("_ref is not null").join(product_refs(products), ["local_id", "_ref"])
    baskets = matched.groupBy("local_id", "pedido_id").agg(F.array_sort(F.collect_set("_pid")).alias("items"))
    singles = baskets.select("local_id", F.explode("items").alias("producto")).groupBy("local_id", "producto").agg(F.count(F.lit(1)).alias("n"))
    totals = baskets.groupBy("local_id").agg(F.count(F.lit(1)).alias("todos"))
    items = F.col("items")
    pairs = F.flatten(F.transform(items, lambda a, i: F.transform(
        F.filter(items, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    both = baskets.select("local_id", F.explode(pairs).alias("p")).groupBy(
        "local_id", F.col("p.a").alias("producto_a"), F.col("p.b").alias("producto_b")).agg(F.count(F.lit(1)).alias("juntos"))
    count_of = lambda side: singles.select("local_id", F.col("producto").alias(f"producto_{side}"), F.col("n").alias(f"pedidos_{side}"))
    joined = both.join(count_of("a"), ["local_id", "producto_a"]).join(count_of("b"), ["local_id", "producto_b"]).join(totals, "local_id")
    expected = F.col("pedidos_a").cast("double") * F.col("pedidos_b")
    return joined.select(
        "local_id", "producto_a", "producto_b", "juntos", "pedidos_a", "pedidos_b",
        (F.col("juntos").cast("double") * F.col("todos") / expected).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH" + _REFS_CTE + """
o AS (SELECT DISTINCT local_id, pedido_id, productos FROM pedidos),
l AS (SELECT DISTINCT o.local_id, o.pedido_id, r.producto_id FROM o, LATERAL (SELECT unnest(o.productos) AS line) u
      JOIN refs r ON r.local_id = o.local_id AND r.ref = u.line.producto_id),
s AS (SELECT local_id, producto_id, count(*) AS n FROM l GROUP BY ALL),
t AS (SELECT local_id, count(DISTINCT pedido_id) AS n FROM l GROUP BY ALL),
b AS (SELECT a.local_id, a.producto_id AS pa, b.producto_id AS pb, count(*) AS n
      FROM l a JOIN l b ON a.local_id = b.local_id AND a.pedido_id = b.pedido_id AND a.producto_id < b.producto_id GROUP BY ALL)
SELECT b.local_id, pa AS producto_a, pb AS producto_b, b.n AS juntos, x.n AS pedidos_a, y.n AS pedidos_b,
  b.n::DOUBLE * t.n / (x.n::DOUBLE * y.n) AS lift
FROM b JOIN s x ON x.local_id = b.local_id AND x.producto_id = pa
JOIN s y ON y.local_id = b.local_id AND y.producto_id = pb JOIN t ON t.local_id = b.local_id
"""


def delivery_time_estimate(history: DataFrame, orders: DataFrame, since: dt.datetime, days: int = 28) -> DataFrame:
    """Expected and real minutes of completed orders placed from ``since`` on.

    The estimate is the median of the store's orders completed in the ``days``
    before ``since``; a store without any has the median of all stores, or of
    all earlier orders if there were none.  Recent orders only, because the way
    orders are handled, and so their pace, changes over time.
    """
    done = order_durations(history, orders)
    start = F.lit(since)
    known = done.where(F.col("fin") < start)
    recent = F.when(F.col("fin") >= F.lit(since - dt.timedelta(days=days)), F.col("tiempo_total_minutos"))
    median = lambda c: F.percentile_approx(c, 0.5, 1000)
    per_store = known.groupBy("local_id").agg(median(recent).alias("_store"))
    overall = known.agg(median(recent).alias("_recent"), median("tiempo_total_minutos").alias("_all"))
    placed = distinct_rows(orders.where(F.col("created_at") >= start).select("local_id", "pedido_id"), "pedidos")
    # One row per store, and one row in all.
    asked = done.join(placed, ["local_id", "pedido_id"]).join(per_store, "local_id", "left").crossJoin(F.broadcast(overall))
    estimate = F.greatest(F.coalesce("_store", "_recent", "_all", F.lit(0)), F.lit(0)).cast("double")
    return asked.select("local_id", "pedido_id", F.col("tiempo_total_minutos").alias("minutos_reales"), estimate.alias("minutos_estimados"))
