"""Listings, pages and per-customer top-k.

Pages are cut from a total order that ends with the table key, so they are
repeatable.  Positions come from ``ranking`` (range partitions plus a tiny
prefix table), never from a window over a whole store: one store may hold a
third of the catalog.  Each listing request is expanded into the at most 100
positions of its page, which turns "request x page" into an exact equi-join
on ``(filter, position)`` with no fan-out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonfields as J
from ..functions.text import seconds_between
from ..sources.tables import distinct_rows
from .ranking import global_position, position_within

MAX_PAGE_SIZE = 100
DEFAULT_PAGE_SIZE = 10


def orders_by_customer(orders: DataFrame, k: int | None = 3) -> DataFrame:
    """Each customer's orders, newest first (ties by ``pedido_id``), ranked
    from 1; only ranks up to ``k`` when ``k`` is given.

    With a ``rank <= k`` filter Spark keeps a partial top-k per task before
    the shuffle, so a customer with millions of orders sends only k rows.
    """
    rows = distinct_rows(orders.select("correo", "local_id", "pedido_id", "created_at"), "pedidos")
    w = Window.partitionBy("correo").orderBy(F.desc_nulls_last("created_at"), F.asc("pedido_id"))
    ranked = rows.withColumn("rango", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rango") <= k)
    return ranked.select("correo", F.col("rango").cast("int").alias("rango"), "local_id", "pedido_id", "created_at")


def _age_label(seconds: Column) -> Column:
    return (
        F.when(seconds < 60, F.lit("Hace un momento"))
        .when(seconds < 3600, F.concat(F.lit("Hace "), F.floor(seconds / 60).cast("string"), F.lit(" min")))
        .when(seconds < 86400, F.concat(F.lit("Hace "), F.floor(seconds / 3600).cast("string"), F.lit(" hrs")))
        .otherwise(F.concat(F.lit("Hace "), F.floor(seconds / 86400).cast("string"), F.lit(" días")))
    )


def order_feed(orders: DataFrame, as_of: dt.datetime, estado: str | None = None) -> DataFrame:
    """The staff feed: orders newest first with their first three lines, the
    count of further lines and a floored age label relative to ``as_of``."""
    rows = distinct_rows(
        orders.select("local_id", "pedido_id", "created_at", "estado", "productos"), "pedidos"
    )
    if estado is not None:
        rows = rows.where(F.col("estado") == F.lit(estado))
    lines = F.coalesce(
        F.col("productos"), F.array().cast("array<struct<producto_id:string,cantidad:int>>")
    )
    secs = seconds_between(F.col("created_at"), F.lit(as_of).cast("timestamp"))
    return rows.select(
        "local_id",
        "pedido_id",
        "created_at",
        "estado",
        F.slice(lines, 1, 3).alias("primeras_lineas"),
        F.greatest(F.size(lines) - 3, F.lit(0)).cast("int").alias("lineas_restantes"),
        _age_label(secs).alias("edad"),
    ).orderBy(F.desc("created_at"), "local_id", "pedido_id")


def paginate_report(df: DataFrame, order: list[Column], page: int = 1, page_size: int = 10) -> DataFrame:
    """One 1-based page of a sorted report with paging totals and flags.

    ``page_size`` is capped at 100; values below 1 are an error.  The page is
    cut with ``offset``/``limit`` (each task keeps only ``page * size`` rows),
    and positions are numbered on the page's at most 100 rows.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    size = min(page_size, MAX_PAGE_SIZE)
    skip = (page - 1) * size
    rows = df.orderBy(*order).offset(skip).limit(size)
    numbered = rows.withColumn("posicion", (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("bigint"))
    total = df.agg(F.count(F.lit(1)).alias("total_items"))
    pages = F.when(F.col("total_items") == 0, F.lit(1)).otherwise(F.ceil(F.col("total_items") / F.lit(size)))
    return numbered.crossJoin(total).select(
        "*",
        pages.cast("bigint").alias("total_pages"),
    ).withColumn("has_next", F.lit(page) < F.col("total_pages")).withColumn("has_prev", F.lit(page > 1))


def keyset_pages(products: DataFrame, local_id: str, size: int = 25, categoria: str | None = None) -> DataFrame:
    """Walk a store's catalog in keyset pages of ``size`` by ``producto_id``.

    Page n holds the first ``size`` products after the last id of page n-1,
    which for unique ids is positions ``(n-1)*size`` to ``n*size - 1``.
    ``next_cursor`` is the page's last id when more products follow, else NULL.
    """
    rows = products.where(F.col("local_id") == F.lit(local_id))
    if categoria is not None:
        rows = rows.where(F.col("categoria") == F.lit(categoria))
    ranked = global_position(rows.select("producto_id"), [F.col("producto_id").asc()])
    ranked = ranked.withColumn("pagina", (F.floor(F.col("_pos") / size) + 1).cast("int"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    ends = (
        ranked.where(F.col("_pos") % size == size - 1)
        .crossJoin(total)
        .where(F.col("_pos") < F.col("_total") - 1)
        .select("pagina", F.col("producto_id").alias("next_cursor"))
    )
    return ranked.join(ends, "pagina", "left").select("producto_id", "pagina", "next_cursor")


def _size_of(body: Column) -> Column:
    n = J.typed_value(body, "size", "bigint")
    ok = J.is_integer(body, "size") & (n >= 1) & (n <= MAX_PAGE_SIZE)
    return F.when(ok, n).otherwise(F.lit(DEFAULT_PAGE_SIZE)).cast("int")


def _page_of(body: Column) -> Column:
    n = J.typed_value(body, "page", "bigint")
    return F.when(J.is_integer(body, "page") & (n > 0), n).otherwise(F.lit(0)).cast("bigint")


def _optional_filter(body: Column, name: str) -> Column:
    """The filter value when the key is present and not null, else NULL."""
    return F.when(J.present_not_null(body, name), J.text_value(body, name))


def product_listing_requests(requests: DataFrame) -> DataFrame:
    """``productos/list`` requests with a JSON object body and a string
    ``local_id``: the store, optional category, page and size."""
    b = J.parse("cuerpo")
    req = requests.where(F.col("ruta") == "productos/list").select(
        "peticion_id", "seq", b.alias("_b")
    )
    b = F.col("_b")
    return req.where(J.is_object(b) & J.is_string(b, "local_id")).select(
        "peticion_id",
        J.string_value(b, "local_id").alias("local_id"),
        _optional_filter(b, "categoria").alias("categoria"),
        _page_of(b).alias("page"),
        _size_of(b).alias("size"),
    )


def page_totals(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Matching products and page count for each catalog listing request."""
    req = product_listing_requests(requests)
    by_store = products.groupBy("local_id").agg(F.count(F.lit(1)).alias("_n_store"))
    by_cat = products.groupBy("local_id", "categoria").agg(F.count(F.lit(1)).alias("_n_cat"))
    j = req.join(by_store, "local_id", "left").join(by_cat, ["local_id", "categoria"], "left")
    total = F.when(F.col("categoria").isNull(), F.col("_n_store")).otherwise(F.col("_n_cat"))
    total = F.coalesce(total, F.lit(0)).cast("bigint")
    return j.select(
        "peticion_id",
        "size",
        total.alias("total_elements"),
        F.ceil(total / F.col("size")).cast("bigint").alias("total_pages"),
    )


def _page_rows(req: DataFrame, ranked: DataFrame, filters: list[str], columns: list[str], kept: tuple[str, ...] = ("peticion_id",)) -> DataFrame:
    """Each request's ``kept`` columns with the rows of its page: ``ranked`` rows
    with the same ``filters`` and a position ``_pos`` on the page.

    A page that many requests ask for is looked up once. It has at most
    ``MAX_PAGE_SIZE`` rows, and they meet the requests as one array.
    """
    start = F.try_multiply(F.col("page"), F.col("size").cast("bigint"))
    last = F.try_add(start, F.col("size").cast("bigint") - F.lit(1))
    keys = [*filters, "page", "size"]
    pages = req.select(*keys).distinct().select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.explode(F.sequence(start, last)).alias("_at"))
    same = [F.col("_at") == F.col("_pos")] + [F.col(f"_of_{k}").eqNullSafe(F.col(k)) for k in filters]
    found = pages.join(ranked, same).groupBy(*[f"_of_{k}" for k in keys]).agg(
        F.collect_list(F.struct(F.col("_pos").alias("posicion"), *columns)).alias("_rows"))
    asked = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return req.join(found, asked).select(*kept, F.explode("_rows").alias("_row")).select(*kept, "_row.*")


def product_list_page(requests: DataFrame, products: DataFrame) -> DataFrame:
    """The products on the page each listing request asks for (0-based page,
    size 1-100 else 10, ordered by ``producto_id``)."""
    req = product_listing_requests(requests)
    # Every product is ranked twice: within its store, and within its store
    # and category (kind 0 and kind 1).
    kinds = products.select(
        "local_id",
        "producto_id",
        "nombre",
        "precio",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("k"), F.lit(None).cast("string").alias("c")),
                F.struct(F.lit(1).alias("k"), F.col("categoria").alias("c")),
            )
        ).alias("_s"),
    ).select("local_id", "producto_id", "nombre", "precio", F.col("_s.k").alias("_kind"), F.col("_s.c").alias("_cat"))
    ranked = position_within(kinds, ["local_id", "_kind", "_cat"], ["producto_id"])
    wanted = req.withColumnRenamed("categoria", "_cat").withColumn("_kind", F.when(F.col("_cat").isNull(), 0).otherwise(1))
    rows = _page_rows(wanted, ranked, ["local_id", "_kind", "_cat"], ["producto_id", "nombre", "precio"])
    return rows.select("peticion_id", "producto_id", "posicion", "nombre", "precio")


def employee_list_page(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """The staff page each listing request asks for, with optional store and
    role filters, ordered by ``(local_id, dni)``, with the filtered total."""
    b = J.parse("cuerpo")
    req = requests.where(F.col("ruta") == "users/employees/list").select("peticion_id", b.alias("_b"))
    b = F.col("_b")
    req = req.where(J.is_object(b)).select(
        "peticion_id",
        _optional_filter(b, "local_id").alias("_fl"),
        _optional_filter(b, "role").alias("_fr"),
        _page_of(b).alias("page"),
        _size_of(b).alias("size"),
    )
    # Every employee is listed under the four filter shapes it can match:
    # no filter, store only, role only, store and role.
    shapes = employees.select(
        "local_id",
        "dni",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("k"), F.lit(None).cast("string").alias("fl"), F.lit(None).cast("string").alias("fr")),
                F.struct(F.lit(1).alias("k"), F.col("local_id").alias("fl"), F.lit(None).cast("string").alias("fr")),
                F.struct(F.lit(2).alias("k"), F.lit(None).cast("string").alias("fl"), F.col("role").alias("fr")),
                F.struct(F.lit(3).alias("k"), F.col("local_id").alias("fl"), F.col("role").alias("fr")),
            )
        ).alias("_s"),
    ).select("local_id", "dni", F.col("_s.k").alias("_k"), F.col("_s.fl").alias("_fl"), F.col("_s.fr").alias("_fr"))
    ranked = position_within(shapes, ["_k", "_fl", "_fr"], ["local_id", "dni"])
    totals = shapes.groupBy("_k", "_fl", "_fr").agg(F.count(F.lit(1)).alias("total_elements"))
    shape = (F.when(F.col("_fl").isNull(), 0).otherwise(1) + F.when(F.col("_fr").isNull(), 0).otherwise(2))
    filters = ["_k", "_fl", "_fr"]
    totals = totals.select(*[F.col(c).alias(f"_t{c}") for c in filters], "total_elements")
    wanted = req.withColumn("_k", shape).join(totals, [F.col(c).eqNullSafe(F.col(f"_t{c}")) for c in filters])
    rows = _page_rows(wanted, ranked, filters, ["local_id", "dni"], ("peticion_id", "total_elements"))
    return rows.select("peticion_id", "local_id", "dni", "posicion", F.col("total_elements").cast("bigint"))


# Reference SQL, over tables registered under their own names.
ORDERS_BY_CUSTOMER_SQL = """
SELECT correo, rango::INTEGER AS rango, local_id, pedido_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY correo ORDER BY created_at DESC, pedido_id) AS rango
  FROM (SELECT DISTINCT correo, local_id, pedido_id, created_at FROM pedidos))
WHERE rango <= 3
"""

ORDER_FEED_SQL = """
WITH o AS (SELECT DISTINCT local_id, pedido_id, created_at, estado, productos FROM pedidos),
s AS (SELECT *, floor(epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00' - created_at) / 1000000)::BIGINT AS secs,
             coalesce(productos, []) AS lines FROM o)
SELECT local_id, pedido_id, created_at, estado, lines[1:3] AS primeras_lineas,
  greatest(len(lines) - 3, 0)::INTEGER AS lineas_restantes,
  CASE WHEN secs < 60 THEN 'Hace un momento'
       WHEN secs < 3600 THEN 'Hace ' || (secs // 60) || ' min'
       WHEN secs < 86400 THEN 'Hace ' || (secs // 3600) || ' hrs'
       ELSE 'Hace ' || (secs // 86400) || ' días' END AS edad
FROM s
"""

PRODUCT_KEYSET_PAGE_SQL = """
WITH p AS (SELECT producto_id, row_number() OVER (ORDER BY producto_id) - 1 AS pos,
                  count(*) OVER () AS total
           FROM productos WHERE local_id = 'LOCAL-001'),
q AS (SELECT *, (pos // 25 + 1)::INTEGER AS pagina FROM p),
e AS (SELECT pagina, producto_id AS next_cursor FROM q WHERE pos % 25 = 24 AND pos < total - 1)
SELECT q.producto_id, q.pagina, e.next_cursor FROM q LEFT JOIN e USING (pagina)
"""

_LISTING_REQUESTS = """
r AS (SELECT peticion_id, try_cast(cuerpo AS JSON) AS b FROM peticiones WHERE ruta = 'productos/list'),
q AS (SELECT peticion_id,
   json_extract_string(b, '$.local_id') AS local_id,
   CASE WHEN json_type(b, '$.categoria') IS NOT NULL AND json_type(b, '$.categoria') <> 'NULL'
        THEN json_extract_string(b, '$.categoria') END AS categoria,
   CASE WHEN json_type(b, '$.size') IN ('BIGINT', 'UBIGINT')
         AND json_extract(b, '$.size')::BIGINT BETWEEN 1 AND 100
        THEN json_extract(b, '$.size')::INTEGER ELSE 10 END AS size,
   CASE WHEN json_type(b, '$.page') IN ('BIGINT', 'UBIGINT') AND json_extract(b, '$.page')::BIGINT > 0
        THEN json_extract(b, '$.page')::BIGINT ELSE 0 END AS page
   FROM r WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.local_id') = 'VARCHAR')
"""

PAGE_TOTALS_SQL = (
    "WITH "
    + _LISTING_REQUESTS
    + """,
t AS (SELECT q.peticion_id, q.size,
   (SELECT count(*) FROM productos p WHERE p.local_id = q.local_id
      AND (q.categoria IS NULL OR p.categoria = q.categoria))::BIGINT AS total_elements FROM q)
SELECT peticion_id, size, total_elements, ceil(total_elements / size)::BIGINT AS total_pages FROM t
"""
)

PRODUCT_LIST_PAGE_SQL = (
    "WITH "
    + _LISTING_REQUESTS
    + """,
m AS (SELECT q.peticion_id, q.page, q.size, p.producto_id, p.nombre, p.precio,
   row_number() OVER (PARTITION BY q.peticion_id ORDER BY p.producto_id) - 1 AS posicion
   FROM q JOIN productos p ON p.local_id = q.local_id AND (q.categoria IS NULL OR p.categoria = q.categoria))
SELECT peticion_id, producto_id, posicion::BIGINT AS posicion, nombre, precio FROM m
WHERE posicion >= page * size AND posicion < page * size + size
"""
)

EMPLOYEE_LIST_PAGE_SQL = """
WITH r AS (SELECT peticion_id, try_cast(cuerpo AS JSON) AS b FROM peticiones WHERE ruta = 'users/employees/list'),
q AS (SELECT peticion_id,
   CASE WHEN json_type(b, '$.local_id') IS NOT NULL AND json_type(b, '$.local_id') <> 'NULL'
        THEN json_extract_string(b, '$.local_id') END AS fl,
   CASE WHEN json_type(b, '$.role') IS NOT NULL AND json_type(b, '$.role') <> 'NULL'
        THEN json_extract_string(b, '$.role') END AS fr,
   CASE WHEN json_type(b, '$.size') IN ('BIGINT', 'UBIGINT')
         AND json_extract(b, '$.size')::BIGINT BETWEEN 1 AND 100
        THEN json_extract(b, '$.size')::INTEGER ELSE 10 END AS size,
   CASE WHEN json_type(b, '$.page') IN ('BIGINT', 'UBIGINT') AND json_extract(b, '$.page')::BIGINT > 0
        THEN json_extract(b, '$.page')::BIGINT ELSE 0 END AS page
   FROM r WHERE json_type(b) = 'OBJECT'),
m AS (SELECT q.peticion_id, q.page, q.size, e.local_id, e.dni,
   row_number() OVER (PARTITION BY q.peticion_id ORDER BY e.local_id, e.dni) - 1 AS posicion,
   count(*) OVER (PARTITION BY q.peticion_id) AS total_elements
   FROM q JOIN empleados e ON (q.fl IS NULL OR e.local_id = q.fl) AND (q.fr IS NULL OR e.role = q.fr))
SELECT peticion_id, local_id, dni, posicion::BIGINT AS posicion, total_elements::BIGINT AS total_elements FROM m
WHERE posicion >= page * size AND posicion < page * size + size
"""
