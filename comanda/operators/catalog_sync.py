"""One catalog kept up to date from every kind of change.

New products, edits and deletions come from the request log, stock use from
orders that finished cooking.  A product lives from its creation to its first
deletion after that, and only changes within its life count.  Each field then
has the value that was set last, which one partial aggregate finds.  Stock is
the exception, as demands lower it in between; but whatever happened before
stock was last set no longer matters, so only later demands are taken off, by
running sums that spread a busy product over many tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonfields as J
from ..functions.text import blank, strip_ws
from ..sources.snapshots import materialize
from ..sources.tables import SCHEMAS, distinct_rows
from .changes import PRODUCT_PATCH_FIELDS, latest_per_field
from .intake import IMAGE_BASE_URL, product_intake
from .stock import PRODUCT, take_stock


class Synced(NamedTuple):
    """What a run leaves behind."""

    catalog: DataFrame
    #: One row per request: ``(peticion_id, ruta, local_id, producto_id, outcome, error)``.
    outcomes: DataFrame
    #: Rejected creations with their error and body.
    rejected: DataFrame
    #: Deleted products as they were at their end.
    removed: DataFrame


def _keyed(requests: DataFrame, route: str) -> DataFrame:
    """Requests of a route with their moment and trimmed product key."""
    body = requests.where(F.col("ruta") == route).withColumn("_b", J.parse("cuerpo"))
    return body.select(
        "peticion_id", F.struct("ts", "seq").alias("_at"), "cuerpo", "_b",
        strip_ws(J.text_value(F.col("_b"), "local_id")).alias("local_id"),
        strip_ws(J.text_value(F.col("_b"), "producto_id")).alias("producto_id"),
    )


def _created(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    made = product_intake(requests, catalog)
    url = F.when(F.col("error").isNull(), F.concat(F.lit(IMAGE_BASE_URL), F.col("imagen_key")))
    return made.select(
        "peticion_id", "error", "cuerpo_rechazado", F.struct("ts", "seq").alias("_at"), "local_id",
        F.when(F.col("error").isNull(), F.col("peticion_id")).alias("producto_id"),
        "nombre", "precio", "descripcion", "categoria", "stock", url.alias("imagen_url"),
    )


def _patches(requests: DataFrame) -> DataFrame:
    """Edits with only the fields they set, so that no body goes through a join."""
    rows = _keyed(requests, "productos/update").where(J.is_object(F.col("_b")))
    b = F.col("_b")
    keys = J.present(b, "local_id").cast("int") + J.present(b, "producto_id").cast("int")
    values = [
        F.when(J.present(b, f), F.struct(J.typed_value(b, f, t).alias("v"))).alias(f"_new_{f}") for f, t in PRODUCT_PATCH_FIELDS.items()
    ]
    return rows.select("peticion_id", "_at", *PRODUCT, (F.size(F.json_object_keys("cuerpo")) <= keys).alias("_empty"), *values)


def sync_catalog(catalog: DataFrame, requests: DataFrame, demands: DataFrame) -> Synced:
    """Apply ``requests`` and stock ``demands`` to ``catalog`` in the order they happened.

    Requests are ordered by ``(ts, seq)``, and come before demands of the same
    time.  A change to a product that isn't in the catalog at that moment does
    nothing.  A demand that stock cannot cover is refused whole, as is every
    demand while stock is NULL.  A new product's id is that of its request.
    """
    fields = SCHEMAS["productos"].fieldNames()
    created = materialize(_created(requests, catalog), "comanda", "created")
    accepted = created.where("error is null")
    table = distinct_rows(catalog.select(*fields), "productos").withColumn("_from", F.lit(None).cast(created.schema["_at"].dataType))
    fresh = accepted.join(catalog.select(*PRODUCT).distinct(), PRODUCT, "left_anti")
    table = table.unionByName(fresh.select(*fields, F.col("_at").alias("_from")))

    deletes = materialize(_keyed(requests, "productos/delete").select("peticion_id", "_at", *PRODUCT), "comanda", "deletes")
    begun = F.col("_from").isNull() | (F.col("_at") > F.col("_from"))
    ends = deletes.join(table.select(*PRODUCT, "_from"), PRODUCT).where(begun).groupBy(*PRODUCT).agg(F.min("_at").alias("_until"))
    table = materialize(table.join(ends, PRODUCT, "left"), "comanda", "lives")
    lives = table.select(*PRODUCT, "_from", "_until", F.lit(True).alias("_found"))

    missing = blank("local_id") | blank("producto_id")
    alive = F.col("_found").isNotNull() & begun & (F.col("_until").isNull() | (F.col("_at") < F.col("_until")))
    patches = materialize(_patches(requests).join(lives, PRODUCT, "left").withColumn(
        "outcome",
        F.when(missing, "missing_key").when(F.col("_empty"), "empty_patch").when(F.coalesce(alive, F.lit(False)), "ok").otherwise("not_found"),
    ).drop("_from", "_until", "_found", "_empty"), "comanda", "patches")
    new = {f: F.col(f"_new_{f}") for f in PRODUCT_PATCH_FIELDS}
    ok = patches.where("outcome = 'ok'").withColumn("seq", F.col("_at"))
    latest = latest_per_field(ok, PRODUCT, {f: c["v"] for f, c in new.items()}, {f: c.isNotNull() for f, c in new.items()})
    patched = table.join(latest, PRODUCT, "left")
    value = lambda f: F.when(F.col(f"_set_{f}").isNotNull(), F.col(f"_set_{f}.v")).otherwise(F.col(f)).alias(f) if f in new else F.col(f)
    since = F.coalesce(F.col("_set_stock.s.ts"), F.col("_from.ts")).alias("_since")
    patched = materialize(patched.select(*[value(f) for f in fields], since, "_until"), "comanda", "patched")

    left = patched.where("_until is null")
    open_demands = demands.join(left.select(*PRODUCT, "_since"), PRODUCT).where("_since is null or _t >= _since").drop("_since")
    stock = take_stock(left.select(*PRODUCT, "stock"), open_demands).select(*PRODUCT, F.col("stock_final").alias("stock"))
    final = left.drop("stock").join(stock, PRODUCT).select(*fields)

    deleted = deletes.join(lives, PRODUCT, "left").withColumn(
        "outcome", F.when(missing, "missing_key").when(F.col("_at") == F.col("_until"), "deleted").otherwise("not_found"))
    rows = lambda df, route, error=F.lit(None).cast("string"): df.select(
        "peticion_id", F.lit(route).alias("ruta"), *PRODUCT, "outcome", error.alias("error"))
    outcomes = rows(
        created.withColumn("outcome", F.when(F.col("error").isNull(), "created").otherwise("rejected")), "productos/create", F.col("error")
    ).unionByName(rows(patches, "productos/update")).unionByName(rows(deleted, "productos/delete"))
    rejected = created.where("error is not null").select("peticion_id", "_at.*", "error", F.col("cuerpo_rechazado").alias("cuerpo"))
    return Synced(final, outcomes, rejected, patched.where("_until is not null").select(*fields))


def catalog_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """What changed between two versions of the catalog, a row for each
    product that differs: ``added`` and ``changed`` ones with their newer
    values and the columns that changed, ``removed`` ones with their key."""
    fields = [f for f in SCHEMAS["productos"].fieldNames() if f not in PRODUCT]
    old, new = (distinct_rows(t.select(*PRODUCT, F.struct(*fields).alias(n)), "productos") for t, n in ((older, "_old"), (newer, "_new")))
    both = old.join(new, PRODUCT, "full")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"_old.{f}").eqNullSafe(F.col(f"_new.{f}")), F.lit(f)) for f in fields]))
    kind = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size(differ) > 0, "changed")
    return both.withColumn("cambio", kind).where("cambio is not null").select(
        *PRODUCT, "cambio", F.when(F.col("cambio") == "changed", differ).alias("columnas"), *[F.col(f"_new.{f}").alias(f) for f in fields])
