"""Catalog pricing and stock jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog_sync as C
from ..operators import insights as D
from ..operators import stock as S
from ..operators.changes import image_cleanup_list
from ..sources import snapshots as X
from ..sources.sinks import complete_versions, version_name, write_version
from ..sources.tables import load
from .reports import EXPORT_TIME


def order_price_check(spark: SparkSession, root: str) -> DataFrame:
    return S.order_price_check(load(spark, root, "pedidos"), load(spark, root, "productos"))


def stock_decrement(spark: SparkSession, root: str) -> DataFrame:
    """Apply cooked orders' lines to stock and write the new catalog as a
    new version.  Demands are derived from the input tables each run, so a
    rerun applies every (order, line) exactly once again from the same
    starting stock, never on top of its own output."""
    products = load(spark, root, "productos")
    outcome = X.materialize(
        S.stock_decrement(products, load(spark, root, "pedidos"), load(spark, root, "historial_estados")),
        "comanda",
        "runs",
    )
    catalog = (
        products.dropDuplicates(["local_id", "producto_id"])
        .drop("stock")
        .join(outcome.select("local_id", "producto_id", F.col("stock_final").alias("stock")), ["local_id", "producto_id"])
        .select(*products.columns)
    )
    write_version(catalog, f"{X.shared_dir(spark)}/comanda/jobs/stock_decrement/{X.safe_name(root)}", "productos")
    return outcome


def reorder_report(spark: SparkSession, root: str) -> DataFrame:
    return D.reorder_report(load(spark, root, "productos"), load(spark, root, "pedidos"), EXPORT_TIME)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return D.products_bought_together(load(spark, root, "pedidos"), load(spark, root, "productos"))


def catalog_sync(spark: SparkSession, root: str) -> DataFrame:
    """Bring the catalog up to date and return its new version.

    A run starts from the newest complete version (at first, the given table)
    and applies the requests and orders that no complete run has applied. It
    writes what it did under the name of its version, and the catalog last: a
    run that stops before that counts for nothing, and a rerun after it finds
    no change left to apply.
    """
    base = f"{X.shared_dir(spark)}/comanda/jobs/catalog_sync/{X.safe_name(root)}"
    given = load(spark, root, "productos")
    requests = load(spark, root, "peticiones").where(F.col("ruta").isin("productos/create", "productos/update", "productos/delete"))
    demands = S.cooked_demands(given, load(spark, root, "pedidos"), load(spark, root, "historial_estados"))
    catalog = given
    done = complete_versions(spark, base, "productos")
    if done:
        catalog = spark.read.parquet(done[-1])
        earlier = lambda name: spark.read.parquet(*[f"{base}/{name}/{path.rsplit('/', 1)[-1]}" for path in done])
        requests = requests.join(earlier("resultados").select("peticion_id"), "peticion_id", "left_anti")
        demands = demands.join(earlier("pedidos_aplicados"), ["local_id", "pedido_id"], "left_anti")
    demands = X.materialize(demands, "comanda", "demands")
    run = version_name()
    synced = C.sync_catalog(catalog, requests, demands)
    synced.outcomes.write.parquet(f"{base}/resultados/{run}")
    synced.rejected.write.parquet(f"{base}/cuarentena/{run}")
    synced.removed.write.parquet(f"{base}/productos_borrados/{run}")
    image_cleanup_list(synced.removed).write.parquet(f"{base}/imagenes_a_borrar/{run}")
    demands.select("local_id", "pedido_id").distinct().write.parquet(f"{base}/pedidos_aplicados/{run}")
    synced.catalog.write.parquet(f"{base}/productos/{run}")
    return spark.read.parquet(f"{base}/productos/{run}")


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the newest catalog has that the given table hasn't, and the other way round."""
    return C.catalog_changes(load(spark, root, "productos"), catalog_sync(spark, root))
