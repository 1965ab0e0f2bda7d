"""Store reports kept up to date load by load.

Each load leaves a small part behind: its orders' totals, and the first and
last visit it saw of each order. Such parts can be folded, so what a load
changes follows from the parts of the orders it names: their new figures are
added to the store's sums, and their former ones taken off. No earlier load is
read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import minutes_between
from ..sources.sinks import complete_versions
from .history import completed_ends, span_ends

SUMS = ["total_pedidos", "ganancias_totales", "completados", "minutos"]


def _store_sums(orders: DataFrame, ends: DataFrame) -> DataFrame:
    """Sums per store over the newest version of each order and all that is known of its visits."""
    newest = orders.groupBy("local_id", "pedido_id").agg(F.max(F.struct("carga", "costo")).alias("o"))
    whole = ends.groupBy("pedido_id").agg(F.min("f").alias("f"), F.max("l").alias("l"))
    minutes = completed_ends(whole).select("pedido_id", minutes_between("inicio", "fin").alias("m"), F.lit(1).alias("done"))
    return newest.join(minutes, "pedido_id", "left").groupBy("local_id").agg(
        F.count(F.lit(1)).alias("total_pedidos"), F.sum("o.costo").cast("decimal(28,2)").alias("ganancias_totales"),
        F.count("done").alias("completados"), F.coalesce(F.sum("m"), F.lit(0)).alias("minutos"))


def _changed_sums(spark: SparkSession, base: str, done: list[str], orders: DataFrame, ends: DataFrame) -> DataFrame:
    """The stores' last sums, changed by what a load's parts add."""
    if not done:
        return _store_sums(orders, ends)
    named = orders.select("pedido_id").unionByName(ends.select("pedido_id")).distinct()
    earlier = lambda name: spark.read.parquet(*[p.replace("/sumas/", f"/{name}/") for p in done]).join(named, "pedido_id", "left_semi")
    old_orders, old_ends = earlier("pedidos"), earlier("visitas")
    now = _store_sums(old_orders.unionByName(orders), old_ends.unionByName(ends))
    former = _store_sums(old_orders, old_ends).select("local_id", *[(-F.col(c)).alias(c) for c in SUMS])
    last = spark.read.parquet(done[-1]).select("local_id", *SUMS)
    return last.unionByName(now).unionByName(former).groupBy("local_id").agg(*[F.sum(c).cast(last.schema[c].dataType).alias(c) for c in SUMS])


def apply_load(spark: SparkSession, base: str, load: str, orders: DataFrame, history: DataFrame) -> None:
    """Bring the reports under ``base`` up to date with the load named ``load``.

    Its orders replace earlier versions of themselves; repeated rows count once.
    A load that is already part of the reports changes nothing. The sums are
    written last, so a run that stops before that is as if it never began.
    """
    done = complete_versions(spark, base, "sumas")
    if any(path.split("@")[1] == load for path in done):
        return
    run = f"version={len(done):06}@{load}@{uuid.uuid4().hex[:8]}"
    costs = orders.groupBy("local_id", "pedido_id").agg(F.max("costo").alias("costo")).withColumn("carga", F.lit(len(done)))
    costs.write.parquet(f"{base}/pedidos/{run}")
    span_ends(history).write.parquet(f"{base}/visitas/{run}")
    part = lambda name: spark.read.parquet(f"{base}/{name}/{run}")
    sums = _changed_sums(spark, base, done, part("pedidos"), part("visitas"))
    sums.withColumn("carga", F.lit(load)).coalesce(1).write.parquet(f"{base}/sumas/{run}")


def store_reports(spark: SparkSession, base: str) -> DataFrame:
    """The stores' reports after each load: ``carga``, ``local_id``, order
    count and revenue, and count and mean minutes of completed orders."""
    return spark.read.parquet(*complete_versions(spark, base, "sumas")).select(
        "carga", "local_id", "total_pedidos", "ganancias_totales", "completados",
        F.try_divide(F.col("minutos").cast("double"), F.col("completados")).alias("tiempo_promedio_minutos"))
