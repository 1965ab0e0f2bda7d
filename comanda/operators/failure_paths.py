"""States that failed orders have in common, as frequent sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.snapshots import materialize
from ..sources.tables import distinct_rows

FAILED = "fallido"


def order_paths(history: DataFrame) -> DataFrame:
    """Each different path of states (``camino``), how many orders took it
    (``pedidos``) and how many of them failed (``fallidos``). The path of a
    failed order ends before its first failure."""
    visits = distinct_rows(history.select("pedido_id", "estado_id", "estado", "hora_inicio"), "historial_estados")
    states = F.transform(F.sort_array(F.collect_list(F.struct("hora_inicio", "estado_id", "estado"))), lambda v: v["estado"])
    orders = visits.groupBy("pedido_id").agg(states.alias("camino"))
    end = F.array_position("camino", FAILED)
    return orders.groupBy(F.when(end > 0, F.slice("camino", 1, (end - 1).cast("int"))).otherwise(F.col("camino")).alias("camino")).agg(
        F.count(F.lit(1)).alias("pedidos"), F.count_if(end > 0).alias("fallidos"))


def paths_to_failure(history: DataFrame, percent: int = 5) -> DataFrame:
    """Lists of states that the paths of at least ``percent`` % of all failed
    orders contain in that order, with or without others in between: ``patron``,
    the failed orders and all orders that contain it, and the share that fails.

    Lists grow by one state at a time. Each different path keeps, for each list
    it contains, where the list's earliest match ends; only what follows can
    extend it. A list is dropped as soon as too few failed orders contain it,
    as no longer one can do better. Without failed orders there are no rows.
    """
    paths = materialize(order_paths(history), "comanda", "order_paths")
    failed = paths.agg(F.sum("fallidos")).first()[0] or 0
    found = None
    matches = paths.select(F.array().cast("array<string>").alias("patron"), F.col("camino").alias("resto"), "pedidos", "fallidos")
    while failed:
        longer = matches.select("*", F.explode(F.array_distinct("resto")).alias("_estado")).select(
            F.concat("patron", F.array("_estado")).alias("patron"),
            F.expr("slice(resto, cast(array_position(resto, _estado) as int) + 1, size(resto))").alias("resto"), "pedidos", "fallidos")
        # Paths that go on alike are one from here on.
        longer = materialize(longer.groupBy("patron", "resto").agg(
            F.sum("pedidos").alias("pedidos"), F.sum("fallidos").alias("fallidos")), "comanda", "path_matches")
        common = materialize(longer.groupBy("patron").agg(F.sum("fallidos").alias("fallidos"), F.sum("pedidos").alias("pedidos"))
                             .where(F.col("fallidos") * 100 >= failed * percent), "comanda", "common_paths")
        if common.isEmpty():
            break
        found = common if found is None else found.unionByName(common)
        matches = longer.join(common.select("patron"), "patron", "left_semi")
    if found is None:
        found = paths.select(F.col("camino").alias("patron"), "fallidos", "pedidos").where("false")
    return found.select("patron", "fallidos", "pedidos", (F.col("fallidos") / F.col("pedidos")).alias("tasa_fallo"))
