"""Reports kept up to date load by load against recomputing them over everything."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from comanda.operators import reports as R
from comanda.operators.store_loads import apply_load, store_reports
from comanda.sources.tables import load

from .oracle import normalize


def recomputed(orders, history):
    revenue = R.revenue_per_store(orders).select("local_id", "total_pedidos", "ganancias_totales")
    times = R.duration_per_store(history, orders).select("local_id", F.col("total_pedidos").alias("completados"), "tiempo_promedio_minutos")
    return revenue.join(times, "local_id", "left").select(
        "local_id", "total_pedidos", "ganancias_totales", F.coalesce("completados", F.lit(0)).alias("completados"), "tiempo_promedio_minutos")


def test_each_load_equals_a_full_recomputation(spark, sf001, odd, scratch_dir):
    for name, root in (("a", sf001), ("b", odd)):
        if not os.path.isdir(root):
            continue
        base = f"{scratch_dir}/{name}"
        orders, history = load(spark, root, "pedidos"), load(spark, root, "historial_estados")
        # History arrives in pieces that cut through orders, some before their order and some long after it.
        piece = F.pmod(F.xxhash64("estado_id"), F.lit(3))
        part = F.pmod(F.xxhash64("pedido_id"), F.lit(3))
        corrected = orders.where(part == 0).withColumn("costo", F.lit(0).cast("decimal(18,2)"))
        loads = {
            "z": (orders.where(part < 2), history.where(piece == 0)),
            "a": (orders.where("false"), history.where(piece == 1)),
            "m": (orders.where(part == 2).unionByName(corrected), history.where(piece == 2)),
        }
        for i, (load_id, (new_orders, new_history)) in enumerate(loads.items()):
            apply_load(spark, base, load_id, new_orders, new_history)
            apply_load(spark, base, load_id, new_orders, new_history)
            known = orders.where(part < 2) if i < 2 else orders.where(part > 0).unionByName(corrected)
            got = store_reports(spark, base).where(F.col("carga") == load_id).drop("carga")
            assert normalize(got.collect()) == normalize(recomputed(known, history.where(piece <= i)).collect())
        assert {r.carga for r in store_reports(spark, base).select("carga").distinct().collect()} == set(loads)
