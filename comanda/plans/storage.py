"""Export, catalog, schema-drift and reload jobs.

Outputs go under the cluster's shared folder (``spark.checkpoint.dir``),
one sub-folder per dataset, so reruns replace their own snapshot and never
write over the tables being read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as R
from ..sources import snapshots as X
from ..sources.sinks import write_version
from ..sources.tables import BUSINESS_TABLES, SCHEMAS, load
from .reports import EXPORT_TIME

EXPORT_DATABASE = "comanda_export"
EXPORTED_TABLES = ("pedidos", "historial_estados")


def export_root(spark: SparkSession, root: str) -> str:
    return f"{X.shared_dir(spark)}/comanda/exports/{X.safe_name(root)}"


def snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Export orders and history under one stamp, write the manifest last and
    re-register both tables; returns the manifest."""
    out = export_root(spark, root)
    tables = {name: load(spark, root, name) for name in EXPORTED_TABLES}
    manifest = X.export_tables(spark, tables, out, EXPORT_TIME)
    X.register_tables(spark, EXPORT_DATABASE, out, list(EXPORTED_TABLES))
    return manifest


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Export both tables, infer the schema of the written files and list
    the columns that were added, changed or lost; none if they are as declared."""
    out = f"{X.shared_dir(spark)}/comanda/drift/{X.safe_name(root)}"
    tables = {name: load(spark, root, name) for name in EXPORTED_TABLES}
    manifest = X.export_tables(spark, tables, out, EXPORT_TIME).collect()
    reports = [X.schema_drift(spark, row.ubicacion, SCHEMAS[row.tabla], row.tabla) for row in manifest if row.filas]
    nothing = spark.createDataFrame([], X.DRIFT_COLUMNS)
    return reduce(DataFrame.unionByName, reports, nothing)


def analytics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Nightly refresh: export orders and history, then compute the store and
    timing reports from that snapshot alone and store each as a new version.
    Returns one row per report and group (a store or a state)."""
    snapshot_export(spark, root)
    out = export_root(spark, root)
    orders, history = (
        X.read_snapshots(spark, out, name, "latest").drop("snapshot") for name in ("pedidos", "historial_estados")
    )
    reports = {
        "pedidos_por_local": (R.orders_per_store(orders), "local_id", F.lit(None)),
        "ganancias_por_local": (R.revenue_per_store(orders), "local_id", F.col("ganancias_totales")),
        "tiempo_pedido": (R.duration_per_store(history, orders), "local_id", F.col("tiempo_promedio_minutos")),
        "promedio_por_estado": (R.state_durations(history), "estado", F.col("tiempo_promedio_minutos")),
    }
    rows = []
    for name, (report, group, value) in reports.items():
        path = write_version(report, f"{X.shared_dir(spark)}/comanda/reports/{X.safe_name(root)}", name)
        rows.append(spark.read.parquet(path).select(
            F.lit(name).alias("reporte"), F.col(group).alias("grupo"), "total_pedidos", value.cast("double").alias("valor")))
    return reduce(DataFrame.unionByName, rows)


def snapshot_reload(spark: SparkSession, root: str) -> DataFrame:
    """Key-check each business table and write a new version of its reloaded
    copy only when every key is present and unique."""
    base = f"{X.shared_dir(spark)}/comanda/reload/{X.safe_name(root)}"
    rows = [X.reload_table(load(spark, root, name), base, name) for name in BUSINESS_TABLES]
    return spark.createDataFrame(
        rows, "tabla string, filas bigint, claves_nulas bigint, claves_repetidas bigint, escritas bigint"
    )
