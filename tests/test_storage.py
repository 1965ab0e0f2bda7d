"""Snapshot export round trips, catalog registration, drift and reloads."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from comanda.sources import snapshots as X
from comanda.sources.sinks import current_version
from comanda.sources.tables import SCHEMAS, load

from .oracle import normalize

TS = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def test_export_then_read_is_identity(spark, sf001, scratch_dir):
    orders = load(spark, sf001, "pedidos")
    history = load(spark, sf001, "historial_estados")
    manifest = X.export_tables(spark, {"pedidos": orders, "historial_estados": history}, scratch_dir, TS)
    counts = {r.tabla: r.filas for r in manifest.collect()}
    assert counts == {"pedidos": orders.count(), "historial_estados": history.count()}
    back = X.read_snapshots(spark, scratch_dir, "pedidos", "latest").drop("snapshot")
    assert normalize(back.collect()) == normalize(orders.collect())
    # a rerun with the same stamp replaces the snapshot instead of adding to it
    X.export_tables(spark, {"pedidos": orders}, scratch_dir, TS)
    assert X.read_snapshots(spark, scratch_dir, "pedidos", "all").count() == orders.count()
    names = X.register_tables(spark, "comanda_test", scratch_dir, ["pedidos", "historial_estados"])
    assert spark.table(names[0]).count() == orders.count()


def test_snapshot_without_manifest_is_not_read(spark, sf001, scratch_dir):
    orders = load(spark, sf001, "pedidos").limit(10)
    X.export_tables(spark, {"pedidos": orders}, scratch_dir, TS)
    # a rerun and a later export, both stopped before their manifest
    for stamp in ("20251201_000000", "20251202_000000"):
        X.export_snapshot(orders.limit(3), scratch_dir, "pedidos", stamp)
    assert X.read_snapshots(spark, scratch_dir, "pedidos", "latest").count() == 10
    assert X.read_snapshots(spark, scratch_dir, "pedidos", "all").count() == 10
    X.export_tables(spark, {"pedidos": orders.limit(3)}, scratch_dir, TS + dt.timedelta(days=1))
    assert X.read_snapshots(spark, scratch_dir, "pedidos", "latest").count() == 3
    assert X.read_snapshots(spark, scratch_dir, "pedidos", "all").count() == 13


def test_empty_table_exports_manifest_row(spark, scratch_dir):
    empty = spark.createDataFrame([], SCHEMAS["pedidos"])
    manifest = X.export_tables(spark, {"pedidos": empty}, scratch_dir, TS).collect()
    assert [(r.tabla, r.filas) for r in manifest] == [("pedidos", 0)]
    assert X.read_snapshots(spark, scratch_dir, "pedidos", "latest").count() == 0
    assert not os.path.exists(os.path.join(scratch_dir, "pedidos"))


def test_jsonl_reader_keeps_exact_numbers_and_counts_corrupt_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write('{"local_id": "L", "pedido_id": "a", "costo": 0.1, "productos": [{"producto_id": "p", "cantidad": 2.0}], "extra": 1}\n')
        fh.write('{"local_id": "L", "pedido_id": "b"\n')
    rows = X.read_jsonl(spark, path, SCHEMAS["pedidos"])
    good = rows.where(F.col(X.CORRUPT).isNull()).collect()
    assert len(good) == 1 and good[0].costo == Decimal("0.10") and good[0].productos[0].cantidad == 2
    counts = X.count_corrupt(rows).collect()[0]
    assert (counts.lineas, counts.lineas_corruptas) == (2, 1)


def test_reload_refuses_repeated_keys(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("", 3), (None, 4), ("b", 5)], "local_id string, x int")
    assert X.reload_table(df, scratch_dir, "locales") == ("locales", 5, 2, 1, 0)
    assert current_version(spark, scratch_dir, "locales") is None
    assert X.reload_table(df.where("local_id = 'b'"), scratch_dir, "locales") == ("locales", 1, 0, 0, 1)
    # A reload that stopped halfway, made up here, leaves the copy before it readable.
    os.makedirs(os.path.join(scratch_dir, "locales", "version=99991231T000000"))
    assert current_version(spark, scratch_dir, "locales").collect() == [("b", 5)]
    assert X.reload_table(df.where("x = 1"), scratch_dir, "locales") == ("locales", 1, 0, 0, 1)
    assert current_version(spark, scratch_dir, "locales").collect() == [("a", 1)]


def test_drift_lists_only_real_changes(spark, sf001, scratch_dir):
    orders = load(spark, sf001, "pedidos")
    location, _ = X.export_snapshot(orders, scratch_dir, "pedidos", "20251201_000000")
    assert X.schema_drift(spark, location, SCHEMAS["pedidos"], "pedidos").collect() == []
    changed = orders.drop("correo").withColumn("origen", F.lit("web")).withColumn("costo", F.col("costo").cast("string"))
    location, _ = X.export_snapshot(changed, scratch_dir, "pedidos", "20251202_000000")
    drift = X.schema_drift(spark, location, SCHEMAS["pedidos"], "pedidos").collect()
    assert {r.columna: r.cambio for r in drift} == {"correo": "removed", "origen": "added", "costo": "changed"}


def test_exports_with_different_columns_read_as_one_table(spark, sf001, scratch_dir):
    history = load(spark, sf001, "historial_estados")
    days = [TS + dt.timedelta(days=i) for i in range(3)]
    versions = [history.drop("details"), history.drop("empleado"), history.withColumn("estado_id", F.length("estado_id"))]
    for day, version in zip(days, versions):
        X.export_tables(spark, {"historial_estados": version}, scratch_dir, day)
    for _ in range(2):
        got = X.evolve_table(spark, "comanda_evolved_test", scratch_dir, "historial_estados")
    names = [f for f in history.columns if f != "details"] + ["details"]
    assert got.columns == ["snapshot", *names]
    for day, version in zip(days, versions):
        want = [F.col(c).cast(got.schema[c].dataType).alias(c) if c in version.columns else F.lit(None).alias(c) for c in names]
        if day != days[2]:
            want[names.index("estado_id")] = F.expr("try_cast(estado_id as int)").alias("estado_id")
        rows = got.where(F.col("snapshot") == X.snapshot_stamp(day)).select(*names)
        assert normalize(rows.collect()) == normalize(version.select(*want).collect())
    log = {tuple(r)[1:] for r in spark.read.parquet(f"{scratch_dir}/{X.COLUMN_LOG}").collect()}
    second, third = (X.snapshot_stamp(d) for d in days[1:])
    assert log == {(second, "details", "string", "added"), (second, "empleado", "string", "removed"),
                   (third, "empleado", "string", "added"), (third, "estado_id", "int", "changed")}
    assert spark.read.parquet(f"{scratch_dir}/{X.COLUMN_LOG}").count() == 4
    assert set(spark.table("comanda_evolved_test.historial_estados").columns) == {"snapshot", *names}
