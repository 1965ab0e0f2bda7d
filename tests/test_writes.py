"""Jobs that write: reruns store nothing twice, and changed tables are
written as new versions next to the input."""

from __future__ import annotations

import datetime as dt
import glob
import os

from comanda.operators import changes as C
from comanda.plans import reports as R
from comanda.sources.sinks import append_new

T = dt.datetime(2025, 1, 1, 12, 0, 0)
REQ = "peticion_id string, seq bigint, ts timestamp, ruta string, authorization string, cuerpo string"
TOK = "token string, user_id string, rol string, expires string"
USERS = "correo string, nombre string, contrasena string, role string, rol string"


def test_append_new_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    append_new(df, path, ["k"])
    append_new(df.union(spark.createDataFrame([("c", 3)], "k string, v int")), path, ["k"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_status_refresh_writes_orders_version(spark, sf001):
    refreshed = R.order_status_refresh(spark, sf001)
    base = R._job_dir(spark, "order_status_refresh", sf001)
    written = spark.read.parquet(os.path.join(base, "pedidos"))
    assert written.select("local_id", "pedido_id").distinct().count() >= refreshed.count()


def test_user_patches_apply_with_one_role_column(spark):
    # made-up users, tokens and edits for the test
    users = spark.createDataFrame(
        [("ana@x.io", "Ana", "plaintext1", None, "cliente"), ("adm@x.io", "Adm", "a" * 64, "Admin", None)], USERS
    )
    tokens = spark.createDataFrame(
        [("ta", "ana@x.io", "Cliente", "2025-01-02 00:00:00"), ("tz", "adm@x.io", "Admin", "2025-01-02 00:00:00")],
        TOK,
    )
    reqs = spark.createDataFrame(
        [
            ("r1", 1, T, "users/me:put", "Bearer ta", '{"nombre": "Ana María", "contrasena": "nuevo123"}'),
            ("r2", 2, T, "users/me:put", "Bearer ta", '{"role": "Admin"}'),
            ("r3", 3, T, "users/me:put", "Bearer tz", '{"target": "ana@x.io", "role": "Gerente"}'),
            ("r4", 4, T, "users/me:put", "Bearer ta", '{"contrasena": "123"}'),
        ],
        REQ,
    )
    decided = C.user_patches(reqs, users, tokens)
    outcomes = {r.peticion_id: (r.outcome, r.campos_cambiados) for r in decided.collect()}
    assert outcomes == {
        "r1": ("ok", ["nombre", "contrasena"]),
        "r2": ("forbidden", None),
        "r3": ("ok", ["role"]),
        "r4": ("bad_password", None),
    }
    new = {r.correo: r for r in C.apply_user_patches(users, decided).collect()}
    assert new["ana@x.io"].nombre == "Ana María" and new["ana@x.io"].role == "Gerente"
    assert len(new["ana@x.io"].contrasena) == 64 and new["adm@x.io"].contrasena == "a" * 64
    assert "rol" not in C.apply_user_patches(users, decided).columns
