"""The synced catalog against applying every change one by one."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from comanda.operators import catalog_sync as C
from comanda.operators import stock as S
from comanda.plans import catalog as P
from comanda.sources.sinks import complete_versions
from comanda.sources.snapshots import safe_name, shared_dir
from comanda.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 6, 1)
FIELDS = SCHEMAS["productos"].fieldNames()
URL = "https://imagenes-carta.s3.amazonaws.com/productos/"


def made_up_log(seed: int, hot: bool = False):
    """Random products, requests and cooked orders, invented for the test."""
    rnd = random.Random(seed)
    ids = [f"p{i}" for i in range(2 if hot else 8)]
    products = [("L1", i, f"Plato {i}", Decimal(5), None, "Promos Fast", rnd.choice([0, 5, 40, None]), f"s3://b/{i}.png") for i in ids]
    requests, orders, history = [], [], []
    when = lambda: T0 + dt.timedelta(minutes=rnd.randrange(60))
    for seq in range(60):
        route = rnd.choice(["productos/create", "productos/update", "productos/update", "productos/update", "productos/delete", "productos/id"])
        key = {"local_id": " L1 ", "producto_id": rnd.choice([*ids, "r0", "r5", "r9", "zz", " ", None])}
        body = dict(key)
        if route == "productos/create":
            body = {"local_id": "L1", "nombre": f" Nuevo {seq} ", "precio": rnd.choice([3, -1]), "categoria": "Promos Fast", "stock": rnd.randrange(9),
                    "imagen_b64": "iVBORw0KGgo=", "file_type": "png"}
        elif route == "productos/update":
            for name, values in {"nombre": ["A", "B", None], "stock": [0, 3, 30, None, "x"], "precio": [7, 8.5], "otro": [1]}.items():
                if rnd.random() < 0.4:
                    body[name] = rnd.choice(values)
        elif hot or rnd.random() < 0.5:
            body["producto_id"] = "zz"
        requests.append((f"r{seq}", seq, when(), route, None, json.dumps(body)))
    for k in range(120):
        order = f"o{k:03}"
        lines = [(rnd.choice([*ids, *(f"L1#Plato {i}" for i in ids), "r5"]), rnd.choice([1, 2, 5, None])) for _ in range(rnd.randrange(3))]
        orders.append(("L1", order, "c", lines, Decimal(1), "d", "x", T0))
        if rnd.random() < 0.9:
            history.append((order, "e", "cocina_completa", when(), None, "x", None))
    return products, requests, orders, history


def one_by_one(products, requests, orders, history):
    catalog = {p[:2]: dict(zip(FIELDS, p)) for p in products}
    refs = {**{p[0] + "#" + p[2]: p[1] for p in products}, **{p[1]: p[1] for p in products}}
    times = {h[0]: h[3] for h in history}
    steps = [((ts, 0, seq), ("request", rid, route, json.loads(body))) for rid, seq, ts, route, _, body in requests]
    for local, order, _, lines, *_ in orders:
        for p, (ref, n) in enumerate(lines):
            if order in times and ref in refs:
                steps.append(((times[order], 1, order, p), ("demand", local, refs[ref], 1 if n is None else n)))
    outcomes = {}
    for _, step in sorted(steps, key=lambda s: s[0]):
        if step[0] == "demand":
            row = catalog.get(step[1:3])
            if row and row["stock"] is not None and row["stock"] >= step[3]:
                row["stock"] -= step[3]
            continue
        _, rid, route, body = step
        key = tuple((body.get(k) or "").strip() for k in ("local_id", "producto_id"))
        if route == "productos/create":
            outcomes[rid] = "created" if body["precio"] >= 0 else "rejected"
            if body["precio"] >= 0:
                name = body["nombre"].strip()
                catalog["L1", rid] = dict(zip(FIELDS, ("L1", rid, name, Decimal(body["precio"]), "", "Promos Fast", body["stock"], f"{URL}L1-{name.lower().replace(' ', '-')}.png")))
        elif route == "productos/update":
            outcomes[rid] = "missing_key" if not all(key) else "empty_patch" if len(body) <= 2 else "ok" if key in catalog else "not_found"
            if outcomes[rid] == "ok":
                for f in ("nombre", "stock", "precio"):
                    if f in body:
                        v = body[f]
                        catalog[key][f] = None if v in (None, "x") else Decimal(str(v)) if f == "precio" else v
        elif route == "productos/delete":
            outcomes[rid] = "missing_key" if not all(key) else "deleted" if catalog.pop(key, None) else "not_found"
    return sorted(tuple(r.values()) for r in catalog.values()), outcomes


def frames(spark, log):
    requests = "peticion_id string, seq bigint, ts timestamp, ruta string, authorization string, cuerpo string"
    schemas = [SCHEMAS["productos"], requests, SCHEMAS["pedidos"], SCHEMAS["historial_estados"]]
    return [spark.createDataFrame(rows, schema) for rows, schema in zip(log, schemas)]


def test_sync_equals_changes_one_by_one(spark):
    for seed, hot in ((1, False), (2, True)):
        log = made_up_log(seed, hot)
        products, requests, orders, history = frames(spark, log)
        synced = C.sync_catalog(products, requests, S.cooked_demands(products, orders, history))
        want, outcomes = one_by_one(*log)
        assert sorted(tuple(r) for r in synced.catalog.collect()) == want
        assert {r.peticion_id: r.outcome for r in synced.outcomes.collect()} == outcomes
        assert {r.peticion_id for r in synced.rejected.collect()} == {k for k, v in outcomes.items() if v == "rejected"}


def test_reruns_apply_no_change_twice_and_new_ones_once(spark, scratch_dir):
    log = made_up_log(3)
    names = ("productos", "peticiones", "pedidos", "historial_estados")

    def save(frames_):
        for name, df in zip(names, frames_):
            df.write.mode("append").parquet(f"{scratch_dir}/{name}.parquet")

    get = lambda: sorted(tuple(r) for r in P.catalog_sync(spark, scratch_dir).collect())
    save(frames(spark, log))
    want, _ = one_by_one(*log)
    assert get() == want
    assert get() == want
    # A run that stopped before its catalog was complete counts for nothing.
    base = f"{shared_dir(spark)}/comanda/jobs/catalog_sync/{safe_name(scratch_dir)}"
    stopped = f"{base}/resultados/version=99990101T000000000000-stopped"
    shutil.copytree(complete_versions(spark, base, "resultados")[0].removeprefix("file:"), stopped)
    late = ("r99", 99, T0 + dt.timedelta(days=1), "productos/update", None, json.dumps({"local_id": "L1", "producto_id": want[0][1], "stock": 77}))
    save([df.limit(0) if n != "peticiones" else frames(spark, [[], [late], [], []])[1] for n, df in zip(names, frames(spark, log))])
    got = get()
    assert got[0][6] == 77 and [r for r in got[1:]] == want[1:]


def test_changes_turn_the_older_version_into_the_newer(spark, sf001, odd):
    for root in filter(os.path.isdir, (sf001, odd)):
        older = spark.read.parquet(f"{root}/productos.parquet")
        newer = P.catalog_sync(spark, root)
        changes = C.catalog_changes(older, newer)
        assert {r.cambio for r in changes.select("cambio").distinct().collect()} == {"added", "changed", "removed"}
        key = ["local_id", "producto_id"]
        applied = older.distinct().join(changes.select(*key), key, "left_anti").select(FIELDS).union(changes.where("cambio <> 'removed'").select(FIELDS))
        assert sorted(map(repr, applied.collect())) == sorted(map(repr, newer.select(FIELDS).collect()))
        assert C.catalog_changes(newer, newer).isEmpty()
        changed = changes.where("cambio = 'changed'").join(older.withColumnRenamed("stock", "was").select(*key, "was"), key)
        assert changed.where(F.array_contains("columnas", "stock") == F.col("stock").eqNullSafe(F.col("was"))).isEmpty()
