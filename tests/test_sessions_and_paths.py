"""Request sessions, stored percentiles and paths to failure."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter

import pytest

from comanda.operators.failure_paths import paths_to_failure
from comanda.operators.percentiles import daily_summaries, percentiles
from comanda.operators.sessions import request_sessions
from comanda.plans import reports
from comanda.sources.tables import SCHEMAS, load

T0 = dt.datetime(2025, 6, 1, 23, 50, tzinfo=dt.timezone.utc)


def test_sessions_at_the_exact_pause_and_over_midnight(spark):
    # Made-up tokens and requests; seconds after 23:50.
    times = [0, 600, 2400, 4200, 6001, 6001, 200_000]
    rows = [(str(i), i, T0 + dt.timedelta(seconds=s), f"r{i}" if i != 1 else "pedido/create", " bearer  t1", None) for i, s in enumerate(times)]
    rows += [("x", 90, T0, "r", None, None), ("y", 91, T0, "r", "Bearer", None), ("z", 92, T0, "r", "other", None)]
    tokens = spark.createDataFrame([("t1", " Ana@X.com ", None, None), ("", "b", None, None)], SCHEMAS["tokens"])
    got = request_sessions(spark.createDataFrame(rows, SCHEMAS["peticiones"]), tokens).orderBy("inicio").collect()
    assert [(r.usuario, (r.fin - r.inicio).seconds, r.peticiones, r.pedidos, r.ultima_ruta) for r in got] == [
        ("ana@x.com", 4200, 4, 1, "r3"), ("ana@x.com", 0, 2, 0, "r5"), ("ana@x.com", 0, 1, 0, "r6")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_percentiles_are_within_one_percent_of_ranks(spark, folder, request):
    root = request.getfixturevalue(folder)
    if not os.path.isdir(root):
        pytest.skip("no such dataset")
    stores = {}
    for r in load(spark, root, "pedidos").select("pedido_id", "local_id").distinct().collect():
        stores.setdefault(r.pedido_id, []).append(r.local_id)
    lengths = {}
    for r in load(spark, root, "historial_estados").distinct().collect():
        if r.hora_fin is not None:
            for store in stores.get(r.pedido_id, []):
                for key in ((store, r.estado, r.hora_inicio.date()), (store, r.estado, None), (None, r.estado, None)):
                    lengths.setdefault(key, []).append((r.hora_fin - r.hora_inicio).total_seconds())
    got = {(r.local_id, r.estado, r.dia): r for r in reports.duration_percentiles(spark, root).collect()}
    assert got.keys() == lengths.keys()
    for key, r in got.items():
        x, n = sorted(lengths[key]), len(lengths[key])
        assert r.visitas == n
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            low, high = (min(n, max(1, k)) for k in (math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)))
            assert x[low - 1] <= value <= x[high - 1]


def test_later_days_extend_summaries(spark, sf001):
    history, orders = load(spark, sf001, "historial_estados"), load(spark, sf001, "pedidos")
    parts = [daily_summaries(history.where(f"hora_inicio {side} '2025-09-01 10:00:00'"), orders) for side in ("<", ">=")]
    pick = lambda df: {tuple(r) for r in df.select("local_id", "estado", "dia", "visitas").collect()}
    assert pick(percentiles(parts[0].unionByName(parts[1]))) == pick(percentiles(daily_summaries(history, orders)))


def test_paths_equal_a_full_enumeration(spark):
    rng = random.Random(3)
    paths = {f"p{i}": [rng.choice("aabcd") for _ in range(rng.randint(0, 6))] + rng.choice([[], ["fallido"], ["fallido", "a"]]) for i in range(150)}
    rows = [(p, f"{k:03}", s, T0 + dt.timedelta(seconds=k // 2), None, None, None) for p, path in paths.items() for k, s in enumerate(path)]
    rng.shuffle(rows)
    history = spark.createDataFrame(rows + rows[:40], SCHEMAS["historial_estados"])
    failed, all_orders, n = Counter(), Counter(), 0
    for path in filter(None, paths.values()):
        bad = "fallido" in path
        path = path[: path.index("fallido")] if bad else path
        n += bad
        parts = {c for k in range(1, len(path) + 1) for c in itertools.combinations(path, k)}
        all_orders.update(parts)
        failed.update(parts if bad else ())
    got = {tuple(r.patron): (r.fallidos, r.pedidos, r.tasa_fallo) for r in paths_to_failure(history).collect()}
    assert got == {c: (k, all_orders[c], k / all_orders[c]) for c, k in failed.items() if 100 * k >= 5 * n}
    assert max(map(len, got)) >= 3
    assert paths_to_failure(history.where("estado <> 'fallido'")).collect() == []
    assert paths_to_failure(history.limit(0)).collect() == []
