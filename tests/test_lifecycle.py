"""Lifecycle replay scenarios: happy path, timeouts, rejections, repeats."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from comanda.operators import lifecycle as L
from comanda.operators.events import route_events
from comanda.sources.tables import load

T0 = dt.datetime(2025, 9, 1, 12, 0, 0)
EV = "event_id string, ts timestamp, source string, detail_type string, detail string, llegada timestamp"
TYPES = ["EnPreparacion", "CocinaCompleta", "Empaquetado", "PedidoEnCamino", "EntregaDelivery", "ConfirmarPedidoCliente"]


def _events(order: str, callbacks: list[tuple[str, int]], prefix: str = "e") -> list[tuple]:
    """A create at T0 and callbacks (status 'A' or 'R', seconds after T0)."""
    rows = [(f"{prefix}0", T0, "fonda.pedidos", "CrearPedido",
             json.dumps({"pedido_id": order, "local_id": "LOCAL-001", "productos": []}), T0)]
    for i, (st, sec) in enumerate(callbacks, 1):
        detail = {"order_id": order, "empleado_id": f"emp{i}"}
        if st == "R":
            detail["status"] = "RECHAZADO"
        ts = T0 + dt.timedelta(seconds=sec)
        rows.append((f"{prefix}{i:02d}", ts, "fonda.cocina", TYPES[(i - 1) % 6], json.dumps(detail), ts))
    return rows


def _every_60(statuses: str) -> list[tuple[str, int]]:
    return [(s, 60 * i) for i, s in enumerate(statuses, 1)]


def _replay(spark, rows, as_of=None):
    df = spark.createDataFrame(rows, EV)
    as_of = as_of or max(r[1] for r in rows)
    hist = L.replay_lifecycle(df, as_of).orderBy("pedido_id", "seq").collect()
    return hist


def test_happy_path(spark):
    h = _replay(spark, _events("o1", _every_60("AAAAAA")))
    assert [r.estado for r in h] == [
        "procesando", "en_preparacion", "cocina_completa", "empaquetando", "pedido_en_camino",
        "entrega_delivery", "recibido",
    ]
    assert h[-1].hora_inicio == T0 + dt.timedelta(seconds=360) == h[-1].hora_fin
    assert h[0].empleado == "SYSTEM" and h[1].empleado == "emp1"
    assert all(r.hora_fin == n.hora_inicio for r, n in zip(h, h[1:]))


def test_timeout_without_callbacks(spark):
    h = _replay(spark, _events("o2", []), as_of=T0 + dt.timedelta(seconds=901))
    assert [(r.estado, r.hora_inicio, r.hora_fin, r.causa) for r in h] == [
        ("procesando", T0, T0 + dt.timedelta(seconds=900), None),
        ("fallido", T0 + dt.timedelta(seconds=900), T0 + dt.timedelta(seconds=900), "timeout"),
    ]
    h = _replay(spark, _events("o2", []), as_of=T0 + dt.timedelta(seconds=900))
    assert [r.estado for r in h] == ["procesando"] and h[0].hora_fin is None


def test_kitchen_rejections_retry(spark):
    h = _replay(spark, _events("o3", _every_60("ARRRAAAAA")))
    assert len(h) == 13 and h[-1].estado == "recibido"
    assert sum(r.empleado == "SYSTEM_RETRY" for r in h) == 3
    open_prep = [r for r in h if r.estado == "en_preparacion" and r.hora_fin is None]
    assert len(open_prep) == 3


def test_rejections_exhaust_budget(spark):
    h = _replay(spark, _events("o4", _every_60("ARRRR")))
    assert len(h) == 10
    assert (h[-1].estado, h[-1].causa, h[-1].hora_inicio) == ("fallido", "rejections", T0 + dt.timedelta(seconds=300))


def test_shared_budget_across_kitchen_and_delivery(spark):
    h = _replay(spark, _events("o5", _every_60("ARRAAARR")))
    assert h[-1].estado == "fallido" and h[-1].causa == "rejections"
    markers = [r.estado for r in h if r.empleado == "SYSTEM_RETRY"]
    assert markers == ["procesando", "procesando", "enviando", "enviando"]


def test_rejection_while_processing_advances(spark):
    h = _replay(spark, _events("o6", _every_60("R")))
    assert [r.estado for r in h] == ["procesando", "en_preparacion"]


def test_callback_after_deadline_is_ignored(spark):
    rows = _events("o7", [("A", 900), ("A", 1801)])
    h = _replay(spark, rows)
    assert [r.estado for r in h] == ["procesando", "en_preparacion", "fallido"]
    assert h[-1].hora_inicio == T0 + dt.timedelta(seconds=1800)
    ign = L.ignored_events(spark.createDataFrame(rows, EV), T0 + dt.timedelta(seconds=1801)).collect()
    assert [(r.event_id, r.motivo) for r in ign] == [("e02", "finished")]


def test_redelivered_and_shuffled_events_change_nothing(spark):
    base = _events("o8", _every_60("AAAAAA"))
    noisy = []
    for r in base:
        noisy.append(r)
        noisy.append((*r[:5], r[5] + dt.timedelta(seconds=30)))
    random.Random(7).shuffle(noisy)
    a = [(r.estado, r.hora_inicio, r.hora_fin) for r in _replay(spark, base)]
    b = [(r.estado, r.hora_inicio, r.hora_fin) for r in _replay(spark, noisy)]
    assert a == b


def test_extra_and_unknown_callbacks_are_listed(spark):
    rows = _events("o9", _every_60("AAAAAAA"))
    rows.append(("x1", T0 + dt.timedelta(seconds=30), "fonda.delivery", "EntregaDelivery",
                 json.dumps({"order_id": "nope"}), T0))
    h = _replay(spark, rows)
    assert len(h) == 7
    ign = sorted((r.event_id, r.motivo) for r in L.ignored_events(spark.createDataFrame(rows, EV), T0 + dt.timedelta(hours=1)).collect())
    assert ign == [("e07", "finished"), ("x1", "unknown_order")]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_python_rules(spark, seed):
    """Random callback sequences against a direct Python walk of the rules."""
    rnd = random.Random(seed)
    rows, expected = [], {}
    for k in range(30):
        order = f"r{seed}-{k}"
        t, cbs = 0, []
        for _ in range(rnd.randint(0, 12)):
            t += rnd.choice([30, 400, 899, 900, 901, 1500])
            cbs.append((rnd.choice("AAR"), t))
        rows += _events(order, cbs, prefix=f"{order}-")
        expected[order] = _walk(cbs, as_of_s=20000)
    got = {}
    for r in _replay(spark, rows, as_of=T0 + dt.timedelta(seconds=20000)):
        got.setdefault(r.pedido_id, []).append(r.estado)
    assert got == expected


def _walk(cbs, as_of_s, timeout=900, budget=3):
    estado, entered, retries, out = "procesando", 0, 0, ["procesando"]
    for st, t in cbs:
        if estado in ("recibido", "fallido"):
            break
        if t > entered + timeout:
            out.append("fallido")
            estado = "fallido"
            break
        if st == "R" and estado in L.REJECTION_MARKERS:
            retries += 1
            out.append(L.REJECTION_MARKERS[estado])
            if retries > budget:
                out.append("fallido")
                estado = "fallido"
                break
            out.append(estado)
            entered = t
            continue
        estado = L.TRANSITIONS[estado]
        entered = t
        out.append(estado)
    if estado not in ("recibido", "fallido") and as_of_s > entered + timeout:
        out.append("fallido")
    return out


def test_replay_matches_python_rules_on_event_log(spark, sf001):
    """The replay over the real event log against the rules run in Python."""
    as_of = dt.datetime(2025, 12, 1)
    events = load(spark, sf001, "eventos")
    routed = [r for r in route_events(events).collect() if r.ts <= as_of and r.route in ("start", "callback")]
    starts, calls = {}, {}
    for r in routed:
        if r.route == "start":
            starts[r.pedido_id] = min(starts.get(r.pedido_id, (r.ts, r.event_id)), (r.ts, r.event_id))
        else:
            calls.setdefault(r.pedido_id, []).append((r.ts, r.event_id, r.status))
    expected, consumed = {}, set()
    timeout = dt.timedelta(seconds=900)
    for order, (t0, _) in starts.items():
        estado, entered, retries, states, done = "procesando", t0, 0, ["procesando"], False
        for ts, eid, status in sorted(c for c in calls.get(order, []) if c[0] >= t0):
            if done:
                break
            if ts > entered + timeout:
                states.append("fallido")
                done = True
                break
            consumed.add(eid)
            if status == "RECHAZADO" and estado in L.REJECTION_MARKERS:
                retries += 1
                states.append(L.REJECTION_MARKERS[estado])
                if retries > 3:
                    states.append("fallido")
                    done = True
                else:
                    states.append(estado)
                    entered = ts
                continue
            estado = L.TRANSITIONS[estado]
            entered = ts
            states.append(estado)
            done = estado in ("recibido", "fallido")
        if not done and as_of > entered + timeout:
            states.append("fallido")
        expected[order] = states
    got = {}
    for r in L.replay_lifecycle(events, as_of).orderBy("pedido_id", "seq").collect():
        got.setdefault(r.pedido_id, []).append(r.estado)
    assert got == expected
    ignored = {r.event_id for r in L.ignored_events(events, as_of).collect()}
    all_calls = {eid for cs in calls.values() for _, eid, _ in cs}
    assert ignored == all_calls - consumed
