"""Event routing, queue parsing, watermark audit and the as-of state lookup."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import duckdb
import pytest

from comanda.operators import events as E


def _messages(spark, bodies):
    t0 = dt.datetime(2025, 1, 1, 10, 0, 0)
    rows = [(f"m{i}", t0 + dt.timedelta(seconds=i), "cocina", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "mensaje_id string, recibido timestamp, cola string, cuerpo string")


def test_queue_separators_in_order(spark):
    bodies = [
        "a:b,c",
        "a:b,",
        "abc",
        '{"id_pedido": "p1", "estado": "cocina_completa"}',
        '{"id_pedido": "p2"}',
        '["p3", "x"]',
        "  p4 | empaquetando  ",
        "",
        '{"estado": "recibido"}',
    ]
    got = {r.mensaje_id: (r.id_pedido, r.estado, r.valido) for r in E.parse_queue_messages(_messages(spark, bodies)).collect()}
    assert got["m0"] == ("a:b", "c", True)
    assert got["m1"] == ("a", "b,", True)
    assert got["m2"] == (None, None, False)
    assert got["m3"] == ("p1", "cocina_completa", True)
    # an object without estado falls back to the separators: first ',' is absent,
    # '|' absent, ':' splits after the key
    assert got["m4"][2] is True and got["m4"][0] == '{"id_pedido"'
    assert got["m5"] == ('["p3"', '"x"]', True)
    assert got["m6"] == ("p4", "empaquetando", True)
    assert got["m7"] == (None, None, False)
    assert got["m8"] == ("", "recibido", True)


def test_redelivered_message_counts_once(spark):
    t0 = dt.datetime(2025, 1, 1, 10, 0, 0)
    rows = [
        ("m1", t0 + dt.timedelta(seconds=5), "cocina", "p1,en_preparacion"),
        ("m1", t0, "cocina", "p1,en_preparacion"),
        ("m2", t0 + dt.timedelta(seconds=70, microseconds=900), "cocina", "p1,recibido"),
        ("m3", t0 + dt.timedelta(seconds=30), "cocina", "p2;  "),
    ]
    df = spark.createDataFrame(rows, "mensaje_id string, recibido timestamp, cola string, cuerpo string")
    log = {r.mensaje_id: r for r in E.queue_state_log(df).collect()}
    assert set(log) == {"m1", "m2"}
    assert log["m1"].hora_inicio == t0
    assert log["m1"].hora_fin == t0 + dt.timedelta(seconds=70)
    assert log["m2"].hora_fin == log["m2"].hora_inicio == t0 + dt.timedelta(seconds=70)


def test_action_events_rules(spark):
    t = dt.datetime(2025, 1, 1, 12, 0, 0)
    rows = [
        ("r1", 1, t, "empleados/cocina/iniciar", None, '{"order_id": "o1", "empleado_id": "e1"}'),
        ("r2", 2, t, "empleados/cocina/iniciar", None, '{"order_id": "o1"}'),
        ("r3", 3, t, "pedido/confirmar", None, '{"order_id": "o1"}'),
        ("r4", 4, t, "pedido/confirmar", None, '{"empleado_id": "x"}'),
        ("r5", 5, t, "eventos/trigger", None, '{"type": "CocinaCompleta", "detail": {"order_id": "o2", "status": "RECHAZADO"}}'),
        ("r6", 6, t, "eventos/trigger", None, '{"source": "x"}'),
        ("r7", 7, t, "empleados/delivery/entregar", None, "not json"),
        ("r8", 8, t, "productos/list", None, "{}"),
    ]
    df = spark.createDataFrame(rows, "peticion_id string, seq bigint, ts timestamp, ruta string, authorization string, cuerpo string")
    got = {r.peticion_id: r for r in E.action_events(df).collect()}
    assert set(got) == {f"r{i}" for i in range(1, 8)}
    assert (got["r1"].source, got["r1"].detail_type, got["r1"].status, got["r1"].at) == (
        "fonda.cocina", "EnPreparacion", "ACEPTADO", None)
    assert got["r2"].error == "missing_employee" and got["r2"].source is None
    assert got["r3"].empleado_id == "CLIENTE" and got["r3"].error is None
    assert got["r4"].error == "missing_order"
    r5 = got["r5"]
    assert (r5.source, r5.detail_type, r5.order_id, r5.empleado_id, r5.status, r5.at) == (
        "fonda.manual", "CocinaCompleta", "o2", None, "RECHAZADO", t)
    assert got["r6"].error == "missing_type"
    assert got["r7"].error == "bad_json"


def _expected_queue_parse(body: str):
    """The queue-message rule stated directly in Python."""
    try:
        value = json.loads(body)
    except ValueError:
        value = None
    if isinstance(value, dict) and "estado" in value:
        return (value.get("id_pedido", ""), value["estado"])
    for sep in (",", "|", ":", ";"):
        if sep in body:
            left, right = body.split(sep, 1)
            if right.strip():
                return (left.strip(), right.strip())
    return None


def test_queue_parse_matches_rule_on_random_bodies(spark):
    rnd = random.Random(11)
    pieces = ["a", "b7", " ", "\t", ",", "|", ":", ";", "x-1", "", "estado"]
    bodies = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 7))) for _ in range(300)]
    for i in range(60):
        obj = {"id_pedido": f"p{i}", "estado": rnd.choice(["recibido", " en_preparacion ", ""])}
        if i % 3 == 0:
            del obj["id_pedido"]
        if i % 5 == 0:
            obj = {"id_pedido": f"p{i}"}
        bodies.append(json.dumps(obj))
    got = {r.mensaje_id: r for r in E.parse_queue_messages(_messages(spark, bodies)).collect()}
    for i, body in enumerate(bodies):
        want = _expected_queue_parse(body)
        row = got[f"m{i}"]
        assert row.valido == (want is not None), body
        if want is not None:
            assert (row.id_pedido, row.estado) == want, body


def _brute_force_actions(root):
    """Action requests turned into bus events, worked out in Python."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    routes = {
        "empleados/cocina/iniciar": ("fonda.cocina", "EnPreparacion", True),
        "empleados/cocina/completar": ("fonda.cocina", "CocinaCompleta", True),
        "empleados/empaque/completar": ("fonda.cocina", "Empaquetado", True),
        "empleados/delivery/iniciar": ("fonda.delivery", "PedidoEnCamino", True),
        "empleados/delivery/entregar": ("fonda.delivery", "EntregaDelivery", True),
        "pedido/confirmar": ("fonda.cliente", "ConfirmarPedidoCliente", False),
    }

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))

    rows = con.execute(f"SELECT peticion_id, ts, ruta, cuerpo FROM '{root}/peticiones.parquet'").fetchall()
    out = {}
    for pid, ts, ruta, cuerpo in rows:
        if ruta not in routes and ruta != "eventos/trigger":
            continue
        try:
            body = json.loads(cuerpo) if cuerpo is not None else None
        except ValueError:
            body = None
        if not isinstance(body, dict):
            out[pid] = ("bad_json",) + (None,) * 6
            continue
        if ruta == "eventos/trigger":
            typ = body.get("type")
            if not isinstance(typ, str) or typ == "":
                out[pid] = ("missing_type",) + (None,) * 6
                continue
            detail = body.get("detail") if isinstance(body.get("detail"), dict) else {}
            source = text(body.get("source")) or "fonda.manual"
            status = text(detail.get("status")) or "ACEPTADO"
            out[pid] = (None, source, typ, text(detail.get("order_id")), text(detail.get("empleado_id")), status,
                        ts.replace(tzinfo=None))
            continue
        source, typ, staff = routes[ruta]
        order, emp = text(body.get("order_id")), text(body.get("empleado_id"))
        if not order:
            out[pid] = ("missing_order",) + (None,) * 6
        elif staff and not emp:
            out[pid] = ("missing_employee",) + (None,) * 6
        else:
            out[pid] = (None, source, typ, order, emp if (staff or emp) else "CLIENTE", "ACEPTADO", None)
    return out
