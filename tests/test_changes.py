"""Intakes and keyed batch changes on small hand-made request logs."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import os
import re
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from comanda.operators import changes as C
from comanda.sources.tables import load

REQ = "peticion_id string, seq bigint, ts timestamp, ruta string, authorization string, cuerpo string"
TOK = "token string, user_id string, rol string, expires string"
T = dt.datetime(2025, 1, 1, 12, 0, 0)
PNG = base64.b64encode(b"\x89PNG fake bytes").decode()


def _reqs(spark, rows):
    return spark.createDataFrame(
        [(f"r{i}", i, T, ruta, auth, body) for i, (ruta, auth, body) in enumerate(rows, 1)], REQ
    )


def _product(**kw):
    body = {"local_id": "L1", "nombre": "Sopa  Única!", "precio": 10, "categoria": "Express", "stock": 3,
            "imagen_b64": f"data:image/png;base64,{PNG}", "file_type": " PNG "}
    body.update(kw)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def test_product_patches_last_seq_wins(spark):
    products = spark.createDataFrame(
        [("L1", "p1", "Sopa", Decimal(5), "d", "Express", 3, "u")],
        "local_id string, producto_id string, nombre string, precio decimal(18,2), descripcion string,"
        " categoria string, stock int, imagen_url string",
    )
    reqs = _reqs(spark, [
        ("productos/update", None, '{"local_id": "L1", "producto_id": " p1", "precio": 7, "stock": 9}'),
        ("productos/update", None, '{"local_id": "L1", "producto_id": "p1", "stock": "x", "descripcion": null}'),
        ("productos/update", None, '{"local_id": "L1", "producto_id": "p1"}'),
        ("productos/update", None, '{"local_id": "L1", "producto_id": "p9", "stock": 1}'),
        ("productos/update", None, '{"producto_id": "p1", "stock": 1}'),
    ])
    outcomes, catalog = C.product_patches(reqs, products)
    got = {r.peticion_id: r.outcome for r in outcomes.collect()}
    assert got == {"r1": "ok", "r2": "ok", "r3": "empty_patch", "r4": "not_found", "r5": "missing_key"}
    row = catalog.collect()[0]
    assert (row.precio, row.stock, row.descripcion, row.nombre) == (Decimal("7.00"), None, None, "Sopa")


def test_image_locations(spark):
    urls = [
        ("s3://b1/k/x.png", ("b1", "k/x.png")),
        ("https://b2.s3.amazonaws.com/productos/x.png", ("b2", "productos/x.png")),
        ("https://s3.amazonaws.com/b3/productos/x.png", ("b3", "productos/x.png")),
        ("productos/x.png", ("imagenes-carta", "productos/x.png")),
        (" productos/x.png", None),
        ("https://example.com/x.png", None),
        ("", None),
        ("s3://b4/", None),
    ]
    df = spark.createDataFrame([(u,) for u, _ in urls], "u string")
    got = [r.loc for r in df.select(C.image_location(F.col("u")).alias("loc")).collect()]
    assert [tuple(g) if g else None for g in got] == [w for _, w in urls]


def _brute_force_deletions(root):
    """Delete-request outcomes worked out request by request in Python."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")

    def table(sql):
        return con.execute(sql.replace("{root}", root)).fetchall()

    def trim(x):
        return re.sub(r"^\s+|\s+$", "", x) if isinstance(x, str) else None

    def text(v):
        return v if isinstance(v, str) or v is None else json.dumps(v)

    products = {f"{a}|{b}" for a, b in table("SELECT local_id, producto_id FROM '{root}/productos.parquet'")}
    staff = {f"{a}|{b}" for a, b in table("SELECT local_id, dni FROM '{root}/empleados.parquet'")}
    users = {trim(c).lower() for (c,) in table("SELECT correo FROM '{root}/usuarios.parquet'") if c is not None}
    tokens = {t: (u, e) for t, u, e in table("SELECT token, user_id, expires FROM '{root}/tokens.parquet'")}
    requests = table(
        "SELECT peticion_id, seq, ts, ruta, \"authorization\", cuerpo FROM '{root}/peticiones.parquet' "
        "WHERE ruta IN ('productos/delete', 'users/employee:delete', 'users/me:delete') ORDER BY seq"
    )
    taken, out = set(), {}
    for pid, seq, ts, ruta, auth, cuerpo in requests:
        try:
            body = json.loads(cuerpo) if cuerpo is not None else None
        except ValueError:
            body = None
        body = body if isinstance(body, dict) else {}
        if ruta == "users/me:delete":
            caller = None
            tok = re.sub(r"(?i)^bearer\s*", "", trim(auth)) if auth is not None else None
            if tok and tok in tokens:
                user, exp = tokens[tok]
                if exp and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", exp):
                    try:
                        limit = dt.datetime.strptime(exp, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
                        caller = user if ts <= limit else None
                    except ValueError:
                        caller = None
            target = text(body.get("target")) if body.get("target") is not None else caller
            keys = [trim(target).lower() if target is not None else None]
            tabla, existing = "usuarios", users
        else:
            names = ("local_id", "producto_id") if ruta == "productos/delete" else ("local_id", "dni")
            keys = [trim(text(body.get(n))) for n in names]
            tabla, existing = ("productos", products) if ruta == "productos/delete" else ("empleados", staff)
        if any(k is None or k == "" for k in keys):
            out[pid] = (tabla, None, "missing_key")
            continue
        clave = "|".join(keys)
        if clave in existing and (tabla, clave) not in taken:
            taken.add((tabla, clave))
            out[pid] = (tabla, clave, "deleted")
        else:
            out[pid] = (tabla, clave, "not_found")
    return out


def test_deletions_match_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        if not os.path.isdir(root):
            continue
        got = {r.peticion_id: (r.tabla, r.clave, r.outcome) for r in C.deletion_outcomes(
            load(spark, root, "peticiones"), load(spark, root, "productos"), load(spark, root, "empleados"),
            load(spark, root, "usuarios"), load(spark, root, "tokens"),
        ).collect()}
        assert got == _brute_force_deletions(root)


def _brute_force_staff_patches(root):
    """The staff table after update requests, worked out in Python."""
    con = duckdb.connect()

    def trim(x):
        return re.sub(r"^\s+|\s+$", "", x) if isinstance(x, str) else None

    staff = con.execute(f"SELECT local_id, dni, nombre, apellido, role FROM '{root}/empleados.parquet'").fetchall()
    keys = {(trim(a), trim(b)) for a, b, *_ in staff}
    requests = con.execute(
        f"SELECT seq, cuerpo FROM '{root}/peticiones.parquet' WHERE ruta = 'users/employee:put' ORDER BY seq"
    ).fetchall()
    latest = {}
    for seq, cuerpo in requests:
        try:
            body = json.loads(cuerpo) if cuerpo is not None else None
        except ValueError:
            body = None
        body = body if isinstance(body, dict) else {}

        def text(v):
            return v if isinstance(v, str) or v is None else json.dumps(v)

        key = (trim(text(body.get("local_id"))), trim(text(body.get("dni"))))
        counted = {
            f: trim(body[f]) for f in ("nombre", "apellido", "role") if isinstance(body.get(f), str) and trim(body[f])
        }
        if not key[0] or not key[1] or key not in keys:
            continue
        if "role" in counted and counted["role"] not in ("Repartidor", "Cocinero", "Despachador"):
            continue
        for f, v in counted.items():
            latest[(key, f)] = v
    out = []
    for local_id, dni, nombre, apellido, role in staff:
        key = (trim(local_id), trim(dni))
        values = {"nombre": nombre, "apellido": apellido, "role": role}
        for f in values:
            values[f] = latest.get((key, f), values[f])
        out.append((local_id, dni, values["nombre"], values["apellido"], values["role"]))
    return sorted(out, key=repr)


def test_staff_patches_match_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        if not os.path.isdir(root):
            continue
        _, staff = C.employee_patches(load(spark, root, "peticiones"), load(spark, root, "empleados"))
        got = sorted((tuple(r) for r in staff.select("local_id", "dni", "nombre", "apellido", "role").collect()), key=repr)
        assert got == _brute_force_staff_patches(root)


def _valid_caller(tokens, auth, ts):
    """The token's user when the bearer token is known and not expired at ``ts``."""
    if auth is None:
        return None
    tok = re.sub(r"(?i)^bearer\s*", "", re.sub(r"^\s+|\s+$", "", auth))
    if not tok or tok not in tokens:
        return None
    user, exp = tokens[tok]
    if not exp or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", exp):
        return None
    try:
        limit = dt.datetime.strptime(exp, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return user if ts <= limit else None


def _brute_force_rekeys(root):
    """Email-move outcomes worked out request by request in Python."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")

    def norm(x):
        return re.sub(r"^\s+|\s+$", "", x).lower() if isinstance(x, str) else None

    tokens = {t: (u, e) for t, u, e in con.execute(f"SELECT token, user_id, expires FROM '{root}/tokens.parquet'").fetchall()}
    users = {norm(c) for (c,) in con.execute(f"SELECT correo FROM '{root}/usuarios.parquet'").fetchall()}
    requests = con.execute(
        f"SELECT peticion_id, ts, \"authorization\", cuerpo FROM '{root}/peticiones.parquet' "
        "WHERE ruta = 'users/me:put' ORDER BY seq"
    ).fetchall()
    claimed, out = set(), {}
    for pid, ts, auth, cuerpo in requests:
        try:
            body = json.loads(cuerpo) if cuerpo is not None else None
        except ValueError:
            body = None
        if not isinstance(body, dict) or "correo" not in body:
            continue
        value = body["correo"]
        nuevo = norm(value if isinstance(value, str) or value is None else json.dumps(value))
        caller = norm(_valid_caller(tokens, auth, ts))
        if caller is None:
            outcome = "unauthenticated"
        elif caller not in users:
            outcome = "not_found"
        elif nuevo is None or not re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", nuevo):
            outcome = "bad_email"
        elif nuevo == caller:
            outcome = "same"
        elif nuevo in users or nuevo in claimed:
            outcome = "taken"
        else:
            outcome = "ok"
            claimed.add(nuevo)
        out[pid] = (caller, nuevo, outcome)
    return out


def test_rekeys_match_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        if not os.path.isdir(root):
            continue
        decided = C.user_rekeys(load(spark, root, "peticiones"), load(spark, root, "usuarios"), load(spark, root, "tokens"))
        got = {r.peticion_id: (r.correo_anterior, r.nuevo, r.outcome) for r in decided.collect()}
        assert got == _brute_force_rekeys(root)


def _brute_force_profile_edits(root):
    """Profile-edit outcomes and changed fields worked out in Python."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")

    def trim(x):
        return re.sub(r"^\s+|\s+$", "", x) if isinstance(x, str) else None

    def norm(x):
        return trim(x).lower() if isinstance(x, str) else None

    tokens = {
        t: (u, e) for t, u, e in con.execute(f"SELECT token, user_id, expires FROM '{root}/tokens.parquet'").fetchall()
    }
    token_roles = {t: r for t, r in con.execute(f"SELECT token, rol FROM '{root}/tokens.parquet'").fetchall()}
    users = {}
    for correo, nombre, pw, role, rol in con.execute(
        f"SELECT correo, nombre, contrasena, role, rol FROM '{root}/usuarios.parquet'"
    ).fetchall():
        eff = next((trim(x) for x in (role, rol) if isinstance(x, str) and trim(x)), "Cliente")
        users.setdefault(norm(correo), (nombre, pw, eff))
    requests = con.execute(
        f"SELECT peticion_id, ts, \"authorization\", cuerpo FROM '{root}/peticiones.parquet' WHERE ruta = 'users/me:put'"
    ).fetchall()
    out = {}
    for pid, ts, auth, cuerpo in requests:
        caller = _valid_caller(tokens, auth, ts)
        tok = re.sub(r"(?i)^bearer\s*", "", trim(auth)) if auth is not None else None
        crol = norm(token_roles.get(tok)) if caller is not None else None
        try:
            body = json.loads(cuerpo) if cuerpo is not None else None
        except ValueError:
            body = None
        body = body if isinstance(body, dict) else {}
        raw_target = body.get("target")
        target = norm(raw_target if isinstance(raw_target, str) else (json.dumps(raw_target) if raw_target is not None else caller))
        nombre = trim(body["nombre"]) if isinstance(body.get("nombre"), str) and trim(body["nombre"]) else None
        pw = body["contrasena"] if isinstance(body.get("contrasena"), str) else None
        role = body.get("role")
        role = None if role is None else (role if isinstance(role, str) else json.dumps(role))
        if caller is None:
            out[pid] = (target, "unauthenticated", None)
            continue
        if target not in users:
            out[pid] = (target, "not_found", None)
            continue
        cur_nombre, cur_pw, cur_role = users[target]
        may = target == norm(caller) or crol == "admin" or (crol == "gerente" and cur_role.lower() == "cliente")
        if not may or (role is not None and crol != "admin"):
            out[pid] = (target, "forbidden", None)
            continue
        if pw is not None and len(pw) < 6:
            out[pid] = (target, "bad_password", None)
            continue
        changed = []
        if nombre is not None and nombre != cur_nombre:
            changed.append("nombre")
        if pw is not None and hashlib.sha256(pw.encode("utf-8")).hexdigest() != cur_pw:
            changed.append("contrasena")
        if role is not None and role.lower() != cur_role.lower():
            changed.append("role")
        out[pid] = (target, "ok" if changed else "no_change", changed)
    return out


def test_profile_edits_match_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        if not os.path.isdir(root):
            continue
        decided = C.user_patches(load(spark, root, "peticiones"), load(spark, root, "usuarios"), load(spark, root, "tokens"))
        got = {r.peticion_id: (r.correo, r.outcome, r.campos_cambiados) for r in decided.collect()}
        assert got == _brute_force_profile_edits(root)


def _brute_force_order_intake(root):
    """Order-create outcomes worked out request by request in Python."""
    con = duckdb.connect()
    tokens = dict(con.execute(f"SELECT token, user_id FROM '{root}/tokens.parquet'").fetchall())
    requests = con.execute(
        f"SELECT peticion_id, \"authorization\", cuerpo FROM '{root}/peticiones.parquet' WHERE ruta = 'pedido/create'"
    ).fetchall()

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    def is_num(v):
        return (isinstance(v, (int, float)) and not isinstance(v, bool))

    def blank(v):
        return not isinstance(v, str) or not v.strip()

    def line_ok(line):
        return (
            isinstance(line, dict)
            and isinstance(line.get("producto_id"), str)
            and len(line["producto_id"]) >= 3
            and is_int(line.get("cantidad"))
            and line["cantidad"] >= 1
        )

    out = {}
    for pid, auth, cuerpo in requests:
        try:
            body = json.loads(cuerpo) if cuerpo is not None else None
        except ValueError:
            body = None
        if not isinstance(body, dict):
            error = "bad_json"
        elif not all(k in body for k in ("local_id", "direccion", "costo")):
            error = "missing_field"
        elif blank(body["local_id"]):
            error = "bad_local"
        elif blank(body["direccion"]):
            error = "bad_direccion"
        elif not is_num(body["costo"]) or body["costo"] < 0:
            error = "bad_costo"
        elif not isinstance(body.get("productos"), list) or not body["productos"]:
            error = "bad_productos"
        elif not all(line_ok(line) for line in body["productos"]):
            error = "bad_line"
        else:
            error = None
        if error is None:
            tok = re.sub(r"(?i)^bearer\s*", "", auth.strip()) if auth is not None else None
            costo = Decimal(str(body["costo"])).quantize(Decimal("0.01"))
            out[pid] = (None, body["local_id"], tokens.get(tok), costo)
        else:
            out[pid] = (error, None, None, None)
    return out


def _brute_force_images(root):
    """Decoded images, types and storage keys worked out in Python."""
    con = duckdb.connect()
    types = {"png": ("image/png", "png"), "image/png": ("image/png", "png"), "jpg": ("image/jpeg", "jpg"),
             "jpeg": ("image/jpeg", "jpg"), "image/jpg": ("image/jpeg", "jpg"), "image/jpeg": ("image/jpeg", "jpg")}

    def slug(name):
        dashed = "".join(c if (c.isalpha() or c.isnumeric()) else "-" for c in name.lower())
        return dashed.strip("-")

    def decode(raw):
        head = raw.split(",", 1)[0]
        if "," in raw and "base64" in raw[:64].lower() and ":" in head and ";base64" in head:
            raw = raw.split(",", 1)[1]
        payload = re.sub(r"[^A-Za-z0-9+/=]", "", raw)
        if not re.fullmatch(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", payload):
            return None
        return base64.b64decode(payload)

    out = {}
    rows = con.execute(f"SELECT peticion_id, cuerpo FROM '{root}/peticiones.parquet' WHERE ruta = 'productos/create'")
    for pid, cuerpo in rows.fetchall():
        try:
            body = json.loads(cuerpo) if cuerpo is not None else None
        except ValueError:
            continue
        if not isinstance(body, dict) or not all(
            isinstance(body.get(k), str) for k in ("local_id", "nombre", "imagen_b64", "file_type")
        ):
            continue
        mime, ext = types.get(body["file_type"].strip().lower(), (None, None))
        img = decode(body["imagen_b64"])
        clave = None if ext is None else f"{body['local_id'].strip()}-{slug(body['nombre'].strip())}.{ext}"
        out[pid] = (mime, ext, clave, None if img is None else len(img), img)
    return out


def _brute_force_product_patches(root):
    """Product-update outcomes and patched text fields worked out in Python."""
    con = duckdb.connect()

    def text(v):
        return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    def trim(x):
        return re.sub(r"^\s+|\s+$", "", x) if isinstance(x, str) else None

    products = con.execute(
        f"SELECT local_id, producto_id, nombre, descripcion, categoria, imagen_url FROM '{root}/productos.parquet'"
    ).fetchall()
    keys = {(a, b) for a, b, *_ in products}
    rows = con.execute(
        f"SELECT peticion_id, cuerpo FROM '{root}/peticiones.parquet' WHERE ruta = 'productos/update' ORDER BY seq"
    ).fetchall()
    outcomes, latest = {}, {}
    for pid, cuerpo in rows:
        try:
            body = json.loads(cuerpo) if cuerpo is not None else None
        except ValueError:
            body = None
        if not isinstance(body, dict):
            continue
        key = (trim(text(body.get("local_id"))), trim(text(body.get("producto_id"))))
        others = [k for k in body if k not in ("local_id", "producto_id")]
        if not key[0] or not key[1]:
            outcomes[pid] = "missing_key"
        elif not others:
            outcomes[pid] = "empty_patch"
        elif key not in keys:
            outcomes[pid] = "not_found"
        else:
            outcomes[pid] = "ok"
            for f in ("nombre", "descripcion", "categoria", "imagen_url"):
                if f in body:
                    latest[(key, f)] = text(body[f])
    catalog = []
    for local_id, producto_id, *values in products:
        fields = dict(zip(("nombre", "descripcion", "categoria", "imagen_url"), values))
        for f in fields:
            if ((local_id, producto_id), f) in latest:
                fields[f] = latest[((local_id, producto_id), f)]
        catalog.append((local_id, producto_id, *fields.values()))
    return outcomes, sorted(catalog, key=repr)


def test_product_patches_match_brute_force(spark, sf001, odd):
    for root in (sf001, odd):
        if not os.path.isdir(root):
            continue
        outcomes, catalog = C.product_patches(load(spark, root, "peticiones"), load(spark, root, "productos"))
        want_outcomes, want_catalog = _brute_force_product_patches(root)
        assert {r.peticion_id: r.outcome for r in outcomes.collect()} == want_outcomes
        cols = ["local_id", "producto_id", "nombre", "descripcion", "categoria", "imagen_url"]
        assert sorted((tuple(r) for r in catalog.select(*cols).collect()), key=repr) == want_catalog
