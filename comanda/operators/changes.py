"""Keyed batch changes: patches, email moves and deletions.

Each operator takes a table and a batch of requests and returns the new
table plus one outcome per request.  Requests are decided against the input
table (never against each other's effects, except where a lower ``seq`` wins
a contested key).  The last value per field is chosen with a ``max`` over a
``(seq, value)`` struct, which Spark folds partially in every task, so a
product patched a million times is no hotter than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonfields as J
from ..functions.text import blank, normalize_email, sha256_hex, strip_ws, valid_email
from .quality import EMPLOYEE_ROLES
from .requests import effective_role, with_token_state

PRODUCT_PATCH_FIELDS = {
    "nombre": "string",
    "precio": "decimal(18,2)",
    "descripcion": "string",
    "categoria": "string",
    "stock": "int",
    "imagen_url": "string",
}


def _body(requests: DataFrame, route: str) -> DataFrame:
    return requests.where(F.col("ruta") == route).withColumn("_b", J.parse("cuerpo"))


def latest_per_field(ok: DataFrame, keys: list[str], fields: dict[str, Column], present: dict[str, Column]) -> DataFrame:
    """Per key, the value of each field from the highest-``seq`` request
    that set it (NULL struct when no request set it)."""
    aggs = [
        F.max(F.when(present[f], F.struct(F.col("seq").alias("s"), fields[f].alias("v")))).alias(f"_set_{f}")
        for f in fields
    ]
    return ok.groupBy(*keys).agg(*aggs)


def _apply_latest(table: DataFrame, latest: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    j = table.join(latest, keys, "left")
    cols = []
    for c in table.columns:
        if c in fields:
            cols.append(F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v").cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def product_patches(requests: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of ``productos/update`` requests and the patched catalog.

    Keys are trimmed and immutable; ``missing_key``, ``empty_patch`` (no
    field besides the keys), ``not_found`` or ``ok``.  Every field present in
    an ok patch is set, an explicit null writes NULL, values are converted
    to the column type (NULL when they do not convert); unknown fields are
    ignored.
    """
    req = _body(requests, "productos/update").where(J.is_object(F.col("_b")))
    b = F.col("_b")
    local = strip_ws(J.text_value(b, "local_id"))
    pid = strip_ws(J.text_value(b, "producto_id"))
    n_keys = F.size(F.json_object_keys(F.col("cuerpo")))
    has_local = J.present(b, "local_id")
    has_pid = J.present(b, "producto_id")
    others = n_keys - has_local.cast("int") - has_pid.cast("int")
    req = req.select("peticion_id", "seq", local.alias("local_id"), pid.alias("producto_id"), others.alias("_others"), "_b")
    keys = products.select("local_id", "producto_id").distinct().withColumn("_found", F.lit(True))
    j = req.join(keys, ["local_id", "producto_id"], "left")
    outcome = (
        F.when(blank("local_id") | blank("producto_id"), "missing_key")
        .when(F.coalesce(F.col("_others"), F.lit(0)) <= 0, "empty_patch")
        .when(F.col("_found").isNull(), "not_found")
        .otherwise("ok")
    )
    decided = j.withColumn("outcome", outcome)
    ok = decided.where(F.col("outcome") == "ok")
    fields = {f: J.typed_value(F.col("_b"), f, t) for f, t in PRODUCT_PATCH_FIELDS.items()}
    present = {f: J.present(F.col("_b"), f) for f in PRODUCT_PATCH_FIELDS}
    latest = latest_per_field(ok, ["local_id", "producto_id"], fields, present)
    catalog = _apply_latest(products, latest, ["local_id", "producto_id"], list(PRODUCT_PATCH_FIELDS))
    return decided.select("peticion_id", "local_id", "producto_id", "outcome"), catalog


EMPLOYEE_PATCH_FIELDS = ("nombre", "apellido", "role")


def employee_patches(requests: DataFrame, employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of ``users/employee:put`` requests and the patched staff.

    Names and role count only as non-empty strings (trimmed); a counted role
    outside the three staff roles rejects the whole patch."""
    req = _body(requests, "users/employee:put")
    b = F.col("_b")
    vals = {f: strip_ws(J.string_value(b, f)) for f in EMPLOYEE_PATCH_FIELDS}
    counted = {f: F.coalesce(vals[f] != "", F.lit(False)) for f in EMPLOYEE_PATCH_FIELDS}
    req = req.select(
        "peticion_id",
        "seq",
        strip_ws(J.text_value(b, "local_id")).alias("local_id"),
        strip_ws(J.text_value(b, "dni")).alias("dni"),
        *[vals[f].alias(f"_v_{f}") for f in EMPLOYEE_PATCH_FIELDS],
        *[counted[f].alias(f"_c_{f}") for f in EMPLOYEE_PATCH_FIELDS],
    )
    keys = employees.select(strip_ws("local_id").alias("local_id"), strip_ws("dni").alias("dni")).distinct()
    j = req.join(keys.withColumn("_found", F.lit(True)), ["local_id", "dni"], "left")
    any_counted = reduce(lambda a, c: a | c, [F.col(f"_c_{f}") for f in EMPLOYEE_PATCH_FIELDS])
    outcome = (
        F.when(blank("local_id") | blank("dni"), "missing_key")
        .when(F.col("_found").isNull(), "not_found")
        .when(F.col("_c_role") & ~F.col("_v_role").isin(*EMPLOYEE_ROLES), "bad_role")
        .when(~any_counted, "no_change")
        .otherwise("ok")
    )
    decided = j.withColumn("outcome", outcome)
    ok = decided.where(F.col("outcome") == "ok")
    latest = latest_per_field(
        ok,
        ["local_id", "dni"],
        {f: F.col(f"_v_{f}") for f in EMPLOYEE_PATCH_FIELDS},
        {f: F.col(f"_c_{f}") for f in EMPLOYEE_PATCH_FIELDS},
    )
    staff = employees.withColumn("_lk", strip_ws("local_id")).withColumn("_dk", strip_ws("dni"))
    latest = latest.withColumnRenamed("local_id", "_lk").withColumnRenamed("dni", "_dk")
    patched = _apply_latest(staff, latest, ["_lk", "_dk"], list(EMPLOYEE_PATCH_FIELDS)).drop("_lk", "_dk")
    return decided.select("peticion_id", "local_id", "dni", "outcome"), patched


def _role_is(c: Column, *roles: str) -> Column:
    return F.coalesce(F.lower(strip_ws(c)).isin(*[r.lower() for r in roles]), F.lit(False))


def _user_index(users: DataFrame) -> DataFrame:
    """Users keyed by normalised email with their effective role."""
    return users.select(
        normalize_email("correo").alias("_key"),
        F.col("nombre").alias("_nombre"),
        F.col("contrasena").alias("_pw"),
        effective_role("role", "rol").alias("_role"),
    ).dropDuplicates(["_key"])


def user_patches(requests: DataFrame, users: DataFrame, tokens: DataFrame) -> DataFrame:
    """Decide profile edits (name, password, role) and list the fields that
    really change, in the order nombre, contrasena, role."""
    b = F.col("_v")
    nombre = strip_ws(J.string_value(b, "nombre"))
    # Fields are read before the joins, so no join moves whole bodies.
    fields = requests.where(F.col("ruta") == "users/me:put").withColumn("_v", J.parse("cuerpo")).select(
        "peticion_id",
        "seq",
        "ts",
        "authorization",
        F.when(J.is_object(b), J.text_value(b, "target")).alias("_named"),
        F.when(F.coalesce(nombre != "", F.lit(False)), nombre).alias("_new_nombre"),
        J.string_value(b, "contrasena").alias("_new_pw"),
        F.when(J.present_not_null(b, "role"), J.text_value(b, "role")).alias("_new_role"),
    )
    req = with_token_state(fields, tokens).withColumn("_key", normalize_email(F.coalesce("_named", "_caller"))).drop("ts", "authorization", "_named")
    j = req.join(_user_index(users), "_key", "left")
    is_self = F.coalesce(F.col("_key") == normalize_email("_caller"), F.lit(False))
    may_edit = is_self | _role_is(F.col("_caller_rol"), "Admin") | (
        _role_is(F.col("_caller_rol"), "Gerente") & _role_is(F.col("_role"), "Cliente")
    )
    role_by_non_admin = F.col("_new_role").isNotNull() & ~_role_is(F.col("_caller_rol"), "Admin")
    changed = F.array_compact(
        F.array(
            F.when(F.col("_new_nombre").isNotNull() & ~F.col("_new_nombre").eqNullSafe(F.col("_nombre")), F.lit("nombre")),
            F.when(F.col("_new_pw").isNotNull() & ~sha256_hex(F.col("_new_pw")).eqNullSafe(F.col("_pw")), F.lit("contrasena")),
            F.when(
                F.col("_new_role").isNotNull() & ~F.lower(F.col("_new_role")).eqNullSafe(F.lower(F.col("_role"))),
                F.lit("role"),
            ),
        )
    )
    outcome = (
        F.when(F.col("resultado") != "valid", "unauthenticated")
        .when(F.col("_role").isNull(), "not_found")
        .when(~may_edit | role_by_non_admin, "forbidden")
        .when(F.col("_new_pw").isNotNull() & (F.length("_new_pw") < 6), "bad_password")
        .when(F.size(changed) == 0, "no_change")
        .otherwise("ok")
    )
    decided = j.withColumn("outcome", outcome)
    return decided.select(
        "peticion_id",
        F.col("_key").alias("correo"),
        "outcome",
        F.when(F.col("outcome").isin("ok", "no_change"), changed).alias("campos_cambiados"),
        "seq",
        "_new_nombre",
        "_new_pw",
        "_new_role",
    )


HEX_SHA256 = r"^[0-9a-f]{64}$"


def apply_user_patches(users: DataFrame, decided: DataFrame) -> DataFrame:
    """The users table after the ok profile edits: one ``role`` column (the
    legacy ``rol`` folded in), every password stored as SHA-256 hex, and per
    user and field the edit with the highest ``seq``."""
    ok = decided.where(F.col("outcome") == "ok")
    latest = latest_per_field(
        ok.withColumnRenamed("correo", "_key"),
        ["_key"],
        {
            "nombre": F.col("_new_nombre"),
            "contrasena": sha256_hex(F.col("_new_pw")),
            "role": F.col("_new_role"),
        },
        {
            "nombre": F.col("_new_nombre").isNotNull(),
            "contrasena": F.col("_new_pw").isNotNull(),
            "role": F.col("_new_role").isNotNull(),
        },
    )
    base = users.select(
        "correo",
        "nombre",
        F.when(F.col("contrasena").rlike(HEX_SHA256), F.col("contrasena"))
        .otherwise(sha256_hex(F.col("contrasena")))
        .alias("contrasena"),
        effective_role("role", "rol").alias("role"),
        normalize_email("correo").alias("_key"),
    )
    return _apply_latest(base, latest, ["_key"], ["nombre", "contrasena", "role"]).drop("_key")


def user_rekeys(requests: DataFrame, users: DataFrame, tokens: DataFrame) -> DataFrame:
    """Decide requests that move the caller to a new email: ``unauthenticated``,
    ``not_found``, ``bad_email``, ``same``, ``taken`` or ``ok``.  An email is
    taken when another user holds it in the input table or an earlier ok
    request (lower ``seq``) claimed it."""
    base = requests.where(F.col("ruta") == "users/me:put").withColumn("_v", J.parse("cuerpo"))
    b = F.col("_v")
    # The new email is read before the joins, so no join moves whole bodies.
    base = base.where(J.is_object(b) & J.present(b, "correo")).select(
        "peticion_id", "seq", "ts", "authorization", normalize_email(J.text_value(b, "correo")).alias("nuevo"))
    req = with_token_state(base, tokens).select("peticion_id", "seq", "resultado", normalize_email("_caller").alias("_key"), "nuevo")
    index = _user_index(users).select("_key", F.lit(True).alias("_exists"))
    holders = index.select(F.col("_key").alias("nuevo"), F.lit(True).alias("_held"))
    j = req.join(index, "_key", "left").join(holders, "nuevo", "left")
    pre = (
        F.when(F.col("resultado") != "valid", "unauthenticated")
        .when(F.col("_exists").isNull(), "not_found")
        .when(~valid_email(F.col("nuevo")), "bad_email")
        .when(F.col("nuevo") == F.col("_key"), "same")
        .when(F.col("_held").isNotNull(), "taken")
    )
    decided = j.withColumn("_pre", pre)
    candidates = decided.where(F.col("_pre").isNull())
    first = candidates.groupBy("nuevo").agg(F.min("seq").alias("_first"))
    out = decided.join(first, "nuevo", "left")
    outcome = F.coalesce(F.col("_pre"), F.when(F.col("seq") == F.col("_first"), "ok").otherwise("taken"))
    return out.select("peticion_id", "seq", F.col("_key").alias("correo_anterior"), "nuevo", outcome.alias("outcome"))


def apply_rekeys(users: DataFrame, rekeys: DataFrame) -> DataFrame:
    """Users with moved rows under their new email; a user moved by several
    ok requests keeps the one with the highest ``seq``."""
    moves = rekeys.where(F.col("outcome") == "ok").groupBy("correo_anterior").agg(
        F.max(F.struct("seq", "nuevo")).alias("_m")
    )
    j = users.withColumn("_key", normalize_email("correo")).join(
        moves.withColumnRenamed("correo_anterior", "_key"), "_key", "left"
    )
    return j.select(
        *[F.coalesce(F.col("_m.nuevo"), F.col("correo")).alias("correo") if c == "correo" else F.col(c) for c in users.columns]
    )


def deletion_outcomes(
    requests: DataFrame, products: DataFrame, employees: DataFrame, users: DataFrame, tokens: DataFrame
) -> DataFrame:
    """One outcome per delete request: ``missing_key``, ``deleted`` for the
    lowest-``seq`` request naming an existing row, else ``not_found``."""
    requests = requests.withColumn("_v", J.parse("cuerpo"))
    b = F.col("_v")

    def key_text(name: str) -> Column:
        return strip_ws(J.text_value(b, name))

    prod = requests.where(F.col("ruta") == "productos/delete").select(
        "peticion_id", "seq", F.lit("productos").alias("tabla"),
        F.array(key_text("local_id"), key_text("producto_id")).alias("_k"),
    )
    emp = requests.where(F.col("ruta") == "users/employee:delete").select(
        "peticion_id", "seq", F.lit("empleados").alias("tabla"),
        F.array(key_text("local_id"), key_text("dni")).alias("_k"),
    )
    # The target is read before the join, so the join moves no whole bodies.
    me = requests.where(F.col("ruta") == "users/me:delete").select(
        "peticion_id", "seq", "ts", "authorization", F.when(J.is_object(b), J.text_value(b, "target")).alias("_named"))
    me = with_token_state(me, tokens).select(
        "peticion_id", "seq", F.lit("usuarios").alias("tabla"),
        F.array(normalize_email(F.coalesce("_named", "_caller"))).alias("_k"),
    )
    req = prod.unionByName(emp).unionByName(me)
    req = req.withColumn("clave", F.array_join(F.col("_k"), "|"))
    missing = F.exists("_k", lambda v: F.coalesce(v == "", F.lit(True)))
    existing = (
        products.select(F.lit("productos").alias("tabla"), F.concat_ws("|", "local_id", "producto_id").alias("clave"))
        .unionByName(employees.select(F.lit("empleados").alias("tabla"), F.concat_ws("|", "local_id", "dni").alias("clave")))
        .unionByName(users.select(F.lit("usuarios").alias("tabla"), normalize_email("correo").alias("clave")))
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    valid = req.where(~missing)
    first = valid.groupBy("tabla", "clave").agg(F.min("seq").alias("_first"))
    j = req.join(existing, ["tabla", "clave"], "left").join(first, ["tabla", "clave"], "left")
    outcome = (
        F.when(missing, "missing_key")
        .when(F.col("_found").isNotNull() & (F.col("seq") == F.col("_first")), "deleted")
        .otherwise("not_found")
    )
    return j.select(
        "peticion_id", "tabla", F.when(~missing, F.col("clave")).alias("clave"), outcome.alias("outcome")
    )


def deleted_rows(table: DataFrame, outcomes: DataFrame, name: str, key: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into (survivors, deleted rows) by the ``deleted`` outcomes."""
    gone = outcomes.where((F.col("tabla") == name) & (F.col("outcome") == "deleted")).select(
        F.col("clave").alias("_clave")
    )
    keyed = table.withColumn("_clave", key)
    survivors = keyed.join(gone, "_clave", "left_anti").drop("_clave")
    removed = keyed.join(gone, "_clave", "left_semi").drop("_clave")
    return survivors, removed


DEFAULT_IMAGE_BUCKET = "imagenes-carta"


def image_location(url: Column) -> Column:
    """``(bucket, clave)`` of an image URL, or NULL when it names no object.

    Accepted forms: ``s3://bucket/key``; virtual-host URLs whose host holds
    ``.s3.`` and at least three dots; path-style URLs on an ``s3.`` host with
    the bucket as first path segment; and a bare key containing ``/``, which
    lives in the default bucket."""
    http = F.regexp_extract(url, r"^https?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^https?://[^/?#]*([^?#]*)", 1)
    is_http = F.coalesce(url.rlike(r"^https?://"), F.lit(False))
    dots = F.length(http) - F.length(F.regexp_replace(http, r"\.", ""))
    slashes = F.length(path) - F.length(F.regexp_replace(path, "/", ""))
    s3 = F.struct(
        F.regexp_extract(url, r"^s3://([^/]*)", 1).alias("bucket"),
        F.regexp_replace(F.regexp_extract(url, r"^s3://[^/]*(.*)$", 1), r"^/+", "").alias("clave"),
    )
    vhost = F.struct(
        F.substring_index(http, ".s3.", 1).alias("bucket"),
        F.regexp_replace(path, r"^/+", "").alias("clave"),
    )
    trimmed_path = F.regexp_replace(path, r"^/+", "")
    pstyle = F.struct(
        F.substring_index(trimmed_path, "/", 1).alias("bucket"),
        F.regexp_extract(trimmed_path, r"^[^/]*/(.*)$", 1).alias("clave"),
    )
    bare = F.struct(F.lit(DEFAULT_IMAGE_BUCKET).alias("bucket"), url.alias("clave"))
    loc = (
        F.when(F.coalesce(url.startswith("s3://"), F.lit(False)), s3)
        .when(is_http & (F.instr(http, ".s3.") > 0) & (dots >= 3), vhost)
        .when(is_http & http.startswith("s3.") & (slashes >= 2), pstyle)
        .when(
            ~is_http & F.coalesce(url == strip_ws(url), F.lit(False)) & (F.instr(url, "/") > 0),
            bare,
        )
    )
    return F.when(
        F.coalesce((loc["bucket"] != "") & (loc["clave"] != ""), F.lit(False)), loc
    )


def image_cleanup_list(deleted_products: DataFrame) -> DataFrame:
    """``(local_id, producto_id, bucket, clave)`` of deleted products' images."""
    loc = image_location(F.col("imagen_url"))
    return deleted_products.select("local_id", "producto_id", loc.alias("_loc")).where(
        F.col("_loc").isNotNull()
    ).select("local_id", "producto_id", "_loc.bucket", "_loc.clave")
