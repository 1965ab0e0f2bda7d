"""Declared schemas and keys of the business tables, and their loaders.

Every table lives as one Parquet dataset ``<root>/<name>.parquet``.  Loaders
return lazy DataFrames; Catalyst prunes the columns each job uses and pushes
its filters into the scan, so callers never pre-select columns by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

LINE = T.StructType(
    [T.StructField("producto_id", T.StringType()), T.StructField("cantidad", T.IntegerType())]
)

MANAGER = T.StructType(
    [
        T.StructField("nombre", T.StringType()),
        T.StructField("correo", T.StringType()),
        T.StructField("contrasena", T.StringType()),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S = T.StringType()
TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "locales": _schema(
        ("local_id", S),
        ("direccion", S),
        ("telefono", S),
        ("hora_apertura", S),
        ("hora_finalizacion", S),
        ("gerente", MANAGER),
    ),
    "usuarios": _schema(("correo", S), ("nombre", S), ("contrasena", S), ("role", S), ("rol", S)),
    "empleados": _schema(("local_id", S), ("dni", S), ("nombre", S), ("apellido", S), ("role", S)),
    "productos": _schema(
        ("local_id", S),
        ("producto_id", S),
        ("nombre", S),
        ("precio", MONEY),
        ("descripcion", S),
        ("categoria", S),
        ("stock", T.IntegerType()),
        ("imagen_url", S),
    ),
    "pedidos": _schema(
        ("local_id", S),
        ("pedido_id", S),
        ("correo", S),
        ("productos", T.ArrayType(LINE)),
        ("costo", MONEY),
        ("direccion", S),
        ("estado", S),
        ("created_at", TS),
    ),
    "historial_estados": _schema(
        ("pedido_id", S),
        ("estado_id", S),
        ("estado", S),
        ("hora_inicio", TS),
        ("hora_fin", TS),
        ("empleado", S),
        ("details", S),
    ),
    "eventos": _schema(
        ("event_id", S),
        ("ts", TS),
        ("source", S),
        ("detail_type", S),
        ("detail", S),
        ("llegada", TS),
    ),
    "tokens": _schema(("token", S), ("user_id", S), ("rol", S), ("expires", S)),
    "peticiones": _schema(
        ("peticion_id", S),
        ("seq", T.LongType()),
        ("ts", TS),
        ("ruta", S),
        ("authorization", S),
        ("cuerpo", S),
    ),
    "mensajes_cola": _schema(("mensaje_id", S), ("recibido", TS), ("cola", S), ("cuerpo", S)),
}

# Full key of each keyed table.  Rows equal on the key are copies of one
# another, so deduplicating on the key equals deduplicating whole rows while
# hashing far fewer bytes.
KEYS: dict[str, tuple[str, ...]] = {
    "locales": ("local_id",),
    "usuarios": ("correo",),
    "empleados": ("local_id", "dni"),
    "productos": ("local_id", "producto_id"),
    "pedidos": ("local_id", "pedido_id"),
    "historial_estados": ("pedido_id", "estado_id"),
    "tokens": ("token",),
    "peticiones": ("peticion_id",),
}

BUSINESS_TABLES = ("locales", "usuarios", "empleados", "productos", "pedidos", "historial_estados")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the dataset folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def distinct_rows(df: DataFrame, name: str | None = None) -> DataFrame:
    """Count exact repeated rows once.

    Callers project the columns they need first.  For a keyed table the
    projection must keep the whole key: rows equal on the key are copies, so
    a plain ``distinct`` over the projected columns drops exactly the
    repeats, and it plans as a hash aggregate over narrow rows.
    """
    keys = KEYS.get(name) if name else None
    if keys and not all(k in df.columns for k in keys):
        raise ValueError(f"the projection of {name} must keep its key {keys}")
    return df.distinct()
