"""Snapshot export, catalog registration and checked reloads of tables.

Exports are JSON Lines under ``<root>/<table>/snapshot=<yyyyMMdd_HHmmss>``,
each attempt in a folder of its own.  A run writes its manifest last, so an
attempt is complete exactly when a manifest row names it, and a rerun that
stops halfway leaves the attempt before it in force.  Readers open only the
newest complete attempt of each snapshot they want.  All writes go to paths the caller passes in;
nothing here deletes a path it did not create in the same call.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sinks import append_new, write_version
from .tables import KEYS, SCHEMAS

STAMP_FORMAT = "%Y%m%d_%H%M%S"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
MANIFEST = "_manifest"
CORRUPT = "_corrupt_record"
DRIFT_COLUMNS = "tabla string, columna string, tipo_declarado string, tipo_inferido string, cambio string"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables, as
    named by ``spark.checkpoint.dir``.  Only when the session names none (a
    local session) a private folder is made and registered."""
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = tempfile.mkdtemp(prefix="comanda-")
    sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return "/".join([shared_dir(spark), *parts, uuid.uuid4().hex])


def materialize(df: DataFrame, *parts: str) -> DataFrame:
    """Write an intermediate result once as Parquet under a fresh folder of
    the shared folder and read it back: later branches scan the columns they
    need instead of recomputing the plan, and the lineage ends here."""
    path = run_dir(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def snapshot_stamp(snapshot_ts: dt.datetime) -> str:
    """``yyyyMMdd_HHmmss`` of the instant in UTC."""
    if snapshot_ts.tzinfo is not None:
        snapshot_ts = snapshot_ts.astimezone(dt.timezone.utc)
    return snapshot_ts.strftime(STAMP_FORMAT)


def _writer(df: DataFrame):
    return (
        df.write.mode("error")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("encoding", "UTF-8")
        .option("ignoreNullFields", "true")
    )


def export_snapshot(df: DataFrame, root: str, name: str, stamp: str) -> tuple[str, int]:
    """Write a whole table, as stored, as JSON Lines in a new attempt folder of
    its snapshot.  Returns the location and the row count observed during the
    write; an empty table has no file."""
    begun = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    location = f"{root.rstrip('/')}/{name}/snapshot={stamp}/intento={begun}-{uuid.uuid4().hex[:8]}"
    if df.isEmpty():
        return location, 0
    obs = Observation(f"export_{name}_{uuid.uuid4().hex[:8]}")
    _writer(df.observe(obs, F.count(F.lit(1)).alias("filas"))).json(location)
    return location, int(obs.get["filas"])


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("tabla", T.StringType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("ubicacion", T.StringType()),
        T.StructField("filas", T.LongType()),
        T.StructField("esquema", T.StringType()),
    ]
)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, snapshot_ts: dt.datetime) -> DataFrame:
    """Export several tables under one stamp, then write the manifest that
    marks the snapshot complete; returns the manifest rows."""
    stamp = snapshot_stamp(snapshot_ts)
    rows = []
    for name, df in tables.items():
        location, n = export_snapshot(df, root, name, stamp)
        rows.append((name, stamp, location, n, df.schema.json()))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{MANIFEST}/snapshot={stamp}")
    return manifest.drop("esquema")


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete attempt of each table and snapshot."""
    rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/{MANIFEST}")
    # Attempt folders are named by their start, so the greatest location is the newest.
    newest = rows.groupBy("tabla", "snapshot").agg(F.max(F.struct("ubicacion", "filas", "esquema")).alias("n"))
    return newest.select("tabla", "snapshot", "n.*")


def _with_snapshot(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("snapshot", T.StringType())])


def read_snapshots(spark: SparkSession, root: str, name: str, mode: str = "latest", schema: T.StructType | None = None) -> DataFrame:
    """Rows of a table's complete exports: of the newest snapshot with mode
    ``latest``, or of every snapshot with mode ``all``."""
    if mode not in ("latest", "all"):
        raise ValueError("mode must be 'latest' or 'all'")
    schema = _with_snapshot(schema or SCHEMAS[name])
    # One row for each export that was ever made.
    complete = read_manifest(spark, root).where(F.col("tabla") == name).orderBy("snapshot").collect()
    if mode == "latest":
        complete = complete[-1:]
    paths = [r.ubicacion for r in complete if r.filas]
    if not paths:
        return spark.createDataFrame([], schema)
    return read_jsonl(spark, paths, schema, keep_corrupt=False, base=f"{root.rstrip('/')}/{name}")


COLUMN_LOG = "_columnas"
COLUMN_LOG_SCHEMA = "tabla string, snapshot string, columna string, tipo string, cambio string"


def _exports_with_columns(spark: SparkSession, root: str, name: str) -> list[tuple[str, str | None, T.StructType]]:
    """Snapshot, location (None if empty) and columns of each complete export, oldest first."""
    rows = read_manifest(spark, root).where(F.col("tabla") == name).orderBy("snapshot").collect()
    schema = lambda r: T.StructType.fromJson(json.loads(r.esquema)) if r.esquema else SCHEMAS[name]
    return [(r.snapshot, r.ubicacion if r.filas else None, schema(r)) for r in rows]


def _all_columns(schemas: list[T.StructType]) -> T.StructType:
    """Every column that any export has, in order of appearance, with its newest type."""
    types = {f.name: f.dataType for schema in schemas for f in schema.fields}
    return T.StructType([T.StructField(c, t) for c, t in types.items()])


def column_changes(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Columns that were added, removed or changed in type from one export to the next."""
    exports = _exports_with_columns(spark, root, name)
    rows = []
    for (_, _, old), (snapshot, _, new) in zip(exports, exports[1:]):
        before, after = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (old, new))
        for c in {**before, **after}:
            kind = "added" if c not in before else "removed" if c not in after else "changed" if before[c] != after[c] else None
            if kind:
                rows.append((name, snapshot, c, after.get(c, before.get(c)), kind))
    return spark.createDataFrame(rows, COLUMN_LOG_SCHEMA)


def read_evolved(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All complete exports of a table as one, with its ``snapshot`` first and
    every column that any of them has: NULL where an export lacks it.

    Each set of columns is read with its own types, which are then converted
    to the newest, so a changed type doesn't make older lines unreadable.
    """
    exports = _exports_with_columns(spark, root, name)
    columns = _all_columns([schema for _, _, schema in exports])
    whole = T.StructType([T.StructField("snapshot", T.StringType()), *columns.fields])
    by_schema: dict[str, list[str]] = {}
    for _, location, schema in exports:
        if location:
            by_schema.setdefault(schema.json(), []).append(location)
    out = spark.createDataFrame([], whole)
    for schema, paths in by_schema.items():
        own = T.StructType.fromJson(json.loads(schema))
        rows = read_jsonl(spark, paths, _with_snapshot(own), keep_corrupt=False, base=f"{root.rstrip('/')}/{name}")
        held = set(own.fieldNames()) | {"snapshot"}
        out = out.unionByName(rows.select(
            *[(F.col(f.name).try_cast(f.dataType) if f.name in held else F.lit(None).cast(f.dataType)).alias(f.name) for f in whole.fields]))
    return out


def evolve_table(spark: SparkSession, database: str, root: str, name: str) -> DataFrame:
    """Register a table whose exports differ in columns with all of them, log
    every change of columns once, and read it."""
    columns = _all_columns([schema for _, _, schema in _exports_with_columns(spark, root, name)])
    register_tables(spark, database, root, [name], {name: columns})
    append_new(column_changes(spark, root, name), f"{root.rstrip('/')}/{COLUMN_LOG}", ["tabla", "snapshot", "columna", "cambio"])
    return read_evolved(spark, root, name)


def _widen(dtype: T.DataType) -> T.DataType:
    """Read integers as exact decimals so ``2.0`` survives as 2."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return T.DecimalType(38, 6)
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _widen(f.dataType), f.nullable) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_widen(dtype.elementType), dtype.containsNull)
    return dtype


def _narrow(col, dtype: T.DataType):
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.when(col == F.floor(col), col.try_cast(dtype))
    if isinstance(dtype, T.StructType):
        return F.when(
            col.isNotNull(),
            F.struct(*[_narrow(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]),
        )
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda e: _narrow(e, dtype.elementType))
    return col


def read_jsonl(
    spark: SparkSession, path: str | list[str], schema: T.StructType, keep_corrupt: bool = True, base: str | None = None
) -> DataFrame:
    """Scan every JSON Lines file under ``path`` (or several paths of the
    partitioned table ``base``) with a declared nested
    schema: extra attributes are dropped, absent ones are NULL, numbers are
    parsed exactly (money never passes through a binary float, and ``2.0``
    in an integer field reads as 2).  Unparseable lines keep their text in
    ``_corrupt_record`` (dropped when ``keep_corrupt`` is false)."""
    read_schema = T.StructType(
        [T.StructField(f.name, _widen(f.dataType), True) for f in schema.fields]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )
    reader = spark.read.option("basePath", base) if base else spark.read
    raw = (
        reader.schema(read_schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .json(path)
    )
    cols = [_narrow(F.col(f.name), f.dataType).cast(f.dataType).alias(f.name) for f in schema.fields]
    if keep_corrupt:
        return raw.select(*cols, F.col(CORRUPT))
    # The filter also reads the first declared column: Spark refuses a scan
    # whose only required column is the corrupt-record one (as in count()).
    first = F.col(schema.fields[0].name).cast("string")
    parsed = F.col(CORRUPT).isNull() & (F.coalesce(F.length(first), F.lit(0)) >= 0)
    return raw.where(parsed).select(*cols)


def lines_read(rows: DataFrame):
    """A row counter that still references every column: Spark refuses a
    JSON scan that would read nothing but the corrupt-record column, and it
    rewrites ``count`` of a never-NULL value to ``count(1)``."""
    every = F.to_json(F.struct(*[F.col(c) for c in rows.columns if c != CORRUPT]))
    return F.sum(F.length(every) * F.lit(0) + F.lit(1))


def count_corrupt(rows: DataFrame) -> DataFrame:
    """One row ``(lineas, lineas_corruptas)`` for a ``read_jsonl`` result."""
    return rows.agg(
        F.coalesce(lines_read(rows), F.lit(0)).cast("bigint").alias("lineas"),
        F.count_if(F.col(CORRUPT).isNotNull()).alias("lineas_corruptas"),
    )


def read_export(spark: SparkSession, path: str, schema: T.StructType, counts: str) -> DataFrame:
    """The parsed rows of an exported table; how many lines were read, and how
    many of them could not be parsed, is appended to the table at ``counts``."""
    count_corrupt(read_jsonl(spark, path, schema)).write.mode("append").parquet(counts)
    return read_jsonl(spark, path, schema, keep_corrupt=False)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load files that each hold one JSON array of records; numbers are read
    straight into the declared decimal and integer types."""
    read_schema = T.StructType([T.StructField(f.name, _widen(f.dataType), True) for f in schema.fields])
    raw = spark.read.schema(read_schema).option("multiLine", "true").option("mode", "PERMISSIVE").json(path)
    return raw.select(*[_narrow(F.col(f.name), f.dataType).cast(f.dataType).alias(f.name) for f in schema.fields])


def register_tables(
    spark: SparkSession, database: str, root: str, names: list[str], schemas: dict[str, T.StructType] | None = None
) -> list[str]:
    """Create the database if absent, then drop and re-create one external
    table per exported table over its newest complete snapshots, with its
    declared columns or those in ``schemas``."""
    location = f"{root.rstrip('/')}/_catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    exports = read_manifest(spark, root).where("filas > 0").collect()
    created = []
    for name in names:
        full = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _with_snapshot((schemas or SCHEMAS)[name]).fields)
        spark.sql(
            f"CREATE TABLE {full} ({cols}) USING json "
            f"OPTIONS (path '{root.rstrip('/')}/{name}', timestampFormat \"{TIMESTAMP_FORMAT}\", timeZone 'UTC') "
            "PARTITIONED BY (snapshot)"
        )
        for row in exports:
            if row.tabla == name:
                spark.sql(f"ALTER TABLE {full} ADD PARTITION (snapshot='{row.snapshot}') LOCATION '{row.ubicacion}'")
        created.append(f"{database}.{name}")
    return created


def _flat(schema: T.StructType, prefix: str = "") -> dict[str, str]:
    out = {}
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        dtype = f.dataType
        if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            out[name] = "array<struct>"
            out.update(_flat(dtype.elementType, name + "[]."))
        elif isinstance(dtype, T.StructType):
            out[name] = "struct"
            out.update(_flat(dtype, name + "."))
        else:
            out[name] = dtype.simpleString()
    return out


def _as_exported(dtype: T.DataType) -> T.DataType:
    """The type that a column has once written as JSON and inferred again."""
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return T.StringType()
    if isinstance(dtype, (T.DecimalType, T.FloatType)):
        return T.DoubleType()
    if isinstance(dtype, T.IntegralType):
        return T.LongType()
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_as_exported(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_exported(f.dataType)) for f in dtype.fields])
    return dtype


def schema_drift(spark: SparkSession, path: str, declared: T.StructType, table: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Infer the schema of exported JSON files and compare it with the
    declared one: one row per added, changed or removed (nested) column.
    A type counts as changed if the declared one would not be written that way;
    a column that holds only NULLs is not written, and counts as removed."""
    inferred = spark.read.option("samplingRatio", str(sampling_ratio)).json(path).schema
    inferred = T.StructType([f for f in inferred.fields if f.name not in ("snapshot", "intento", CORRUPT)])
    a, b, written = _flat(declared), _flat(inferred), _flat(_as_exported(declared))
    rows = []
    for col in sorted(set(a) | set(b)):
        if col not in b:
            rows.append((table, col, a[col], None, "removed"))
        elif col not in a:
            rows.append((table, col, None, b[col], "added"))
        elif written[col] != b[col]:
            rows.append((table, col, a[col], b[col], "changed"))
    return spark.createDataFrame(rows, DRIFT_COLUMNS)


def key_check(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row ``(filas, claves_nulas, claves_repetidas)`` for a table: rows,
    rows with a NULL or empty key value, and rows whose full key occurred
    already among rows with complete keys."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull() | (F.col(k).cast("string") == "")
    flagged = df.select(*keys, null_key.alias("_null"))
    complete = flagged.where(~F.col("_null"))
    per_key = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("claves_repetidas"))
    totals = flagged.agg(F.count(F.lit(1)).alias("filas"), F.count_if("_null").alias("claves_nulas"))
    return totals.crossJoin(repeated)


def reload_table(df: DataFrame, base: str, name: str, keys: tuple[str, ...] | None = None) -> tuple[str, int, int, int, int]:
    """Check every row's key, then write the table as the new version of
    ``name`` under ``base``, only if no key is NULL, empty or repeated.  The
    version before it stays, and stays the current one until the new one is
    complete.  Returns ``(tabla, filas, claves_nulas, claves_repetidas,
    escritas)``."""
    keys = keys or KEYS[name]
    stats = key_check(df, keys).collect()[0]
    ok = stats.claves_nulas == 0 and stats.claves_repetidas == 0
    if ok:
        write_version(df, base, name)
    return (name, int(stats.filas), int(stats.claves_nulas), int(stats.claves_repetidas), int(stats.filas) if ok else 0)


def safe_name(root: str) -> str:
    """A folder name for a dataset path: its last part, and a digest that keeps
    apart datasets whose last parts are equal."""
    path = root.rstrip("/")
    return f"{os.path.basename(path) or 'root'}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"
