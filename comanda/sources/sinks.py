"""Idempotent writes of job results: keyed appends and new table versions.

* ``append_new`` appends only rows whose key the target does not hold yet,
  so rerunning a job after a stop (or replaying a stream batch) never writes
  a row twice.
* ``write_version`` writes a whole new version of a table next to the older
  ones and never over the data being read.

Targets live under the folder the caller passes (the jobs use the cluster's
shared folder); nothing here deletes anything.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``keys`` are not in the table at ``path``."""
    spark = df.sparkSession
    if path_exists(spark, path):
        seen = spark.read.parquet(path).select(*keys).distinct()
        df = df.join(seen, keys, "left_anti")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"version={stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``base``; returns its path."""
    path = f"{base.rstrip('/')}/{name}/{version_name()}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when absent."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def complete_versions(spark: SparkSession, base: str, name: str) -> list[str]:
    """Folders of the complete versions of table ``name`` under ``base``, oldest first.

    Versions are named by the time their writing began; Spark marks one
    complete with a ``_SUCCESS`` file, so a half-written one is passed over.
    """
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}/version=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return [p.toString() for p in sorted((status.getPath().getParent() for status in found or []), key=lambda p: p.getName())]


def current_version(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The newest complete version of table ``name`` under ``base``, or None."""
    versions = complete_versions(spark, base, name)
    return spark.read.parquet(versions[-1]) if versions else None
