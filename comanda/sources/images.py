"""A store of product images: one file for each key, and a table of what they hold."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .snapshots import materialize
from .sinks import current_version, write_version

COLUMNS = ["clave", "peticion_id", "mime", "bytes", "sha256"]


def file_name(key: str) -> str:
    """The file of a key: the key itself, with slashes spelled out, and cut where
    it is too long for a file system."""
    name = key.replace("%", "%25").replace("/", "%2F")
    return name if len(name.encode()) <= 200 else f"{name[:40]}-{hashlib.sha256(key.encode()).hexdigest()}"


def store_images(spark: SparkSession, base: str, images: DataFrame) -> None:
    """Store ``images(clave, seq, peticion_id, mime, imagen)`` under ``base``.

    An image replaces the one stored under its key; of several in one run the
    one with the highest ``seq`` counts. Tasks write the files, each whole before
    it takes its name, and the table of contents follows last, so a run that
    stops halfway can simply be repeated. ``base`` is an absolute path or a URI
    that both Spark and PyArrow know (``file``, ``hdfs``, ``gs``, ``abfs``).
    """
    newest = images.groupBy("clave").agg(F.max_by(F.struct("peticion_id", "mime", "imagen"), F.struct("seq", "peticion_id")).alias("i")).select("clave", "i.*")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = fs.FileSystem.from_uri(base)
        folder = f"{folder}/archivos"
        system.create_dir(folder)
        for batch in batches:
            images = batch.column("imagen").to_pylist()
            for key, image in zip(batch.column("clave").to_pylist(), images):
                path = f"{folder}/{file_name(key)}"
                part = f"{folder}/.{uuid.uuid4().hex}"
                with system.open_output_stream(part) as out:
                    out.write(image)
                system.move(part, path)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in COLUMNS[:3]), pa.array(map(len, images), pa.int64()), pa.array((hashlib.sha256(i).hexdigest() for i in images), pa.string())], COLUMNS)

    written = materialize(newest.mapInArrow(write, "clave string, peticion_id string, mime string, bytes long, sha256 string"), "comanda", "images")
    stored = current_version(spark, base, "contenido")
    if stored is not None:
        written = written.unionByName(stored.join(written.select("clave"), "clave", "left_anti"))
    write_version(written, base, "contenido")


def stored_images(spark: SparkSession, base: str) -> DataFrame:
    """What is stored: key, the request that sent the image, type, size and SHA-256."""
    return current_version(spark, base, "contenido").select(*COLUMNS)
