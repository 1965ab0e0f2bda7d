"""Stream sources and sink helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import path_exists

__all__ = ["append_batch", "first_copies", "path_exists", "run_until_idle", "table_stream"]


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """A streaming read of the Parquet files of ``folder`` (optionally only
    those matching ``glob``), with the table's declared schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def first_copies(stream: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each ``key`` of a stream once, in the batch that first has it: the copy
    with the smallest ``columns``, for a sink in ``update`` mode.

    Spark keeps one row per key as state. A batch has one time, so a key is new
    exactly if it was first and last seen at the same time; a replayed batch
    keeps its time. For long streams choose the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``), which doesn't hold all
    keys in memory.
    """
    timed = stream.select(key, *columns, F.current_timestamp().alias("_now"))
    kept = timed.groupBy(key).agg(F.min(F.struct(*columns)).alias("_first"), F.min("_now").alias("_since"), F.max("_now").alias("_until"))
    return kept.where("_since = _until").select(key, "_first.*")


def append_batch(rows: DataFrame, sink: str, batch_id: int, key: str, partition_by: list[str] | None = None) -> None:
    """Append a micro-batch to ``sink`` under its number ``lote``, leaving out
    rows that the same batch has written before it was replayed."""
    if path_exists(rows.sparkSession, sink):
        # The schema is given, for a table that got only empty batches has no file to take it from.
        columns = T.StructType([rows.schema[key], T.StructField("lote", T.LongType())])
        written = rows.sparkSession.read.schema(columns).parquet(sink).where(F.col("lote") == batch_id).select(key)
        rows = rows.join(written, key, "left_anti")
    rows.withColumn("lote", F.lit(batch_id)).write.mode("append").partitionBy(*(partition_by or []), "lote").parquet(sink)


def run_until_idle(writer, checkpoint: str) -> None:
    """Run a stream over everything available now and stop; rerunning with
    the same checkpoint resumes where the last run committed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
