"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and returns those it
keeps, with the same columns; the last returns the packed pieces. Stages are
written as Parquet, so a later one never repeats the work of an earlier one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.mixing import mix_to_targets
from comanda.llm.near_duplicates import near_duplicates
from comanda.llm.packing import pack_sequences
from comanda.llm.quality_rules import passing_documents
from comanda.llm.site_lines import drop_site_lines
from comanda.sources.snapshots import materialize

log = logging.getLogger(__name__)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their source's boilerplate lines, and none that had no other words."""
    return drop_site_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    # Stored, so that Spark knows its size when it picks the join.
    return docs.join(materialize(others, "near_duplicates"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of small sources repeated to reach their share of all words."""
    return mix_to_targets(docs, domain_col="source")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences for training."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, and log how many rows each takes and gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = docs.count()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus", name.replace(" ", "_"))
        before, rows = rows, docs.count()
        log.info("%s: %d rows in, %d out", name, before, rows)
    return docs
