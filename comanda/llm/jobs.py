"""Corpus jobs ``(spark, root) -> DataFrame`` over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.language_model import score_texts
from comanda.llm.line_quality import learn_quality, score_quality
from comanda.llm.main_text import page_texts
from comanda.llm.mixing import mix_to_targets
from comanda.llm.near_duplicates import near_duplicates
from comanda.llm.packing import pack_sequences
from comanda.llm.phrases import collocations
from comanda.llm.quality_rules import quality_verdicts
from comanda.llm.site_lines import drop_site_lines
from comanda.llm.toxicity import learn_toxicity, score_toxicity
from comanda.llm.vector_links import linked_vectors
from comanda.sources.snapshots import materialize


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, root, "documents"), shingle=3, percent=85)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return quality_verdicts(_table(spark, root, "documents"))


def documents_without_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages, and how many went."""
    return drop_site_lines(_table(spark, root, "documents"), dropped_col="lines_dropped")


def documents_mixed_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated so that small sources get a larger share of all words."""
    return mix_to_targets(_table(spark, root, "documents"), domain_col="source", rate_col="rate")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens in training sequences of at most 1024."""
    return pack_sequences(_table(spark, root, "documents"))


def _part(parts: int) -> Column:
    """The part of ``parts`` that a document belongs to, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def _labels(spark: SparkSession, root: str, label: str, parts: int, held_out: int) -> DataFrame:
    labels = _table(spark, root, "labels").where(_part(parts) != held_out).select("doc_id", F.col(label).alias("label"))
    return labels.where("label is not null")


def _labelled(spark: SparkSession, root: str, label: str, parts: int, held_out: int) -> DataFrame:
    return _table(spark, root, "documents").join(_labels(spark, root, label, parts, held_out), "doc_id").select("text", "label")


def _labelled_sample(spark: SparkSession, root: str, label: str, parts: int, held_out: int, max_rows: int) -> DataFrame:
    """Texts of at most about ``max_rows`` labels, picked by a hash of their id before any text is read."""
    labels = _labels(spark, root, label, parts, held_out)
    n = labels.count()
    if n > max_rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / n))
    texts = _table(spark, root, "documents").join(F.broadcast(labels), "doc_id").select("text", "label")
    return materialize(texts, "labelled_texts")


def _verdicts(scored: DataFrame, parts: int, held_out: int) -> DataFrame:
    return scored.select(
        "doc_id", (_part(parts) == held_out).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), *(c for c in scored.columns if c not in ("doc_id", "score")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    model = learn_toxicity(_labelled_sample(spark, root, "toxic", 3, 1, max_rows=30_000))
    return _verdicts(score_toxicity(_table(spark, root, "documents"), model), 3, 1)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its lines, learned from three quarters of the labels."""
    model = learn_quality(_labelled(spark, root, "quality", 4, 2))
    return _verdicts(score_quality(_table(spark, root, "documents"), model), 4, 2)


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, and what hangs together by them."""
    return linked_vectors(_table(spark, root, "embeddings"))


def document_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    return score_texts(_table(spark, root, "documents"), held_out="crc32(cast(doc_id as string)) % 7 = 2")


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, root, "documents"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return page_texts(_table(spark, root, "pages"))
