"""Hard negatives for contrastive training, by slots of scores.

An anchor's positives are the best rows of its own label. Each allows negatives
that score up to as high as it does, so the windows of one anchor overlap. The
positives' scores split the scale into slots that don't. Every task keeps only
the best few rows of each slot; what is left is merged from a positive's slot
downwards, which answers all its windows from one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.llm.words import runs
from comanda.sources.snapshots import materialize

#: Vectors that meet in one task hold about so many numbers on each side.
BLOCK_NUMBERS = 1 << 22
ANCHORS = 1024
STEP = 4096
LOW = np.iinfo(np.int64).min


def _first(keys: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of each key: highest score, then smallest id."""
    order = np.lexsort((ids, -score, keys))
    sorted_keys = keys[order]
    start = np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]) if len(order) else order
    return order[np.arange(len(order)) - np.repeat(start, np.diff(np.r_[start, len(order)])) < k]


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    size = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if size < 2.0**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _select(matrix: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` best allowed entries."""
    held = np.where(allowed, matrix, LOW)
    if matrix.shape[1] > k:
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k][:, None])
    row, column = np.nonzero(allowed)
    keep = _first(row, held[row, column], ids[column], k)
    return row[keep], column[keep]


def _search(scale: float, k: int, same_label: bool):
    """The ``k`` best rows of each anchor and slot, within one block of rows and anchors."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["block", "turn"]):
            group = group.combine_chunks()
            is_anchor = group.column("anchor").to_numpy(zero_copy_only=False)
            here, there = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
            if not len(here) or not len(there):
                continue
            ids, label = group.column("id").to_numpy(), group.column("label").to_numpy()
            v = group.column("v").combine_chunks()
            v = np.floor(v.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(v), -1) * scale)
            limits = group.column("limits").take(pa.array(here)).to_pylist()
            slots = max(1, *(len(x) for x in limits))
            upper = np.full((len(here), slots + 1), LOW)
            for i, x in enumerate(limits):
                upper[i, : len(x)] = x
            found = []
            for i in range(0, len(there), STEP):
                at = there[i : i + STEP]
                score = _scores(v[here], v[at])
                alike = label[here][:, None] == label[at][None]
                if same_label:
                    a, r = _select(score, alike & (ids[here][:, None] != ids[at][None]), ids[at], k)
                    found.append((a, np.zeros(len(a), np.int64), score[a, r], ids[at][r]))
                    continue
                for slot in range(slots):
                    a, r = _select(score, ~alike & (score <= upper[:, slot, None]) & (score > upper[:, slot + 1, None]), ids[at], k)
                    found.append((a, np.full(len(a), slot), score[a, r], ids[at][r]))
            a, slot, score, other = (np.concatenate(c) for c in zip(*found))
            keep = _first(a * slots + slot, score, other, k)
            yield pa.RecordBatch.from_pydict(
                {"anchor": ids[here][a[keep]], "slot": slot[keep], "score": score[keep], "other": other[keep]})

    return search


def hard_negatives(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *,
    anchors: str | Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0,
) -> DataFrame:
    """The hardest allowed negatives for the positives of every anchor.

    Rows that meet the condition ``anchors`` are the anchors; all rows are
    searched. Vectors are scaled and rounded down to whole numbers, and a score
    is their inner product. An anchor's positives are the ``positives`` other
    rows of its label that score highest. A positive's negatives are the first
    ``negatives`` rows of other labels that score no higher than it, and no less
    than ``least_percent`` of it. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; positives without negatives have
    no row. Rows without an id or label take no part, nor do vectors that are
    null, of another length than most, hold null or non-finite numbers, or are
    so large that a score could pass 64 bits. Of rows that repeat an id the
    smallest counts. Other columns are ignored.
    """
    number = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.aggregate("v", F.lit(0.0), lambda s, x: s + F.pow(F.abs(x.cast("double")) * scale + 1, F.lit(2.0))) < 2.0**62
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), F.col(label_col).cast("string").alias("label"),
        (F.expr(anchors) if isinstance(anchors, str) else anchors).alias("anchor"))
    rows = rows.where("id is not null and label is not null and v is not null").where(number & fits)
    # A label's hash stands for it in the tasks.
    rows = rows.groupBy("id").agg(F.min(F.struct("v", F.xxhash64("label").alias("label"), F.coalesce("anchor", F.lit(False)).alias("anchor"))).alias("r"))
    rows = materialize(rows.select("id", "r.*"), "negatives", "rows")
    sizes = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).orderBy(
        F.desc("rows"), "n").limit(1).collect()
    size, n, n_anchors = sizes[0] if sizes else (0, 0, 0)
    rows = rows.where((F.size("v") == size) & (F.size("v") > 0))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks, turns = max(cores, -(-n * size // BLOCK_NUMBERS)), max(1, -(-n_anchors // ANCHORS))

    def search(wanted: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Best ``k`` rows by anchor and slot; each anchor meets every row in just one task."""
        part = lambda count, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count).cast("long"))
        every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
        columns = ["id", "v", "label", "anchor", "limits", "block", "turn"]
        searched = rows.withColumn("anchor", F.lit(False)).withColumn("limits", F.lit(None).cast("array<long>"))
        dealt = searched.withColumn("block", part(blocks, 1)).withColumn("turn", every(turns)).select(columns).unionByName(
            wanted.withColumn("turn", part(turns, 2)).withColumn("block", every(blocks)).select(columns))
        found = dealt.repartition("block", "turn").sortWithinPartitions("block", "turn").mapInArrow(
            _search(scale, k, same_label), "anchor long, slot long, score long, other long")
        best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "other")
        return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")

    chosen = rows.where("anchor")
    near = materialize(search(chosen.withColumn("limits", F.array().cast("array<long>")), positives, True), "negatives", "positives")
    limits = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_set("score"), asc=False).alias("limits"))
    far = search(chosen.join(limits, "id"), negatives, False).select("anchor", "slot", F.col("score").alias("negative_score"), F.col("other").alias("negative_id"))
    wanted = near.join(limits.withColumnRenamed("id", "anchor"), "anchor").select(
        "anchor", F.col("other").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.array_position("limits", F.col("score")) - 1).alias("top"))
    wide = lambda c, percent: F.col(c).cast("decimal(20,0)") * percent
    order = Window.partitionBy("anchor", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    merged = wanted.join(far, "anchor").where("slot >= top").where(wide("negative_score", 100) >= wide("positive_score", least_percent))
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
