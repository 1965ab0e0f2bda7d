"""Toxic passages as maximum-scoring segments of words.

Words get log-odds between toxic and clean texts, with a Dirichlet prior from
all texts, which leaves rare words near 0. So do the first letters of words, by
which inflected forms count together. One scan finds all maximal segments
of a text. How high segments score in clean text by chance follows an
extreme-value law, so a text's length is allowed for when its passages are
summed up to one figure.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.labels import bounded_sample, logistic, logistic_curve
from comanda.llm.words import hash_words, slices

PRIOR = 1000.0
#: Bytes of a word that stand for its stem.
STEM = 4
#: Standard errors that a word's log-odds must be above 0.
SURE = 3.0
#: Least log-odds of a toxic word: common words that differ a little say nothing.
CLEAR = 2.0
#: What every other word takes off a segment's score.
DRIFT = 0.1


class Model(NamedTuple):
    words: np.ndarray
    scores: np.ndarray
    rate: float
    scale: float
    slope: float
    offset: float


def segments(places: list[int], gains: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a text in linear time.

    ``places`` are the words with a gain; every other word costs ``DRIFT``.
    """
    found: list[tuple[int, int, float, float]] = []
    lower: list[int] = []  # for each segment, the last one before it that starts lower
    total, before = 0.0, -1
    for place, gain in zip(places, gains):
        total -= DRIFT * (place - before - 1)
        first, low, high = place, total, total + gain
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = lower[j]
            # Join with the segment that starts lower, unless it ends as high already.
            if j < 0 or found[j][3] >= high:
                break
            first, low, back = found[j][0], found[j][2], lower[j]
            del found[j:], lower[j:]
            j = back
        found.append((first, place, low, high))
        lower.append(j)
        total, before = total + gain, place
    return [(a, b, high - low) for a, b, low, high in found]


def _terms(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and of their stems, and the words' n+1 offsets by text."""
    words, bounds = hash_words(data, ends)
    return words, ~hash_words(data, ends, STEM)[0], bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's and stem's number of uses in toxic and in clean texts."""
    for batch in batches:
        for rows, data, ends in slices(batch, "text"):
            words, stems, bounds = _terms(data, ends)
            toxic = np.tile(np.repeat(rows.column("label").to_numpy(), np.diff(bounds)) > 0, 2)
            known, place = np.unique(np.concatenate([words, stems]), return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "word": known.view(np.int64), "toxic": np.bincount(place[toxic], minlength=len(known)),
                "clean": np.bincount(place[~toxic], minlength=len(known))})


def _gains(model: Model, terms: np.ndarray) -> np.ndarray:
    """Scores of terms, 0 for all that are not toxic."""
    if not len(model.words):
        return np.zeros(len(terms))
    at = np.minimum(np.searchsorted(model.words, terms), len(model.words) - 1)
    return np.where(model.words[at] == terms, model.scores[at], 0)


def evidence(
    model: Model, words: np.ndarray, stems: np.ndarray, bounds: np.ndarray,
) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """How unlikely each text's passages are in clean text (a negative log), and the significant passages."""
    gain = np.maximum(_gains(model, words), _gains(model, stems))
    hits = np.flatnonzero(gain)
    gains = gain[hits]
    cuts = np.searchsorted(hits, bounds)
    out, passages = np.zeros(len(bounds) - 1), []
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        found = segments((hits[a:b] - bounds[i]).tolist(), gains[a:b].tolist()) if b > a else []
        chance = np.log(max(1e-12, model.scale * (bounds[i + 1] - bounds[i])))
        found = [s for s in found if model.rate * s[2] > chance]
        passages.append(found)
        out[i] = sum(model.rate * s[2] - chance for s in found)
    return out, passages


def learn_toxicity(labelled: DataFrame, max_rows: int = 30_000) -> Model:
    """A model from at most about ``max_rows`` rows of ``labelled(text, label)``; label 1 is toxic."""
    rows = bounded_sample(labelled, max_rows)
    counts = rows.mapInArrow(_count, "word long, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sums = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
    toxic_all, clean_all = float(sums[0]), float(sums[1])
    prior = 0.5 + PRIOR * (F.col("toxic") + F.col("clean")) / (toxic_all + clean_all + 1)
    odds = lambda n, total: F.log((n + prior) / (total + PRIOR - n - prior))
    gain = odds(F.col("toxic"), toxic_all) - odds(F.col("clean"), clean_all)
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    # Words surely used more in toxic texts: few, as the sample is bounded.
    chosen = counts.where("toxic >= 3").select("word", "clean", gain.alias("gain"), error.alias("error")).where(
        F.col("gain") > F.greatest(F.lit(CLEAR), SURE * F.col("error"))).toPandas()
    words = chosen["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    scores, uses = chosen["gain"].to_numpy(float)[order], chosen["clean"].to_numpy(float)[order]
    # The rate at which scores in clean text thin out: the mean of exp(rate * score) is 1.
    share = (uses + 0.5) / (clean_all + 1)
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (share * np.exp(np.minimum(600, rate * scores))).sum() + max(0, 1 - share.sum()) * np.exp(-rate * DRIFT)
        low, high = (rate, high) if mean < 1 else (low, rate)
    model = Model(words[order], scores, max(low, 1e-3), 0.1, 1.0, 0.0)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"x": evidence(model, *_terms(data, ends))[0], "y": part.column("label").cast(pa.float64())})

    judged = rows.mapInArrow(judge, "x double, y double").toPandas()
    slope, offset = logistic_curve(np.log1p(judged["x"].to_numpy()), (judged["y"].to_numpy() > 0).astype(float))
    return model._replace(slope=slope, offset=offset)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text, with its passages.

    Returns a row for each row of ``docs``: ``id_col``, ``score`` (0 to 1) and
    ``passages`` (first word, last word and score of each significant one).
    Null, empty and blank texts have no passage and the score of clean text. Ids
    are passed on as they are; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            for part, data, ends in slices(batch, "text"):
                x, found = evidence(model, *_terms(data, ends))
                passages = pa.array([[{"first": a, "last": b, "score": s} for a, b, s in f] for f in found], kind)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(logistic(model.slope * np.log1p(x) + model.offset)), passages], ["id", "score", "passages"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "id long, score double, passages array<struct<first: long, last: long, score: double>>").withColumnRenamed("id", id_col)
