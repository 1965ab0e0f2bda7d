"""Text quality by a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own features, those of the lines next
to it, and its neighbours' labels. A text's quality is the mean chance that its
lines are good, weighted by their length.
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

_KINDS = np.zeros((256, 6), np.float32)
for _k, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b"#*$%&|<>{}[]\\^~_=+", b"!?", b".,;:'\"()-")):
    _KINDS[list(_bytes), _k] = 1
STEPS = 300


class Model(NamedTuple):
    """``weights`` of features for good against bad, ``keep``: gain of equal neighbours, and the final curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    keep: float
    slope: float
    offset: float


def line_features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the lines' n+1 offsets by text."""
    inner = np.flatnonzero(data == 10) + 1
    begins = np.union1d(inner[inner < len(data)], ends[:-1][np.diff(ends) > 0])
    bounds = np.searchsorted(begins, ends)
    length = np.diff(begins, append=len(data)).astype(float)
    if not len(begins):
        return np.zeros((0, 33)), length, bounds
    kinds = np.stack([np.add.reduceat(_KINDS[:, k][data], begins) for k in range(6)], axis=1) / length[:, None]
    words, at = hash_words(data, np.append(begins, len(data)))
    n = np.diff(at).astype(float)
    same = np.zeros(len(words) + 1)
    if len(words) > 1:
        again = words[1:] == words[:-1]
        inside = np.ones(len(again), bool)
        inside[at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(words))] - 1] = False
        same[2:] = np.cumsum(again & inside)
    repeats = (same[at[1:]] - same[np.minimum(at[:-1] + 1, at[1:])]) / np.maximum(n, 1)
    own = np.column_stack([kinds, repeats, np.log1p(length), np.log1p(n), length / np.maximum(n, 1) > 15, n < 3])
    first, last = np.zeros(len(own), bool), np.zeros(len(own), bool)
    full = np.diff(bounds) > 0
    first[bounds[:-1][full]] = True
    last[bounds[1:][full] - 1] = True
    # At a text's ends the line stands for its missing neighbour.
    before = np.where(first[:, None], own, np.roll(own, 1, axis=0))
    after = np.where(last[:, None], own, np.roll(own, -1, axis=0))
    return np.column_stack([own, before, after]), length, bounds


def marginals(good: np.ndarray, keep: float, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each line is good, and that it has its predecessor's label (0 for first lines).

    ``good`` is a line's score for good against bad. Forward and backward sums
    run line by line over all texts at once.
    """
    n = np.diff(bounds)
    order = np.argsort(-n, kind="stable")
    starts, sizes = bounds[:-1][order], n[order]
    ahead, back = np.zeros(len(good)), np.zeros(len(good))
    # Both messages are kept as the log-odds of good.
    passed = lambda x: np.logaddexp(keep + x, 0) - np.logaddexp(x, keep)
    active = [int(np.searchsorted(-sizes, -t, "left")) for t in range(int(sizes[0]) + 1)] if len(sizes) else []
    for t in range(1, len(active) - 1):
        i = starts[: int(np.searchsorted(-sizes, -t, "left"))] + t
        ahead[i] = passed(ahead[i - 1] + good[i - 1])
    for t in range(len(active) - 2, 0, -1):
        i = starts[: int(np.searchsorted(-sizes, -t, "left"))] + t
        back[i - 1] = passed(back[i] + good[i])
    chance = logistic(ahead + good + back)
    left, right = np.roll(ahead + good, 1), good + back
    equal = np.logaddexp(left + right, 0) + keep
    pair = logistic(equal - np.logaddexp(left, right))
    pair[bounds[:-1][n > 0]] = 0
    return chance, pair


def _fit(x: np.ndarray, y: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, float]:
    """The likeliest weights for lines labelled ``y``, by gradient ascent with momentum."""
    w, keep = np.zeros(x.shape[1]), 0.0
    speed, n = np.zeros(len(w) + 1), max(1, len(y))
    agree = np.append(False, y[1:] == y[:-1])
    agree[bounds[:-1][np.diff(bounds) > 0]] = False
    for _ in range(STEPS):
        chance, pair = marginals(x @ w, keep, bounds)
        slope = np.append(x.T @ (y - chance), agree.sum() - pair.sum()) / n - 1e-4 * np.append(w, keep)
        speed = 0.9 * speed + slope
        w, keep = w + 0.1 * speed[:-1], min(2.0, keep + 0.1 * speed[-1])
    return w, float(keep)


def _quality(chance: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean chance by length; a text without lines counts as half good."""
    total = lambda v: np.diff(np.append(0, np.cumsum(v))[bounds])
    weight = total(length)
    return np.where(weight > 0, total(chance * length) / np.maximum(weight, 1), 0.5)


def learn_quality(labelled: DataFrame, max_rows: int = 4_000) -> Model:
    """A model from at most about ``max_rows`` rows of ``labelled(text, label)``; label 1 is good.

    Lines have no labels of their own, so each is taken to be like its text.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in slices(batch, "text"):
                x, length, bounds = line_features(data, ends)
                for i, label in enumerate(part.column("label").to_pylist()):
                    a, b = bounds[i], bounds[i + 1]
                    if b > a:
                        yield pa.RecordBatch.from_pydict({"x": [x[a:b].astype(np.float32).tobytes()], "length": [length[a:b].tobytes()], "label": [int(label > 0)]})

    rows = bounded_sample(labelled, max_rows).mapInArrow(read, "x binary, length binary, label long").collect()
    if not rows:
        return Model(np.zeros(33), np.ones(33), np.zeros(33), 0.0, 1.0, 0.0)
    x = np.concatenate([np.frombuffer(r.x, np.float32).reshape(-1, 33) for r in rows]).astype(float)
    length = np.concatenate([np.frombuffer(r.length) for r in rows])
    bounds = np.cumsum([0] + [len(r.length) // 8 for r in rows])
    label = np.array([r.label for r in rows], float)
    mean, scale = x.mean(0), x.std(0) + 1e-3
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w, keep = _fit(z, np.repeat(label, np.diff(bounds)), bounds)
    quality = _quality(marginals(z @ w, keep, bounds)[0], length, bounds)
    slope, offset = logistic_curve(quality, label)
    return Model(mean, scale, w, keep, slope, offset)


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every whole text and of its lines.

    Returns a row for each row of ``docs``: ``id_col``, ``score`` (0 to 1) and
    ``good_lines`` (the chance of each line to be good). Null and empty texts
    have no lines and a middling score. Ids are passed on as they are; other
    columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in slices(batch, "text"):
                x, length, bounds = line_features(data, ends)
                bias = model.weights[33] if len(model.weights) > 33 else 0.0
                chance, _ = marginals((x - model.mean) / model.scale @ model.weights[:33] + bias, model.keep, bounds)
                total = logistic(model.slope * _quality(chance, length, bounds) + model.offset)
                lines = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(chance.astype(np.float32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(total), lines], ["id", "score", "good_lines"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "id long, score double, good_lines array<float>").withColumnRenamed("id", id_col)
