"""Helpers for models learned from labelled texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` rows of ``labelled(text, label)``, picked by a hash of the text."""
    rows = labelled.where("text is not null and label is not null")
    n = rows.count()
    if n <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_rows / n))


def logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (never negative) and offset of the likeliest logistic curve, lightly held near 0."""
    if not len(x):
        return 1.0, 0.0
    center, scale = x.mean(), x.std() or 1.0
    z = np.stack([(x - center) / scale, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, z.T @ (y - p) - 0.01 * w)
        w += np.clip(step, -2, 2)
    slope = max(0.0, w[0]) / scale
    return float(slope), float(w[1] - slope * center)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))
