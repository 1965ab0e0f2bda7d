"""Hard negatives against a search over all rows in plain Python."""

from __future__ import annotations

import math

import numpy as np

import comanda.llm.hard_negatives as module
from comanda.llm.hard_negatives import hard_negatives


def plain(rows, k=5):
    ok = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and len(v) == 6 and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v):
            ok[i] = min(ok.get(i, (v, label)), (v, label))
    score = lambda a, b: sum(math.floor(256 * float(x)) * math.floor(256 * float(y)) for x, y in zip(ok[a][0], ok[b][0]))
    out = []
    for a in ok:
        if a % 10:
            continue
        near = sorted((-score(a, b), b) for b in ok if b != a and ok[b][1] == ok[a][1])[:k]
        far = sorted((-score(a, b), b) for b in ok if ok[b][1] != ok[a][1])
        for p, b in near:
            allowed = [(s, c) for s, c in far if 80 * -p <= 100 * -s <= 100 * -p][:k]
            out += [(a, b, rank, c, -p, -s) for rank, (s, c) in enumerate(allowed, 1)]
    return sorted(out)


def sample():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(4, 6))
    rows = [(i, np.float32(base[i % 4] + rng.normal(size=6) * 0.3).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(60)]  # many ties
    rows += [rows[5], (rows[10][0], rows[11][1], rows[10][2])]  # a repeated row, and one id with two vectors
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6]
    return rows + [(2000 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (None, rows[0][1], 1), (3010, [0.0] * 6, 1)]


def test_negatives_match_a_full_search(spark, monkeypatch):
    vectors = spark.createDataFrame([(*r, 7, 8) for r in sample()], "vec_id long, embedding array<float>, label int, id int, block int")
    want = plain(sample())
    assert len(want) > 200
    get = lambda: sorted(tuple(r) for r in hard_negatives(vectors, anchors="vec_id % 10 = 0").collect())
    assert get() == want
    monkeypatch.setattr(module, "ANCHORS", 7)
    monkeypatch.setattr(module, "BLOCK_NUMBERS", 200)
    assert get() == want


def test_large_numbers_stay_exact(spark):
    rows = [(0, [3e6, 1.0], 1), (1, [3e6, 2.0], 1), (2, [3e6, 1.0], 2), (3, [3e6, 3.0], 2)]
    got = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), anchors="vec_id = 0").collect()
    big = (3 * 10**6 * 256) ** 2
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, big + 2 * 65536, big + 65536)]


def test_nothing_to_search(spark):
    rows = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(rows, anchors="true").collect() == []
    assert hard_negatives(rows.limit(0), anchors="true").collect() == []
