"""Linked vectors against all pairs."""

from __future__ import annotations

import numpy as np

import comanda.llm.vector_links as module
from comanda.llm.vector_links import linked_vectors


def check(spark, rows):
    x = {i: np.array(v, float) for i, v in rows if v is not None and len(v) == 16 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in x.items()}
    links = {i: [j for j in unit if j != i and unit[i] @ unit[j] >= 0.95] if i in unit else [] for i, _ in rows}
    root = {i: i for i, _ in rows}
    for _ in rows:
        for i, near in links.items():
            root[i] = min([root[i], *(root[j] for j in near)])
    docs = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, v int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(docs).collect()}
    assert got == {i: (len(links[i]), root[i], root[i] == i) for i, _ in rows}


def sample():
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 16))
    rows = [c + rng.normal(size=16) * s for c in centers for s in rng.choice([0.05, 0.2, 0.4], 25)] + list(rng.normal(size=(150, 16)))
    rows = [(i, np.round(v, 3).tolist()) for i, v in enumerate(rows)]
    rows += [(1000 + i, rows[3][1]) for i in range(20)] + [(1100, [2 * v for v in rows[3][1]])]
    return rows + [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (2004, [1.0]), (2005, [])]


def test_links_match_all_pairs(spark, monkeypatch):
    check(spark, sample())
    monkeypatch.setattr(module, "BLOCK", 20)
    check(spark, sample())


def test_no_link_is_missed_if_few_dimensions_vary(spark):
    rng = np.random.default_rng(5)
    x = np.zeros((1500, 256))
    x[:, :4] = rng.normal(size=(1500, 4))
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    assert {r.vec_id: r.n_links for r in linked_vectors(docs).collect()} == dict(enumerate(links.tolist()))


def test_no_vectors(spark):
    rows = spark.createDataFrame([(1, None), (None, [1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in linked_vectors(rows).collect()] == [(1, 0, 1, True)]
    assert linked_vectors(rows.limit(0)).collect() == []


def test_shuffled_data_does_not_grow_with_the_number_of_lists(spark):
    x = np.random.default_rng(6).normal(size=(4000, 64)).astype(np.float32)
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        found = disk.getAllFiles()
        return {found.apply(i).getPath(): found.apply(i).length() for i in range(found.size())}

    before = files()
    assert linked_vectors(docs).count() == len(x)
    assert sum(size for path, size in files().items() if path not in before) < 10 * x.nbytes
