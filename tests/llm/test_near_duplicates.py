"""Near duplicates and their helpers against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from comanda.llm.components import components
from comanda.llm.near_duplicates import near_duplicates
from comanda.llm.words import hash_words, slices


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def shingles(text: str | None, size: int) -> frozenset:
    w = words(text)
    return frozenset(tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


def reachable(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def texts() -> list[str | None]:
    """Random texts made for this test, with copies, near copies and odd rows."""
    rng = random.Random(5)
    out: list[str | None] = [None, "", " \n\t ", "a", "A", "a b", "É b c", "é b c", "x" * 300, "X" * 300, "a\x0bb\x1fc d e f"]
    for _ in range(12):
        base = [rng.choice("abcdefghijklmnop") + str(rng.randrange(50)) for _ in range(rng.choice([8, 60, 400]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 20)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(9))
            out.append(" ".join(copy))
    return out


def test_words_match_the_pattern():
    rows = texts()
    batch = pa.RecordBatch.from_pydict({"text": pa.array(rows, pa.string())}).slice(1)
    seen: dict[str, int] = {}
    at = 1
    for part, data, ends in slices(batch, "text"):
        hashes, bounds = hash_words(data, ends)
        for i in range(part.num_rows):
            expected = words(rows[at])
            got = hashes[bounds[i] : bounds[i + 1]].tolist()
            assert len(got) == len(expected)
            for w, h in zip(expected, got):
                assert seen.setdefault(w, h) == h
            at += 1
    assert len(set(seen.values())) == len(seen) and at == len(rows)


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    links += [tuple(p) for p in (200 + rng.integers(0, 60, (40, 2))).tolist()]
    expected = reachable(links, sorted({n for link in links for n in link}))
    got = {r.id: r.component for r in components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: c for n, c in expected.items() if n in linked}


def check_groups(spark, rows, shingle, percent):
    sets = {i: shingles(t, shingle) for i, t in enumerate(rows)}
    links = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = reachable(links, list(sets))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], "doc_id long, text string, component string, id int")
    got = near_duplicates(docs, shingle=shingle, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    assert len(got) == len(rows)


def test_groups_match_all_pairs(spark):
    check_groups(spark, texts(), 3, 85)
    check_groups(spark, texts(), 5, 80)


def test_blocks_of_a_large_family(spark, monkeypatch):
    import comanda.llm.near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_SHINGLES", 500)
    check_groups(spark, texts(), 3, 85)


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, None, True), (1, 1, True), (2, 1, False), (2, 1, False)]
    assert near_duplicates(docs.limit(0)).collect() == []
