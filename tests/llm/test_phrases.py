"""Collocations against counting in plain Python."""

from __future__ import annotations

import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import comanda.llm.phrases as module
from comanda.llm.phrases import collocations, fold_arcs, unfold_arcs


def plain(rows, longest=3, least=10, top=2000):
    out = []
    count = {}
    for lang, text in rows:
        found = count.setdefault(lang or "und", Counter())
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in count.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in phrases.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if any(inside(q) and 100 * b >= 50 * a for q, b in phrases.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(out)


def texts():
    rng = np.random.default_rng(3)
    words = ["a", "B", "é", "ñandú", "of", "the", "x\x1fy", "zz", "#1", "A", "hot", "dog"]
    ends = [" ", " ", " ", " ", "\t", ", ", ". ", "\n", "; "]
    share = np.array([1, 1, 1, 1, 6, 8, 1, 1, 1, 1, 4, 4]) / 30
    rows = []
    for i in range(400):
        size = int(rng.integers(0, 60))
        text = "".join(w + e for w, e in zip(rng.choice(words, size, p=share), rng.choice(ends, size)))
        rows.append((["en", "fr", None][i % 3], text + "new york city, " * (i % 3)))
    return rows + [("de", None), ("de", ""), ("de", " .,"), ("en", "of the " * 20_000), ("en", "of the " * 20_000)]


def test_phrases_match_plain_counts(spark, monkeypatch):
    docs = spark.createDataFrame([(lang, text, 1, 2) for lang, text in texts()], "lang string, text string, n int, path int").repartition(5)
    want = [r for r in plain(texts()) if r[0] != "de"]
    assert sorted(tuple(r) for r in collocations(docs).collect()) == want
    # Many small automata, longer phrases and few places in the result.
    monkeypatch.setattr(module, "CHUNK_WORDS", 500)
    want = [r for r in plain(texts(), longest=4, least=3, top=7) if r[0] != "de"]
    assert sorted(tuple(r) for r in collocations(docs, longest=4, least=3, top=7).collect()) == want


def test_scores_of_huge_counts_are_exact(spark):
    got = spark.sql("""select cast(3000000007 as decimal(15,0)) * cast(3000000007 as decimal(15,0)) * cast(1000000 as decimal(7,0))
        div (cast(3000000019 as decimal(15,0)) * cast(99999999999 as decimal(15,0))) as s""").first().s
    assert got == 10**6 * 3000000007**2 // (3000000019 * 99999999999)


def test_automata_give_back_their_sequences():
    rng = np.random.default_rng(1)
    paths = np.unique(rng.integers(0, 5, (60, 4)).astype(np.uint64), axis=0)
    labels, fans, _ = fold_arcs(paths, np.ones(len(paths)))
    assert (unfold_arcs(labels, fans) == paths).all()
    assert sum(map(len, labels)) < paths.size


def test_no_texts(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).collect() == []


def test_frequent_sequences_reach_the_driver_as_bits(spark):
    counted = spark.range(100_000).select(F.lit("es").alias("lang"), F.array(F.xxhash64("id"), F.col("id")).alias("path"))
    tracemalloc.start()
    try:
        bits = module._frequent_bits(counted, 2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8 * bits.nbytes + (1 << 20)
    rows = counted.limit(1000).collect()
    cells = module._cells(np.full(len(rows), zlib.crc32(b"es"), np.uint32), np.array([r.path for r in rows], np.int64).view(np.uint64), 8 * len(bits))
    assert (bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).all()
    assert 90_000 < np.unpackbits(bits).sum() <= 100_000
