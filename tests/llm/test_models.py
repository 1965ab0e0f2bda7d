"""Learned scores: held-out accuracy on made-up labels, and exact counts and probabilities."""

from __future__ import annotations

import time

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from comanda.llm.language_model import BUCKETS, ORDER, _code, _grams, build_trie, byte_costs, followers, score_texts
from comanda.llm.line_quality import learn_quality, marginals, score_quality
from comanda.llm.toxicity import DRIFT, learn_toxicity, score_toxicity, segments

ODD = [(9001, None), (9002, ""), (9003, " \n "), (None, "some words here")]


def test_segments_are_the_best_ones():
    rng = random.Random(8)
    for _ in range(200):
        places = sorted(rng.sample(range(60), 8))
        gains = [rng.choice([0.3, 1.0, 2.5]) for _ in places]
        line = [-DRIFT] * 60
        for p, g in zip(places, gains):
            line[p] = g
        best = max(sum(line[a : b + 1]) for a in range(60) for b in range(a, 60))
        found = segments(places, gains)
        assert math.isclose(max(s for *_, s in found), best)
        assert all(math.isclose(sum(line[a : b + 1]), s) for a, b, s in found)
        assert all(x[1] < y[0] for x, y in zip(found, found[1:]))


def test_toxic_texts_are_found(spark):
    rng = random.Random(1)
    # Insults are made up for this test.
    def text(toxic):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(30, 200))]
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "blarfo"]) + rng.choice(["", "s", "ed"]))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(500)]
    model = learn_toxicity(spark.createDataFrame([r[1:] for r in rows[:300]], "text string, label int"))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows[300:]] + ODD, "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.7) == bool(y) for i, _, y in rows[300:]) and len(got) == 204
    assert all(got[i] < 0.5 for i, _ in ODD)
    empty = learn_toxicity(spark.createDataFrame([], "text string, label int"))
    assert score_toxicity(docs, empty).count() == 204


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(2)
    bounds = np.array([0, 3, 3, 4, 9])
    good, keep = rng.normal(size=9), 0.7
    chance, _ = marginals(good, keep, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        total, sums = 0.0, np.zeros(b - a)
        for code in range(2 ** (b - a) if b > a else 0):
            y = np.array([code >> i & 1 for i in range(b - a)])
            weight = math.exp((good[a:b] * y).sum() + keep * (y[1:] == y[:-1]).sum())
            total, sums = total + weight, sums + weight * y
        assert b == a or np.allclose(chance[a:b], sums / total)


def test_bad_lines_are_found(spark):
    rng = random.Random(3)
    line = lambda good: " ".join((f"word{rng.randrange(90)}" if good else f"W{rng.randrange(90)}###") for _ in range(12))
    rows = [(i, "\n".join(line(i % 4 > 0) for _ in range(rng.randrange(1, 9))), int(i % 4 > 0)) for i in range(400)]
    model = learn_quality(spark.createDataFrame([r[1:] for r in rows[:250]], "text string, label int"))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows[250:]] + ODD, "doc_id long, text string")
    got = {r.doc_id: r for r in score_quality(docs, model).collect()}
    assert all((got[i].score >= 0.7) == bool(y) and len(got[i].good_lines) == t.count("\n") + 1 for i, t, y in rows[250:])
    assert len(got) == 154 and all(0 <= r.score <= 1 for r in got.values())
    assert score_quality(docs, learn_quality(spark.createDataFrame([], "text string, label int"))).count() == 154


def test_next_bytes_sum_to_one():
    words = pa.array([b"the", b"then", b"that", b"a"], pa.binary())
    codes, sizes = np.array([0, 1, 2, 3, 0, 0, 2, 3, 1]), np.array([4, 0, 5])
    grams, uses, _ = _grams(words, codes, sizes, np.ones(3, bool))
    assert uses.sum() == sum(len(words[c].as_py()) + 1 for c in codes) + 3
    trie = build_trie(*followers(grams, uses, range(ORDER + 1)))
    for context in (b"      ", b" then ", b"he tha", b"xxx th", b"xxxxxx", b"the a "):
        all_next = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert math.isclose((10 ** byte_costs(trie, all_next)).sum(), 1)


def test_grams_are_those_of_the_running_text():
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("abc", k=rng.choice([1, 1, 2, 3, 5, 6, 7, 12]))).encode() for _ in range(60)})
    texts = [[rng.randrange(len(words)) for _ in range(rng.choice([0, 1, 2, 3, 40]))] for _ in range(50)]
    train = np.array([i % 3 > 0 for i in range(50)])
    grams, uses, _ = _grams(pa.array(words, pa.binary()), np.array(sum(texts, [])), np.array([len(t) for t in texts]), train)
    expected = Counter()
    for text, learned in zip(texts, train):
        run = b" " * ORDER + b"".join(words[w] + b" " for w in text) + b" "
        for i in range(len(run) - ORDER):
            expected[int.from_bytes(run[i : i + ORDER + 1], "big")] += int(learned)
    assert len(grams) == len(expected) and dict(zip(grams.tolist(), uses.tolist())) == dict(expected)


def test_distinct_words_share_rows(spark):
    # Words made up for this test, each used once: a row for each would cost more than all the rest.
    rows = [(i, " ".join(f"w{i * 5000 + k}" for k in range(5000)), False) for i in range(4)]
    docs = spark.createDataFrame(rows, "id long, text string, held_out boolean").coalesce(1)
    coded = docs.mapInArrow(_code, "chunk long, kind long, number long, keys binary, uses long, id long, held_out boolean, words binary")
    assert all(r["count"] <= BUCKETS for r in coded.groupBy("chunk", "kind").count().collect() if r.kind != 3)


def test_neighbouring_words_count(spark):
    rng = random.Random(4)
    # Each word allows only few next ones.
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(40)]
    def text():
        at = [rng.randrange(40)]
        while len(at) < 40:
            at.append((at[-1] * 7 + rng.randrange(2)) % 40)
        return [words[i] for i in at]

    texts = [text() for _ in range(400)]
    shuffled = [rng.sample(t, len(t)) for t in texts[:50]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + shuffled)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, held_out="doc_id < 50 or doc_id >= 400").collect()}
    assert sum(got[i] for i in range(50)) > 0.8 * sum(got[400 + i] for i in range(50))


def test_rare_contexts_stay_in_large_texts(spark):
    # One word makes up nearly all of the text; the rare one is seen three times in over three million bytes.
    rows = [(i, "ab " * 100_000) for i in range(12)] + [(100 + i, "qxzjvk") for i in range(3)] + [(200, "qxzjvkw"), (201, "wkvjzxq")]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), held_out="doc_id >= 200").collect()}
    assert got[200] > got[201] + 5


def test_token_counts_and_scores(spark):
    rng = random.Random(5)
    stems = ["ka", "lo", "Mi", "né", "zu", "ta"]
    rows = [(i, " ".join("".join(rng.choices(stems, k=rng.randrange(1, 4))) for _ in range(rng.randrange(0, 60))) + rng.choice(["", " \n", "\t"])) for i in range(300)] + ODD
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string")
    held = lambda i: i is not None and i % 4 == 1
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), ""]
    uses = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    n, v = sum(uses.values()), len(uses)
    got = {r.doc_id: r for r in score_texts(docs, held_out="doc_id % 4 = 1").collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        r, w = got[i], tokens(t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(i), len(w), sum(uses[x] > 0 for x in w), n)
        assert math.isclose(r.base_score, sum(math.log10((uses[x] + 1) / (n + v + 1)) for x in w), rel_tol=1e-9)
        assert r.score < 0
    out = [got[i] for i, _ in rows if held(i)]
    assert sum(r.score for r in out) > sum(r.base_score for r in out) * 1.05
    assert score_texts(docs.limit(0)).collect() == []


def test_all_maximal_segments_match_their_definition():
    from comanda.llm.toxicity import DRIFT

    def best_first(scores, start):
        """The best run of words, then the same for what lies on either side of it."""
        sums = np.concatenate([[0], np.cumsum(scores)])
        runs = [(sums[b] - sums[a], a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not runs or max(runs)[0] <= 0:
            return []
        score, _, a, b = max(runs)
        return [*best_first(scores[:a], start), (start + a, start + b - 1, round(score, 6)), *best_first(scores[b:], start + b)]

    rng = np.random.default_rng(9)
    for _ in range(200):
        size = int(rng.integers(0, 40))
        places = np.flatnonzero(rng.random(size) < rng.choice([0.1, 0.5]))
        gains = rng.random(len(places)) * rng.choice([0.2, 3])
        scores = np.full(size, -DRIFT)
        scores[places] = gains
        got = [(a, b, round(s, 6)) for a, b, s in segments(places.tolist(), gains.tolist())]
        assert got == best_first(scores, 0)


def test_many_hits_take_linear_time():
    places = list(range(0, 4_000_000, 40))  # 100,000 hits, none of which reaches the next
    start = time.perf_counter()
    assert len(segments(places, [3.0] * len(places))) == len(places)
    assert time.perf_counter() - start < 1
