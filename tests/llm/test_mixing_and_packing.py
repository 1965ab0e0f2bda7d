"""Mixing to target shares, and packing as an exact round trip."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from comanda.llm.packing import TOKENIZER, fullest, pack_sequences, plan_sequences


def test_fullest_matches_all_subsets():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(4)}
        room = rng.randrange(1, 70)
        best = max(s for s in (sum(k * n for k, n in zip(counts, take))
                               for take in itertools.product(*(range(n + 1) for n in counts.values()))) if s <= room)
        used = fullest(counts, room)
        assert sum(k * n for k, n in used.items()) == best
        assert all(n <= counts[k] for k, n in used.items())


def test_plan_places_every_piece_once():
    rng = random.Random(3)
    counts = {k: rng.randrange(1, 50) for k in rng.sample(range(1, 101), 60)} | {100: 10_000}
    filled: dict[int, list[tuple[int, int]]] = {}
    for length, first, times, each, sequence, offset in plan_sequences(counts, 100):
        for i in range(times * each):
            filled.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert sum(len(v) for v in filled.values()) == sum(counts.values())
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 100
    assert len(filled) <= 1.01 * sum(k * n for k, n in counts.items()) / 100


def test_pieces_hold_the_tokenizer_ids(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    rng = random.Random(1)
    # Random strings made for this test, rich in white space and the special token.
    parts = ["the", "Word's", " ", "  ", "\n", " ", " ", "<|endoftext|>", "ñandú", "12", "...", "\t", "𝄞", " a", "\x1c", "\x85"]
    texts = [None, "", " ", "a", "a b", "x" * 5000, "un texto " * 900] + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "a b", 7)], "doc_id long, text string, length int")
    got = pack_sequences(docs).collect()
    ids = {i: np.array([*exact.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(texts)} | {None: np.array([*exact.encode("a b").ids, 0], "<u4")}
    seen: dict = {i: 0 for i in ids}
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        seen[r.doc_id] += r.length
    assert seen == {i: len(x) for i, x in ids.items()}
    ends: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert pack_sequences(docs.limit(0)).collect() == []
