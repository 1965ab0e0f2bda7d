"""Quality rules and site lines against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

from comanda.llm.quality_rules import passing_documents, quality_verdicts
from comanda.llm.site_lines import drop_site_lines

WORD = r"[^\x20\x09-\x0D]+"


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    w = re.findall(WORD, text)
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    often = Counter(windows)
    covered = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def sample() -> list[str | None]:
    """Texts made for this test: prose, symbols, repeats, white space of all kinds."""
    rng = random.Random(3)
    out: list[str | None] = [None, "", " \n\t", "one", "a " * 30, "a b c d e f g h " * 3, "\x0b x\x0cy\n\nx\nx \n", "é𝄞 ß|# " * 9]
    for _ in range(60):
        vocabulary = rng.choice([2, 5, 200])
        words = [rng.choice(["the", "w%d" % rng.randrange(vocabulary), "w%d" % rng.randrange(vocabulary)]) for _ in range(rng.randrange(5, 90))]
        out.append("".join(w + rng.choice(["  ", " ", " ", "\n", "\t", " * "]) for w in words))
    return out


def test_counts_and_base_verdict(spark):
    rows = [(i, t, "clash", True) for i, t in enumerate(sample())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, kept boolean")
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    for i, text, *_ in rows:
        r, expected = got[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)
    kept = passing_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert quality_verdicts(docs.limit(0)).collect() == []


def test_rules_tell_prose_from_junk(spark):
    prose = " ".join(f"the word{i} of text{i % 7}x{i}" for i in range(30))
    junk = [" ".join(f"w{i}###" for i in range(40)), " ".join(f"W{i}!!" for i in range(40)), " ".join(f"cell{i} |" for i in range(40))]
    docs = spark.createDataFrame([(0, prose), *((i + 1, t) for i, t in enumerate(junk))], "doc_id long, text string")
    assert [r.doc_id for r in quality_verdicts(docs).where("kept").collect()] == [0]


def test_site_lines(spark):
    rng = random.Random(4)
    rows: list[tuple] = []
    for i in range(120):
        own = [f"line {rng.randrange(40)}" for _ in range(rng.randrange(6))]
        rows.append((i, "\n".join(["menu", *own, rng.choice(["", " foot ", "foot"])]), rng.choice(["big", "big", "small", None]), 1))
    rows += [(200, None, "big", 1), (None, "menu", "big", 1), (201, "", "big", 1), (5, rows[5][1], rows[5][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, site int")
    pages = [(i, [x.strip() for x in t.split("\n")], s) for i, t, s, _ in rows if None not in (i, t, s)]
    total = Counter(s for *_, s in pages)
    on: dict[tuple, list[int]] = {}
    for i, lines, s in pages:
        for x in set(lines) - {""}:
            on.setdefault((s, x), []).append(i)
    common = {k: min(v) for k, v in on.items() if len(v) >= 3 and len(v) > 0.2 * total[k[0]]}

    def clean(i, text, site):
        if None in (i, text, site):
            return text
        return "\n".join(x for x in text.split("\n") if common.get((site, x.strip()), i) == i)

    got = drop_site_lines(docs, ratio=0.2)
    key = lambda r: tuple(str(x) for x in r)
    assert got.columns == docs.columns and common
    assert sorted(map(tuple, got.collect()), key=key) == sorted(((i, clean(i, t, s), s, n) for i, t, s, n in rows), key=key)
    assert drop_site_lines(docs.limit(0)).collect() == []
