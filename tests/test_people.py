"""Accounts of one person against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import unicodedata

import pytest

from comanda.operators.people import same_person


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(rows) -> set:
    plain = {}
    for mail, name in rows:
        if name is not None:
            text = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
            plain[mail] = " ".join(text.split())
    found, mails = set(), sorted(plain)
    for i, a in enumerate(mails):
        for b in mails[i + 1:]:
            pa, pb = a.split("@")[0], b.split("@")[0]
            if abs(len(pa) - len(pb)) <= 1 and abs(len(plain[a]) - len(plain[b])) <= 2:
                e, n = edits(pa, pb), edits(plain[a], plain[b])
                if e <= 1 and n <= 2:
                    found.add((a, b, n, e))
    return found


def test_equals_all_pairs_on_made_up_people(spark):
    rng = random.Random(8)
    names = ["Ana Núñez", "ana  nunez ", "Ana Nuñes", "", "A", "Li", "José García", "Jose Garcia", "Joes Garcia", None]
    names += ["".join(rng.choice("aáb ") for _ in range(rng.randint(0, 9))) for _ in range(60)]
    mails = sorted({"".join(rng.choice("ab1") for _ in range(rng.randint(0, 4))) + f"@{rng.choice('xyz')}.com" for _ in range(250)})
    rows = [(m, rng.choice(names)) for m in mails] + [(f"info@{i}.com", rng.choice(names)) for i in range(80)]
    got = same_person(spark.createDataFrame(rows, "correo string, nombre string")).collect()
    want = all_pairs(rows)
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want
    assert same_person(spark.createDataFrame([], "correo string, nombre string")).collect() == []
