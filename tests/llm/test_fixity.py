"""Replica audits against a record-by-record comparison."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import comanda.llm.fixity as module
from comanda.llm.fixity import archive_records, audit_replicas, digest, with_offsets


def test_audit_finds_planted_damage(spark, monkeypatch):
    monkeypatch.setattr(module, "SPAN", 500)
    monkeypatch.setattr(module, "FANOUT", 3)
    rng = random.Random(2)
    records = [(a, i * 90, 90, rng.randbytes(9)) for a, n in (("x", 200), ("y", 40), ("z", 1)) for i in range(n)]
    # Damage is made for this test: changed, lost and added records.
    other = [(a, o, n, b"damaged" if o % 4410 == 0 and a == "x" else r) for a, o, n, r in records if (a, o) != ("y", 900)]
    other += [("y", 5000, 90, b"new"), ("w", 0, None, None)]
    kind = "archive string, offset long, length long, record binary"
    table = lambda rows: spark.createDataFrame(rows, kind).withColumn("digest", digest("record"))
    got = audit_replicas(table(records + [(None, 1, 1, b"")]), table(other)).collect()
    expected = {("x", o, "changed") for a, o, *_ in records if a == "x" and o % 4410 == 0}
    expected |= {("y", 900, "missing"), ("y", 5000, "extra"), ("w", 0, "extra")}
    assert {(r.archive, r.offset, r.problem) for r in got} == expected and len(got) == len(expected)
    none = table([])
    assert audit_replicas(none, none).collect() == []
    same = table(records)
    assert audit_replicas(same, same).collect() == []


def test_records_follow_each_other(spark):
    pages = spark.createDataFrame([(3, "u", "ñ"), (1, None, "b"), (2, "v", None)], "page_id long, url string, html string")
    rows = with_offsets(archive_records(pages, F.lit("a"))).orderBy("offset").collect()
    end = 0
    for r in rows:
        assert r.offset == end and r.length == len(r.record) and bytes(r.record).startswith(b"WARC/1.0\r\n")
        end += r.length
    assert b"Content-Length: 2\r\n\r\n\xc3\xb1\r\n\r\n" in bytes(rows[2].record)


def test_offsets_start_anew_in_each_archive(spark):
    rows = [(a, i, 10 + i % 7) for a, n in (("x", 300), ("y", 3)) for i in range(n)]
    got = {(r.archive, r.id): r.offset for r in with_offsets(spark.createDataFrame(rows, "archive string, id long, length long")).collect()}
    assert got == {(a, i): sum(10 + k % 7 for k in range(i)) for a, i, _ in rows}
