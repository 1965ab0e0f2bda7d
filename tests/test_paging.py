"""Listings and pages: reference SQL, page edges and exact coverage."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from comanda.operators import paging as G
from comanda.operators import reports as R
from comanda.operators.ranking import global_position, next_within, position_within, running_within
from comanda.plans import paging as P

from .oracle import assert_same

CASES = [
    (P.orders_by_customer, G.ORDERS_BY_CUSTOMER_SQL),
    (P.order_feed, G.ORDER_FEED_SQL),
    (P.product_keyset_page, G.PRODUCT_KEYSET_PAGE_SQL),
    (P.page_totals, G.PAGE_TOTALS_SQL),
    (P.product_list_page, G.PRODUCT_LIST_PAGE_SQL),
    (P.employee_list_page, G.EMPLOYEE_LIST_PAGE_SQL),
    (P.duration_report_page, R.DURATION_REPORT_PAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
    if os.path.isdir(odd):
        assert_same(job(spark, odd), odd, sql)


def test_global_position_matches_sorted_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    got = global_position(df, [F.col("k")], parts=7).collect()
    assert sorted((r.k, r._pos) for r in got) == [(i, i) for i in range(5000)]


def test_position_within_hot_group(spark):
    # one group holds most rows; positions restart at 0 in every group
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 == 0, F.lit("b")).otherwise(F.lit("a")).alias("g"),
        F.col("id").alias("k"),
    )
    got = position_within(df, ["g"], ["k"], parts=5).collect()
    for g in ("a", "b"):
        ks = sorted(r.k for r in got if r.g == g)
        pos = {r.k: r._pos for r in got if r.g == g}
        assert [pos[k] for k in ks] == list(range(len(ks)))


def test_keyset_pages_cover_catalog_once(spark):
    rows = [("L1", f"p{i:03d}", "n", None, None, "c", 1, "u") for i in range(53)]
    df = spark.createDataFrame(
        rows,
        "local_id string, producto_id string, nombre string, precio decimal(18,2), descripcion string,"
        " categoria string, stock int, imagen_url string",
    )
    got = sorted((r.producto_id, r.pagina, r.next_cursor) for r in G.keyset_pages(df, "L1", 25).collect())
    assert len(got) == 53
    assert got[0] == ("p000", 1, "p024")
    assert got[30] == ("p030", 2, "p049")
    assert got[52] == ("p052", 3, None)


def test_report_page_edges(spark):
    empty = spark.createDataFrame([], "pedido_id string, tiempo_total_minutos bigint")
    page = G.paginate_report(empty, [F.desc("tiempo_total_minutos")], page=1, page_size=500)
    assert page.collect() == []
    with pytest.raises(ValueError):
        G.paginate_report(empty, [F.desc("tiempo_total_minutos")], page=0)


def test_order_feed_age_labels(spark):
    as_of = dt.datetime(2025, 12, 1)
    rows = [
        ("L", "a", as_of - dt.timedelta(seconds=59, microseconds=999), "procesando", None),
        ("L", "b", as_of - dt.timedelta(seconds=3599), "procesando", []),
        ("L", "c", as_of - dt.timedelta(hours=5, minutes=59), "procesando", [("x", 1)] * 5),
        ("L", "d", as_of - dt.timedelta(days=3, hours=1), "recibido", [("x", 1)]),
    ]
    df = spark.createDataFrame(
        [(*r[:3], None, None, None, r[3], r[2]) for r in rows] and
        [(r[0], r[1], None, r[4], None, None, r[3], r[2]) for r in rows],
        "local_id string, pedido_id string, correo string,"
        " productos array<struct<producto_id:string,cantidad:int>>, costo decimal(18,2),"
        " direccion string, estado string, created_at timestamp",
    )
    got = {r.pedido_id: (r.edad, r.lineas_restantes, len(r.primeras_lineas)) for r in G.order_feed(df, as_of).collect()}
    assert got == {
        "a": ("Hace un momento", 0, 0),
        "b": ("Hace 59 min", 0, 0),
        "c": ("Hace 5 hrs", 2, 3),
        "d": ("Hace 3 días", 0, 1),
    }


def test_next_and_running_within_hot_group(spark):
    # group "h" holds most rows, so its rows span several range partitions
    df = spark.range(0, 2000).select(
        F.when(F.col("id") % 7 == 0, F.lit("c")).otherwise(F.lit("h")).alias("g"),
        ((F.col("id") * 37) % 2000).alias("k"),
        (F.col("id") % 5).alias("v"),
    )
    rows = sorted((r.g, r.k, r.v) for r in df.collect())
    want_next, want_sum, want_max = {}, {}, {}
    for g in ("c", "h"):
        part = [r for r in rows if r[0] == g]
        total, best = 0, None
        for i, (_, k, v) in enumerate(part):
            want_next[(g, k)] = part[i + 1][1] if i + 1 < len(part) else None
            total += v
            best = v if best is None else max(best, v)
            want_sum[(g, k)], want_max[(g, k)] = total, best
    got = next_within(df, ["g"], ["k"], ["k"], parts=6).collect()
    assert {(r.g, r.k): r._next_k for r in got} == want_next
    ran = running_within(
        df, ["g"], ["k"], {"s": (F.col("v"), "sum"), "m": (F.col("v"), "max")}, parts=6
    ).collect()
    assert {(r.g, r.k): r.s for r in ran} == want_sum
    assert {(r.g, r.k): r.m for r in ran} == want_max
