"""Requests with extreme values, tables saved as folders, and shared managers' profiles."""

from __future__ import annotations

import datetime as dt
import json

from comanda.operators.changes import image_location
from comanda.operators.paging import product_list_page
from comanda.plans import streams
from comanda.sources.snapshots import safe_name
from comanda.sources.tables import SCHEMAS, load

NOW = dt.datetime(2025, 9, 1, 12)


def requests(spark, route, bodies):
    rows = [(f"p{i}", i, NOW, route, "t", json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["peticiones"])


def test_huge_page_is_empty(spark, sf001):
    pages = requests(spark, "productos/list", [{"local_id": "LOCAL-001", "page": p, "size": 10} for p in (0, 2**63 - 5, 2**62)])
    assert {r.peticion_id for r in product_list_page(pages, load(spark, sf001, "productos")).collect()} <= {"p0"}


def test_image_key_ends_before_the_query(spark):
    urls = spark.createDataFrame([("https://b.s3.us-east-1.amazonaws.com/a/b.png?v=2#x",)], "u string")
    assert urls.select(image_location(urls.u).alias("x")).first().x.clave == "a/b.png"


def test_stream_reads_a_folder_like_a_file(spark, sf001, scratch_dir):
    for name in ("historial_estados", "pedidos", "eventos"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.event_routing_stream, streams.order_status_stream):
        whole, parts = (sorted(map(str, job(spark, root).collect())) for root in (sf001, scratch_dir))
        assert whole == parts and whole
    # A file that arrives later is picked up.
    before = streams.event_routing_stream(spark, scratch_dir).count()
    late = spark.read.parquet(f"{sf001}/eventos.parquet").limit(1).selectExpr("* except (event_id)", "'late' as event_id")
    late.select(*SCHEMAS["eventos"].names).write.mode("append").parquet(f"{scratch_dir}/eventos.parquet")
    assert streams.event_routing_stream(spark, scratch_dir).count() == before + 1
    assert safe_name("/a/data") != safe_name("/b/data/")
