"""Listing and paging jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import paging as G
from ..operators import reports as R
from ..sources.tables import load
from .reports import EXPORT_TIME, FLAGSHIP_STORE


def orders_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return G.orders_by_customer(load(spark, root, "pedidos"), k=3)


def order_feed(spark: SparkSession, root: str) -> DataFrame:
    return G.order_feed(load(spark, root, "pedidos"), EXPORT_TIME, estado=None)


def duration_report_page(spark: SparkSession, root: str) -> DataFrame:
    """Page 2 (up to 100 rows) of the flagship store's timing report."""
    rows = R.order_durations(
        load(spark, root, "historial_estados"), load(spark, root, "pedidos"), FLAGSHIP_STORE
    )
    page = G.paginate_report(
        rows, [F.desc("tiempo_total_minutos"), F.asc("pedido_id")], page=2, page_size=500
    )
    return page.select(
        "posicion", "pedido_id", "inicio", "fin", "tiempo_total_minutos", "tiempo_total_horas",
        "total_items", "total_pages", "has_next", "has_prev",
    )


def product_keyset_page(spark: SparkSession, root: str) -> DataFrame:
    return G.keyset_pages(load(spark, root, "productos"), FLAGSHIP_STORE, size=25)


def page_totals(spark: SparkSession, root: str) -> DataFrame:
    return G.page_totals(load(spark, root, "peticiones"), load(spark, root, "productos"))


def product_list_page(spark: SparkSession, root: str) -> DataFrame:
    return G.product_list_page(load(spark, root, "peticiones"), load(spark, root, "productos"))


def employee_list_page(spark: SparkSession, root: str) -> DataFrame:
    return G.employee_list_page(load(spark, root, "peticiones"), load(spark, root, "empleados"))
