"""Report jobs over the orders and state-history tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import failure_paths as FP
from ..operators import history as H
from ..operators import insights as D
from ..operators import kpis as K
from ..operators import percentiles as P
from ..operators import reports as R
from ..sources import snapshots as X
from ..sources.sinks import append_new, write_version
from ..sources.tables import load

# The export time of the dataset: the instant reports treat as "now".
EXPORT_TIME = dt.datetime(2025, 12, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
ESTIMATE_FROM = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
FLAGSHIP_STORE = "LOCAL-001"


def orders_per_store(spark: SparkSession, root: str) -> DataFrame:
    return R.orders_per_store(load(spark, root, "pedidos"))


def revenue_per_store(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_per_store(load(spark, root, "pedidos"))


def orders_of_store(spark: SparkSession, root: str) -> DataFrame:
    return R.orders_of_store(load(spark, root, "pedidos"), FLAGSHIP_STORE)


def order_durations(spark: SparkSession, root: str) -> DataFrame:
    return R.order_durations(load(spark, root, "historial_estados"), load(spark, root, "pedidos"))


def duration_per_store(spark: SparkSession, root: str) -> DataFrame:
    return R.duration_per_store(load(spark, root, "historial_estados"), load(spark, root, "pedidos"))


def state_durations(spark: SparkSession, root: str) -> DataFrame:
    return R.state_durations(load(spark, root, "historial_estados"))


def store_state_durations(spark: SparkSession, root: str) -> DataFrame:
    return R.store_state_durations(
        load(spark, root, "historial_estados"), load(spark, root, "pedidos")
    )


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.store_summary(load(spark, root, "locales"), load(spark, root, "pedidos"))


def store_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return R.store_scorecard(
        load(spark, root, "locales"),
        load(spark, root, "pedidos"),
        load(spark, root, "historial_estados"),
    )


def order_kpis(spark: SparkSession, root: str) -> DataFrame:
    return K.order_kpis(load(spark, root, "pedidos"))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return K.status_distribution(load(spark, root, "pedidos"))


def operational_rates(spark: SparkSession, root: str) -> DataFrame:
    return K.operational_rates(load(spark, root, "pedidos"))


def completed_spans(spark: SparkSession, root: str) -> DataFrame:
    return H.completed_spans(load(spark, root, "historial_estados"))


def first_state(spark: SparkSession, root: str) -> DataFrame:
    return H.first_state(load(spark, root, "historial_estados"))


def last_state(spark: SparkSession, root: str) -> DataFrame:
    return H.last_state(load(spark, root, "historial_estados"))


def current_state(spark: SparkSession, root: str) -> DataFrame:
    return H.current_state(load(spark, root, "historial_estados"))


def history_with_store(spark: SparkSession, root: str) -> DataFrame:
    return H.history_with_store(load(spark, root, "historial_estados"), load(spark, root, "pedidos"))


def close_intervals(spark: SparkSession, root: str) -> DataFrame:
    return H.close_intervals(load(spark, root, "historial_estados"))


def intervals_from_durations(spark: SparkSession, root: str) -> DataFrame:
    """Loader history re-laid end to end from each order's creation time."""
    steps = H.loader_steps(load(spark, root, "historial_estados"))
    return H.intervals_from_durations(steps, load(spark, root, "pedidos"))


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return H.retry_outcomes(load(spark, root, "historial_estados"))


def timed_out_orders(spark: SparkSession, root: str) -> DataFrame:
    return H.timed_out_orders(load(spark, root, "historial_estados"), EXPORT_TIME)


def _job_dir(spark: SparkSession, job: str, root: str) -> str:
    return f"{X.shared_dir(spark)}/comanda/jobs/{job}/{X.safe_name(root)}"


def order_status_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every stored order's estado from its history and write the
    updated orders table as a new version; returns the per-order changes."""
    orders = load(spark, root, "pedidos")
    refreshed = X.materialize(
        H.order_status_refresh(orders, load(spark, root, "historial_estados")), "comanda", "runs"
    )
    updated = (
        orders.dropDuplicates(["local_id", "pedido_id"])
        .drop("estado")
        .join(refreshed.select("local_id", "pedido_id", "estado"), ["local_id", "pedido_id"])
        .select(*orders.columns)
    )
    write_version(updated, _job_dir(spark, "order_status_refresh", root), "pedidos")
    return refreshed


def work_queue_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Derive the queue messages and append new ones to the outbox,
    partitioned by queue; returns the messages."""
    messages = X.materialize(H.work_queue_outbox(load(spark, root, "historial_estados")), "comanda", "runs")
    keys = ["queue", "order_id", "action", "ts"]
    append_new(messages, f"{_job_dir(spark, 'work_queue_outbox', root)}/mensajes", keys, partition_by=["queue"])
    return messages


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Derive notifications and append new ones to the outbox table."""
    notes = X.materialize(
        H.notification_outbox(load(spark, root, "historial_estados"), load(spark, root, "pedidos")),
        "comanda",
        "runs",
    )
    append_new(notes, f"{_job_dir(spark, 'notification_outbox', root)}/notificaciones", ["pedido_id", "tipo"])
    return notes


def staff_performance(spark: SparkSession, root: str) -> DataFrame:
    return D.staff_performance(
        load(spark, root, "empleados"), load(spark, root, "historial_estados"), load(spark, root, "pedidos")
    )


def kitchen_peak_load(spark: SparkSession, root: str) -> DataFrame:
    return D.kitchen_peak_load(load(spark, root, "historial_estados"), load(spark, root, "pedidos"))


def delivery_time_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Estimates for the last month's orders from those completed before it."""
    return D.delivery_time_estimate(load(spark, root, "historial_estados"), load(spark, root, "pedidos"), ESTIMATE_FROM)


def duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and slowest times per state, by store and day, by store and
    overall. The daily summaries are stored first; all rows come from them."""
    summaries = P.daily_summaries(load(spark, root, "historial_estados"), load(spark, root, "pedidos"))
    base = f"{X.shared_dir(spark)}/comanda/summaries/{X.safe_name(root)}"
    return P.percentiles(spark.read.parquet(write_version(summaries, base, "duraciones")))


def paths_to_failure(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of states that failed orders share, and how often they fail."""
    return FP.paths_to_failure(load(spark, root, "historial_estados"))
