"""Staff, kitchen, basket and stock figures, lookups and outboxes."""

from __future__ import annotations

import os

import pytest
from comanda.plans import catalog, lifecycle, reports, storage
from comanda.sources.tables import load

from .oracle import normalize


def test_estimates_beat_the_overall_mean(spark, sf001):
    rows = reports.delivery_time_estimate(spark, sf001).collect()
    past = [r.tiempo_total_minutos for r in reports.order_durations(spark, sf001).where("fin < timestamp'2025-11-01'").collect()]
    mean = sum(past) / len(past)
    error = sum(abs(r.minutos_reales - r.minutos_estimados) for r in rows)
    assert rows and error <= 0.5 * sum(abs(r.minutos_reales - mean) for r in rows)


def test_outbox_has_one_message_for_each_row_that_owes_one(spark, sf001):
    history = lifecycle.lifecycle_replay(spark, sf001).collect()
    want = {}
    for r in history:
        if r.empleado == "SYSTEM_RETRY":
            want[r.pedido_id, r.estado_id] = "COCINAR_RETRY" if r.estado == "procesando" else "DELIVERY_RETRY"
        elif r.seq == 1:
            want[r.pedido_id, r.estado_id] = "COCINAR"
        elif r.estado in ("pedido_en_camino", "recibido", "fallido"):
            want[r.pedido_id, r.estado_id] = {"pedido_en_camino": "DELIVERY", "recibido": "CorreoAgradecimiento", "fallido": "PedidoFallido"}[r.estado]
    got = lifecycle.lifecycle_outbox(spark, sf001).collect()
    assert {(r.pedido_id, r.estado_id): r.accion for r in got} == want and len(got) == len(want)


def test_refresh_equals_the_live_reports(spark, sf001):
    want = [("pedidos_por_local", r.local_id, r.total_pedidos, None) for r in reports.orders_per_store(spark, sf001).collect()]
    want += [("ganancias_por_local", r.local_id, r.total_pedidos, r.ganancias_totales) for r in reports.revenue_per_store(spark, sf001).collect()]
    want += [("tiempo_pedido", r.local_id, r.total_pedidos, r.tiempo_promedio_minutos) for r in reports.duration_per_store(spark, sf001).collect()]
    want += [("promedio_por_estado", r.estado, r.total_pedidos, r.tiempo_promedio_minutos) for r in reports.state_durations(spark, sf001).collect()]
    for _ in range(2):
        assert normalize(storage.analytics_refresh(spark, sf001).collect()) == normalize(want)
    assert load(spark, sf001, "pedidos").count() == spark.table("comanda_export.pedidos").count()
