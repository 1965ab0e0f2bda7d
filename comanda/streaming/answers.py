"""Actions on the event bus matched with the state changes they caused.

Both sides are streams. Each keeps its rows as state, for either may come late,
so a match is found in whichever batch its second half arrives. Rows meet by
order and span of time, which spreads an order with very many visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.events import ROUTE_EVENTS_SQL

#: Longest time from an action to the state change that answers it.
WITHIN_SECONDS = 10


def _span(c: str):
    return F.floor(F.unix_micros(c) / F.lit(WITHIN_SECONDS * 1_000_000))


def possible_answers(actions: DataFrame, history: DataFrame) -> DataFrame:
    """Every visit that begins from an action's time up to ``WITHIN_SECONDS``
    later, in the same order. Works on streams as on tables."""
    asked = actions.select("event_id", "pedido_id", "ts", _span("ts").alias("_tramo"))
    # A visit can answer actions of its own span and of the one before.
    visits = history.select(
        F.col("pedido_id").alias("_pedido"), "estado_id", "estado", "hora_inicio",
        F.explode(F.array(_span("hora_inicio"), _span("hora_inicio") - 1)).alias("_en"))
    near = F.col("hora_inicio").between(F.col("ts"), F.col("ts") + F.expr(f"interval {WITHIN_SECONDS} seconds"))
    return asked.join(visits, (F.col("pedido_id") == F.col("_pedido")) & (F.col("_tramo") == F.col("_en")) & near).select(
        "event_id", "hora_inicio", "estado_id", "estado")


def answered_actions(actions: DataFrame, answers: DataFrame) -> DataFrame:
    """Each action with its earliest answer and the milliseconds until then;
    all NULL if nothing answers."""
    first = answers.groupBy("event_id").agg(F.min(F.struct("hora_inicio", "estado_id", "estado")).alias("_a"))
    late = F.floor((F.unix_micros("_a.hora_inicio") - F.unix_micros("ts")) / F.lit(1000)).cast("bigint")
    return actions.join(first, "event_id", "left").select(
        "event_id", "pedido_id", "ts", "detail_type", "_a.estado_id", "_a.estado", late.alias("demora_ms"))


ANSWERED_ACTIONS_SQL = f"""
WITH a AS (SELECT event_id, pedido_id, ts, detail_type FROM ({ROUTE_EVENTS_SQL}) WHERE route = 'callback'),
m AS (SELECT a.*, h.estado_id, h.estado, h.hora_inicio,
   row_number() OVER (PARTITION BY a.event_id ORDER BY h.hora_inicio NULLS LAST, h.estado_id) AS n
   FROM a LEFT JOIN historial_estados h ON h.pedido_id = a.pedido_id AND h.hora_inicio BETWEEN a.ts AND a.ts + INTERVAL 10 SECOND)
SELECT event_id, pedido_id, ts, detail_type, estado_id, estado,
  CAST(floor((epoch_us(hora_inicio) - epoch_us(ts)) / 1000) AS BIGINT) AS demora_ms
FROM m WHERE n = 1
"""
