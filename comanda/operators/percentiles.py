"""Percentiles of visit lengths from stored summaries.

Each store, state and day has one small summary (a KLL sketch). Summaries can be
merged, so longer periods, all stores and later days need no visit read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .history import history_with_store

#: Size of a summary. Ranks are off by about 0.3 % of a row's visits; up to this many visits they are exact.
SIZE = 1000
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(history: DataFrame, orders: DataFrame) -> DataFrame:
    """``local_id``, ``estado``, ``dia`` (UTC, of the start), ``visitas`` and
    ``resumen``, a summary of their lengths in seconds. Only visits of known
    orders with both times count, and exact repeated rows count once."""
    visits = history_with_store(history, orders).where("hora_inicio is not null and hora_fin is not null")
    seconds = (F.unix_micros("hora_fin") - F.unix_micros("hora_inicio")) / F.lit(1e6)
    # Whole days since 1970, so the day is UTC in any session time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("hora_inicio") / F.lit(86_400_000_000)).cast("int"))
    return visits.groupBy("local_id", "estado", day.alias("dia")).agg(
        F.count(F.lit(1)).alias("visitas"), F.kll_sketch_agg_double(seconds, SIZE).alias("resumen"))


def percentiles(summaries: DataFrame) -> DataFrame:
    """Visits and percentiles per store, state and day, per store and state, and
    per state, from daily summaries alone. Columns that a row doesn't group by
    are NULL. Several summaries of one day, as late loads leave them, add up."""
    levels = [[F.col("local_id"), F.col("estado"), F.col("dia")], [F.col("local_id"), F.col("estado")], [F.col("estado")]]
    merged = summaries.groupingSets(levels, "local_id", "estado", "dia").agg(
        F.sum("visitas").alias("visitas"), F.kll_merge_agg_double("resumen", SIZE).alias("resumen"))
    return merged.select(
        "local_id", "estado", "dia", "visitas",
        *[F.kll_sketch_get_quantile_double("resumen", F.lit(share)).alias(name) for name, share in SHARES.items()])
