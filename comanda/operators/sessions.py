"""Visits of users to the API, found as sessions over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import bearer_token, normalize_email

#: A longer pause than this between two requests begins a new session.
PAUSE = "30 minutes"


def request_sessions(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """One row per session of each user: first and last request, how many there
    were, how many tried to place an order, and the last one's route.

    A token names its user even after it has expired; requests without a known
    token are left out. Sessions are first found within each day, so the days
    of a very busy user are counted by many tasks. What is then joined over
    midnight is at most 48 short rows per user and day.
    """
    users = tokens.select(F.col("token").alias("_token"), normalize_email("user_id").alias("usuario"))
    asked = requests.select("ts", "seq", "ruta", bearer_token("authorization").alias("_token")).where("_token <> ''")
    pause = F.expr(f"interval {PAUSE}")
    daily = asked.join(users, "_token").groupBy("usuario", F.to_date("ts").alias("_dia"), F.session_window("ts", PAUSE)).agg(
        F.min("ts").alias("inicio"), F.max("ts").alias("fin"), F.count(F.lit(1)).alias("peticiones"),
        F.count_if(F.col("ruta") == "pedido/create").alias("pedidos"), F.max(F.struct("ts", "seq", "ruta")).alias("_ultima"))
    user = Window.partitionBy("usuario").orderBy("inicio")
    goes_on = F.coalesce(F.col("inicio") <= F.lag("fin").over(user) + pause, F.lit(False))
    numbered = daily.withColumn("_nueva", (~goes_on).cast("int")).withColumn("_sesion", F.sum("_nueva").over(user))
    return numbered.groupBy("usuario", "_sesion").agg(
        F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), F.sum("peticiones").alias("peticiones"),
        F.sum("pedidos").alias("pedidos"), F.max("_ultima")["ruta"].alias("ultima_ruta")).drop("_sesion")


REQUEST_SESSIONS_SQL = r"""
WITH r AS (SELECT ts, seq, ruta,
   regexp_replace(regexp_replace("authorization", '^\s+|\s+$', '', 'g'), '^[Bb][Ee][Aa][Rr][Ee][Rr]\s*', '') AS token
   FROM peticiones),
u AS (SELECT lower(regexp_replace(user_id, '^\s+|\s+$', '', 'g')) AS usuario, ts, seq, ruta
   FROM r JOIN tokens USING (token) WHERE token <> ''),
g AS (SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true)::INT AS nueva
   FROM u WINDOW w AS (PARTITION BY usuario ORDER BY ts, seq)),
s AS (SELECT *, sum(nueva) OVER (PARTITION BY usuario ORDER BY ts, seq) AS sesion FROM g)
SELECT usuario, min(ts) AS inicio, max(ts) AS fin, count(*) AS peticiones,
  count(*) FILTER (ruta = 'pedido/create') AS pedidos, last(ruta ORDER BY ts, seq) AS ultima_ruta
FROM s GROUP BY usuario, sesion
"""
