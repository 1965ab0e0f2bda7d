"""Streams equal their batch jobs however the input is split into files and
batches, including a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from comanda.operators import events as E
from comanda.operators import history as H
from comanda.operators import lifecycle as L
from comanda.sources.tables import SCHEMAS, load
from comanda.plans import streams as P
from comanda.streaming import answers as SA
from comanda.streaming import lifecycle as SL
from comanda.streaming import queue as SQ
from comanda.streaming import routing as SR
from comanda.streaming import status as SS
from comanda.streaming.common import run_until_idle, table_stream

from .oracle import assert_same, normalize
from .test_lifecycle import EV, T0, _events


def _write_in_chunks(df, order_col, folder, chunks):
    """Append the table to ``folder`` as ``chunks`` files in ``order_col`` order."""
    ranked = df.withColumn("_n", F.row_number().over(Window.orderBy(order_col, *df.columns[:1])))
    total = df.count()
    bounds = [round(total * i / chunks) for i in range(chunks + 1)]
    for lo, hi in zip(bounds, bounds[1:]):
        part = ranked.where((F.col("_n") > lo) & (F.col("_n") <= hi)).drop("_n")
        part.coalesce(1).write.mode("append").parquet(folder)


def test_routing_stream_equals_batch(spark, sf001, odd, scratch_dir):
    for name, root in (("a", sf001), ("b", odd)):  # odd rows redeliver events with another time
        if not os.path.isdir(root):
            continue
        events = load(spark, root, "eventos")
        src, sink, ck = (os.path.join(scratch_dir, name, p) for p in ("src", "routed", "ck"))
        _write_in_chunks(events.where(F.col("llegada") < "2025-09-01"), "llegada", src, 2)
        run_until_idle(SR.route_stream(table_stream(spark, src, SCHEMAS["eventos"], max_files=1), sink), ck)
        _write_in_chunks(events.where(F.col("llegada") >= "2025-09-01"), "llegada", src, 3)
        run_until_idle(SR.route_stream(table_stream(spark, src, SCHEMAS["eventos"], max_files=1), sink), ck)
        got = spark.read.parquet(sink).select(*[c for c in E.route_events(events).columns])
        assert normalize(got.collect()) == normalize(E.route_events(events).collect())
        assert {p.split("=")[0] for p in os.listdir(sink) if "=" in p} == {"route"}
        # A batch that is written again adds nothing.
        again = E.first_delivery(events.where(F.col("llegada") >= "2025-09-01")).limit(50)
        known = spark.read.parquet(sink).where("lote = 3").select("event_id")
        SR.routing_batch(sink)(again.join(known, "event_id", "left_semi"), 3)
        assert spark.read.parquet(sink).count() == got.count() == E.route_events(events).count()


def test_queue_stream_equals_batch(spark, sf001, odd, scratch_dir):
    for name, root in (("a", sf001), ("b", odd)):
        if not os.path.isdir(root):
            continue
        messages = load(spark, root, "mensajes_cola")
        src, log, bad, ck = (os.path.join(scratch_dir, name, p) for p in ("src", "log", "bad", "ck"))
        _write_in_chunks(messages.where(F.col("recibido") < "2025-09-15"), "recibido", src, 2)
        run_until_idle(SQ.queue_stream(table_stream(spark, src, SCHEMAS["mensajes_cola"], max_files=1), log, bad), ck)
        _write_in_chunks(messages.where(F.col("recibido") >= "2025-09-15"), "recibido", src, 2)
        run_until_idle(SQ.queue_stream(table_stream(spark, src, SCHEMAS["mensajes_cola"], max_files=1), log, bad), ck)
        got = SQ.logged_intervals(spark.read.parquet(log))
        assert normalize(got.collect()) == normalize(E.queue_state_log(messages).collect())
        reasons = {r.motivo for r in spark.read.parquet(bad).select("motivo").distinct().collect()}
        assert reasons <= {"unparseable", "blank"} and reasons


def test_status_stream_equals_batch(spark, sf001, scratch_dir):
    history = load(spark, sf001, "historial_estados")
    orders = load(spark, sf001, "pedidos")
    src = os.path.join(scratch_dir, "src")
    sink, ck = os.path.join(scratch_dir, "status"), os.path.join(scratch_dir, "ck")
    shuffled = history.withColumn("_r", F.rand(11))
    _write_in_chunks(shuffled.drop("_r").where(shuffled["_r"] < 0.5), "estado_id", src, 2)
    writer = SS.current_state_stream(table_stream(spark, src, SCHEMAS["historial_estados"], max_files=1))
    run_until_idle(writer.foreachBatch(SS.status_batch(sink)), ck)
    _write_in_chunks(shuffled.drop("_r").where(shuffled["_r"] >= 0.5), "estado_id", src, 2)
    writer = SS.current_state_stream(table_stream(spark, src, SCHEMAS["historial_estados"], max_files=1))
    run_until_idle(writer.foreachBatch(SS.status_batch(sink)), ck)
    got = SS.refreshed_orders(orders, spark.read.parquet(sink))
    assert normalize(got.collect()) == normalize(H.order_status_refresh(orders, history).collect())


def test_lifecycle_stream_equals_replay(spark, scratch_dir):
    rnd = random.Random(5)
    rows = []
    for k in range(40):
        t, cbs = 0, []
        for _ in range(rnd.randint(0, 11)):
            t += rnd.choice([30, 400, 899, 900, 901, 2000])
            cbs.append((rnd.choice("AAAR"), t))
        # orders start an hour apart so the stream sees many batches of time
        shift = dt.timedelta(hours=k)
        rows += [(r[0], r[1] + shift, *r[2:5], r[5] + shift) for r in _events(f"s{k}", cbs, prefix=f"s{k}-")]
    last = max(r[1] for r in rows)
    # a closing heartbeat moves the watermark past every deadline
    beat = last + dt.timedelta(hours=3)
    rows.append(("beat", beat, "fonda.manual", "Heartbeat", "{}", beat))
    rows.sort(key=lambda r: (r[5], r[0]))
    df = spark.createDataFrame(rows, EV)
    src = os.path.join(scratch_dir, "src")
    sink, ck = os.path.join(scratch_dir, "hist"), os.path.join(scratch_dir, "ck")
    half = len(rows) // 2
    _write_in_chunks(spark.createDataFrame(rows[:half], EV), "llegada", src, 3)
    writer = SL.lifecycle_stream(table_stream(spark, src, SCHEMAS["eventos"], max_files=1)).format("parquet")
    run_until_idle(writer.option("path", sink), ck)
    _write_in_chunks(spark.createDataFrame(rows[half:], EV), "llegada", src, 3)
    writer = SL.lifecycle_stream(table_stream(spark, src, SCHEMAS["eventos"], max_files=1)).format("parquet")
    run_until_idle(writer.option("path", sink), ck)
    got = L.close_replayed(spark.read.parquet(sink))
    want = L.replay_lifecycle(df, beat - dt.timedelta(minutes=10))
    cols = ["pedido_id", "seq", "estado", "hora_inicio", "hora_fin", "empleado", "retry_count", "causa"]
    assert normalize(got.select(*cols).collect()) == normalize(want.select(*cols).collect())
    assert T0 <= min(r.hora_inicio for r in got.collect())


def test_answered_actions_grow_with_their_tables(spark, sf001, odd, scratch_dir):
    for name, root in (("a", sf001), ("b", odd)):
        if not os.path.isdir(root):
            continue
        assert_same(P.answered_actions(spark, root), root, SA.ANSWERED_ACTIONS_SQL)
        # The tables arrive in parts, the history's first part before its actions; each run resumes the last one.
        parts, data = os.path.join(scratch_dir, name), {t: load(spark, root, t) for t in ("eventos", "historial_estados")}
        for t, c, at in (("historial_estados", "hora_inicio", "2025-10-01"), ("eventos", "llegada", "2025-09-01"), (None, None, None)):
            if t:
                data[t].where(F.col(c) < at).repartition(3).write.mode("append").parquet(f"{parts}/{t}.parquet")
                other = ({"eventos", "historial_estados"} - {t}).pop()
                if not os.path.isdir(f"{parts}/{other}.parquet"):
                    data[other].limit(0).write.parquet(f"{parts}/{other}.parquet")
            else:
                data["historial_estados"].where("hora_inicio >= '2025-10-01'").write.mode("append").parquet(f"{parts}/historial_estados.parquet")
                data["eventos"].where("llegada >= '2025-09-01'").write.mode("append").parquet(f"{parts}/eventos.parquet")
            P.answered_actions(spark, parts)
        got = P.answered_actions(spark, parts)
        assert_same(got, root, SA.ANSWERED_ACTIONS_SQL)
        assert got.where("estado_id is null").count() and got.where("estado_id is not null").count()


def test_lifecycle_state_is_shared_by_buckets_of_orders(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(SL, "BUCKETS", 8)
    rows = [r for k in range(200) for r in _events(f"b{k}", [("A", 60)], prefix=f"b{k}-")]
    src = os.path.join(scratch_dir, "src")
    spark.createDataFrame(rows, EV).write.parquet(src)
    writer = SL.lifecycle_stream(table_stream(spark, src, SCHEMAS["eventos"])).format("parquet").option("path", os.path.join(scratch_dir, "hist"))
    query = writer.option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start()
    query.awaitTermination()
    states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert 0 < max(states) <= 8
