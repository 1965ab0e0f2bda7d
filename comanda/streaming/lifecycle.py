"""Order lifecycles tracked incrementally from the event stream.

Orders are dealt to a fixed number of buckets by a hash of their id, and each
bucket's events are handed to ``applyInPandasWithState`` together, as a call for
each order would cost more than working through its few events.
Each order's state buffers its events until the event-time watermark passes
them, then applies them in ``(ts, create first, event_id)`` order with the
same transition table as the batch replay.  An order is due at the earlier of
its next buffered event and its state's deadline, and its bucket's event-time
timer is set to the first order that is due, so timeouts fire even when no
more events come.  After a terminal state a short-lived tombstone keeps late
callbacks from reopening it.  Events behind the watermark are dropped by
Spark; the batch replay is the repair path, and ``late_arrivals`` lists them.

The per-order state is small and bounded: the current step, counters, the
ids of consumed events (at most the useful callbacks) and the buffer of
events not yet behind the watermark.  A bucket's states are compressed.
"""

from __future__ import annotations

import json
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.states import RETRY_ACTOR, TERMINAL_STATES
from ..operators.events import REJECTED, route_rows
from ..operators.lifecycle import (
    DEFAULT_MAX_RETRIES,
    DEFAULT_TIMEOUT_S,
    FAILED,
    REJECTION_MARKERS,
    START_STATE,
    SYSTEM_ACTOR,
    TRANSITIONS,
)

# The state function runs in Python workers; shipping this module by value
# means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = (
    "pedido_id string, seq int, estado_id string, estado string, hora_inicio timestamp, empleado string,"
    " local_id string, retry_count int, causa string, event_id string, marcador boolean"
)
STATE_SCHEMA = "orders binary"
#: Groups of orders that share a state; a checkpoint is only valid for the number it began with.
BUCKETS = 1024
EVENT_COLUMNS = ["pedido_id", "ts", "event_id", "kind", "status", "actor", "local_id"]


def lifecycle_events(events: DataFrame, lateness: str) -> DataFrame:
    """Starts and callbacks of the raw stream with an event-time watermark
    (set on every row, noise included, so heartbeats move it forward)."""
    routed = route_rows(events.withWatermark("ts", lateness))
    return routed.where(F.col("route").isin("start", "callback")).select(
        "pedido_id",
        "ts",
        "event_id",
        F.when(F.col("route") == "start", 0).otherwise(1).alias("kind"),
        "status",
        F.col("empleado_id").alias("actor"),
        "local_id",
    )


class _Run:
    """One order's run: the same rules as the batch fold, one event at a time."""

    def __init__(self, pedido_id: str, saved: list | None, timeout_s: int, max_retries: int, out: list[tuple]):
        self.pedido_id = pedido_id
        self.timeout_us = timeout_s * 1_000_000
        self.max_retries = max_retries
        if saved:
            (self.started, self.local_id, self.estado, self.entered, self.retries, self.done,
             self.seq, consumed, self.pending) = saved
            self.consumed = set(consumed)
        else:
            self.started, self.local_id, self.estado, self.entered = False, None, None, 0
            self.retries, self.done, self.seq = 0, False, 0
            self.consumed, self.pending = set(), []
        self.known = self.consumed.union(p[2] for p in self.pending)
        self.out = out

    def add(self, event: tuple) -> None:
        """Buffer an event ``(ts, kind, event_id, status, actor, local_id)`` unless it is known."""
        if event[2] not in self.known:
            self.known.add(event[2])
            self.pending.append(event)

    def _emit(self, estado, at_us, actor, causa=None, event_id=None, marker=False) -> None:
        self.seq += 1
        self.out.append((
            self.pedido_id, self.seq, f"{self.seq:04d}", estado, at_us, actor, self.local_id, self.retries, causa, event_id, marker,
        ))

    def _fail_by_timeout(self) -> None:
        self._emit(FAILED, self.entered + self.timeout_us, SYSTEM_ACTOR, "timeout")
        self.estado, self.done = FAILED, True

    def _apply(self, ts, kind, event_id, status, actor, local_id) -> None:
        if self.done:
            return
        if kind == 0:
            if not self.started:
                self.started, self.local_id, self.estado, self.entered = True, local_id, START_STATE, ts
                self._emit(START_STATE, ts, SYSTEM_ACTOR, event_id=event_id)
            return
        if not self.started:
            return
        if ts > self.entered + self.timeout_us:
            self._fail_by_timeout()
            return
        self.consumed.add(event_id)
        marker = REJECTION_MARKERS.get(self.estado)
        if status == REJECTED and marker is not None:
            self.retries += 1
            self._emit(marker, ts, RETRY_ACTOR, event_id=event_id, marker=True)
            if self.retries > self.max_retries:
                self._emit(FAILED, ts, SYSTEM_ACTOR, "rejections", event_id=event_id)
                self.estado, self.done = FAILED, True
            else:
                self._emit(self.estado, ts, actor, event_id=event_id)
                self.entered = ts
            return
        self.estado = TRANSITIONS[self.estado]
        self.entered = ts
        self._emit(self.estado, ts, actor, event_id=event_id)
        self.done = self.estado in TERMINAL_STATES

    def advance(self, watermark_us: int) -> None:
        ready = sorted((p for p in self.pending if p[0] <= watermark_us), key=lambda p: (p[0], p[1], p[2]))
        self.pending = [p for p in self.pending if p[0] > watermark_us]
        for p in ready:
            self._apply(*p)
        if self.started and not self.done and watermark_us > self.entered + self.timeout_us:
            self._fail_by_timeout()

    def next_timer_us(self) -> int | None:
        times = [p[0] for p in self.pending]
        if self.started and not self.done:
            times.append(self.entered + self.timeout_us)
        return min(times) if times else None

    def saved(self) -> list:
        return [
            self.started, self.local_id, self.estado, self.entered, self.retries, self.done,
            self.seq, sorted(self.consumed), self.pending,
        ]


def _events(pdf: pd.DataFrame) -> Iterator[tuple]:
    """``(pedido_id, event)`` of each row, times in microseconds."""
    times = pdf["ts"].to_numpy("datetime64[us]").astype(np.int64).tolist()
    rest = (pdf[c].tolist() for c in ("kind", "event_id", "status", "actor", "local_id"))
    return zip(pdf["pedido_id"].tolist(), zip(times, *rest))


def _history(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in OUTPUT_SCHEMA.split(",")])
    out["hora_inicio"] = (out["hora_inicio"].to_numpy(np.int64) * 1000).astype("datetime64[ns]")
    return out


def track_orders(timeout_s: int = DEFAULT_TIMEOUT_S, max_retries: int = DEFAULT_MAX_RETRIES, tombstone_s: int = 3600):
    """The state function for ``applyInPandasWithState``, for a bucket of orders."""

    def track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Of each order: when it is due, in milliseconds, and its run.
        orders = {k: (due, saved) for k, due, saved in json.loads(zlib.decompress(state.get[0]))} if state.exists else {}
        wm_ms = state.getCurrentWatermarkMs()
        out: list[tuple] = []
        runs: dict[str, _Run] = {}

        def run_of(pedido_id: str) -> _Run:
            if pedido_id not in runs:
                runs[pedido_id] = _Run(pedido_id, orders[pedido_id][1] if pedido_id in orders else None, timeout_s, max_retries, out)
            return runs[pedido_id]

        for pdf in batches:
            for pedido_id, event in _events(pdf):
                run_of(pedido_id).add(event)
        timed_out = {k for k, (due, _) in orders.items() if due < wm_ms and k not in runs}
        for pedido_id in timed_out:
            run_of(pedido_id)
        for pedido_id, run in runs.items():
            run.advance(wm_ms * 1000)
            timer = run.next_timer_us()
            # Callbacks of an order that never started leave nothing to remember.
            if timer is None and (not run.started or (run.done and pedido_id in timed_out)):
                orders.pop(pedido_id, None)
            else:
                if timer is None:
                    timer = run.entered + tombstone_s * 1_000_000
                orders[pedido_id] = (max(timer // 1000, wm_ms + 1), run.saved())
        if orders:
            state.update((zlib.compress(json.dumps([(k, *v) for k, v in orders.items()]).encode(), 1),))
            state.setTimeoutTimestamp(max(min(due for due, _ in orders.values()), wm_ms + 1))
        elif state.exists:
            state.remove()
        if out:
            yield _history(out)

    return track


def lifecycle_stream(events: DataFrame, lateness: str = "10 minutes", timeout_s: int = DEFAULT_TIMEOUT_S, max_retries: int = DEFAULT_MAX_RETRIES):
    """The stream writer appending history rows as orders move; start it
    with a sink, a checkpoint location and a trigger."""
    bucket = F.pmod(F.xxhash64("pedido_id"), F.lit(BUCKETS))
    rows = lifecycle_events(events, lateness).withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        track_orders(timeout_s, max_retries),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return rows.writeStream.outputMode("append")
