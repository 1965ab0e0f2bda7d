"""Reports and history operators against their reference SQL at sf0.01 and on
the odd-rows copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from comanda.operators import history as H
from comanda.operators import kpis as K
from comanda.operators import reports as R
from comanda.plans import reports as P

from .oracle import assert_same

CASES = [
    (P.orders_per_store, R.ORDERS_PER_STORE_SQL),
    (P.revenue_per_store, R.REVENUE_PER_STORE_SQL),
    (P.orders_of_store, R.ORDERS_OF_STORE_SQL),
    (P.completed_spans, R.COMPLETED_SPANS_SQL),
    (P.order_durations, R.ORDER_DURATIONS_SQL),
    (P.duration_per_store, R.DURATION_PER_STORE_SQL),
    (P.state_durations, R.STATE_DURATIONS_SQL),
    (P.store_state_durations, R.STORE_STATE_DURATIONS_SQL),
    (P.store_summary, R.STORE_SUMMARY_SQL),
    (P.store_scorecard, R.STORE_SCORECARD_SQL),
    (P.order_kpis, K.ORDER_KPIS_SQL),
    (P.status_distribution, K.STATUS_DISTRIBUTION_SQL),
    (P.operational_rates, K.OPERATIONAL_RATES_SQL),
    (P.first_state, H.FIRST_STATE_SQL),
    (P.last_state, H.LAST_STATE_SQL),
    (P.current_state, H.CURRENT_STATE_SQL),
    (P.history_with_store, H.HISTORY_WITH_STORE_SQL),
    (P.close_intervals, H.CLOSE_INTERVALS_SQL),
    (P.intervals_from_durations, H.INTERVALS_FROM_DURATIONS_SQL),
    (P.retry_outcomes, H.RETRY_OUTCOMES_SQL),
    (P.timed_out_orders, H.TIMED_OUT_ORDERS_SQL),
    (P.order_status_refresh, H.ORDER_STATUS_REFRESH_SQL),
    (P.work_queue_outbox, H.WORK_QUEUE_OUTBOX_SQL),
    (P.notification_outbox, H.NOTIFICATION_OUTBOX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows dataset")
    assert_same(job(spark, odd), odd, sql)
