"""Queries over the tables an ingest stored give the answers of decoding the raw records directly."""

from __future__ import annotations

import re

import pytest

from tidemark.operators import analytics
from tidemark.plans.ingest import run_ingest, stored_log
from tidemark.plans.shop import ShopLog
from tidemark.plans.store import Store
from tidemark.sources import read_table

AS_OF = "2026-11-10T12:00:00Z"


@pytest.fixture(scope="module")
def logs(spark, sample_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    run_ingest(spark, read_table(spark, sample_dir, "cdc_messages"), store)
    decoded = ShopLog.from_dir(spark, sample_dir)
    return decoded, stored_log(spark, store, decoded.accounts, decoded.catalog)


def test_funnel_and_time_travel(logs):
    decoded, stored = logs
    for as_of in (None, AS_OF):
        assert sorted(analytics.order_funnel(stored.live_orders(as_of)).collect()) == sorted(
            analytics.order_funnel(decoded.live_orders(as_of)).collect())


def test_time_travel_prunes_months(logs):
    _, stored = logs
    plan = stored.live_orders(AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*yyyymm", plan)


def test_rollups_from_partials(logs):
    decoded, stored = logs
    assert sorted(stored.revenue_per_minute().collect()) == sorted(decoded.revenue_per_minute().collect())
    assert sorted(stored.payment_status_hourly().collect()) == sorted(decoded.payment_status_hourly().collect())
    assert sorted(stored.rollups_long(AS_OF).collect()) == sorted(decoded.rollups_long(AS_OF).collect())


def test_bursts_and_customers(logs):
    decoded, stored = logs
    assert sorted(analytics.failed_payment_bursts(stored.fact_payments(), stored.fact_orders()).collect()) == sorted(
        analytics.failed_payment_bursts(decoded.fact_payments(), decoded.fact_orders()).collect())
    assert sorted(stored.current_customers().collect()) == sorted(decoded.current_customers().collect())
