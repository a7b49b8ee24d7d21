"""The Spark jobs against the plain-Python model, on the sample tables and on the odd-row tables."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest

import brute
from tidemark import jobs

AS_OF = datetime(2026, 11, 17, 18, 0, tzinfo=timezone.utc)


def _utc(t):
    if t is None:
        return None
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)


@pytest.fixture(scope="module", params=["sample", "odd"])
def case(request, sample_dir, odd_dir):
    folder = sample_dir if request.param == "sample" else odd_dir
    return folder, brute.Model(folder)


def test_dead_letters_match(spark, case):
    folder, model = case
    got = {(r.topic, r.partition, r.offset): r.reason for r in jobs.cdc_dead_letter(spark, folder).collect()}
    assert got == model.dead


def test_parsed_records_match(spark, case):
    folder, model = case
    got = {(r.topic, r.partition, r.offset): (r.op, r.row_id) for r in jobs.cdc_parse_envelope(spark, folder).collect()}
    want = {k: (p["op"], p["row_id"]) for k, p in model.parsed.items()}
    assert got == want


def test_every_record_lands_once(spark, case):
    folder, model = case
    raw = jobs.cdc_source_raw(spark, folder).count()
    routed = sum(r.records for r in jobs.cdc_route_tables(spark, folder).collect())
    assert raw == routed == len(model.records)


def test_fact_orders_match(spark, case):
    folder, model = case
    got = sorted(
        (r.order_id, r._version, r.op, r.customer_id, r.status, r.total_amount, _utc(r.created_at), _utc(r.updated_at),
         r.is_deleted, _utc(r.event_time))
        for r in jobs.fact_orders(spark, folder).collect()
    )
    want = sorted(
        (r["order_id"], r["_version"], r["op"], r["customer_id"], r["status"], r["total_amount"], r["created_at"],
         r["updated_at"], r["is_deleted"], r["event_time"])
        for r in model.orders()
    )
    assert got == want


@pytest.mark.parametrize("include_deleted", [False, True])
def test_latest_state_matches(spark, case, include_deleted):
    folder, model = case
    got = {
        r.order_id: (r.status, r.total_amount, _utc(r.created_at), r._version, r.is_deleted)
        for r in jobs.latest_state(spark, folder, include_deleted=include_deleted).collect()
    }
    want = {
        k: (v["status"], v["total_amount"], v["created_at"], v["_version"], v["is_deleted"])
        for k, v in brute.latest(model.orders(), "order_id", brute.ORDER_DATA, include_deleted).items()
    }
    assert got == want


def test_order_funnel_matches(spark, case):
    folder, model = case
    got = {r.status: r.orders for r in jobs.order_funnel(spark, folder).collect()}
    counts = {}
    for v in brute.live_orders(model, AS_OF).values():
        counts[v["status"]] = counts.get(v["status"], 0) + 1
    assert got == counts
    assert sum(got.values()) == jobs.active_orders(spark, folder).first().latest_orders


def test_revenue_rollup_matches(spark, case):
    folder, model = case
    got = {_utc(r.minute): (r.order_count, r.revenue) for r in jobs.agg_revenue_per_minute(spark, folder).collect()}
    assert got == brute.revenue_per_minute(model)


def test_merge_of_partials_equals_rollup(spark, case):
    folder, _ = case
    merged = {r.minute: (r.order_count, r.revenue) for r in jobs.merge_rollup(spark, folder).collect()}
    whole = {r.minute: (r.order_count, r.revenue) for r in jobs.agg_revenue_per_minute(spark, folder).collect()}
    assert merged == whole


def test_stock_balance_matches_sequential_floor(spark, case):
    folder, _ = case
    catalog = brute.read_rows(f"{folder}/product_catalog.parquet")
    ledger = [r.asDict() for r in jobs.fact_inventory_events(spark, folder).collect()]
    want = brute.stock_balance(catalog, ledger)
    got = {r.event_id: r.stock_qty for r in jobs.stock_balance(spark, folder).collect()}
    assert got == want


def test_ingest_counts_equal_query_counts(spark, case):
    folder, _ = case
    counts = {r.target: r.rows for r in jobs.ingest_change_topics(spark, folder).collect()}
    assert counts["fact_orders"] == jobs.fact_orders(spark, folder).count()
    assert counts["order_status_history"] == counts["fact_orders"]
    assert counts["dead_letter"] == jobs.cdc_dead_letter(spark, folder).count()
    assert counts["agg_payment_status_hourly"] == jobs.agg_payment_status_hourly(spark, folder).count()
    assert counts["fact_inventory_events"] == jobs.fact_inventory_events(spark, folder).count()


def test_time_travel_at_the_end_equals_latest(spark, case):
    folder, _ = case
    end = datetime(2100, 1, 1, tzinfo=timezone.utc)
    assert sorted(jobs.state_as_of(spark, folder, t=end).collect()) == sorted(jobs.latest_state(spark, folder).collect())


def test_failed_payment_bursts_match(spark, case):
    folder, model = case
    pays = brute.latest(model.payments(), "payment_id", ("order_id", "status", "created_at"), include_deleted=True)
    orders = brute.latest(model.orders(), "order_id", brute.ORDER_DATA, include_deleted=True)
    per_customer = {}
    for p in pays.values():
        if p["status"] != "failed" or p["order_id"] not in orders:
            continue
        per_customer.setdefault(orders[p["order_id"]]["customer_id"], []).append(p["created_at"])
    want = {}
    for c, ts in per_customer.items():
        first, last = min(ts), max(ts)
        minutes = (last.replace(second=0, microsecond=0) - first.replace(second=0, microsecond=0)).total_seconds() // 60
        if len(ts) >= 5 and minutes <= 30:
            want[c] = len(ts)
    got = {r.customer_id: r.failed_payments for r in jobs.failed_payment_bursts(spark, folder, as_of="2100-01-01T00:00:00Z").collect()}
    assert got == want


def test_money_defaults(spark, case):
    folder, _ = case
    for r in jobs.fact_order_items(spark, folder).collect():
        assert r.revenue == Decimal(r.quantity) * r.unit_price


def test_open_order_demand_matches(spark, case):
    folder, model = case
    live = brute.live_orders(model, AS_OF)
    pending = {k for k, v in live.items() if v["status"] == "pending"}
    rows = jobs.fact_order_items(spark, folder).filter("event_time <= timestamp'2026-11-17 18:00:00'").collect()
    items = brute.latest([r.asDict() for r in rows], "order_item_id", ("order_id", "product_id", "quantity"))
    want = {}
    for it in items.values():
        if it["order_id"] in pending:
            want[it["product_id"]] = want.get(it["product_id"], 0) + it["quantity"]
    got = {r.product_id: r.units for r in jobs.open_order_demand(spark, folder).collect()}
    assert got == want
