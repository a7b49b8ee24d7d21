"""A twelve-message change log with known answers.

The messages are made up for this test: four orders of three customers on one morning, with a
snapshot row, an update delivered twice, an update that arrives before its insert, a key-only
delete, a truncate event and a broken record.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import analytics, decode, rollups, state
from tidemark.plans.shop import ShopLog

AS_OF = "2024-02-01T10:10:00Z"
DAY = "2024-02-01T"


def _ms(hms: str) -> int:
    return int(datetime.fromisoformat(f"{DAY}{hms}+00:00").timestamp() * 1000)


def _image(order, customer, status, total, created):
    return {"id": order, "customer_id": customer, "status": status, "total_amount": total,
            "created_at": f"{DAY}{created}.000000Z", "updated_at": f"{DAY}{created}.000000Z"}


def _msg(op, lsn, at, image=None, before=None, wrapped=True):
    env = {"before": before, "after": image, "op": op, "ts_ms": _ms(at), "source": {"lsn": lsn, "table": "orders"}}
    return json.dumps({"payload": env} if wrapped else env)


MESSAGES = [
    _msg("r", 100, "10:00:00", _image(1, 1, "shipped", "89.00", "09:30:10")),
    _msg("c", 110, "10:00:05", _image(2, 2, "pending", "58.00", "10:00:05")),
    _msg("u", 120, "10:01:00", _image(2, 2, "paid", "58.00", "10:00:05"), wrapped=False),
    _msg("u", 120, "10:01:00", _image(2, 2, "paid", "58.00", "10:00:05"), wrapped=False),
    _msg("c", 130, "10:02:00", _image(3, 1, "pending", "239.00", "10:02:00")),
    _msg("u", 140, "10:03:00", _image(3, 1, "cancelled", "239.00", "10:02:00")),
    _msg("u", 150, "10:06:00", _image(2, 2, "shipped", "58.00", "10:00:05")),
    _msg("u", 170, "10:08:00", _image(4, 3, "paid", "119.00", "10:07:00")),
    _msg("c", 160, "10:07:00", _image(4, 3, "pending", "119.00", "10:07:00")),
    _msg("d", 180, "10:09:00", before={"id": 3, "customer_id": None, "status": None, "total_amount": None,
                                        "created_at": None, "updated_at": None}),
    json.dumps({"payload": {"op": "t", "ts_ms": _ms("10:09:30"), "source": {"lsn": 190}}}),
    "{oops",
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [("shop.public.orders", 0, i, None, m, datetime(2024, 2, 1, 10, 0, i, tzinfo=timezone.utc))
            for i, m in enumerate(MESSAGES)]
    raw = spark.createDataFrame(rows, "topic string, partition int, offset bigint, msg_key string, message string, received_at timestamp")
    return ShopLog(spark, raw=raw)


def test_decode(log):
    assert log.fact_orders().count() == 9
    dead = log.dead_letter.collect()
    assert [(r.offset, r.reason) for r in dead] == [(11, "corrupt_json")]
    assert log.envelopes.filter(F.col("outcome") == "skipped").count() == 1


def test_latest_and_time_travel(log):
    live = {r.order_id: r.status for r in state.latest_orders(log.fact_orders()).collect()}
    assert live == {1: "shipped", 2: "shipped", 4: "paid"}
    every = {r.order_id: (r.status, r.is_deleted) for r in state.latest_orders(log.fact_orders(), True).collect()}
    assert every[3] == ("cancelled", 1)
    past = {r.order_id: r.status for r in log.live_orders("2024-02-01T10:05:00Z").collect()}
    assert past == {1: "shipped", 2: "paid", 3: "cancelled"}


def test_revenue_rollup(log):
    got = sorted((r.minute.strftime("%H:%M"), r.order_count, r.revenue) for r in rollups.revenue_per_minute(log.fact_orders()).collect())
    assert got == [("10:00", 1, Decimal("58.00")), ("10:07", 1, Decimal("119.00"))]


def test_dashboard_answers(log):
    live = log.live_orders(AS_OF)
    conv = analytics.order_conversion(live).first()
    assert (conv.paid_orders, conv.total_orders, conv.conversion_pct) == (1, 3, 33.33)
    cancel = analytics.cancel_rate_daily(log.fact_orders(AS_OF)).first()
    assert (cancel.cancelled, cancel.total, cancel.cancel_rate_pct) == (1, 4, 25.0)
    assert analytics.active_orders(live).first().latest_orders == 3
    windows = {r.window: (r.orders, r.revenue) for r in analytics.multi_window_metrics(live, AS_OF).collect()}
    assert windows == {"5 minutes": (1, Decimal("119.00")), "15 minutes": (2, Decimal("177.00")),
                       "1 hour": (3, Decimal("266.00"))}
    cmp = analytics.unique_customers_compare(log.fact_orders(AS_OF), AS_OF).first()
    assert (cmp.exact_unique_customers, cmp.total_order_events) == (3, 8)
    assert cmp.hll_unique_customers == 3 and cmp.combined_unique_customers == 3
    both = {r.source: (r.orders, r.revenue) for r in analytics.rollup_vs_fact(log.revenue_per_minute(AS_OF), live, AS_OF).collect()}
    assert both == {"pre_aggregated_table": (2, Decimal("177.00")), "fact_table_scan": (3, Decimal("266.00"))}


def test_encode_round_trip(spark, log):
    encoded = decode.encode_orders(log.fact_orders())
    raw = encoded.select(
        F.lit("shop.public.orders").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.lit(None).cast("string").alias("msg_key"),
        "message", F.current_timestamp().alias("received_at"),
    )
    again = ShopLog(spark, raw=raw).fact_orders()
    assert sorted(again.collect()) == sorted(log.fact_orders().collect())


def test_compaction_laws(log):
    full = log.fact_orders()
    once = state.compact(full, "order_id")
    assert sorted(state.compact(once, "order_id").collect()) == sorted(once.collect())
    for deleted in (False, True):
        assert sorted(state.latest_orders(once, deleted).collect()) == sorted(state.latest_orders(full, deleted).collect())
    early = full.filter(F.col("_version") <= 150)
    later = full.filter(F.col("_version") > 150)
    stepwise = state.compact(state.compact(early, "order_id").unionByName(later), "order_id")
    assert sorted(stepwise.collect()) == sorted(once.collect())


def test_order_of_arrival_does_not_matter(spark, log):
    shuffled = log.raw.orderBy(F.rand(7)).unionByName(log.raw.limit(5))
    other = ShopLog(spark, raw=shuffled)
    assert sorted(state.latest_orders(other.fact_orders(), True).collect()) == sorted(
        state.latest_orders(log.fact_orders(), True).collect())
