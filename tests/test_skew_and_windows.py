"""Hot keys are split, and dense windows, prices and customer sets agree with plain loops. All rows are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import analytics, quality, sales
from tidemark.operators.skew import heavy_keys, join_spread

T0 = datetime(2026, 11, 1, tzinfo=timezone.utc)


@pytest.fixture
def plain_joins(spark):
    """No broadcasts and no re-planning, so that tasks show how the keys were dealt."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def largest_share(df):
    counts = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_gives_the_plain_joins_rows(spark, how):
    rows = spark.createDataFrame([(i, [1, 2, 3, None][i % 4]) for i in range(40)], "id long, k long")
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d"), (None, "n")], "k long, name string")
    plain = sorted(map(repr, rows.join(parents, "k", how).collect()))
    for heavy in ([], [1], [1, 3, 9]):
        assert sorted(map(repr, join_spread(rows, parents, "k", how, heavy, 7).collect())) == plain


def test_heavy_keys_are_found_in_one_pass(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 5 == 0, None).otherwise(F.col("id")).alias("a"), F.col("id").alias("b"))
    assert heavy_keys(df, {"a": F.col("a"), "b": F.col("b")}, share=0.1) == {"a": [7], "b": []}
    assert heavy_keys(df.limit(0), {"a": F.col("a")}) == {"a": []}


def test_a_customer_with_half_the_orders_is_split(spark, plain_joins):
    orders = spark.range(20_000).select(
        "id", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("customer_id"), F.lit("paid").alias("status"),
        F.lit(1).cast("decimal(12,2)").alias("total_amount"), F.lit(T0).alias("created_at"))
    customers = spark.range(1, 20_000).select("id", F.lit("Made Up").alias("full_name"), F.lit("JP").alias("country"))
    empty = spark.createDataFrame([], "id long, order_id long, product_id long, quantity int, status string, method string")
    heavy = heavy_keys(orders, {"customer_id": F.col("customer_id")})
    assert heavy == {"customer_id": [1]}
    joined = lambda found: join_spread(orders, customers.withColumnRenamed("id", "customer_id"), "customer_id", "left", found)
    assert largest_share(joined([])) > 0.5
    assert largest_share(joined(heavy["customer_id"])) < 0.12
    rows = quality.CurrentRows(customers, customers, orders, empty, empty, empty, heavy)
    assert quality.order_wide_snapshot(rows).where("country = 'JP'").count() == 20_000
    missing = quality.orphan_rows(quality.CurrentRows(customers.where("id != 1"), customers, orders, empty, empty, empty, heavy))
    assert missing.count() == 10_001 and largest_share(missing) < 0.12


def test_densest_windows_against_a_loop(spark):
    rng, rows = random.Random(2), []
    for customer in range(12):
        # Customer 0 is a shared account with many payments.
        for _ in range(1500 if customer == 0 else rng.randrange(30)):
            rows.append((customer, T0 + timedelta(seconds=rng.randrange(86_400 if customer == 0 else 20_000) // 7 * 7)))
    df = spark.createDataFrame(rows, "customer_id long, created_at timestamp")
    for most in (0, 7, 30, 200):
        expected = {}
        for customer in {c for c, _ in rows}:
            times = sorted(t for c, t in rows if c == customer)
            minute = [int(t.timestamp()) // 60 for t in times]
            best = max(((len(own := [u for j, u in enumerate(times) if u >= t and minute[j] - minute[i] <= most]), -t.timestamp(), t, own[-1])
                        for i, t in enumerate(times)))
            if best[0] >= 3:
                expected[customer] = (best[0], best[2], best[3], len(times))
        found = {r[0]: (r[1], r[2].astimezone(timezone.utc), r[3].astimezone(timezone.utc), r[4]) for r in analytics.densest_windows(df, 3, most).collect()}
        assert found == expected


def test_every_burst_is_a_dense_window(spark, sample_dir):
    dense = {r.customer_id: r for r in jobs.densest_failure_windows(spark, sample_dir).collect()}
    for r in jobs.failed_payment_bursts(spark, sample_dir).collect():
        assert dense[r.customer_id].window_failures == dense[r.customer_id].failed_payments == r.failed_payments


def test_prices_at_sale_against_a_loop(spark):
    rng = random.Random(4)
    at = lambda: T0 + timedelta(hours=rng.randrange(100))
    prices = [(p, at(), v, Decimal(v)) for p in (1, 2) for v in rng.sample(range(1, 90), 12)]
    orders = [(o, rng.choice(["paid", "shipped", "pending"]), at()) for o in range(150)]
    items = [(o * 10, o, rng.choice([1, 1, 1, 2, 3]), Decimal("5.00")) for o, _, _ in orders]
    versions = spark.createDataFrame([(*r[:2], (r[2], r[1], 1, r[3])) for r in prices],
                                     "product_id long, since timestamp, version struct<version: long, since: timestamp, decoded: int, price: decimal(12,2)>")
    found = sales.prices_at_sale(
        spark.createDataFrame(items, "order_item_id long, order_id long, product_id long, unit_price decimal(12,2)"),
        spark.createDataFrame(orders, "order_id long, status string, created_at timestamp"), versions)
    expected = {}
    for (item, order, product, _), (_, status, sold) in zip(items, orders):
        if status != "pending":
            expected[item] = max(((v, price) for p, since, v, price in prices if p == product and since <= sold), default=(0, None))[1]
    assert {r.order_item_id: r.list_price for r in found.collect()} == expected


def test_customer_sets_of_two_days(spark, sample_dir):
    """Estimates stay within a twentieth of all customers of the two days, also for sets larger than a sketch."""
    ids = {0: range(0, 60_000), 1: range(30_000, 90_000), 3: range(59_990, 60_010)}
    log = None
    for day, own in ids.items():
        part = spark.range(own.start, own.stop).select(F.col("id").alias("customer_id"), F.lit(T0 + timedelta(days=day)).alias("created_at"), F.lit(0).alias("is_deleted"))
        log = part if log is None else log.unionByName(part)
    events = [({r.customer_id for r in log.where(F.to_date("created_at") == d).select("customer_id").collect()}, d) for d in
              [(T0 + timedelta(days=n)).date() for n in ids]]
    found = {(r.day_a, r.day_b): r for r in analytics.returning_and_lost(analytics.daily_customer_sets(log)).collect()}
    assert len(found) == 3
    for i, (a, day_a) in enumerate(events):
        for b, day_b in events[i + 1:]:
            r, allowed = found[day_a, day_b], max(2, 0.05 * len(a | b))
            for estimate, exact in ((r["returning"], a & b), (r["lost"], a - b), (r["gained"], b - a)):
                assert abs(estimate - len(exact)) <= allowed
    assert jobs.returning_and_lost_customers(spark, sample_dir).count() > 0


def test_first_fault_of_each_order(spark):
    paths = {1: "pending paid shipped delivered", 2: "paid", 3: "pending shipped paid", 4: "pending pending", 5: "pending paid pending",
             6: "pending PAID", 7: "pending cancelled paid"}
    rows = [(o, s, T0 + timedelta(hours=n), 100 - n, "c" if n == 0 else "u", 0) for o, path in paths.items() for n, s in enumerate(path.split())]
    rows += [(8, "shipped", T0, 1, "r", 0), (1, "pending", T0 + timedelta(days=1), 200, "d", 1)]
    log = spark.createDataFrame(rows, "order_id long, status string, event_time timestamp, _version long, op string, is_deleted int")
    found = {r.order_id: (r.step, r.fault, r.from_status) for r in quality.order_path_faults(log).collect()}
    assert found == {2: (1, "no_start", None), 3: (2, "skip", "pending"), 4: (2, "repeat", "pending"), 5: (3, "reverse", "paid"),
                     6: (2, "unknown", "pending"), 7: (3, "reverse", "cancelled")}
