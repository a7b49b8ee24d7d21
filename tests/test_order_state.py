"""Orders and revenue kept by streams equal a scan of the whole input, however it is split, repeated or restarted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import decode, rollups
from tidemark.plans.ingest import ingest_batch
from tidemark.plans.shop import ShopLog
from tidemark.plans.store import Store
from tidemark.sources import read_table
from tidemark.specs import PAID_STATES, SHOP_TABLES
from tidemark.streaming import followers, order_state
from tidemark.streaming.ingest import run_until_caught_up


def scanned_revenue(spark, folder):
    counted = jobs.latest_state(spark, folder).filter(F.col("status").isin(*PAID_STATES))
    return counted.groupBy(F.date_trunc("minute", "created_at").alias("minute")).agg(
        F.count("*").alias("order_count"), F.sum("total_amount").cast("decimal(18,2)").alias("revenue"))


@pytest.mark.parametrize("which", ["sample", "odd"])
def test_orders_and_revenue_in_any_order_of_batches(spark, sample_dir, odd_dir, which, tmp_path):
    folder = sample_dir if which == "sample" else odd_dir
    raw = read_table(spark, folder, "cdc_messages").filter(F.col("topic") == "shop.public.orders")
    # Files by a hash of the position: newer versions often come first, and old ones after they were folded in.
    part = F.abs(F.hash("partition", "offset")) % 4
    for i in range(3):
        raw.filter(part == i).coalesce(1).write.parquet(f"{tmp_path}/land/{i}")
    store, source = Store(spark, f"{tmp_path}/store"), f"{tmp_path}/land/*/*.parquet"
    start = lambda: order_state.start_order_state(spark, source, store, f"{tmp_path}/ck", max_files_per_trigger=1, fold_every=2)
    start().awaitTermination()
    # After a restart the rest arrives, and some records once more.
    raw.filter(part == 3).coalesce(1).write.parquet(f"{tmp_path}/land/3")
    raw.filter(F.col("offset") % 3 == 0).coalesce(1).write.parquet(f"{tmp_path}/land/4")
    start().awaitTermination()
    assert sorted(order_state.orders_now(spark, store).collect()) == sorted(jobs.latest_state(spark, folder).collect())
    assert sorted(order_state.orders_now(spark, store, True).collect()) == sorted(jobs.latest_state(spark, folder, include_deleted=True).collect())
    want = sorted(scanned_revenue(spark, folder).collect())
    assert want and sorted(order_state.net_revenue(spark, store).collect()) == want
    # A retried batch changes nothing.
    last = store.next_batch_id() - 1
    schema = spark.createDataFrame([], order_state.KEPT).schema
    again = store.one_batch(order_state.VERSIONS, last, schema)
    order_state.apply_batch(store, spark.createDataFrame(again.collect(), schema), last, fold_every=2)
    assert sorted(order_state.net_revenue(spark, store).collect()) == want


def test_final_minutes_and_corrections(spark, sample_dir, tmp_path):
    raw = read_table(spark, sample_dir, "cdc_messages").filter(F.col("topic") == "shop.public.orders")
    delay = 600
    # What each minute should say, from the first receipt of each distinct change.
    log = ShopLog.from_dir(spark, sample_dir)
    counted = decode.decode_table(log.changes, SHOP_TABLES["orders"], F.col("received_at")).filter("status = 'paid' and is_deleted = 0")
    minute = F.date_trunc("minute", "created_at")
    late = F.unix_micros("received_at") >= (F.unix_seconds(minute) + 60 + delay) * 1_000_000
    want = sorted(counted.groupBy(minute, F.when(late, "correction").otherwise("final")).agg(
        F.count("*"), F.sum("total_amount").cast("decimal(18,2)")).collect())
    assert {r[1] for r in want} == {"final", "correction"}

    times = sorted(r[0] for r in raw.select(F.unix_micros("received_at")).collect())
    cut = times[len(times) // 2]
    for i, rows in enumerate([raw.filter(F.unix_micros("received_at") < cut), raw.filter(F.unix_micros("received_at") >= cut)]):
        rows.coalesce(1).write.parquet(f"{tmp_path}/land-{i}/part")
    follow, store = [followers.ClosedMinutesFollower(delay)], Store(spark, f"{tmp_path}/store")
    published = []
    for i in range(2):
        ingest_batch(spark, spark.read.parquet(f"{tmp_path}/land-{i}/part"), store, i)
        follow[0](spark, store, i)
        published.append(set(store.read_data(followers.FINAL_MINUTES).collect()))
    assert published[0] < published[1]
    assert sorted(followers.closed_minutes(spark, store).collect()) == want
    follow[0](spark, store, 1)  # as when a batch is retried
    assert sorted(followers.closed_minutes(spark, store).collect()) == want
    once = Store(spark, f"{tmp_path}/once")
    run_until_caught_up(spark, f"{tmp_path}/land-*/part/*.parquet", once, f"{tmp_path}/ck", followers=follow)
    assert sorted(followers.closed_minutes(spark, once).collect()) == want
    total = followers.closed_minutes(spark, once).groupBy("minute").agg(F.sum("order_count").alias("order_count"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
    assert sorted(total.collect()) == sorted(rollups.revenue_per_minute(log.fact_orders()).select("minute", "order_count", "revenue").collect())
