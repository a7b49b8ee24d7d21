"""Sales mart, erased customers and broker records on small made-up rows."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from tidemark import jobs
from tidemark.operators import sales, state
from tidemark.sources import read_table
from tidemark.sources.broker import from_broker, resume_group

WHEN = datetime(2026, 11, 2, tzinfo=timezone.utc)


def test_daily_mart_keeps_items_without_customer_or_product(spark):
    orders = spark.createDataFrame(
        [(1, 10, "paid", WHEN), (2, 99, "shipped", WHEN), (3, 10, "pending", WHEN)],
        "order_id long, customer_id long, status string, created_at timestamp")
    items = spark.createDataFrame(
        [(1, 5, 2, Decimal("4.00")), (1, 6, 1, Decimal("3.00")), (1, 7, 1, Decimal("1.00")), (2, 5, 1, Decimal("2.00")),
         (3, 5, 9, Decimal("9.00")), (4, 5, 9, Decimal("9.00"))],
        "order_id long, product_id long, quantity int, revenue decimal(18,2)")
    customers = spark.createDataFrame([(10, "\u00a0 japan\n")], "id long, country string")
    products = spark.createDataFrame([(5, " Toys "), (6, "toys"), (7, " ")], "id long, category string")
    got = {tuple(r) for r in sales.daily_mart(orders, items, customers, products).collect()}
    assert got == {
        (date(2026, 11, 2), "JP", "toys", 1, 3, Decimal("7.00")),
        (date(2026, 11, 2), "JP", None, 1, 1, Decimal("1.00")),
        (date(2026, 11, 2), None, "toys", 1, 1, Decimal("2.00")),
    }


def test_only_customers_deleted_for_good_are_erased(spark):
    accounts = spark.createDataFrame(
        [(i, f"{i}@mail.test", "Made Up", "JP", WHEN, WHEN) for i in (1, 2, 2, 3)],
        "id long, email string, full_name string, country string, created_at timestamp, updated_at timestamp")
    base = state.SNAPSHOT_VERSION
    log = spark.createDataFrame(
        [(1, "", "", "", base + 5, 1, WHEN, "d"), (1, "late@mail.test", "Late", "JP", base + 2, 0, WHEN, "u"),
         (2, "", "", "", base + 5, 1, WHEN, "d"), (2, "new@mail.test", "Again", "JP", base + 9, 0, WHEN, "c")],
        "id long, email string, full_name string, country string, _version long, is_deleted int, event_time timestamp, op string")
    rows = state.without_erased(accounts, log).collect()
    assert {(r.id, r._version - base): (r.email, r.erased) for r in rows} == {
        (1, 0): ("", True), (1, 2): ("", True), (1, 5): ("", True),
        (2, 0): ("2@mail.test", False), (2, 5): ("", False), (2, 9): ("new@mail.test", False),
        (3, 0): ("3@mail.test", False)}
    assert len(rows) == 7


def test_broker_records_keep_their_text(spark):
    texts = [" {broken\n", "", None, "\u200b\U0001f600"]
    records = spark.createDataFrame(
        [(None, t and t.encode() if t else (None if t is None else b""), "shop.public.orders", 0, i, WHEN) for i, t in enumerate(texts)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [r.message for r in from_broker(records).orderBy("offset").collect()] == texts
    commits = spark.createDataFrame(
        [("loader", "shop.public.orders", 0, 3, datetime(2026, 11, 1), None), ("loader", "shop.public.orders", 0, 2, WHEN, None)],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string")
    assert sorted(r.offset for r in resume_group(records, commits, "loader").collect()) == [2, 3]


def test_a_new_group_reads_everything(spark, sample_dir):
    from pyspark.sql import functions as F

    raw = read_table(spark, sample_dir, "cdc_messages")
    records = raw.select(F.col("msg_key").cast("binary").alias("key"), F.col("message").cast("binary").alias("value"),
                         "topic", "partition", "offset", F.col("received_at").alias("timestamp"))
    got = resume_group(records, read_table(spark, sample_dir, "consumer_offsets"), "a group without commits")
    assert sorted(got.collect(), key=repr) == sorted(jobs.cdc_source_raw(spark, sample_dir).collect(), key=repr)
