"""Streaming ingest equals the batch result across splits, disorder, redelivery and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans.ingest import target_counts
from tidemark.plans.store import Store
from tidemark.sources import read_table
from tidemark.streaming import followers
from tidemark.streaming.ingest import run_until_caught_up


def _write_files(df, folder, n):
    """Split rows into n files named so that the file order differs from the arrival order."""
    parts = df.withColumn("_part", (F.abs(F.hash("topic", "partition", "offset")) % n).cast("int"))
    for i in range(n):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/file-{n - i:03d}")


@pytest.fixture(scope="module")
def streamed(spark, sample_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("stream")
    land = f"{root}/land"
    raw = read_table(spark, sample_dir, "cdc_messages")
    _write_files(raw, land, 4)
    store = Store(spark, f"{root}/store")
    follow = [followers.LatestStateFollower(compact_every=2), followers.BurstAlertFollower()]
    run_until_caught_up(spark, land + "/*/*.parquet", store, f"{root}/ck", followers=follow, max_files_per_trigger=1)
    # Records delivered again after a restart: one file a second time, under a new name.
    raw.filter(F.col("offset") % 3 == 0).coalesce(1).write.parquet(f"{land}/file-999")
    run_until_caught_up(spark, land + "/*/*.parquet", store, f"{root}/ck", followers=follow, max_files_per_trigger=1)
    return store


def test_stream_counts_equal_batch(spark, sample_dir, streamed):
    batch = {r.target: r.rows for r in jobs.ingest_change_topics(spark, sample_dir).collect()}
    stream = {r.target: r.rows for r in target_counts(spark, streamed).collect()}
    assert stream == batch


def test_maintained_state_equals_latest(spark, sample_dir, streamed):
    followers.compact_orders(spark, streamed)
    assert sorted(followers.current_orders(spark, streamed).collect()) == sorted(jobs.latest_state(spark, sample_dir).collect())


def test_alerts_equal_batch_bursts(spark, sample_dir, streamed):
    want = sorted(jobs.failed_payment_bursts(spark, sample_dir, as_of="2100-01-01T00:00:00Z").collect())
    assert sorted(followers.current_alerts(spark, streamed).collect()) == want


def test_retried_batch_replaces_its_output(spark, sample_dir, tmp_path):
    from tidemark.plans.ingest import ingest_batch

    raw = read_table(spark, sample_dir, "cdc_messages")
    store = Store(spark, str(tmp_path / "store"))
    ingest_batch(spark, raw, store, 0)
    ingest_batch(spark, raw, store, 0)
    ingest_batch(spark, raw, store, 1)
    batch = {r.target: r.rows for r in jobs.ingest_change_topics(spark, sample_dir).collect()}
    assert {r.target: r.rows for r in target_counts(spark, store).collect()} == batch


def test_out_of_order_versions_across_batches(spark, tmp_path):
    """Made-up order changes delivered in three files, newest versions first."""
    import json
    from datetime import datetime, timezone

    def msg(order, op, lsn, status):
        img = {"id": order, "customer_id": 1, "status": status, "total_amount": "5.00",
               "created_at": "2026-11-01T00:00:00Z", "updated_at": "2026-11-01T00:00:00Z"}
        env = {"before": img if op == "d" else None, "after": None if op == "d" else img, "op": op,
               "ts_ms": 1793500000000 + lsn, "source": {"lsn": lsn}}
        return json.dumps({"payload": env})

    files = [
        # Order 1 is deleted first; order 2 reaches 'shipped'.
        [(1, 0, msg(1, "d", 300, None)), (2, 0, msg(2, "u", 250, "shipped"))],
        # Late lower versions of both, and a repeat of the delete at the same offset.
        [(1, 1, msg(1, "u", 200, "paid")), (2, 1, msg(2, "u", 150, "paid")), (1, 0, msg(1, "d", 300, None))],
        # The inserts arrive last.
        [(1, 2, msg(1, "c", 100, "pending")), (2, 2, msg(2, "c", 90, "pending"))],
    ]
    land = tmp_path / "land"
    when = datetime(2026, 11, 2, tzinfo=timezone.utc)
    for i, rows in enumerate(files):
        data = [("shop.public.orders", 0, order * 10 + offset, None, text, when) for order, offset, text in rows]
        spark.createDataFrame(data, "topic string, partition int, offset bigint, msg_key string, message string, received_at timestamp") \
            .coalesce(1).write.parquet(str(land / f"file-{i}"))
    store = Store(spark, str(tmp_path / "store"))
    run_until_caught_up(spark, str(land) + "/*/*.parquet", store, str(tmp_path / "ck"),
                        followers=[followers.LatestStateFollower(compact_every=1)], max_files_per_trigger=1)
    live = {r.order_id: (r.status, r._version) for r in followers.current_orders(spark, store).collect()}
    assert live == {2: ("shipped", 250)}
    every = {r.order_id: (r.status, r.is_deleted) for r in followers.current_orders(spark, store, include_deleted=True).collect()}
    assert every == {1: ("paid", 1), 2: ("shipped", 0)}
    assert store.read_data("fact_orders").count() == 6


def test_changes_without_a_version_are_stored_once(spark, tmp_path):
    """Made-up change with neither a log position nor a commit time, delivered in two batches."""
    import json
    from datetime import datetime, timezone

    from tidemark.plans.ingest import ingest_batch
    from tidemark.plans.store import append_new

    text = json.dumps({"op": "c", "after": {"id": 1, "customer_id": 2, "status": "paid", "created_at": "2026-11-01T00:00:00Z"}})
    raw = spark.createDataFrame(
        [("shop.public.orders", 0, 5, None, text, datetime(2026, 11, 2, tzinfo=timezone.utc))],
        "topic string, partition int, offset bigint, msg_key string, message string, received_at timestamp")
    store = Store(spark, str(tmp_path / "store"))
    ingest_batch(spark, raw, store, 0)
    ingest_batch(spark, raw, store, 1)
    orders = store.read_data("fact_orders")
    assert [(r.order_id, r._version) for r in orders.collect()] == [(1, None)]
    for _ in range(2):
        append_new(spark, orders, str(tmp_path / "appended"), ["order_id", "_version", "op"], "event_time")
    assert spark.read.parquet(str(tmp_path / "appended")).count() == 1


def test_stream_resumes_after_a_failure_between_two_targets(spark, sample_dir, tmp_path):
    """The second batch fails with half of its targets written; the restarted stream ends like the batch job."""
    from pyspark.errors import StreamingQueryException

    class FailingStore(Store):
        def write_batch(self, df, name, batch_id, **options):
            if name == "fact_payments" and batch_id == 1:
                raise OSError("made up: the store is gone")
            super().write_batch(df, name, batch_id, **options)

    raw = read_table(spark, sample_dir, "cdc_messages")
    _write_files(raw, f"{tmp_path}/land", 2)
    where = dict(source=f"{tmp_path}/land/*/*.parquet", checkpoint=f"{tmp_path}/ck", max_files_per_trigger=1)
    with pytest.raises(StreamingQueryException):
        run_until_caught_up(spark, store=FailingStore(spark, f"{tmp_path}/store"), **where)
    store = Store(spark, f"{tmp_path}/store")
    assert [r.batch_id for r in store.committed().collect()] == [0]
    raw.filter(F.col("offset") % 3 == 0).coalesce(1).write.parquet(f"{tmp_path}/land/again")
    run_until_caught_up(spark, store=store, **where)
    assert {r.target: r.rows for r in target_counts(spark, store).collect()} == {
        r.target: r.rows for r in jobs.ingest_change_topics(spark, sample_dir).collect()}
    decoded = sorted(jobs.fact_payments(spark, sample_dir).collect(), key=repr)
    assert sorted(store.read_data("fact_payments").select(*decoded[0].__fields__).collect(), key=repr) == decoded


def test_first_received_copy_counts_in_whatever_order_batches_come(spark, sample_dir, tmp_path):
    """Differing copies of half of the changes (made up: other amounts, customers and days) are ingested first."""
    from tidemark.operators import analytics, rollups
    from tidemark.plans.ingest import ROLLUPS, TARGETS, ingest_batch
    from tidemark.plans.shop import ShopLog

    first = read_table(spark, sample_dir, "cdc_messages")
    message = F.col("message")
    for pattern, other in [('"(total_amount|amount|unit_price|price)": *"[^"]*"', '"$1":"1.23"'),
                           ('"(quantity|change_qty|customer_id)": *-?[0-9]+', '"$1":7'),
                           ('"created_at": *"2026-1[01]', '"created_at":"2026-09')]:
        message = F.regexp_replace(message, pattern, other)
    later = first.filter("offset % 2 = 0").withColumns({
        "message": message, "offset": F.col("offset") + 1_000_000, "received_at": F.expr("received_at + interval 90 days")})
    later.write.parquet(str(tmp_path / "later"))
    later = spark.read.parquet(str(tmp_path / "later"))

    store = Store(spark, str(tmp_path / "store"))
    follow = [followers.LatestStateFollower(compact_every=1), followers.BurstAlertFollower()]
    for batch_id, records, tries in [(0, later, 1), (1, first, 2)]:
        for _ in range(tries):
            ingest_batch(spark, records, store, batch_id)
        for each in follow:
            each(spark, store, batch_id)

    log = ShopLog(spark, raw=first.unionByName(later)).kept(str(tmp_path / "changes"))
    rows = lambda df, like: sorted(map(repr, df.select(*like.columns).collect()))
    for name in TARGETS[:-1]:
        if name in ROLLUPS:
            want = getattr(log, name.removeprefix("agg_"))()
            got = rollups.merge_named(store.read_data(name), name)
        else:
            want, got = log.table(name), store.read_data(name)
        assert rows(got, want) == rows(want, want), name
    want = log.live_orders()
    assert rows(followers.current_orders(spark, store), want) == rows(want, want)
    want = analytics.failed_payment_bursts(log.fact_payments(), log.fact_orders(), 5, 30)
    assert rows(followers.current_alerts(spark, store), want) == rows(want, want)
