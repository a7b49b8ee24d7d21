"""Tables maintained after each committed ingest batch: current orders, burst alerts and closed minutes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import analytics, decode, state
from tidemark.plans.store import Store
from tidemark.specs import SHOP_TABLES

ORDER_STATE = "orders_current"
ALERTS = "burst_alerts"
MINUTE_PARTS = "closing_minutes"
FINAL_MINUTES = "final_minutes"


@dataclass
class LatestStateFollower:
    """Keep the current order table: upserts and deletes by version, compacted now and then.

    The maintained table is a compacted generation (one row per order, delete markers kept with
    the data of their last live version and that version's number) plus the order changes of
    batches committed since.
    Every ``compact_every`` batches a new generation folds those changes in; readers switch to it
    only once it is complete. Because the winner is chosen by version, a lower version arriving
    after a higher one never replaces it, and a late version never revives a deleted order.
    """

    compact_every: int = 10

    def __call__(self, spark: SparkSession, store: Store, batch_id: int) -> None:
        if batch_id % self.compact_every == 0:
            compact_orders(spark, store)


def _base_and_tail(spark: SparkSession, store: Store) -> tuple[DataFrame | None, DataFrame]:
    """The current compacted generation and the committed order changes not yet folded in."""
    log = store.read("fact_orders")
    if log is None:
        return None, spark.createDataFrame([], "order_id bigint")
    base = store.current_generation(ORDER_STATE)
    if base is None:
        return None, log.drop("yyyymm")
    through = base.agg(F.max("through_batch")).first()[0]
    new = F.col("batch_id") > F.lit(through)
    tail = log.filter(new)
    replaced = store.replaced("fact_orders")
    if replaced is not None:
        # The generation may hold a copy of a change that was replaced since: such orders start anew.
        again = replaced.filter(new).select("order_id").distinct()
        base = base.join(again, "order_id", "left_anti")
        tail = tail.unionByName(log.filter(~new).join(again, "order_id", "left_semi"))
    return base, tail.drop("yyyymm")


def compact_orders(spark: SparkSession, store: Store) -> None:
    base, tail = _base_and_tail(spark, store)
    if "batch_id" not in tail.columns:
        return
    through = tail.agg(F.max("batch_id")).first()[0]
    if through is None:
        return
    rows = tail.drop("batch_id")
    if base is not None:
        rows = state.expand_carried(base, "order_id").unionByName(rows)
    compacted = state.compact_carrying(rows, "order_id").withColumn("through_batch", F.lit(through).cast("bigint"))
    store.write_generation(compacted, ORDER_STATE)


def current_orders(spark: SparkSession, store: Store, include_deleted: bool = False) -> DataFrame:
    """Latest state of every order from the maintained table."""
    base, tail = _base_and_tail(spark, store)
    rows = tail.drop("batch_id") if "batch_id" in tail.columns else None
    if base is not None:
        b = state.expand_carried(base, "order_id")
        rows = b if rows is None else b.unionByName(rows)
    if rows is None:
        return spark.createDataFrame([], "order_id bigint, customer_id bigint, status string, total_amount decimal(12,2), "
                                         "created_at timestamp, updated_at timestamp, _version bigint, is_deleted int")
    return state.latest_orders(rows, include_deleted)


@dataclass
class BurstAlertFollower:
    """Keep card-testing alerts current as payment and order changes arrive.

    After each batch only the customers the batch touches are re-evaluated: customers of orders
    changed in the batch and of orders whose payments changed (a payment may precede its order).
    Their rows are recomputed from the stored logs and replace their old alert rows; a customer
    whose data no longer qualifies drops out.
    """

    min_failures: int = 5
    max_minutes: int = 30

    def __call__(self, spark: SparkSession, store: Store, batch_id: int) -> None:
        orders_log = store.read("fact_orders")
        payments_log = store.read("fact_payments")
        if orders_log is None or payments_log is None:
            return
        orders_rows = orders_log.drop("batch_id", "yyyymm")
        payment_rows = payments_log.drop("batch_id", "yyyymm")
        # What a batch replaced still tells whom it touches.
        every_order = store.read("fact_orders", with_replaced=True)
        every_payment = store.read("fact_payments", with_replaced=True)
        # A payment can move between orders: every order it ever named is touched.
        paid = payments_log.filter(F.col("batch_id") == batch_id).select("payment_id").distinct()
        touched_orders = (
            orders_log.filter(F.col("batch_id") == batch_id).select("order_id")
            .unionByName(every_payment.join(paid, "payment_id", "left_semi").select("order_id"))
            .distinct()
        )
        # Every step below is a semi-join against a set the size of the batch, not a full resolve.
        # Customers named by any version of a touched order are re-evaluated, so an order that
        # moved between customers updates both.
        # A delete that carries only the key names no customer.
        named = every_order.filter("is_deleted = 0 or customer_id != 0")
        touched = named.join(touched_orders, "order_id", "left_semi").select("customer_id").distinct()
        their_orders = named.join(touched, "customer_id", "left_semi").select("order_id").distinct()
        their_payments = payment_rows.join(their_orders, "order_id", "left_semi").select("payment_id").distinct()
        fresh = analytics.failed_payment_bursts(
            payment_rows.join(their_payments, "payment_id", "left_semi"),
            orders_rows.join(their_orders, "order_id", "left_semi"),
            self.min_failures, self.max_minutes,
        ).join(touched, "customer_id", "left_semi")
        previous = store.current_generation(ALERTS)
        kept = previous.join(touched, "customer_id", "left_anti") if previous is not None else None
        alerts = fresh if kept is None else kept.unionByName(fresh)
        store.write_generation(alerts, ALERTS)


def current_alerts(spark: SparkSession, store: Store) -> DataFrame:
    alerts = store.current_generation(ALERTS)
    if alerts is None:
        return spark.createDataFrame(
            [], "customer_id bigint, failed_payments bigint, first_failed timestamp, last_failed timestamp")
    return alerts.orderBy(F.desc("failed_payments"), "customer_id")


@dataclass
class ClosedMinutesFollower:
    """Publish the revenue of each minute once, when it is closed; what comes later goes to corrections.

    A minute closes ``delay_seconds`` after its end, by the clock of the records' receipt. Batches must follow that clock, as
    files landed one after the other do. Whether a change is in time depends on its own receipt alone,
    so the size of the batches does not matter.
    """

    delay_seconds: int = 3_600

    def __call__(self, spark: SparkSession, store: Store, batch_id: int) -> None:
        changes = store.read("changes")
        if changes is None:
            return
        batch = changes.filter(F.col("batch_id") == batch_id)
        orders = decode.decode_table(batch, SHOP_TABLES["orders"], F.col("received_at"))
        minute = F.date_trunc("minute", "created_at")
        closes = F.timestamp_seconds(F.unix_seconds(minute) + 60 + self.delay_seconds)
        parts = orders.filter("status = 'paid' and is_deleted = 0").groupBy(
            minute.alias("minute"), closes.alias("closes"), F.when(F.col("received_at") < closes, "final").otherwise("correction").alias("kind"),
        ).agg(F.count("*").alias("order_count"), F.sum("total_amount").cast("decimal(18,2)").alias("revenue"))
        store.write_batch(parts, MINUTE_PARTS, batch_id)
        now = batch.agg(F.max("received_at")).first()[0]
        if now is not None:
            closed = _unpublished(store, batch_id)
            if closed is not None:
                store.write_batch(closed.filter(F.col("closes") <= F.lit(now)).drop("closes"), FINAL_MINUTES, batch_id, sort_by=["minute"])


def _minute_sums(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy("minute", *keys).agg(F.sum("order_count").alias("order_count"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"))


def _unpublished(store: Store, apart_from: int | None = None) -> DataFrame | None:
    """Final figures of the minutes that no batch but ``apart_from`` has published."""
    parts = store.read(MINUTE_PARTS)
    if parts is None:
        return None
    sums = _minute_sums(parts.filter("kind = 'final'"), "closes")
    published = store.read(FINAL_MINUTES, apart_from)
    return sums if published is None else sums.join(published.select("minute"), "minute", "left_anti")


def closed_minutes(spark: SparkSession, store: Store) -> DataFrame:
    """Final and correction figures of every minute, once the input has ended: minutes still open count as closed."""
    parts = store.read(MINUTE_PARTS)
    if parts is None:
        return spark.createDataFrame([], "minute timestamp, kind string, order_count bigint, revenue decimal(18,2)")
    final = _unpublished(store).drop("closes")
    published = store.read_data(FINAL_MINUTES)
    if published is not None:
        final = final.unionByName(published)
    corrections = _minute_sums(parts.filter("kind = 'correction'"))
    kind = lambda df, name: df.select("minute", F.lit(name).alias("kind"), "order_count", "revenue")
    return kind(final, "final").unionByName(kind(corrections, "correction"))
