"""Current orders and their revenue, kept true by Spark's own streaming state.

The stream keeps, for each order and operation, the change with the highest version: a running ``max`` in the
state store. Every batch hands on only the orders that it changed. Their old and their new row are compared, and the
difference is added to the revenue of the minutes concerned, so a cancellation, a delete or a correction takes
back what the order counted for. The change log is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import decode, state
from tidemark.plans.store import Store
from tidemark.sources import stream_table
from tidemark.specs import PAID_STATES, SHOP_TABLES

VERSIONS = "order_versions"
FOLDED = "order_versions_folded"
REVENUE = "net_revenue_per_minute"
ROW = ("_version", "received", "event_time", *state.ORDER_DATA)
KEPT = ("order_id bigint, op string, newest struct<_version: bigint, received: struct<at: bigint, partition: int, offset: bigint>, event_time: timestamp, "
        "customer_id: bigint, status: string, total_amount: decimal(12,2), created_at: timestamp, updated_at: timestamp>")
#: On disk, so that the state of all orders need not fit an executor's memory.
PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def newest_changes(records: DataFrame) -> DataFrame:
    """For each order and operation the change with the highest version; of its copies the first received.

    The row that an order has now is among these few, whatever order its changes arrive in.
    """
    # Negated, so that the first received copy is the greatest.
    received = F.struct((-F.unix_micros("received_at")).alias("at"), (-F.col("partition")).alias("partition"), (-F.col("offset")).alias("offset"))
    parsed = decode.parsed_changes(decode.envelope(decode.route(records, ["orders"])))
    changes = decode.decode_table(parsed, SHOP_TABLES["orders"], received.alias("received"))
    return changes.groupBy("order_id", "op").agg(F.max(F.struct(*ROW)).alias("newest"))


def _versions(store: Store, apart_from: int | None = None) -> DataFrame | None:
    """The newest changes of all orders; nothing that the batch ``apart_from`` did shows."""
    base, tail = store.current_generation(FOLDED), store.read(VERSIONS, apart_from)
    if tail is not None and base is not None:
        tail = tail.filter(F.col("batch_id") > base.agg(F.max("through_batch")).first()[0])
    parts = [df.select("order_id", "op", "newest") for df in (base, tail) if df is not None]
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("order_id", "op").agg(F.max("newest").alias("newest"))


def _resolved(versions: DataFrame, include_deleted: bool = False) -> DataFrame:
    log = versions.select("order_id", "op", "newest.*", (F.col("op") == "d").cast("int").alias("is_deleted")).drop("received")
    return state.latest_orders(log, include_deleted)


def _revenue(orders: DataFrame, sign: int) -> DataFrame:
    counted = orders.filter(F.col("status").isin(*PAID_STATES))
    return counted.select(F.date_trunc("minute", "created_at").alias("minute"), F.lit(sign).cast("bigint").alias("order_count"),
                          (F.col("total_amount") * sign).cast("decimal(18,2)").alias("revenue"))


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("minute").agg(F.sum("order_count").alias("order_count"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"))


def apply_batch(store: Store, updates: DataFrame, batch_id: int, fold_every: int = 10) -> None:
    """Store what a batch changed, and the difference that it makes to the revenue. A retried batch replaces its own output."""
    if batch_id and batch_id % fold_every == 0:
        before = _versions(store, apart_from=batch_id)
        if before is not None:
            store.write_generation(before.withColumn("through_batch", F.lit(batch_id - 1).cast("bigint")), FOLDED)
    store.write_batch(updates, VERSIONS, batch_id, sort_by=["order_id"])
    new = store.one_batch(VERSIONS, batch_id, updates.schema)
    old = _versions(store, apart_from=batch_id)
    change = _revenue(_resolved(new), 1)
    if old is not None:
        old = old.join(new.select("order_id").distinct(), "order_id", "left_semi")
        both = old.unionByName(new).groupBy("order_id", "op").agg(F.max("newest").alias("newest"))
        change = _revenue(_resolved(both), 1).unionByName(_revenue(_resolved(old), -1))
    store.write_batch(_summed(change).filter("order_count != 0 or revenue != 0"), REVENUE, batch_id)
    store.commit(batch_id)


def start_order_state(spark: SparkSession, source: str, store: Store, checkpoint: str, max_files_per_trigger: int | None = None,
                      fold_every: int = 10) -> StreamingQuery:
    """Start keeping the orders of the raw record files at ``source``, from where ``checkpoint`` left off."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, PROVIDER)
    try:
        return (
            newest_changes(stream_table(spark, source, "cdc_messages", max_files_per_trigger))
            .writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .foreachBatch(lambda batch, batch_id: apply_batch(Store(batch.sparkSession, store.root), batch, batch_id, fold_every)).start()
        )
    finally:
        spark.conf.set(name, before)


def orders_now(spark: SparkSession, store: Store, include_deleted: bool = False) -> DataFrame:
    """The current row of every order."""
    versions = _versions(store)
    return _resolved(versions if versions is not None else spark.createDataFrame([], KEPT), include_deleted)


def net_revenue(spark: SparkSession, store: Store) -> DataFrame:
    """Orders that count now and their revenue, by the minute of their creation."""
    parts = store.read_data(REVENUE)
    if parts is None:
        parts = spark.createDataFrame([], "minute timestamp, order_count bigint, revenue decimal(18,2)")
    return _summed(parts).filter("order_count != 0")
