"""Streaming jobs over the raw change records of a data folder.

Each job replays ``cdc_messages`` as a file stream into a fresh store under the session's work
folder (``spark.checkpoint.dir``), runs until it has caught up, and returns the maintained result.
In production the same functions run with a processing-time trigger over the folder the capture
connector lands files in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import rollups
from tidemark.plans.ingest import ROLLUPS, target_counts
from tidemark.plans.store import Store
from tidemark.session import prepare, run_dir
from tidemark.sources import table_path
from tidemark.streaming import followers, order_state
from tidemark.streaming.ingest import run_until_caught_up

_ROLLUP_SCHEMAS = {
    "agg_revenue_per_minute": "minute timestamp, order_count bigint, revenue decimal(18,2)",
    "agg_product_sales_daily": "day date, product_id bigint, units_sold bigint, revenue decimal(18,2)",
    "agg_payment_status_hourly": "hour timestamp, status string, payment_count bigint, total_amount decimal(18,2)",
}


def _fresh(spark: SparkSession, name: str) -> tuple[Store, str]:
    prepare(spark)
    root = run_dir(spark, name)
    return Store(spark, f"{root}/store"), f"{root}/checkpoint"


def _source(data_dir: str) -> str:
    return table_path(data_dir, "cdc_messages")


def stream_ingest_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ingest: every target written per micro-batch from one decode."""
    store, checkpoint = _fresh(spark, "stream-ingest")
    run_until_caught_up(spark, _source(data_dir), store, checkpoint)
    return target_counts(spark, store)


def stream_latest_state(spark: SparkSession, data_dir: str, compact_every: int = 10) -> DataFrame:
    """Current orders maintained by version-aware upserts and deletes with periodic compaction."""
    store, checkpoint = _fresh(spark, "stream-state")
    run_until_caught_up(spark, _source(data_dir), store, checkpoint,
                        followers=[followers.LatestStateFollower(compact_every)])
    followers.compact_orders(spark, store)
    return followers.current_orders(spark, store)


def stream_tumbling_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute, hour and day rollups kept from per-batch partials, merged on read."""
    store, checkpoint = _fresh(spark, "stream-rollups")
    run_until_caught_up(spark, _source(data_dir), store, checkpoint)
    merged = {}
    for name in ROLLUPS:
        partials = store.read_data(name)
        if partials is None:
            partials = spark.createDataFrame([], _ROLLUP_SCHEMAS[name])
        merged[name] = rollups.merge_named(partials, name)
    return rollups.long_form(*(merged[n] for n in ROLLUPS))


def stream_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    store, checkpoint = _fresh(spark, "stream-dead-letter")
    run_until_caught_up(spark, _source(data_dir), store, checkpoint)
    dead = store.read_data("dead_letter")
    if dead is None:
        dead = spark.createDataFrame(
            [], "topic string, partition int, offset bigint, received_at timestamp, reason string, message string")
    return dead


def stream_failed_payment_bursts(spark: SparkSession, data_dir: str, min_failures: int = 5,
                                 max_minutes: int = 30) -> DataFrame:
    store, checkpoint = _fresh(spark, "stream-bursts")
    run_until_caught_up(spark, _source(data_dir), store, checkpoint,
                        followers=[followers.BurstAlertFollower(min_failures, max_minutes)])
    return followers.current_alerts(spark, store)


def stream_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per minute of the orders that count now, corrected after every batch."""
    store, checkpoint = _fresh(spark, "stream-net-revenue")
    order_state.start_order_state(spark, _source(data_dir), store, checkpoint).awaitTermination()
    return order_state.net_revenue(spark, store)


def stream_revenue_closed_minutes(spark: SparkSession, data_dir: str, delay_seconds: int = 3_600) -> DataFrame:
    """Revenue per minute, published once when the minute is closed, and later corrections beside it."""
    store, checkpoint = _fresh(spark, "stream-closed-minutes")
    run_until_caught_up(spark, _source(data_dir), store, checkpoint, followers=[followers.ClosedMinutesFollower(delay_seconds)])
    return followers.closed_minutes(spark, store)
