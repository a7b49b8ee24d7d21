"""Ingest: decode a batch of raw change records once and write every target from it.

The same function runs as a one-shot batch job and inside a streaming ``foreachBatch``. Per batch:

1. Parse every record once; keep the distinct changes, which every decoded target reads.
2. Quarantine undecodable records (dead letters not stored by an earlier batch).
3. Drop repeated changes: first within the batch, then against the changes already stored by
   earlier batches (the current batch is excluded so a retry keeps its own rows). Of differing
   copies of a change the first received counts, whichever batch brings it: a copy received before
   the stored one replaces it. The new changes are written once, a folder for each topic.
4. Write the seven decoded tables and three rollup partials under this batch's id, each from its own
   topic's folder, then commit. Rollup partials take back what replaced copies had added.

Every write replaces only this batch's partition, so running a batch twice writes nothing twice,
and readers see the batch only after its commit marker exists.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import decode, rollups
from tidemark.plans.shop import ShopLog
from tidemark.plans.store import Store
from tidemark.specs import DEFAULT_INCLUDE, SHOP_TABLES

CHANGE_KEY = ["table_name", "row_id", "_version", "op"]

# Stored targets, in report order: decoded tables, rollups, quarantine.
TARGETS = (
    "dim_customers", "dim_products", "fact_orders", "order_status_history", "fact_order_items",
    "fact_payments", "fact_inventory_events", "agg_revenue_per_minute", "agg_product_sales_daily",
    "agg_payment_status_hourly", "dead_letter",
)
# Rollups and the decoded tables whose changes they count.
ROLLUPS = {
    "agg_revenue_per_minute": "fact_orders",
    "agg_product_sales_daily": "fact_order_items",
    "agg_payment_status_hourly": "fact_payments",
}


def _matched(rows: DataFrame, others: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    """Join rows with ``others``, whose columns get the prefix 'other'; nulls in the key equal each other."""
    others = others.select(*[F.col(c).alias(f"other {c}") for c in others.columns])
    return rows.join(others, [F.col(k).eqNullSafe(F.col(f"`other {k}`")) for k in key], how)


def _received_first(rows: DataFrame, stored: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Rows of which no copy received earlier is stored; ``replaces`` tells whether a later one is.

    ``stored`` has one row for each key.
    """
    if stored is None:
        return rows.withColumn("replaces", F.lit(False))
    position = F.struct(*decode.FIRST_RECEIVED)
    joined = _matched(rows.withColumn("position", position), stored.select(*key, position.alias("position")), key, "left")
    replaces = F.col("`other position`").isNotNull()
    return joined.filter(~replaces | (F.col("position") < F.col("`other position`"))).select(*rows.columns, replaces.alias("replaces"))


def ingest_batch(spark: SparkSession, records: DataFrame, store: Store, batch_id: int,
                 include: Iterable[str] = DEFAULT_INCLUDE) -> None:
    """Decode one batch of raw records and write all targets under ``batch_id``."""
    # Parsed once: the envelope is kept until the dead letters and the distinct changes are written.
    env = decode.envelope(decode.route(records, include)).persist(StorageLevel.MEMORY_AND_DISK)
    dead = decode.dead_letter(env).dropDuplicates(list(decode.RAW_KEY))
    prior_dead = store.read("dead_letter", apart_from=batch_id)
    if prior_dead is not None:
        dead = dead.join(prior_dead.select(*decode.RAW_KEY), list(decode.RAW_KEY), "left_anti")

    parsed = decode.parsed_changes(env)
    earlier = store.read("changes", apart_from=batch_id)
    in_range = None
    if earlier is not None:
        # Only stored changes inside this batch's version range can repeat one of its changes; they
        # are stored sorted by version, so the range filter skips most row groups.
        low, high = parsed.agg(F.min("_version"), F.max("_version")).first()
        in_range = earlier.filter(F.col("_version").between(low, high) | F.col("_version").isNull())
    changes = _received_first(decode.distinct_changes(parsed), in_range, CHANGE_KEY)
    try:
        store.write_batch(dead, "dead_letter", batch_id)
        store.write_batch(changes, "changes", batch_id, sort_by=["_version"], split_by=["topic"])
    finally:
        env.unpersist()
    changes = store.one_batch("changes", batch_id, changes.schema)

    replaced = None
    if in_range is not None:
        keys = changes.filter("replaces").select(*CHANGE_KEY)
        if not keys.isEmpty():
            _replace_changes(store, batch_id, keys)
            replaced = _matched(in_range, keys, CHANGE_KEY, "left_semi")
    _write_targets(spark, store, batch_id, changes, replaced)
    _write_ledger(store, batch_id, changes, earlier)
    store.commit(batch_id)


def _replace_changes(store: Store, batch_id: int, keys: DataFrame) -> None:
    """Let this batch's copies of changes stand for those of earlier batches in every versioned target."""
    store.replace_earlier(keys, "changes", batch_id)
    for spec in SHOP_TABLES.values():
        if spec.versioned:
            own = keys.filter(F.col("table_name") == spec.table).select(F.col("row_id").alias(spec.key), "_version", "op")
            store.replace_earlier(own, spec.target, batch_id)
            if spec.target == "fact_orders":
                store.replace_earlier(own, "order_status_history", batch_id)


def _write_targets(spark: SparkSession, store: Store, batch_id: int, changes: DataFrame, replaced: DataFrame | None) -> None:
    """Write the versioned tables, history and rollup partials of one batch."""
    log = ShopLog(spark, changes=changes)
    for spec in SHOP_TABLES.values():
        if spec.versioned:
            store.write_batch(log.table(spec.target), spec.target, batch_id, month_of=spec.partition_by, sort_by=[spec.key])
    store.write_batch(log.history(), "order_status_history", batch_id, month_of="event_time", sort_by=["order_id"])
    before = None if replaced is None else ShopLog(spark, changes=replaced)
    for name, table in ROLLUPS.items():
        partials = rollups.correctable_partials(name, log.table(table), before and before.table(table))
        store.write_batch(partials, name, batch_id)


def _write_ledger(store: Store, batch_id: int, changes: DataFrame, earlier: DataFrame | None) -> None:
    """Write the inventory events that are new, or received before the stored insert of the same event."""
    spec = SHOP_TABLES["inventory_events"]
    events = decode.inserted_events(changes).drop("replaces")
    if earlier is not None:
        low, high = events.agg(F.min("row_id"), F.max("row_id")).first()
        earlier = decode.inserted_events(earlier.filter(F.col("row_id").between(low, high)))
    events = _received_first(events, earlier, ["row_id"])
    store.write_batch(events.select(*decode.data_columns(spec)), spec.target, batch_id, month_of="created_at", sort_by=[spec.key])
    if earlier is not None:
        store.replace_earlier(events.filter("replaces").select(F.col("row_id").alias(spec.key)), spec.target, batch_id)


def stored_log(spark: SparkSession, store: Store, accounts: DataFrame | None = None,
               catalog: DataFrame | None = None, raw: DataFrame | None = None) -> ShopLog:
    """A :class:`ShopLog` over the committed tables of a store (rollups as stored partials).

    Tables that no batch has written yet are decoded from ``raw``, which may be empty.
    """
    stored = {}
    for name in TARGETS:
        df = store.read(name)
        if df is None:
            continue
        # The history keeps its month-of-commit partition column so time travel can prune by it.
        stored[name] = df.drop("batch_id") if name == "order_status_history" else df.drop("batch_id", "yyyymm")
    return ShopLog(spark, raw=raw, accounts=accounts, catalog=catalog, stored=stored)


def target_counts(spark: SparkSession, store: Store) -> DataFrame:
    """One row per target with its committed row count (rollups counted after merging)."""
    parts = []
    for name in TARGETS:
        df = store.read(name)
        if df is None:
            count = spark.createDataFrame([(name, 0)], "target string, rows bigint")
        else:
            data = df.drop("batch_id", "yyyymm")
            if name in ROLLUPS:
                data = rollups.merge_named(data, name)
            count = data.agg(F.lit(name).alias("target"), F.count(F.lit(1)).alias("rows"))
        parts.append(count)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_ingest(spark: SparkSession, records: DataFrame, store: Store,
               include: Iterable[str] = DEFAULT_INCLUDE) -> DataFrame:
    """One-shot batch ingest of ``records`` into ``store``; returns the target row counts."""
    ingest_batch(spark, records, store, store.next_batch_id(), include)
    return target_counts(spark, store)
