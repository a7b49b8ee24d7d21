"""Runnable jobs: each takes a Spark session and the folder holding the raw input tables.

Every job reads the raw inputs it needs (``cdc_messages`` and, where named, the table exports, the
consumer-offset log, the connector dead-letter topic or the merchant feed), decodes them with
:class:`~tidemark.plans.shop.ShopLog` and returns a DataFrame. Jobs whose result is a stored table
write it under a fresh folder of the session's work folder (``spark.checkpoint.dir``) and return
what they read back. Parameters have the defaults a dashboard or an operator would use; moments
are UTC instants.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import analytics, catalog, decode, inventory, monitoring, quality, rollups, sales, skew, state
from tidemark.plans import dashboards, reports
from tidemark.plans.ingest import run_ingest
from tidemark.plans.reports import current_rows
from tidemark.plans.shop import ShopLog
from tidemark.plans.store import Store, append_new, scan_months
from tidemark.session import prepare, run_dir
from tidemark.sources import read_table
from tidemark.specs import DEFAULT_INCLUDE, SHOP_TABLES

AS_OF = "2026-11-17T18:00:00Z"
PAST = "2026-11-10T00:00:00Z"
TIMELINE_START = "2026-10-18T01:00:00Z"


def _log(spark: SparkSession, data_dir: str) -> ShopLog:
    prepare(spark)
    return ShopLog.from_dir(spark, data_dir)


def _kept_log(spark: SparkSession, data_dir: str, *tables: str) -> ShopLog:
    """The log of ``tables`` (all by default), decoded once for queries that use it several times."""
    prepare(spark)
    return ShopLog.from_dir(spark, data_dir, include=tables or DEFAULT_INCLUDE).kept(run_dir(spark, "changes"))


def _store(spark: SparkSession, name: str) -> Store:
    return Store(spark, run_dir(spark, name))


def _stored(spark: SparkSession, df: DataFrame, name: str, month_of: str | None = None,
            sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a result as a stored table and return what was written."""
    store = _store(spark, name)
    store.write_batch(df, name, 0, month_of=month_of, sort_by=sort_by)
    store.commit(0)
    out = store.read_data(name)
    # An empty result writes no data file; its answer is the empty table.
    return out if out is not None else spark.createDataFrame([], df.schema)


# ---- raw records and decoding ------------------------------------------------------------------

def cdc_source_raw(spark: SparkSession, data_dir: str, include=DEFAULT_INCLUDE) -> DataFrame:
    prepare(spark)
    return decode.source_raw(read_table(spark, data_dir, "cdc_messages"), include)


def cdc_route_tables(spark: SparkSession, data_dir: str, include=DEFAULT_INCLUDE) -> DataFrame:
    prepare(spark)
    return decode.route_counts(read_table(spark, data_dir, "cdc_messages"), include)


def cdc_parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.parse_envelope_view(_log(spark, data_dir).parsed_records)


def cdc_row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).parsed_records.select(
        "topic", "partition", "offset", "row_id", "image_side", "is_deleted", "key_only")


def cdc_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).parsed_records.select("topic", "partition", "offset", "_version", "version_source")


def cdc_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, _log(spark, data_dir).dead_letter, "dead_letter", sort_by=("topic", "partition", "offset"))


def cdc_encode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.encode_orders(_log(spark, data_dir).fact_orders())


def cdc_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the customer log with the export as snapshot versions, then resolve it."""
    log = _log(spark, data_dir)
    seeded = state.with_export(log.accounts, log.dim_customers(), "id", state.CUSTOMER_COLUMNS)
    stored = _stored(spark, seeded, "customer_log", sort_by=("id",))
    win = F.max(F.struct("_version", "is_deleted", "event_time", "_src", *state.CUSTOMER_COLUMNS)).alias("_w")
    return (
        stored.groupBy("id").agg(win)
        .filter(F.col("_w.is_deleted") == 0)
        .select("id", *[F.col(f"_w.{c}").alias(c) for c in state.CUSTOMER_COLUMNS], F.col("_w._version").alias("_version"))
    )


def snapshot_backfill_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed all six tables from the source's snapshot and let later changes supersede it.

    Writes each table's snapshot versions and its current rows, and returns the current rows' ids,
    versions and whether the snapshot had them.
    """
    log = _kept_log(spark, data_dir)
    exports = {"customers": (log.accounts, state.CUSTOMER_COLUMNS), "products": (log.catalog, state.PRODUCT_COLUMNS)}
    parts = []
    for name, spec in SHOP_TABLES.items():
        in_snapshot = {"in_snapshot": F.max(F.col("op") == "r")}
        if name in exports:
            export, columns = exports[name]
            versions = state.with_export(export, log.table(spec.target), spec.key, columns).drop("_src")
            rows = state.current_with_export(export, log.table(spec.target), spec.key, columns, extra_aggs=in_snapshot)
        elif spec.versioned:
            versions = log.table(spec.target)
            rows = state.resolve(versions, spec.key, state.data_of(versions, spec.key), extra_aggs=in_snapshot)
        else:
            versions = log.changes.filter(F.col("table_name") == name).select(F.col("row_id").alias(spec.key), "op", "event_time")
            seeded = versions.groupBy(spec.key).agg(*[a.alias(n) for n, a in in_snapshot.items()])
            rows = log.table(spec.target).join(seeded, spec.key).withColumn("_version", F.lit(None).cast("bigint"))
        _stored(spark, versions.filter(F.col("op") == "r"), f"{name}_snapshot", sort_by=(spec.key,))
        parts.append(_stored(spark, rows, f"{name}_current", sort_by=(spec.key,)).select(
            F.lit(name).alias("table_name"), F.col(spec.key).alias("id"), "_version", "in_snapshot"))
    return reduce(DataFrame.unionByName, parts)


def export_net_changes(spark: SparkSession, data_dir: str, since=PAST, until=AS_OF) -> DataFrame:
    """Write what changed in each shop table between two moments, to bring a downstream copy up to date.

    Each table's changes are written in a folder for each kind: new and changed rows with all their columns,
    deleted rows with their id. Returns one row for each changed row.
    """
    log = _kept_log(spark, data_dir)
    store = _store(spark, "net-changes")
    exports = {"customers": log.accounts, "products": log.catalog}
    parts = []
    for name, spec in SHOP_TABLES.items():
        rank, always, columns = (*state.RANK, "op"), F.lit(False), spec.data_columns[1:]
        if name in exports:
            versions = state.with_export(exports[name], log.table(spec.target), spec.key, columns)
            rank, always = (*state.RANK, "_src"), F.col("_src") == 0
        elif spec.versioned:
            versions = log.table(spec.target)
        else:
            versions = decode.event_inserts(log.changes).select(
                *decode.data_columns(spec), F.col("is_deleted"), F.col("event_time"), *[F.col(c) for c in decode.FIRST_RECEIVED])
            rank = decode.FIRST_RECEIVED
        changed = state.net_changes(versions.withColumn("always", always), spec.key, columns, rank, since, until, first=not spec.versioned)
        store.write_batch(changed, name, 0, sort_by=[spec.key], split_by=["change"])
        parts.append(store.one_batch(name, 0, changed.schema).select(
            F.lit(name).alias("table_name"), F.col(spec.key).alias("id"), "change", "changed_columns"))
    store.commit(0)
    return reduce(DataFrame.unionByName, parts)


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite all stored customer versions without the personal data of deleted customers."""
    log = _log(spark, data_dir)
    return _stored(spark, state.without_erased(log.accounts, log.dim_customers()), "customer_versions", sort_by=("id",))


def sink_partitioned_table(spark: SparkSession, data_dir: str, months=None) -> DataFrame:
    """Append decoded order changes to a month-partitioned table twice (idempotent) and scan it."""
    path = run_dir(spark, "orders_by_month")
    rows = _log(spark, data_dir).fact_orders()
    append_new(spark, rows, path, ["order_id", "_version", "op"], "created_at", sort_by=["order_id"])
    append_new(spark, rows, path, ["order_id", "_version", "op"], "created_at", sort_by=["order_id"])
    return scan_months(spark, path, months, schema=rows.schema.add("yyyymm", T.IntegerType()))


def _decoded(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    spec = next(s for s in SHOP_TABLES.values() if s.target == target)
    df = _log(spark, data_dir).table(target)
    return _stored(spark, df, target, month_of=spec.partition_by, sort_by=(spec.key,))


def dim_customers(spark, data_dir):
    return _decoded(spark, data_dir, "dim_customers")


def dim_products(spark, data_dir):
    return _decoded(spark, data_dir, "dim_products")


def fact_orders(spark, data_dir):
    return _decoded(spark, data_dir, "fact_orders")


def fact_order_items(spark, data_dir):
    return _decoded(spark, data_dir, "fact_order_items")


def fact_payments(spark, data_dir):
    return _decoded(spark, data_dir, "fact_payments")


def fact_inventory_events(spark, data_dir):
    return _decoded(spark, data_dir, "fact_inventory_events")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only history partitioned by month of change; a second append adds nothing."""
    path = run_dir(spark, "order_status_history")
    rows = _log(spark, data_dir).history()
    for _ in range(2):
        append_new(spark, rows, path, ["order_id", "_version", "op"], "event_time", sort_by=["order_id"])
    return scan_months(spark, path, schema=rows.schema.add("yyyymm", T.IntegerType())).drop("yyyymm")


def dim_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return _stored(spark, state.customer_history(log.accounts, log.dim_customers()), "customer_history", sort_by=("id",))


# ---- state ---------------------------------------------------------------------------------------

def latest_state(spark: SparkSession, data_dir: str, include_deleted: bool = False) -> DataFrame:
    return state.latest_orders(_log(spark, data_dir).fact_orders(), include_deleted)


def state_as_of(spark: SparkSession, data_dir: str, t=PAST) -> DataFrame:
    return _log(spark, data_dir).live_orders(t)


def compact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the order table to one row per order as a new generation, then read it."""
    store = _store(spark, "fact_orders_compacted")
    compacted = state.compact(_log(spark, data_dir).fact_orders(), "order_id")
    store.write_generation(compacted, "fact_orders")
    out = store.current_generation("fact_orders")
    return out if out is not None else spark.createDataFrame([], compacted.schema)


def merge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial revenue rollups, one per day of commits (as a daily batch job would write them), merged."""
    orders = _log(spark, data_dir).fact_orders().withColumn("batch", F.to_date("event_time"))
    partials = (
        orders.filter((F.col("status") == "paid") & (F.col("is_deleted") == 0))
        .groupBy("batch", F.date_trunc("minute", "created_at").alias("minute"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast("decimal(18,2)").alias("revenue"))
    )
    return rollups.merge_named(partials, "agg_revenue_per_minute")


# ---- rollups -------------------------------------------------------------------------------------

def _rollup_from_partials(spark, partial: DataFrame, name: str) -> DataFrame:
    return rollups.merge_named(_stored(spark, partial, name), name)


def agg_revenue_per_minute(spark, data_dir):
    return _rollup_from_partials(spark, rollups.revenue_per_minute(_log(spark, data_dir).fact_orders()),
                                 "agg_revenue_per_minute")


def agg_product_sales_daily(spark, data_dir):
    return _rollup_from_partials(spark, rollups.product_sales_daily(_log(spark, data_dir).fact_order_items()),
                                 "agg_product_sales_daily")


def agg_payment_status_hourly(spark, data_dir):
    return _rollup_from_partials(spark, rollups.payment_status_hourly(_log(spark, data_dir).fact_payments()),
                                 "agg_payment_status_hourly")


def rebuild_rollups_as_of(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return _log(spark, data_dir).rollups_long(as_of)


# ---- analytics -----------------------------------------------------------------------------------

def revenue_recent_minutes(spark, data_dir, as_of=AS_OF, n: int = 15):
    return analytics.revenue_recent_minutes(_log(spark, data_dir).revenue_per_minute(as_of), n)


def revenue_today(spark, data_dir, as_of=AS_OF):
    return analytics.revenue_today(_log(spark, data_dir).revenue_per_minute(as_of), as_of)


def top_products_today(spark, data_dir, as_of=AS_OF, n: int = 10):
    log = _log(spark, data_dir)
    return analytics.top_products_today(log.product_sales_daily(as_of), log.current_products(as_of, live_only=True), as_of, n)


def payment_success_hourly(spark, data_dir, as_of=AS_OF, n: int = 24):
    return analytics.payment_success_hourly(_log(spark, data_dir).payment_status_hourly(as_of), n)


def order_conversion(spark, data_dir, as_of=AS_OF):
    return analytics.order_conversion(_log(spark, data_dir).live_orders(as_of))


def customer_lifetime_value(spark, data_dir, as_of=AS_OF, n: int = 20):
    log = _log(spark, data_dir)
    return analytics.customer_lifetime_value(log.live_orders(as_of), log.current_customers(as_of, live_only=True), n)


def inventory_movement(spark, data_dir, as_of=AS_OF, n: int = 20):
    log = _log(spark, data_dir)
    return analytics.inventory_movement(log.inventory(), log.current_products(live_only=True), as_of, n)


def recent_orders(spark, data_dir, as_of=AS_OF, n: int = 50):
    return analytics.newest_orders(_log(spark, data_dir).all_orders(as_of), n)


def cancel_rate_daily(spark, data_dir, as_of=AS_OF):
    return analytics.cancel_rate_daily(_log(spark, data_dir).fact_orders(as_of))


def failed_payment_bursts(spark, data_dir, as_of=AS_OF, min_failures: int = 5, max_minutes: int = 30):
    log = _log(spark, data_dir)
    return analytics.failed_payment_bursts(log.fact_payments(as_of), log.fact_orders(as_of), min_failures, max_minutes)


def densest_failure_windows(spark, data_dir, as_of=AS_OF, min_failures: int = 5, max_minutes: int = 30):
    """Customers with many failed payments within any half hour of their history."""
    log = _log(spark, data_dir)
    return analytics.densest_windows(analytics.failed_payments(log.fact_payments(as_of), log.fact_orders(as_of)), min_failures, max_minutes)


def revenue_last_hour(spark, data_dir, as_of=AS_OF, span=timedelta(hours=1)):
    return analytics.revenue_last_hour(_log(spark, data_dir).revenue_per_minute(as_of), as_of, span)


def payment_success_24h(spark, data_dir, as_of=AS_OF, span=timedelta(hours=24)):
    return analytics.payment_success_rate(_log(spark, data_dir).payment_status_hourly(as_of), as_of, span)


def active_orders(spark, data_dir, as_of=AS_OF):
    return analytics.active_orders(_log(spark, data_dir).live_orders(as_of))


def live_orders(spark, data_dir, as_of=AS_OF, n: int = 25):
    return analytics.newest_orders(_log(spark, data_dir).live_orders(as_of), n)


def multi_window_metrics(spark, data_dir, as_of=AS_OF):
    return analytics.multi_window_metrics(_log(spark, data_dir).live_orders(as_of), as_of)


def order_funnel(spark, data_dir, as_of=AS_OF):
    return analytics.order_funnel(_log(spark, data_dir).live_orders(as_of))


def payment_status_recent(spark, data_dir, as_of=AS_OF, n: int = 20):
    return analytics.payment_status_recent(_log(spark, data_dir).payment_status_hourly(as_of), n)


def unique_customers_per_minute(spark, data_dir, as_of=AS_OF, span=timedelta(hours=1)):
    return analytics.unique_customers_per_minute(_log(spark, data_dir).fact_orders(as_of), as_of, span)


def unique_customers_compare(spark, data_dir, as_of=AS_OF, span=timedelta(hours=1)):
    return analytics.unique_customers_compare(_log(spark, data_dir).fact_orders(as_of), as_of, span)


def rollup_vs_fact(spark, data_dir, as_of=AS_OF, span=timedelta(hours=1)):
    log = _log(spark, data_dir)
    return analytics.rollup_vs_fact(log.revenue_per_minute(as_of), log.live_orders(as_of), as_of, span)


def status_now_vs_past(spark, data_dir, as_of=AS_OF, ago=timedelta(minutes=5)):
    return analytics.status_now_vs_past(_log(spark, data_dir).history(as_of), as_of, ago)


def recent_history(spark, data_dir, as_of=AS_OF, n: int = 30):
    return analytics.recent_history(_log(spark, data_dir).history(as_of), n)


def order_status_timeline(spark, data_dir, as_of=AS_OF, start=TIMELINE_START):
    end = analytics.to_datetime(as_of).replace(minute=0, second=0, microsecond=0)
    return analytics.status_timeline(_log(spark, data_dir).history(as_of), start, end)


def order_lifecycle_durations(spark, data_dir):
    return analytics.lifecycle_durations(_log(spark, data_dir).history())


def approx_unique_customers_daily(spark, data_dir):
    """Daily sketches are stored, then merged across days for the whole-history row."""
    orders = _log(spark, data_dir).fact_orders()
    sketches = _stored(spark, analytics.approx_customers_daily_sketches(orders), "customer_sketches_daily")
    return analytics.approx_customers_daily(sketches, orders)


def returning_and_lost_customers(spark, data_dir):
    """Customers of any two days compared, from one stored sketch for each day."""
    sets = _stored(spark, analytics.daily_customer_sets(_log(spark, data_dir).fact_orders()), "customer_sets_daily")
    return analytics.returning_and_lost(sets)


# ---- current rows and rules ----------------------------------------------------------------------

def _heavy_references(log: ShopLog) -> dict[str, list]:
    """Customers, products and orders that many changes refer to."""
    return skew.heavy_keys(log.changes, {k: F.col(f"image.{k}").try_cast("bigint") for k in ("customer_id", "product_id", "order_id")})


def constraint_violations(spark, data_dir):
    return quality.constraint_violations(current_rows(_kept_log(spark, data_dir)))


def orphan_rows(spark, data_dir):
    log = _kept_log(spark, data_dir)
    return quality.orphan_rows(current_rows(log, heavy=_heavy_references(log)))


def purge_cancelled_orders(spark, data_dir, as_of=AS_OF, older_than_seconds: float = 10):
    return quality.purge_cancelled_orders(current_rows(_log(spark, data_dir), as_of), as_of, older_than_seconds)


def work_backlog(spark, data_dir, as_of=AS_OF, n: int = 5, m: int = 3):
    return quality.work_backlog(current_rows(_log(spark, data_dir), as_of), n, m)


def status_transitions(spark, data_dir):
    return quality.status_transitions(_log(spark, data_dir).history())


def order_path_faults(spark, data_dir):
    """The first faulty step of every order that left the life cycle."""
    return quality.order_path_faults(_log(spark, data_dir).history())


def duplicate_customers(spark, data_dir):
    return quality.duplicate_customers(_log(spark, data_dir).current_customers())


def order_total_mismatch(spark, data_dir, as_of=AS_OF):
    return quality.order_total_mismatch(current_rows(_log(spark, data_dir), as_of))


def payment_amount_mismatch(spark, data_dir, as_of=AS_OF):
    return quality.payment_amount_mismatch(current_rows(_log(spark, data_dir), as_of))


def order_wide_snapshot(spark, data_dir, as_of=AS_OF):
    log = _kept_log(spark, data_dir, "customers", "products", "orders", "order_items", "payments")
    snap = quality.order_wide_snapshot(current_rows(log, as_of, _heavy_references(log)))
    return _stored(spark, snap, "order_wide_snapshot", sort_by=("order_id",))


def catalog_feed_rejects(spark, data_dir):
    prepare(spark)
    rejects = catalog.feed_rejects(read_table(spark, data_dir, "catalog_feed"))
    return _stored(spark, rejects, "catalog_feed_rejects", sort_by=("feed_file", "line_no"))


def insert_if_absent(spark, data_dir):
    """Load the feed into the catalog: new skus written to the target, then the whole target read."""
    prepare(spark)
    target = read_table(spark, data_dir, "product_catalog")
    feed = read_table(spark, data_dir, "catalog_feed")
    store = _store(spark, "catalog_load")
    additions = catalog.new_catalog_rows(target, feed)
    store.write_batch(catalog.feed_rejects(feed), "catalog_rejects", 0)
    store.write_batch(additions, "catalog_additions", 0)
    store.commit(0)
    added = store.read_data("catalog_additions")
    if added is None:
        added = spark.createDataFrame([], additions.schema)
    existing = target.select(
        catalog.normalize_sku(F.col("sku")).alias("sku"), "name", "category", "price", "stock_qty",
        F.lit("catalog").alias("origin"))
    return existing.unionByName(added).orderBy("sku")


def stock_balance(spark, data_dir):
    log = _log(spark, data_dir)
    return inventory.stock_balance(log.catalog, log.inventory())


def stock_outages(spark, data_dir):
    log = _log(spark, data_dir)
    levels = inventory.stock_levels(log.catalog, log.inventory())
    return inventory.stock_outages(log.catalog, _stored(spark, levels, "stock_levels"))


def stock_drift(spark, data_dir):
    log = _log(spark, data_dir)
    return inventory.stock_drift(log.catalog, log.dim_products(), log.inventory())


# ---- monitoring ----------------------------------------------------------------------------------

def dead_letter_summary(spark, data_dir):
    return monitoring.dead_letter_summary(_log(spark, data_dir).dead_letter)


def connector_error_summary(spark, data_dir):
    prepare(spark)
    return monitoring.connector_error_summary(read_table(spark, data_dir, "dead_letters"))


def duplicate_deliveries(spark, data_dir):
    prepare(spark)
    return monitoring.duplicate_deliveries(read_table(spark, data_dir, "cdc_messages"))


def offset_gaps(spark, data_dir):
    prepare(spark)
    return monitoring.offset_gaps(read_table(spark, data_dir, "cdc_messages"))


def late_arrivals(spark, data_dir):
    receipts = monitoring.version_receipts(_log(spark, data_dir).parsed)
    return monitoring.late_arrivals(_stored(spark, receipts, "receipts"))


def topic_message_rates(spark, data_dir):
    prepare(spark)
    return monitoring.topic_message_rates(read_table(spark, data_dir, "cdc_messages"))


def unknown_field_report(spark, data_dir):
    prepare(spark)
    raw = decode.route(read_table(spark, data_dir, "cdc_messages"))
    env = decode.envelope(raw, keep_message=True)
    return monitoring.unknown_field_report(decode.parsed_changes(env))


def load_new_columns(spark, data_dir):
    """Keep what newly added source columns hold, without a change to any declared table.

    Writes every decoded table with a text column for each new field, null where a change lacks it.
    Returns one row for each change and new field.
    """
    prepare(spark)
    env = decode.envelope(decode.route(read_table(spark, data_dir, "cdc_messages")), keep_message=True)
    changes = decode.distinct_changes(monitoring.with_new_fields(decode.parsed_changes(env)))
    changes = ShopLog(spark, changes=changes).kept(run_dir(spark, "changes")).changes
    values = changes.select("table_name", "row_id", "_version", "op", F.explode("new_fields").alias("field", "value"))
    # One row for each new column of a table, however many changes there are.
    added = values.select("table_name", "field").distinct().orderBy("table_name", "field").collect()
    store = _store(spark, "with-new-columns")
    for spec in SHOP_TABLES.values():
        decoded = decode.decode_table if spec.versioned else lambda rows, _, *more: decode.inventory_ledger(rows, *more)
        taken = {"", "batch_id", "yyyymm", *(c.lower() for c in decoded(changes, spec).columns)}
        columns = []
        for field in (r.field for r in added if r.table_name == spec.table):
            name = field
            while name.lower() in taken:  # column names are told apart without regard to case
                name += "_"
            taken.add(name.lower())
            columns.append(F.col("new_fields")[field].alias(name))
        store.write_batch(decoded(changes, spec, *columns), spec.target, 0, month_of=spec.partition_by, sort_by=[spec.key])
    store.commit(0)
    return values


def most_changed_keys(spark, data_dir, n: int = 20):
    return monitoring.most_changed_keys(_log(spark, data_dir).parsed, n)


def version_anomalies(spark, data_dir):
    return monitoring.version_anomalies(_log(spark, data_dir).parsed)


def incomplete_transactions(spark, data_dir):
    return monitoring.incomplete_transactions(_log(spark, data_dir).changes)


def table_row_counts(spark, data_dir):
    return _log(spark, data_dir).table_counts()


def table_storage_stats(spark, data_dir):
    """Ingest the feed into a fresh store, then report rows, files and size per decoded table."""
    prepare(spark)
    store = _store(spark, "ingest")
    run_ingest(spark, read_table(spark, data_dir, "cdc_messages"), store)
    names = ("dim_customers", "dim_products", "fact_orders", "order_status_history",
             "fact_order_items", "fact_payments", "fact_inventory_events")
    return monitoring.storage_stats({n: store.files(n) for n in names})


def ingest_lag(spark, data_dir, group: str = "analytics-ingest"):
    prepare(spark)
    return monitoring.ingest_lag(read_table(spark, data_dir, "cdc_messages"),
                                 read_table(spark, data_dir, "consumer_offsets"), group)


def recent_errors(spark, data_dir, n: int = 20):
    log = _log(spark, data_dir)
    return monitoring.recent_errors(log.dead_letter, read_table(spark, data_dir, "dead_letters"), n)


def rows_to_refetch(spark, data_dir):
    prepare(spark)
    env = decode.envelope(decode.route(read_table(spark, data_dir, "cdc_messages")), keep_key=True)
    return monitoring.rows_to_refetch(_stored(spark, monitoring.record_outcomes(env), "outcomes"))


def ingest_change_topics(spark, data_dir):
    """Whole batch ingest into a fresh store; returns one row per written target."""
    prepare(spark)
    return run_ingest(spark, read_table(spark, data_dir, "cdc_messages"), _store(spark, "ingest"))


# ---- dashboards ----------------------------------------------------------------------------------

def shop_overview_dashboard(spark, data_dir, as_of=AS_OF):
    return dashboards.shop_overview(_kept_log(spark, data_dir, "orders", "order_items", "payments", "products"), as_of)


def features_dashboard(spark, data_dir, as_of=AS_OF):
    return dashboards.analytics_features(_kept_log(spark, data_dir, "orders", "payments"), as_of)


# ---- added reports -------------------------------------------------------------------------------

def open_order_demand(spark, data_dir, as_of=AS_OF):
    """Units per product on live orders still pending payment at ``as_of``."""
    log = _log(spark, data_dir)
    return analytics.open_order_demand(log.live_orders(as_of), log.current_items(as_of))


def payment_method_mix_daily(spark, data_dir, as_of=AS_OF):
    """Current payments per creation day and payment method, with the settled success rate."""
    return analytics.payment_method_mix_daily(_log(spark, data_dir).current_payments(as_of))


# ---- sales ---------------------------------------------------------------------------------------

def customer_country_normalized(spark, data_dir):
    """Current customers with one code for each way to write a country."""
    return sales.customer_countries(_log(spark, data_dir).current_customers())


def order_payment_conflicts(spark, data_dir, as_of=AS_OF):
    """Goods released without a payment, and payments for orders that are not paid."""
    log = _log(spark, data_dir)
    return sales.order_payment_conflicts(log.live_orders(as_of), log.current_payments(as_of))


def products_bought_together(spark, data_dir, as_of=AS_OF):
    """How many sold orders hold each pair of products."""
    log = _log(spark, data_dir)
    sold = sales.sold_products(log.live_orders(as_of), log.current_items(as_of))
    return sales.bought_together(_stored(spark, sold, "sold_products", sort_by=("order_id",)))


def sales_mart_daily(spark, data_dir, as_of=AS_OF):
    """Orders, units and revenue by day, country and category, written as a table."""
    log = _kept_log(spark, data_dir, "customers", "products", "orders", "order_items")
    return _stored(spark, reports.sales_mart(log, as_of, _heavy_references(log)), "sales_mart_daily", sort_by=("day",))


def refresh_report_tables(spark: SparkSession, data_dir: str, as_of=AS_OF, folder: str | None = None) -> DataFrame:
    """Load what no earlier run has loaded into the stored tables in ``folder`` (new by default), then write the reports from them."""
    prepare(spark)
    records, accounts, catalog_rows = (read_table(spark, data_dir, name) for name in ("cdc_messages", "customer_accounts", "product_catalog"))
    store = Store(spark, folder) if folder else _store(spark, "reports")
    return reports.refresh(spark, store, records, accounts, catalog_rows, as_of)


def item_price_at_sale(spark, data_dir, as_of=AS_OF):
    """Every sold item's price beside the product's list price when its order was created."""
    log = _log(spark, data_dir)
    prices = sales.list_prices(log.catalog, state.cut(log.dim_products(), as_of))
    return sales.prices_at_sale(log.current_items(as_of), log.live_orders(as_of), prices)
