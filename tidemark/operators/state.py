"""Versioned state: latest row per key, time travel, compaction and snapshot backfill.

A versioned log holds many rows per key. The winner of a key is its greatest row by
(_version, is_deleted, event_time); deleted keys are dropped only after the winner is chosen, so an
older version can never revive a deleted row.

Resolution is one ``groupBy(key)`` whose aggregates are ``max`` over structs led by the ranking
fields. Spark combines them map-side before the shuffle, so a hot key (a flash-sale product, a
shared guest account) reaches the exchange as at most one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ts_lit
from tidemark.specs import SNAPSHOT_TIME, SNAPSHOT_VERSION

RANK = ("_version", "is_deleted", "event_time")


def winner_struct(log: DataFrame, data_cols: Sequence[str]) -> Column:
    """The struct whose maximum per key is the winning row: ranking fields, then op, then data.

    Every resolution (latest state, time travel at one or many instants) uses this one ordering,
    so exact ties on version, delete flag and commit time break the same way everywhere.
    """
    cols = set(log.columns)
    meta = [c for c in ("_version", "is_deleted", "event_time", "op") if c in cols]
    return F.struct(*[F.col(c) for c in RANK], *[F.col(c) for c in meta if c not in RANK],
                    *[F.col(c) for c in data_cols])


def resolve(
    log: DataFrame,
    key: str,
    data_cols: Sequence[str],
    include_deleted: bool = False,
    extra_aggs: dict[str, Column] | None = None,
    keep: Sequence[str] = ("_version", "is_deleted"),
) -> DataFrame:
    """Winner per key; deleted keys dropped, or kept with their last non-delete data.

    ``keep`` lists the winner's ranking/meta columns to return after the data columns.
    """
    winner = F.max(winner_struct(log, data_cols)).alias("_w")
    aggs = [winner]
    if include_deleted:
        live = F.struct(F.col("_version"), F.col("event_time"), *[F.col(c) for c in data_cols])
        aggs.append(F.max(F.when(F.col("is_deleted") == 0, live)).alias("_nd"))
    extra_aggs = extra_aggs or {}
    grouped = log.groupBy(key).agg(*aggs, *[agg.alias(name) for name, agg in extra_aggs.items()])
    if not include_deleted:
        grouped = grouped.filter(F.col("_w.is_deleted") == 0)
        data = [F.col(f"_w.{c}").alias(c) for c in data_cols]
    else:
        # A deleted key carries the data of its last live version. With no live version left, the
        # winner's own columns stand in: defaults for a key-only delete, or the data a compacted
        # delete marker already carries, which keeps compaction idempotent.
        deleted = F.col("_w.is_deleted") == 1
        data = [
            F.when(deleted & F.col("_nd").isNotNull(), F.col(f"_nd.{c}")).otherwise(F.col(f"_w.{c}")).alias(c)
            for c in data_cols
        ]
    return grouped.select(F.col(key), *data, *[F.col(f"_w.{c}").alias(c) for c in keep], *extra_aggs)


ORDER_DATA = ("customer_id", "status", "total_amount", "created_at", "updated_at")


def latest_orders(log: DataFrame, include_deleted: bool = False) -> DataFrame:
    """Current state of each order from fact_orders or order_status_history rows."""
    return resolve(log, "order_id", ORDER_DATA, include_deleted)


def data_of(log: DataFrame, key: str) -> list[str]:
    return [c for c in log.columns if c not in (key, "_version", "is_deleted", "event_time", "op", "yyyymm")]


def latest(log: DataFrame, key: str, include_deleted: bool = False) -> DataFrame:
    """Current state of any versioned log keyed by ``key``."""
    return resolve(log, key, data_of(log, key), include_deleted)


def cut(log: DataFrame, t) -> DataFrame:
    """Changes committed at or before ``t``."""
    return log.filter(F.col("event_time") <= ts_lit(t))


def as_of(log: DataFrame, key: str, t, include_deleted: bool = False) -> DataFrame:
    """Time travel: the state each key had at ``t``; later commits have no effect."""
    return latest(cut(log, t), key, include_deleted)


def compact(log: DataFrame, key: str) -> DataFrame:
    """One row per key: the winner, deletes kept as markers that carry the last live data.

    Resolving the compacted rows gives the same answer as resolving the full log, with or without
    deleted keys, and compacting again changes nothing.
    """
    cols = data_of(log, key)
    return resolve(log, key, cols, include_deleted=True,
                   keep=("_version", "is_deleted", "event_time", "op")).select(*log.columns)


def export_versions(export: DataFrame, columns: Sequence[str], snapshot_version: int = SNAPSHOT_VERSION,
                    snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Rows of a table export taken at the snapshot, as snapshot versions of the log."""
    return export.select(
        *[F.col(c) for c in columns],
        F.lit(snapshot_version).cast("bigint").alias("_version"),
        F.lit(0).alias("is_deleted"),
        ts_lit(snapshot_time).alias("event_time"),
        F.lit("r").alias("op"),
    )


def with_export(export: DataFrame, log: DataFrame, key: str, columns: Sequence[str], **kw) -> DataFrame:
    """Union of export rows and decoded rows with a source rank that lets decoded rows win ties."""
    exp = export_versions(export.withColumnRenamed("id", key) if key != "id" else export,
                          [key, *columns], **kw)
    return exp.withColumn("_src", F.lit(0)).unionByName(
        log.select(key, *columns, "_version", "is_deleted", "event_time", "op").withColumn("_src", F.lit(1))
    )


def current_with_export(export: DataFrame, log: DataFrame, key: str, columns: Sequence[str],
                        live_only: bool = False, extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """Current rows of a table seeded from an export and superseded by later changes.

    Ties on version go to the delete, then the later commit, then the decoded change over the
    export row. With ``live_only`` the latest non-delete version wins even if the key was later
    deleted (used to name customers and products of past orders). ``extra_aggs`` adds aggregates over
    all versions of a key.
    """
    extra_aggs = extra_aggs or {}
    rows = with_export(export, log, key, columns)
    if live_only:
        rows = rows.filter(F.col("is_deleted") == 0)
    win = F.max(F.struct("_version", "is_deleted", "event_time", "_src", *columns)).alias("_w")
    out = rows.groupBy(key).agg(win, *[agg.alias(name) for name, agg in extra_aggs.items()])
    if not live_only:
        out = out.filter(F.col("_w.is_deleted") == 0)
    return out.select(
        key, *[F.col(f"_w.{c}").alias(c) for c in columns], F.col("_w._version").alias("_version"), *extra_aggs)


CUSTOMER_COLUMNS = ("email", "full_name", "country", "created_at", "updated_at")
PRODUCT_COLUMNS = ("sku", "name", "category", "price", "stock_qty", "updated_at")


def current_customers(accounts: DataFrame, dim_customers: DataFrame, live_only: bool = False) -> DataFrame:
    return current_with_export(accounts, dim_customers, "id", CUSTOMER_COLUMNS, live_only)


def current_products(catalog: DataFrame, dim_products: DataFrame, live_only: bool = False) -> DataFrame:
    return current_with_export(catalog, dim_products, "id", PRODUCT_COLUMNS, live_only)


def net_changes(versions: DataFrame, key: str, columns: Sequence[str], rank: Sequence[str], since, until,
                first: bool = False) -> DataFrame:
    """What became of each row between two moments: change, changed_columns and the later ``columns``.

    At either moment a row is its greatest version by ``rank`` (the least with ``first``) among those committed by
    then; versions with ``always`` count at every moment. Rows that are the same at both are left out, however often
    they changed in between. One pass over the versions gives both moments.
    """
    version = F.struct(*rank, *[c for c in ("is_deleted", *columns) if c not in rank])
    winner = F.min if first else F.max
    at = lambda moment: winner(F.when(F.col("always") | (F.col("event_time") <= ts_lit(moment)), version))
    both = versions.groupBy(key).agg(at(since).alias("earlier"), at(until).alias("later"))

    def value(side: str, name: str) -> Column:
        column = F.col(f"{side}.{name}")
        return F.date_trunc("millisecond", column) if versions.schema[name].dataType.typeName() == "timestamp" else column

    was, stays = (F.coalesce(F.col(f"{side}.is_deleted") == 0, F.lit(False)) for side in ("earlier", "later"))
    differing = F.array_compact(F.array(*[
        F.when(~value("earlier", c).eqNullSafe(value("later", c)), F.lit(c)) for c in sorted(columns)]))
    change = F.when(stays & ~was, "insert").when(was & ~stays, "delete").when(was & stays & (F.size(differing) > 0), "update")
    return (
        both.withColumn("change", change).filter("change is not null")
        .select(key, "change", F.when(F.col("change") == "update", differing).alias("changed_columns"),
                *[F.when(stays, F.col(f"later.{c}")).alias(c) for c in columns])
    )


def without_erased(accounts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """All versions of all customers, without email and name where the customer is deleted for good.

    The winner among a customer's versions decides, whatever the order of arrival; a customer created
    again after the delete keeps all text. An export row that a decoded row repeats is dropped, and a
    customer that the export lists twice has one row.
    """
    columns = ("email", "full_name", "country")
    key = ["id", "_version", "op"]
    decoded = with_export(accounts, dim_customers, "id", columns)
    exported = (
        decoded.filter("_src = 0").join(dim_customers.select(*key), key, "left_anti")
        .groupBy(*key).agg(F.max(F.struct("event_time", *columns)).alias("_e")).select(*key, "_e.*")
    )
    versions = exported.unionByName(decoded.filter("_src = 1").select(*exported.columns))
    gone = (
        decoded.groupBy("id").agg(F.max(F.struct(*RANK, "_src")).alias("_w"))
        .filter(F.col("_w.is_deleted") == 1).select("id", F.lit(True).alias("erased"))
    )
    erased = F.coalesce("erased", F.lit(False))
    blank = lambda name: F.when(erased, "").otherwise(F.col(name)).alias(name)
    return versions.join(gone, "id", "left").select(
        *key, "event_time", blank("email"), blank("full_name"), "country", erased.alias("erased"))


def customer_history(accounts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Validity intervals per customer version (slowly changing dimension, type 2).

    Each non-delete version is valid from its commit time until the commit time of the next
    version of the same customer; a delete ends the interval before it and adds no row.
    """
    rows = with_export(accounts, dim_customers, "id", ("email", "full_name", "country"))
    w = Window.partitionBy("id").orderBy("_version", "is_deleted", "event_time", "_src")
    return (
        rows.withColumn("valid_to", F.lead("event_time").over(w))
        .filter(F.col("is_deleted") == 0)
        .select(
            "id", "_version", "email", "full_name", "country",
            F.col("event_time").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def _latest_orders_sql(cut: str = "") -> str:
    from tidemark.operators.decode import ORDER_CHANGES_SQL

    return f"""
WITH fact_orders AS ({ORDER_CHANGES_SQL}),
log AS (SELECT * FROM fact_orders {cut}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY _version DESC, is_deleted DESC, event_time DESC, op DESC, customer_id DESC, status DESC,
                 total_amount DESC, created_at DESC, updated_at DESC) AS rn
    FROM log
)
SELECT order_id, customer_id, status, total_amount, created_at, updated_at, _version, is_deleted
FROM ranked WHERE rn = 1 AND is_deleted = 0
"""


# DuckDB SQL for the live orders (latest non-deleted version per order) over cdc_messages.
LATEST_ORDERS_SQL = _latest_orders_sql()

# DuckDB SQL for the live orders at 2026-11-10 00:00 UTC (time travel over the order history).
STATE_AS_OF_SQL = _latest_orders_sql("WHERE event_time <= TIMESTAMP '2026-11-10 00:00:00'")


def _all_orders_sql(cut: str = "") -> str:
    """Every order's winner, deleted ones carrying their last live data (DuckDB)."""
    from tidemark.operators.decode import ORDER_CHANGES_SQL

    data = ("customer_id", "status", "total_amount", "created_at", "updated_at")
    pick = ", ".join(f"CASE WHEN w.is_deleted = 1 AND nd.order_id IS NOT NULL THEN nd.{c} ELSE w.{c} END AS {c}" for c in data)
    return f"""
WITH log AS (SELECT * FROM ({ORDER_CHANGES_SQL}) {cut}),
w AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _version DESC, is_deleted DESC, event_time DESC,
        op DESC, customer_id DESC, status DESC, total_amount DESC, created_at DESC, updated_at DESC) AS rn
    FROM log
),
nd AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _version DESC, event_time DESC,
        customer_id DESC, status DESC, total_amount DESC, created_at DESC, updated_at DESC) AS rn
    FROM log WHERE is_deleted = 0
)
SELECT w.order_id, {pick}, w._version, w.is_deleted,
       (SELECT min(created_at) FROM log l WHERE l.order_id = w.order_id AND l.is_deleted = 0) AS first_created
FROM w LEFT JOIN nd ON nd.order_id = w.order_id AND nd.rn = 1
WHERE w.rn = 1
"""


def _customer_versions_sql() -> str:
    from tidemark.operators.decode import DIM_CUSTOMERS_SQL

    return f"""
SELECT id, email, full_name, country, created_at AT TIME ZONE 'UTC' AS created_at,
       updated_at AT TIME ZONE 'UTC' AS updated_at, 80000000000000 AS _version, 0 AS is_deleted,
       TIMESTAMP '2026-10-18 00:00:00' AS event_time, 0 AS src
FROM customer_accounts
UNION ALL
SELECT id, email, full_name, country, created_at, updated_at, _version, is_deleted, event_time, 1 AS src
FROM ({DIM_CUSTOMERS_SQL})
"""


# DuckDB SQL for the customer dimension seeded from the snapshot export.
SNAPSHOT_BACKFILL_SQL = f"""
WITH v AS ({_customer_versions_sql()}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, is_deleted DESC, event_time DESC, src DESC,
        email DESC, full_name DESC, country DESC, created_at DESC, updated_at DESC) AS rn
    FROM v
)
SELECT id, email, full_name, country, created_at, updated_at, _version FROM ranked WHERE rn = 1 AND is_deleted = 0
"""

DUPLICATE_CUSTOMERS_SQL = f"""
WITH cur AS ({SNAPSHOT_BACKFILL_SQL})
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized_email, count(*) AS customers,
       list_sort(list(id)) AS customer_ids
FROM cur GROUP BY 1 HAVING count(*) >= 2 ORDER BY 1
"""


CARRIED = ("_carried_version", "_carried_time")


def compact_carrying(log: DataFrame, key: str) -> DataFrame:
    """:func:`compact`, plus the version and commit time of the data a delete marker carries.

    A table that is compacted again and again (a maintained current-state table) needs them: when a
    late live version arrives after compaction, it must compete with the carried data by version,
    which the bare marker no longer shows.
    """
    cols = [c for c in data_of(log, key) if c not in CARRIED]
    grouped = log.groupBy(key).agg(
        F.max(F.struct("_version", "is_deleted", "event_time", "op", *cols)).alias("_w"),
        F.max(F.when(F.col("is_deleted") == 0, F.struct("_version", "event_time", *cols))).alias("_nd"),
    )
    carried = (F.col("_w.is_deleted") == 1) & F.col("_nd").isNotNull()
    return grouped.select(
        key,
        *[F.when(carried, F.col(f"_nd.{c}")).otherwise(F.col(f"_w.{c}")).alias(c) for c in cols],
        *[F.col(f"_w.{c}").alias(c) for c in ("_version", "is_deleted", "event_time", "op")],
        F.when(carried, F.col("_nd._version")).alias("_carried_version"),
        F.when(carried, F.col("_nd.event_time")).alias("_carried_time"),
    )


def expand_carried(compacted: DataFrame, key: str) -> DataFrame:
    """Compacted rows back into log rows: a carrying marker also yields its carried live version."""
    extra = {key, "_version", "is_deleted", "event_time", "op", *CARRIED, "through_batch"}
    cols = [c for c in compacted.columns if c not in extra]
    markers = compacted.drop(*CARRIED, "through_batch")
    live = compacted.filter(F.col("_carried_version").isNotNull()).select(
        key, *cols,
        F.col("_carried_version").alias("_version"), F.lit(0).alias("is_deleted"),
        F.col("_carried_time").alias("event_time"), F.lit("u").alias("op"),
    )
    return markers.unionByName(live)


def _compact_sql() -> str:
    from tidemark.operators.decode import ORDER_CHANGES_SQL

    data = ("customer_id", "status", "total_amount", "created_at", "updated_at")
    pick = ", ".join(f"CASE WHEN w.is_deleted = 1 AND nd.order_id IS NOT NULL THEN nd.{c} ELSE w.{c} END AS {c}" for c in data)
    return f"""
WITH log AS ({ORDER_CHANGES_SQL}),
w AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _version DESC, is_deleted DESC, event_time DESC,
        op DESC, customer_id DESC, status DESC, total_amount DESC, created_at DESC, updated_at DESC) AS rn FROM log),
nd AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _version DESC, event_time DESC,
        customer_id DESC, status DESC, total_amount DESC, created_at DESC, updated_at DESC) AS rn
       FROM log WHERE is_deleted = 0)
SELECT w.order_id, {pick}, w._version, w.is_deleted, w.event_time, w.op
FROM w LEFT JOIN nd ON nd.order_id = w.order_id AND nd.rn = 1 WHERE w.rn = 1
"""


# DuckDB SQL for the compacted order table: one row per order, delete markers carrying live data.
COMPACT_ORDERS_SQL = _compact_sql()


CUSTOMER_HISTORY_SQL = f"""
WITH v AS ({_customer_versions_sql()}),
o AS (SELECT *, lead(event_time) OVER (PARTITION BY id ORDER BY _version, is_deleted, event_time, src) AS valid_to FROM v)
SELECT id, _version, email, full_name, country, event_time AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM o WHERE is_deleted = 0
"""
