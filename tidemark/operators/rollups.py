"""Additive rollups of change events and their merge.

The three rollups count change events, not current rows, and never retract: a second 'paid' update
of an order counts again and a later delete subtracts nothing. They are additive, so a stream can
store one partial per micro-batch and a reader sums the partials (:func:`merge`). Each build is a
hash aggregate with a map-side partial, so hot products or hours are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ROLLUP_KEYS = {
    "agg_revenue_per_minute": (("minute",), (("order_count", "bigint"), ("revenue", "decimal(18,2)"))),
    "agg_product_sales_daily": (("day", "product_id"), (("units_sold", "bigint"), ("revenue", "decimal(18,2)"))),
    "agg_payment_status_hourly": (("hour", "status"), (("payment_count", "bigint"), ("total_amount", "decimal(18,2)"))),
}


def revenue_per_minute(fact_orders: DataFrame, *more: Column) -> DataFrame:
    """Paid order change events per creation minute: count, revenue and any ``more`` aggregates."""
    return (
        fact_orders.filter((F.col("status") == "paid") & (F.col("is_deleted") == 0))
        .groupBy(F.date_trunc("minute", "created_at").alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").cast("decimal(18,2)").alias("revenue"),
            *more,
        )
    )


def product_sales_daily(fact_order_items: DataFrame, *more: Column) -> DataFrame:
    """Order item change events per commit day and product, paid or not: units, revenue and any ``more`` aggregates."""
    return (
        fact_order_items.filter(F.col("is_deleted") == 0)
        .groupBy(F.to_date("event_time").alias("day"), "product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
            *more,
        )
    )


def payment_status_hourly(fact_payments: DataFrame, *more: Column) -> DataFrame:
    """Payment change events per creation hour and status: count, amount and any ``more`` aggregates."""
    return (
        fact_payments.filter(F.col("is_deleted") == 0)
        .groupBy(F.date_trunc("hour", "created_at").alias("hour"), "status")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.sum("amount").cast("decimal(18,2)").alias("total_amount"),
            *more,
        )
    )


def correctable_partials(rollup: str, added: DataFrame, taken_back: DataFrame | None = None) -> DataFrame:
    """Partial rows of a rollup from the changes ``added``, less those that earlier partials should not have counted.

    The column ``changes`` counts changes, so that :func:`merge` can tell a bucket that lost all of its
    changes from one whose changes add up to nothing.
    """
    build = {"agg_revenue_per_minute": revenue_per_minute, "agg_product_sales_daily": product_sales_daily,
             "agg_payment_status_hourly": payment_status_hourly}[rollup]
    changes = F.count(F.lit(1)).alias("changes")
    partials = build(added, changes)
    if taken_back is None:
        return partials
    keys, measures = ROLLUP_KEYS[rollup]
    negative = [(-F.col(m)).cast(t).alias(m) for m, t in (*measures, ("changes", "bigint"))]
    return partials.unionByName(build(taken_back, changes).select(*keys, *negative))


def merge(partials: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, str]]) -> DataFrame:
    """Add up partial rollup rows of equal key into final rows.

    If there is a column ``changes``, buckets left without a change are dropped.
    """
    sums = [F.sum(m).cast(t).alias(m) for m, t in measures]
    if "changes" not in partials.columns:
        return partials.groupBy(*keys).agg(*sums)
    return partials.groupBy(*keys).agg(*sums, F.sum("changes").alias("changes")).filter("changes > 0").drop("changes")


def merge_named(partials: DataFrame, rollup: str) -> DataFrame:
    keys, measures = ROLLUP_KEYS[rollup]
    return merge(partials, keys, measures)


def long_form(revenue: DataFrame, product_sales: DataFrame, payment_status: DataFrame) -> DataFrame:
    """The three rollups as rows of one table: rollup, bucket, product_id, status, events, amount."""
    null_long = F.lit(None).cast("bigint")
    null_text = F.lit(None).cast("string")
    a = revenue.select(
        F.lit("revenue_per_minute").alias("rollup"), F.col("minute").alias("bucket"),
        null_long.alias("product_id"), null_text.alias("status"),
        F.col("order_count").alias("events"), F.col("revenue").alias("amount"),
    )
    b = product_sales.select(
        F.lit("product_sales_daily").alias("rollup"), F.col("day").cast("timestamp").alias("bucket"),
        F.col("product_id"), null_text.alias("status"),
        F.col("units_sold").alias("events"), F.col("revenue").alias("amount"),
    )
    c = payment_status.select(
        F.lit("payment_status_hourly").alias("rollup"), F.col("hour").alias("bucket"),
        null_long.alias("product_id"), F.col("status"),
        F.col("payment_count").alias("events"), F.col("total_amount").alias("amount"),
    )
    return a.unionByName(b).unionByName(c)


def _revenue_sql() -> str:
    from tidemark.operators.decode import ORDER_CHANGES_SQL

    return f"""
WITH fact_orders AS ({ORDER_CHANGES_SQL})
SELECT date_trunc('minute', created_at) AS minute, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(18, 2)) AS revenue
FROM fact_orders WHERE status = 'paid' AND is_deleted = 0
GROUP BY 1 ORDER BY 1
"""


# DuckDB SQL for the per-minute revenue rollup over cdc_messages.
REVENUE_PER_MINUTE_SQL = _revenue_sql()


def _rollup_sql(source: str, select: str, where: str, group: str) -> str:
    from tidemark.operators import decode

    return f"""
WITH log AS ({getattr(decode, source)})
SELECT {select} FROM log WHERE {where} GROUP BY {group} ORDER BY {group}
"""


# DuckDB SQL for the daily product sales and hourly payment status rollups over cdc_messages.
PRODUCT_SALES_DAILY_SQL = _rollup_sql(
    "FACT_ORDER_ITEMS_SQL",
    "CAST(event_time AS DATE) AS day, product_id, CAST(sum(quantity) AS BIGINT) AS units_sold, "
    "CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue",
    "is_deleted = 0", "1, 2")
PAYMENT_STATUS_HOURLY_SQL = _rollup_sql(
    "FACT_PAYMENTS_SQL",
    "date_trunc('hour', created_at) AS hour, status, count(*) AS payment_count, "
    "CAST(sum(amount) AS DECIMAL(18, 2)) AS total_amount",
    "is_deleted = 0", "1, 2")

# The merged partial rollups equal the whole-log rollup, so the same statement states both.
MERGED_REVENUE_SQL = REVENUE_PER_MINUTE_SQL



def _ingest_counts_sql() -> str:
    from tidemark.operators import decode

    parts = [
        ("dim_customers", decode.DIM_CUSTOMERS_SQL), ("dim_products", decode.DIM_PRODUCTS_SQL),
        ("fact_orders", decode.ORDER_CHANGES_SQL), ("order_status_history", decode.ORDER_CHANGES_SQL),
        ("fact_order_items", decode.FACT_ORDER_ITEMS_SQL), ("fact_payments", decode.FACT_PAYMENTS_SQL),
        ("fact_inventory_events", decode.INVENTORY_LEDGER_SQL), ("agg_revenue_per_minute", REVENUE_PER_MINUTE_SQL),
        ("agg_product_sales_daily", PRODUCT_SALES_DAILY_SQL), ("agg_payment_status_hourly", PAYMENT_STATUS_HOURLY_SQL),
        ("dead_letter", decode.DEAD_LETTER_SQL),
    ]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS target, count(*) AS rows FROM ({sql})" for name, sql in parts)


# DuckDB SQL for the row count of every target an ingest writes over the whole change log.
INGEST_COUNTS_SQL = _ingest_counts_sql()
