"""Reporting tables kept up to date from the stored shop tables.

A run loads the change records that no earlier run has loaded, then writes each reporting table anew
from the stored tables. Old messages are not parsed again, and the tables come out the same however the
records are divided into runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import decode, quality, sales, skew, state
from tidemark.plans.ingest import ingest_batch, stored_log
from tidemark.plans.shop import ShopLog
from tidemark.plans.store import Store

#: Reporting tables, and the column whose sum tells how much money each shows.
REPORTS = {"sales_mart_daily": "revenue", "order_wide_snapshot": "total_amount", "dim_customers_scd2": None}


def current_rows(log: ShopLog, as_of=None, heavy: dict[str, list] | None = None) -> quality.CurrentRows:
    """Current rows of all six tables. ``heavy`` lists references that many rows share."""

    def keyed(df: DataFrame, key: str) -> DataFrame:
        return df.withColumnRenamed(key, "id")

    return quality.CurrentRows(
        customers=log.current_customers(as_of),
        products=log.current_products(as_of),
        orders=keyed(log.live_orders(as_of), "order_id"),
        order_items=keyed(log.current_items(as_of), "order_item_id"),
        payments=keyed(log.current_payments(as_of), "payment_id"),
        inventory_events=keyed(log.inventory(), "event_id"),
        heavy=heavy or {},
    )


def sales_mart(log: ShopLog, as_of, heavy: dict[str, list]) -> DataFrame:
    """Orders, units and revenue by day, country and category."""
    return sales.daily_mart(log.live_orders(as_of), log.current_items(as_of), log.current_customers(as_of, live_only=True),
                            log.current_products(as_of, live_only=True), heavy)


def load_new(spark: SparkSession, store: Store, records: DataFrame) -> None:
    """Decode the records that no committed batch has loaded, as one batch; without any, nothing is written."""
    key = list(decode.RAW_KEY)
    loaded = store.read("loaded")
    if loaded is not None:
        records = records.join(loaded.select(*key), key, "left_anti").select(*records.columns)
        if records.isEmpty():
            return
    batch = store.next_batch_id()
    store.write_batch(records.select(*key).distinct(), "loaded", batch, sort_by=key)
    ingest_batch(spark, records, store, batch)


def refresh(spark: SparkSession, store: Store, records: DataFrame, accounts: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Load new ``records``, write the reporting tables as of a moment, and return rows and amount of each."""
    load_new(spark, store, records)
    log = stored_log(spark, store, accounts, catalog, records.where("false"))
    heavy = skew.heavy_keys(log.fact_orders(), {"customer_id": F.col("customer_id")}) | skew.heavy_keys(
        log.fact_order_items(), {"order_id": F.col("order_id"), "product_id": F.col("product_id")})
    tables = {
        "sales_mart_daily": sales_mart(log, as_of, heavy),
        "order_wide_snapshot": quality.order_wide_snapshot(current_rows(log, as_of, heavy)),
        "dim_customers_scd2": state.customer_history(accounts, log.dim_customers()),
    }
    parts = []
    for name, amount in REPORTS.items():
        written = spark.read.schema(tables[name].schema).parquet(store.write_generation(tables[name], name))
        total = F.coalesce(F.sum(amount), F.lit(0)) if amount else F.lit(None)
        parts.append(written.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"), total.cast("decimal(18,2)").alias("amount")))
    return reduce(DataFrame.unionByName, parts)
