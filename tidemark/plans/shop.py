"""The shop's decoded tables, built lazily from raw change records or read from a store.

:class:`ShopLog` is the one place that knows how raw records become decoded tables. Queries ask it
for ``fact_orders()``, ``live_orders(as_of)`` and so on, and do not care whether the tables are
decoded on the fly from ``cdc_messages`` or read back from the Parquet tables an ingest job wrote.
Every accessor returns a DataFrame: nothing is collected and nothing runs until a query acts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import to_datetime
from tidemark.operators import decode, rollups, state
from tidemark.sources import read_table
from tidemark.specs import DEFAULT_INCLUDE, SHOP_TABLES

DECODED_TABLES = (
    "dim_customers", "dim_products", "fact_orders", "order_status_history",
    "fact_order_items", "fact_payments", "fact_inventory_events",
)
_TARGET_SPEC = {spec.target: spec for spec in SHOP_TABLES.values()}


class ShopLog:
    """Decoded view of one shop's change feed and its snapshot exports."""

    def __init__(
        self,
        spark: SparkSession,
        raw: DataFrame | None = None,
        accounts: DataFrame | None = None,
        catalog: DataFrame | None = None,
        stored: dict[str, DataFrame] | None = None,
        include: Iterable[str] = DEFAULT_INCLUDE,
        changes: DataFrame | None = None,
    ):
        self.spark = spark
        self.raw = raw
        self._accounts = accounts
        self._catalog = catalog
        self._stored = stored or {}
        self.include = tuple(include)
        self._changes = changes

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kw) -> ShopLog:
        """Decode the raw inputs found in ``data_dir`` (one Parquet table per input)."""
        return cls(
            spark,
            raw=read_table(spark, data_dir, "cdc_messages"),
            accounts=read_table(spark, data_dir, "customer_accounts"),
            catalog=read_table(spark, data_dir, "product_catalog"),
            **kw,
        )

    def kept(self, path: str) -> ShopLog:
        """The same log with its distinct changes written once to ``path``, a folder for each topic.

        For queries over several tables: every record is parsed once, and each table reads its own folder.
        """
        self.changes.write.partitionBy("topic").parquet(path)
        changes = self.spark.read.schema(self.changes.schema).parquet(path).select(*self.changes.columns)
        return ShopLog(self.spark, accounts=self._accounts, catalog=self._catalog, include=self.include, changes=changes)

    # ---- raw records -------------------------------------------------------------------------

    @cached_property
    def envelopes(self) -> DataFrame:
        """Every record of the included topics, parsed once and classified."""
        return decode.envelope(decode.route(self.raw, self.include))

    @cached_property
    def dead_letter(self) -> DataFrame:
        if "dead_letter" in self._stored:
            return self._stored["dead_letter"]
        return decode.dead_letter(self.envelopes).dropDuplicates(list(decode.RAW_KEY))

    @cached_property
    def parsed(self) -> DataFrame:
        """Decodable row changes, one row per received copy."""
        return decode.parsed_changes(self.envelopes)

    @cached_property
    def parsed_records(self) -> DataFrame:
        """Decodable row changes, each (topic, partition, offset) once."""
        return self.parsed.dropDuplicates(list(decode.RAW_KEY))

    @cached_property
    def changes(self) -> DataFrame:
        """Distinct changes of all tables: first received copy per (table, row, version, op)."""
        if self._changes is not None:
            return self._changes
        return decode.distinct_changes(self.parsed)

    # ---- decoded tables ----------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        if name in self._stored:
            return self._stored[name]
        if name == "order_status_history":
            return decode.order_history(self.table("fact_orders"))
        if name == "fact_inventory_events":
            return decode.inventory_ledger(self.changes)
        return decode.decode_table(self.changes, _TARGET_SPEC[name])

    def dim_customers(self) -> DataFrame:
        return self.table("dim_customers")

    def dim_products(self) -> DataFrame:
        return self.table("dim_products")

    def fact_orders(self, as_of=None) -> DataFrame:
        return self._cut(self.table("fact_orders"), as_of)

    def history(self, as_of=None) -> DataFrame:
        return self._cut(self.table("order_status_history"), as_of)

    def fact_order_items(self, as_of=None) -> DataFrame:
        return self._cut(self.table("fact_order_items"), as_of)

    def fact_payments(self, as_of=None) -> DataFrame:
        return self._cut(self.table("fact_payments"), as_of)

    def inventory(self) -> DataFrame:
        return self.table("fact_inventory_events")

    @staticmethod
    def _cut(log: DataFrame, as_of) -> DataFrame:
        """Changes committed by ``as_of``. A stored history partitioned by month of commit
        (``yyyymm`` of event_time) also gets a partition filter, so later months are not read."""
        if as_of is None:
            return log
        if "yyyymm" in log.columns:
            t = to_datetime(as_of)
            log = log.filter(F.col("yyyymm") <= F.lit(t.year * 100 + t.month))
        return state.cut(log, as_of)

    # ---- exports -----------------------------------------------------------------------------

    @property
    def accounts(self) -> DataFrame:
        return self._accounts

    @property
    def catalog(self) -> DataFrame:
        return self._catalog

    # ---- current state -----------------------------------------------------------------------

    def live_orders(self, as_of=None) -> DataFrame:
        return state.latest_orders(self.history(as_of))

    def all_orders(self, as_of=None) -> DataFrame:
        return state.latest_orders(self.fact_orders(as_of), include_deleted=True)

    def current_items(self, as_of=None) -> DataFrame:
        return state.latest(self.fact_order_items(as_of), "order_item_id")

    def current_payments(self, as_of=None) -> DataFrame:
        return state.latest(self.fact_payments(as_of), "payment_id")

    def current_customers(self, as_of=None, live_only: bool = False) -> DataFrame:
        return state.current_customers(self.accounts, self._cut(self.dim_customers(), as_of), live_only)

    def current_products(self, as_of=None, live_only: bool = False) -> DataFrame:
        return state.current_products(self.catalog, self._cut(self.dim_products(), as_of), live_only)

    # ---- rollups -----------------------------------------------------------------------------

    def revenue_per_minute(self, as_of=None) -> DataFrame:
        return self._stored_rollup("agg_revenue_per_minute", as_of) or rollups.revenue_per_minute(self.fact_orders(as_of))

    def product_sales_daily(self, as_of=None) -> DataFrame:
        return self._stored_rollup("agg_product_sales_daily", as_of) or rollups.product_sales_daily(
            self.fact_order_items(as_of))

    def payment_status_hourly(self, as_of=None) -> DataFrame:
        return self._stored_rollup("agg_payment_status_hourly", as_of) or rollups.payment_status_hourly(
            self.fact_payments(as_of))

    def _stored_rollup(self, name: str, as_of) -> DataFrame | None:
        """Stored partials answer only for the present; a past instant is rebuilt from the log."""
        if as_of is None and name in self._stored:
            return rollups.merge_named(self._stored[name], name)
        return None

    def rollups_long(self, as_of=None) -> DataFrame:
        return rollups.long_form(
            self.revenue_per_minute(as_of), self.product_sales_daily(as_of), self.payment_status_hourly(as_of)
        )

    def table_counts(self) -> DataFrame:
        """Row counts of the seven decoded tables from one pass over the distinct changes."""
        per_table = self.changes.groupBy("table_name").agg(F.count(F.lit(1)).alias("value"))
        names = self.spark.createDataFrame(
            [(spec.target, spec.table) for spec in SHOP_TABLES.values() if spec.versioned]
            + [("order_status_history", "orders")],
            "metric string, table_name string",
        )
        versioned = names.join(per_table, "table_name", "left").select(
            "metric", F.coalesce("value", F.lit(0).cast("bigint")).alias("value")
        )
        ledger = self.inventory().agg(F.lit("fact_inventory_events").alias("metric"), F.count(F.lit(1)).alias("value"))
        return versioned.unionByName(ledger)
