"""Sales reports over current orders, items, payments, customers and products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.decode import DIM_PRODUCTS_SQL
from tidemark.operators.quality import CURRENT_ITEMS_SQL, CURRENT_ORDERS_SQL, CURRENT_PAYMENTS_SQL
from tidemark.operators.skew import join_spread
from tidemark.operators.state import SNAPSHOT_BACKFILL_SQL
from tidemark.specs import PAID_STATES, SNAPSHOT_VERSION

#: Codes of the countries that customers write out.
COUNTRY_CODES = {
    "indonesia": "ID", "malaysia": "MY", "singapore": "SG", "vietnam": "VN",
    "philippines": "PH", "thailand": "TH", "australia": "AU", "japan": "JP",
}


def stripped(text: Column) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def country_code(text: Column) -> Column:
    """Two-letter code of a country given as code or name, in any case; null for any other text."""
    text = stripped(text)
    names = F.create_map(*[F.lit(x) for pair in COUNTRY_CODES.items() for x in pair])
    return F.when(text.rlike(r"\A[A-Za-z]{2}\z"), F.upper(text)).otherwise(F.try_element_at(names, F.lower(text)))


def customer_countries(customers: DataFrame) -> DataFrame:
    """Each customer's country as stored, its code, and how many customers write it exactly so."""
    spellings = customers.groupBy(F.col("country").alias("spelling")).agg(F.count("*").alias("spelling_customers"))
    return customers.join(spellings, F.col("country").eqNullSafe(F.col("spelling"))).select(
        "id", "country", country_code(F.col("country")).alias("country_code"), "spelling_customers")


def order_payment_conflicts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose status contradicts their successful payments, with the sum received."""
    paid = (
        payments.filter(F.col("status") == "success").groupBy("order_id")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("received"), F.lit(True).alias("paid"))
    )
    conflict = F.when(F.col("status").isin(*PAID_STATES) & F.col("paid").isNull(), "unpaid_release").when(
        F.col("status").isin("pending", "cancelled") & F.col("paid"), "unclaimed_payment")
    return (
        orders.join(paid, "order_id", "left").withColumn("conflict", conflict).filter(F.col("conflict").isNotNull())
        .select("order_id", "status", "total_amount", "conflict",
                F.coalesce("received", F.lit(0).cast("decimal(18,2)")).alias("received"))
    )


def sold_products(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct products of every sold order: order_id, product_id."""
    sold = orders.filter(F.col("status").isin(*PAID_STATES)).select("order_id")
    return items.select("order_id", "product_id").distinct().join(sold, "order_id", "left_semi")


def bought_together(sold: DataFrame) -> DataFrame:
    """For each pair of products in one order: orders with both, and orders with each of them.

    ``sold`` comes from :func:`sold_products` and is read several times, so store it first.
    """
    each = sold.groupBy("product_id").agg(F.count("*").alias("orders"))
    side = lambda df, name: df.withColumnsRenamed({"product_id": f"product_{name}", "orders": f"orders_{name}"})
    return (
        side(sold, "a").join(side(sold, "b"), "order_id").filter("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
        .join(side(each, "a"), "product_a").join(side(each, "b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b")
    )


def daily_mart(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
               heavy: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Orders, units and revenue of sold items by day, customer country and product category.

    Items of unknown customers or products stay, with a null country or category. Items are summed for
    each order and product's category before they meet the orders. ``heavy`` lists the customer_id and
    product_id values that many rows refer to.
    """
    heavy = heavy or {}
    category = F.nullif(F.lower(stripped(F.col("category"))), F.lit(""))
    per_order = (
        join_spread(items, products.select(F.col("id").alias("product_id"), category.alias("category")), "product_id", "left",
                    heavy.get("product_id", ()))
        .groupBy("order_id", "category").agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    )
    countries = customers.select(F.col("id").alias("customer_id"), country_code(F.col("country")).alias("country_code"))
    sold = (
        join_spread(orders.filter(F.col("status").isin(*PAID_STATES)), countries, "customer_id", "left", heavy.get("customer_id", ()))
        .select("order_id", F.to_date("created_at").alias("day"), "country_code")
    )
    # One row for each order and category, so counting rows counts distinct orders.
    return per_order.join(sold, "order_id").groupBy("day", "country_code", "category").agg(
        F.count("*").alias("orders"), F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"))


def list_prices(catalog: DataFrame, product_log: DataFrame) -> DataFrame:
    """Every price that a product ever had: product_id, since, and the rank by which later versions win."""
    rank = lambda version, since, decoded: F.struct(version.alias("version"), since.alias("since"), F.lit(decoded).alias("decoded"), "price")
    exported = catalog.select(
        F.col("id").alias("product_id"), F.col("updated_at").alias("since"),
        rank(F.lit(SNAPSHOT_VERSION).cast("bigint"), F.col("updated_at"), 0).alias("version"))
    changed = product_log.filter(F.col("is_deleted") == 0).select(
        F.col("id").alias("product_id"), F.col("event_time").alias("since"), rank(F.col("_version"), F.col("event_time"), 1).alias("version"))
    return exported.unionByName(changed)


def prices_at_sale(items: DataFrame, orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Each sold item with the list price in force when its order was created; null if there was none.

    An as-of join: items and prices of a product are put into one line by time, and each item takes the highest version
    that came before it. A line is cut by days, and what was in force at midnight is carried into the day, so the
    items of a flash sale are many tasks' work.
    """
    sold = orders.filter(F.col("status").isin(*PAID_STATES)).select("order_id", F.col("created_at").alias("at"))
    sales = items.select(F.struct("order_item_id", "order_id", "unit_price").alias("item"), "product_id", "order_id").join(sold, "order_id").drop("order_id")
    events = sales.unionByName(prices.withColumnRenamed("since", "at"), allowMissingColumns=True).withColumn("day", F.to_date("at"))
    before = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("product_id", "day").agg(F.max("version").alias("version"))
        .select("product_id", "day", F.max("version").over(before).alias("version"))
        .filter(F.col("version").isNotNull()).withColumn("at", F.col("day").cast("timestamp"))
    )
    # All rows up to an instant, those at the same instant included.
    so_far = Window.partitionBy("product_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    priced = events.unionByName(carried, allowMissingColumns=True).withColumn("list_price", F.max("version").over(so_far)["price"])
    return priced.filter(F.col("item").isNotNull()).select(
        "item.order_item_id", "item.order_id", "product_id", F.col("at").alias("sold_at"), "item.unit_price", "list_price",
        (F.col("item.unit_price") - F.col("list_price")).cast("decimal(13,2)").alias("difference"))


# ---- DuckDB statements of these reports (at 2026-11-17 18:00 UTC) ----------------------------------

_NAMED = " ".join(f"WHEN '{name}' THEN '{code}'" for name, code in COUNTRY_CODES.items())

CUSTOMER_COUNTRIES_SQL = f"""
WITH c AS (SELECT *, regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS t FROM ({SNAPSHOT_BACKFILL_SQL}))
SELECT id, country,
       CASE WHEN regexp_full_match(t, '[A-Za-z]{{2}}') THEN upper(t) ELSE CASE lower(t) {_NAMED} END END AS country_code,
       count(*) OVER (PARTITION BY country) AS spelling_customers
FROM c
"""

ORDER_PAYMENT_CONFLICTS_SQL = f"""
WITH paid AS (SELECT order_id, sum(amount) AS received FROM ({CURRENT_PAYMENTS_SQL}) WHERE status = 'success' GROUP BY order_id)
SELECT o.order_id, o.status, o.total_amount,
       CASE WHEN p.order_id IS NULL THEN 'unpaid_release' ELSE 'unclaimed_payment' END AS conflict,
       coalesce(p.received, 0) AS received
FROM ({CURRENT_ORDERS_SQL}) o LEFT JOIN paid p USING (order_id)
WHERE (o.status IN ('paid', 'shipped', 'delivered') AND p.order_id IS NULL)
   OR (o.status IN ('pending', 'cancelled') AND p.order_id IS NOT NULL)
"""

BOUGHT_TOGETHER_SQL = f"""
WITH sold AS (
    SELECT DISTINCT order_id, product_id FROM ({CURRENT_ITEMS_SQL})
    WHERE order_id IN (SELECT order_id FROM ({CURRENT_ORDERS_SQL}) WHERE status IN ('paid', 'shipped', 'delivered'))
), per_product AS (SELECT product_id, count(*) AS n FROM sold GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b
FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN per_product x ON x.product_id = a.product_id JOIN per_product y ON y.product_id = b.product_id
GROUP BY 1, 2
"""

ITEM_PRICES_SQL = f"""
WITH prices AS (
    SELECT id AS product_id, updated_at AS since, {SNAPSHOT_VERSION} AS version, 0 AS decoded, price FROM product_catalog
    UNION ALL
    SELECT id, event_time, _version, 1, price FROM ({DIM_PRODUCTS_SQL})
    WHERE is_deleted = 0 AND event_time <= TIMESTAMP '2026-11-17 18:00:00'
)
SELECT i.order_item_id, i.order_id, i.product_id, o.created_at AS sold_at, i.unit_price, p.price AS list_price,
       CAST(i.unit_price - p.price AS DECIMAL(13, 2)) AS difference
FROM ({CURRENT_ITEMS_SQL}) i JOIN ({CURRENT_ORDERS_SQL}) o USING (order_id)
LEFT JOIN prices p ON p.product_id = i.product_id AND p.since <= o.created_at
WHERE o.status IN ('paid', 'shipped', 'delivered')
QUALIFY row_number() OVER (PARTITION BY i.order_item_id ORDER BY p.version DESC NULLS LAST, p.since DESC, p.decoded DESC, p.price DESC) = 1
"""
