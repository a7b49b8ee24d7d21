"""Merchant product feed: validation and idempotent load into the product catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Price text: optional minus sign, digits, optionally a point and one or two digits.
PRICE_TEXT = r"^-?\d+(\.\d{1,2})?$"


def _blank(c: Column) -> Column:
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == "")


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_sku(c: Column) -> Column:
    return F.upper(_trim(c))


def feed_checks(feed: DataFrame) -> DataFrame:
    """Feed lines, each (feed_file, line_no) once, with the first failed check or null."""
    price = _trim(F.col("price"))
    reason = (
        F.when(_blank(F.col("sku")), "missing_sku")
        .when(_blank(F.col("price")), "missing_price")
        .when(~price.rlike(PRICE_TEXT), "bad_price")
        .when(price.startswith("-") & price.rlike("[1-9]"), "negative_price")
        .when(_blank(F.col("category")), "missing_category")
        .when(F.col("stock_qty").isNull(), "missing_stock")
        .when(F.col("stock_qty") < 0, "negative_stock")
    )
    return feed.dropDuplicates(["feed_file", "line_no"]).withColumn("reason", reason)


def feed_rejects(feed: DataFrame) -> DataFrame:
    return (
        feed_checks(feed).filter(F.col("reason").isNotNull())
        .select("feed_file", "line_no", "sku", "price", "reason")
    )


def new_catalog_rows(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows whose normalized sku the catalog lacks: first accepted line per sku.

    Loading the same feed again, or its lines in another order with the same first rows, yields
    the same rows; keys already present are skipped (insert if absent). Lines whose price is too
    large for the catalog are left out.
    """
    price = _trim(F.col("price")).try_cast("decimal(12,2)")
    accepted = feed_checks(feed).filter(F.col("reason").isNull() & price.isNotNull()).withColumn("sku_key", normalize_sku(F.col("sku")))
    w = Window.partitionBy("sku_key").orderBy("received_at", "feed_file", "line_no")
    first = accepted.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    present = catalog.select(normalize_sku(F.col("sku")).alias("sku_key"))
    return first.join(present, "sku_key", "left_anti").select(
        F.col("sku_key").alias("sku"), "name", "category",
        price.alias("price"),
        F.col("stock_qty").cast("int").alias("stock_qty"),
        F.lit("feed").alias("origin"),
    )


def insert_if_absent(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """The catalog after the load: its own rows unchanged plus the new feed rows."""
    target = catalog.select(
        normalize_sku(F.col("sku")).alias("sku"), "name", "category", "price", "stock_qty",
        F.lit("catalog").alias("origin"),
    )
    return target.unionByName(new_catalog_rows(catalog, feed)).orderBy("sku")


# DuckDB SQL for the rejected merchant-feed lines over a view named catalog_feed.
FEED_REJECTS_SQL = r"""
WITH lines AS (
    SELECT DISTINCT ON (feed_file, line_no) * FROM catalog_feed
), checked AS (
    SELECT *, regexp_replace(price, '^\s+|\s+$', '', 'g') AS p FROM lines
)
SELECT feed_file, line_no, sku, price,
    CASE WHEN sku IS NULL OR regexp_full_match(sku, '\s*') THEN 'missing_sku'
         WHEN price IS NULL OR regexp_full_match(price, '\s*') THEN 'missing_price'
         WHEN NOT regexp_full_match(p, '-?\d+(\.\d{1,2})?') THEN 'bad_price'
         WHEN CAST(p AS DECIMAL(18, 2)) < 0 THEN 'negative_price'
         WHEN category IS NULL OR regexp_full_match(category, '\s*') THEN 'missing_category'
         WHEN stock_qty IS NULL THEN 'missing_stock'
         WHEN stock_qty < 0 THEN 'negative_stock' END AS reason
FROM checked
WHERE sku IS NULL OR regexp_full_match(sku, '\s*') OR price IS NULL OR regexp_full_match(price, '\s*')
   OR NOT regexp_full_match(p, '-?\d+(\.\d{1,2})?') OR CAST(p AS DECIMAL(18, 2)) < 0
   OR category IS NULL OR regexp_full_match(category, '\s*') OR stock_qty IS NULL OR stock_qty < 0
ORDER BY feed_file, line_no
"""

# DuckDB SQL for the catalog after loading the feed on the normalized sku (insert if absent).
INSERT_IF_ABSENT_SQL = rf"""
WITH lines AS (SELECT DISTINCT ON (feed_file, line_no) * FROM catalog_feed),
rejected AS (SELECT feed_file, line_no FROM ({FEED_REJECTS_SQL})),
accepted AS (
    SELECT l.*, upper(regexp_replace(l.sku, '^\s+|\s+$', '', 'g')) AS k,
           regexp_replace(l.price, '^\s+|\s+$', '', 'g') AS p
    FROM lines l ANTI JOIN rejected r USING (feed_file, line_no)
),
first AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY k ORDER BY received_at, feed_file, line_no) = 1),
target AS (
    SELECT upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS sku, name, category, price, stock_qty, 'catalog' AS origin
    FROM product_catalog
)
SELECT * FROM target
UNION ALL
SELECT k, name, category, CAST(p AS DECIMAL(12, 2)), stock_qty, 'feed' FROM first WHERE k NOT IN (SELECT sku FROM target)
"""
