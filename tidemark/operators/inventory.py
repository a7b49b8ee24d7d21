"""Stock ledger: running balance per product and drift against the reported stock.

Stock after an event is the previous stock plus the change, floored at 0, while the ledger keeps
the full sale. With S the opening stock plus the running sum of changes, the floored stock is
``S - least(0, running min of S)``: a prefix sum and a prefix minimum, with no recursion.

A flash-sale product can hold a large share of all events, so the prefix is computed in two
levels. Events are cut into (product, hour) chunks; a window inside each chunk gives in-chunk
running values, and a window over the chunk totals of each product (one row per hour) gives
what every chunk inherits. No task ever sorts more than one product-hour of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import state


def stock_levels(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every event of the ledger with the stock at hand before and after it."""
    opening = catalog.select(F.col("id").alias("product_id"), F.col("stock_qty").cast("bigint").alias("opening"))
    events = ledger.select(
        "product_id", "event_id", "created_at", "reason",
        F.col("change_qty").cast("bigint").alias("q"),
        F.date_trunc("hour", "created_at").alias("chunk"),
    )
    in_chunk = Window.partitionBy("product_id", "chunk").orderBy("created_at", "event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("csum", F.sum("q").over(in_chunk)).withColumn("cmin", F.min("csum").over(in_chunk))
    events = events.withColumn("cmin_before", F.min("csum").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)))

    chunks = events.groupBy("product_id", "chunk").agg(F.sum("q").alias("total"), F.min("csum").alias("low"))
    chunks = chunks.join(opening, "product_id", "left").withColumn("opening", F.coalesce("opening", F.lit(0).cast("bigint")))
    before = Window.partitionBy("product_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        chunks.withColumn("carry", F.col("opening") + F.coalesce(F.sum("total").over(before), F.lit(0)))
        # Lowest S reached by events of earlier chunks (null for the first chunk).
        .withColumn("low_before", F.min(F.col("carry") + F.col("low")).over(before))
        .select("product_id", "chunk", "carry", "low_before")
    )
    # min(S) over chunk k = carry_k + low_k, and carry_k itself depends on earlier chunks only,
    # so the window above reads the per-chunk minimum through (carry + low) of each earlier chunk.
    joined = events.join(chunks, ["product_id", "chunk"])
    s = F.col("carry") + F.col("csum")
    # least() leaves out nulls, so before the first event the stock is the opening stock.
    floored = lambda total, low: total - F.least(F.lit(0).cast("bigint"), F.col("low_before"), F.col("carry") + F.col(low))
    return joined.select(
        "product_id", "event_id", "created_at", "reason", F.col("q").alias("change_qty"),
        floored(s - F.col("q"), "cmin_before").alias("stock_before"),
        floored(s, "cmin").alias("stock_qty"),
    )


def stock_balance(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stock of a product after each of its events."""
    return stock_levels(catalog, ledger).select("product_id", "event_id", "created_at", "stock_qty")


def stock_outages(catalog: DataFrame, levels: DataFrame) -> DataFrame:
    """When each product had no stock, and how many units were sold then that were not there.

    ``levels`` has the rows of :func:`stock_levels`. An event shows by itself whether it begins an outage (stock
    before, none after), ends one, or sells what is not there, so only such events are numbered by the outage they
    belong to. The numbers are running counts of beginnings, in two levels like the stock itself. Outage 0 is the one
    that the opening stock began.
    """
    begins = (F.col("stock_before") > 0) & (F.col("stock_qty") <= 0)
    ends = (F.col("stock_before") <= 0) & (F.col("stock_qty") > 0)
    missing = -F.col("change_qty") - F.greatest("stock_before", F.lit(0))
    oversold = F.when((F.col("reason") == "sale") & (missing > 0), missing).otherwise(0)
    order = F.struct("created_at", "event_id")
    events = (
        levels.select("product_id", "event_id", "created_at", begins.alias("begins"), ends.alias("ends"), oversold.alias("oversold"),
                      (F.col("stock_qty") <= 0).alias("out"), F.date_trunc("hour", "created_at").alias("chunk"))
        .filter("out or ends")
    )
    so_far = Window.partitionBy("product_id", "chunk").orderBy("created_at", "event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("number", F.count_if("begins").over(so_far))
    before = Window.partitionBy("product_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        events.groupBy("product_id", "chunk").agg(F.count_if("begins").alias("n"))
        .select("product_id", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    marks = events.join(chunks, ["product_id", "chunk"]).select(
        "product_id", (F.col("earlier") + F.col("number")).alias("outage"),
        F.when(F.col("begins"), order).alias("first"), F.when(F.col("ends"), F.col("created_at")).alias("until"), "oversold")
    empty = catalog.filter("stock_qty <= 0").select(
        F.col("id").alias("product_id"), F.lit(0).cast("bigint").alias("outage"), F.lit(None).cast(marks.schema["first"].dataType).alias("first"),
        F.lit(None).cast("timestamp").alias("until"), F.lit(0).cast("bigint").alias("oversold"))
    return (
        marks.unionByName(empty).groupBy("product_id", "outage")
        .agg(F.min("first").alias("first"), F.min("until").alias("out_until"), F.sum("oversold").alias("oversold_units"))
        .select("product_id", F.col("first.event_id").alias("emptied_by"), F.col("first.created_at").alias("out_from"),
                "out_until", "oversold_units")
    )


def stock_drift(catalog: DataFrame, dim_products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Products whose reported stock differs from the stock the snapshot and ledger imply."""
    resolved = state.resolve(dim_products, "id", ("stock_qty",), include_deleted=True)
    decoded = resolved.select(
        F.col("id").alias("product_id"),
        F.when(F.col("is_deleted") == 0, F.col("stock_qty").cast("bigint")).alias("decoded_stock"),
        (F.col("is_deleted") == 1).alias("deleted"),
    )
    cat = catalog.select(F.col("id").alias("product_id"), F.col("stock_qty").cast("bigint").alias("opening"))
    balance = stock_balance(catalog, ledger)
    last = balance.groupBy("product_id").agg(
        F.max(F.struct("created_at", "event_id", "stock_qty")).alias("b")
    ).select("product_id", F.col("b.stock_qty").alias("last_stock"))
    products = cat.join(decoded, "product_id", "full")
    return (
        products.filter(~F.coalesce("deleted", F.lit(False)))
        .join(last, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("decoded_stock", "opening").alias("reported_stock"),
            F.coalesce("last_stock", "opening", F.lit(0).cast("bigint")).alias("ledger_stock"),
        )
        .withColumn("difference", F.col("reported_stock") - F.col("ledger_stock"))
        .filter(F.col("reported_stock").isNotNull() & (F.col("difference") != 0))
        .orderBy("product_id")
    )


def _ledger_sql() -> str:
    from tidemark.operators.decode import INVENTORY_LEDGER_SQL

    return INVENTORY_LEDGER_SQL


# DuckDB SQL for the floored running stock per product (S - least(0, running min of S)).
STOCK_BALANCE_SQL = f"""
WITH e AS ({_ledger_sql()}),
s AS (
    SELECT e.product_id, e.event_id, e.created_at,
           coalesce(c.stock_qty, 0) + sum(e.change_qty) OVER w AS s
    FROM e LEFT JOIN product_catalog c ON c.id = e.product_id
    WINDOW w AS (PARTITION BY e.product_id ORDER BY e.created_at, e.event_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, event_id, created_at,
       CAST(s - least(0, min(s) OVER (PARTITION BY product_id ORDER BY created_at, event_id ROWS UNBOUNDED PRECEDING)) AS BIGINT)
         AS stock_qty
FROM s
"""

# DuckDB SQL for unbroken runs of events without stock, the opening stock being the first of each product.
STOCK_OUTAGES_SQL = f"""
WITH steps AS (
    SELECT b.product_id, b.event_id, b.created_at, b.stock_qty, e.change_qty, e.reason
    FROM ({STOCK_BALANCE_SQL}) b JOIN ({_ledger_sql()}) e USING (event_id)
    UNION ALL
    SELECT product_id, NULL, NULL, coalesce(max(stock_qty), 0), 0, 'opening' FROM (
        SELECT id AS product_id, stock_qty FROM product_catalog
        UNION ALL SELECT product_id, NULL FROM ({_ledger_sql()})) GROUP BY product_id
), known AS (
    SELECT *, lag(stock_qty) OVER w AS held, lead(created_at) OVER w AS next_at
    FROM steps WINDOW w AS (PARTITION BY product_id ORDER BY created_at NULLS FIRST, event_id NULLS FIRST)
), runs AS (
    SELECT *, count(*) FILTER (stock_qty > 0) OVER (
        PARTITION BY product_id ORDER BY created_at NULLS FIRST, event_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run
    FROM known
)
SELECT product_id, arg_min_null(event_id, (coalesce(created_at, TIMESTAMP '0001-01-01'), coalesce(event_id, -1))) AS emptied_by,
       arg_min_null(created_at, (coalesce(created_at, TIMESTAMP '0001-01-01'), coalesce(event_id, -1))) AS out_from,
       arg_max_null(next_at, (coalesce(created_at, TIMESTAMP '0001-01-01'), coalesce(event_id, -1))) AS out_until,
       CAST(sum(CASE WHEN reason = 'sale' THEN greatest(-change_qty - greatest(held, 0), 0) ELSE 0 END) AS BIGINT) AS oversold_units
FROM runs WHERE stock_qty <= 0 GROUP BY product_id, run
"""


def _dim_products_sql() -> str:
    from tidemark.operators.decode import DIM_PRODUCTS_SQL

    return DIM_PRODUCTS_SQL


# DuckDB SQL for products whose reported stock differs from the snapshot-plus-ledger stock.
STOCK_DRIFT_SQL = f"""
WITH dec AS (
    SELECT id AS product_id, stock_qty, is_deleted FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, is_deleted DESC, event_time DESC,
            op DESC, stock_qty DESC) AS rn
        FROM ({_dim_products_sql()})
    ) WHERE rn = 1
), bal AS ({STOCK_BALANCE_SQL}),
last AS (SELECT product_id, arg_max(stock_qty, (created_at, event_id)) AS last_stock FROM bal GROUP BY product_id),
prods AS (
    SELECT coalesce(c.id, d.product_id) AS product_id, CAST(c.stock_qty AS BIGINT) AS opening,
           CAST(d.stock_qty AS BIGINT) AS decoded_stock, d.is_deleted
    FROM product_catalog c FULL JOIN dec d ON c.id = d.product_id
), rows AS (
    SELECT p.product_id,
           CASE WHEN p.is_deleted = 0 THEN p.decoded_stock ELSE p.opening END AS reported_stock,
           coalesce(l.last_stock, p.opening, 0) AS ledger_stock
    FROM prods p LEFT JOIN last l USING (product_id)
    WHERE coalesce(p.is_deleted, 0) = 0
)
SELECT product_id, reported_stock, ledger_stock, reported_stock - ledger_stock AS difference
FROM rows WHERE reported_stock IS NOT NULL AND reported_stock <> ledger_stock
"""
