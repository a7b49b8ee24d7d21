"""Source-side rules re-checked on the decoded tables.

The source database enforces uniqueness, ranges, allowed values and foreign keys row by row; a
change feed can still deliver rows that break them (out-of-order topics, dirty producers). These
jobs check the rules over the current rows in one pass each and list what breaks them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ts_lit
from tidemark.operators.decode import ORDER_CHANGES_SQL
from tidemark.operators.skew import join_spread

ORDER_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
PAYMENT_METHODS = ("card", "bank_transfer", "ewallet")
PAYMENT_STATUSES = ("pending", "success", "failed")
INVENTORY_REASONS = ("sale", "restock", "adjustment")

# Life-cycle moves an order may make.
ALLOWED_TRANSITIONS = (
    ("pending", "paid"),
    ("pending", "cancelled"),
    ("paid", "shipped"),
    ("paid", "delivered"),
    ("shipped", "delivered"),
)


@dataclass(frozen=True)
class CurrentRows:
    """Current rows of the six source tables (keys named as in the source: 'id').

    ``heavy`` lists, for each foreign key, the values that many rows refer to.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame
    inventory_events: DataFrame
    heavy: dict[str, list] = field(default_factory=dict)


def _bad_count(df: DataFrame, table: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per rule with the number of rows breaking it, from a single scan."""
    aggs = [F.count_if(~F.coalesce(cond, F.lit(False))).cast("bigint").alias(f"r{i}") for i, (_, cond) in enumerate(rules)]
    stack = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(rules))
    return df.agg(*aggs).selectExpr(f"'{table}' as table_name", f"stack({len(rules)}, {stack}) as (rule, violations)")


def _unique_count(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    """Rows whose value (compared exactly) is shared with another row."""
    shared = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return shared.agg(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"),
    )


def constraint_violations(cur: CurrentRows) -> DataFrame:
    parts = [
        _unique_count(cur.customers, "customers", "email_unique", "email"),
        _unique_count(cur.products, "products", "sku_unique", "sku"),
        _bad_count(cur.products, "products", [
            ("price_non_negative", F.col("price") >= 0),
            ("stock_non_negative", F.col("stock_qty") >= 0),
        ]),
        _bad_count(cur.orders, "orders", [
            ("status_allowed", F.col("status").isin(*ORDER_STATUSES)),
            ("total_non_negative", F.col("total_amount") >= 0),
        ]),
        _bad_count(cur.order_items, "order_items", [
            ("quantity_positive", F.col("quantity") > 0),
            ("unit_price_non_negative", F.col("unit_price") >= 0),
        ]),
        _bad_count(cur.payments, "payments", [
            ("method_allowed", F.col("method").isin(*PAYMENT_METHODS)),
            ("status_allowed", F.col("status").isin(*PAYMENT_STATUSES)),
            ("amount_non_negative", F.col("amount") >= 0),
        ]),
        _bad_count(cur.inventory_events, "inventory_events", [
            ("reason_allowed", F.col("reason").isin(*INVENTORY_REASONS)),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "rule")


def orphan_rows(cur: CurrentRows) -> DataFrame:
    """Current child rows whose foreign key matches no current parent row."""
    links = [
        ("orders", cur.orders, "customer_id", cur.customers),
        ("order_items", cur.order_items, "order_id", cur.orders),
        ("order_items", cur.order_items, "product_id", cur.products),
        ("payments", cur.payments, "order_id", cur.orders),
        ("inventory_events", cur.inventory_events, "product_id", cur.products),
    ]
    parts = []
    for child_table, child, fk, parent in links:
        parents = parent.select(F.col("id").alias(fk))
        parts.append(
            join_spread(child.select(F.col("id").alias("child_id"), F.col(fk)), parents, fk, "left_anti", cur.heavy.get(fk, ()))
            .select(F.lit(child_table).alias("child_table"), "child_id", F.lit(fk).alias("fk"), F.col(fk).alias("parent_id"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def purge_cancelled_orders(cur: CurrentRows, as_of, older_than_seconds: float = 10) -> DataFrame:
    """Cancelled orders old enough to purge, with their current items and payments. No cap."""
    limit = ts_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(older_than_seconds))
    selected = cur.orders.filter((F.col("status") == "cancelled") & (F.col("updated_at") < limit)).select(
        F.col("id").alias("order_id"))
    orders = selected.select(F.lit("orders").alias("table_name"), F.col("order_id").alias("id"), "order_id")
    items = cur.order_items.join(selected, "order_id", "left_semi").select(
        F.lit("order_items").alias("table_name"), "id", "order_id")
    payments = cur.payments.join(selected, "order_id", "left_semi").select(
        F.lit("payments").alias("table_name"), "id", "order_id")
    return orders.unionByName(items).unionByName(payments).orderBy("table_name", "id")


def work_backlog(cur: CurrentRows, n: int = 5, m: int = 3) -> DataFrame:
    settle = (
        cur.payments.filter(F.col("status") == "pending")
        .orderBy("created_at", "id").limit(n)
        .select(F.lit("settle_payment").alias("queue"), "id", F.col("created_at").alias("since"))
    )
    ship = (
        cur.orders.filter(F.col("status") == "paid")
        .orderBy("updated_at", "id").limit(m)
        .select(F.lit("ship_order").alias("queue"), "id", F.col("updated_at").alias("since"))
    )
    return settle.unionByName(ship)


def status_transitions(history: DataFrame) -> DataFrame:
    """Status changes between consecutive live versions of each order, checked against the life cycle."""
    w = Window.partitionBy("order_id").orderBy("_version", "event_time", "op")
    moves = (
        history.filter(F.col("is_deleted") == 0)
        .withColumn("from_status", F.lag("status").over(w))
        .filter(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status")))
        .select("order_id", "from_status", F.col("status").alias("to_status"))
    )
    allowed = F.lit(False)
    for a, b in ALLOWED_TRANSITIONS:
        allowed = allowed | ((F.col("from_status") == a) & (F.col("to_status") == b))
    return (
        moves.groupBy("from_status", "to_status")
        .agg(F.count_distinct("order_id").alias("orders"))
        .select("from_status", "to_status", allowed.alias("allowed"), "orders")
        .orderBy("from_status", "to_status")
    )


def order_path_faults(history: DataFrame) -> DataFrame:
    """The first step of each order that is unknown, missing its start, repeated, skipped or reversed.

    Steps are the order's non-delete rows by commit time. A snapshot row may start a path at any
    status, since the steps before it were never captured.
    """
    in_order = Window.partitionBy("order_id").orderBy("event_time", "_version", "op")
    before, now = F.col("from_status"), F.col("status")
    allowed = F.concat_ws(">", before, now).isin([f"{a}>{b}" for a, b in ALLOWED_TRANSITIONS])
    fault = (
        F.when(~now.isin(*ORDER_STATUSES), "unknown")
        .when((F.col("step") == 1) & (now != "pending") & (F.col("op") != "r"), "no_start")
        .when(F.col("step") == 1, None)
        .when(before == now, "repeat")
        .when((before == "pending") & now.isin("shipped", "delivered"), "skip")
        .when(~allowed, "reverse")
    )
    steps = history.filter(F.col("is_deleted") == 0).select(
        "order_id", F.row_number().over(in_order).alias("step"), F.lag("status").over(in_order).alias("from_status"), "status", "event_time", "op")
    return (
        steps.withColumn("fault", fault).filter(F.col("fault").isNotNull())
        .groupBy("order_id").agg(F.min(F.struct("step", "fault", "from_status", F.col("status").alias("to_status"), "event_time")).alias("first"))
        .select("order_id", "first.*")
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Current customers sharing an email once case and surrounding white space are ignored."""
    normalized = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    return (
        customers.groupBy(normalized.alias("normalized_email"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("id")).alias("customer_ids"))
        .filter(F.col("customers") >= 2)
        .orderBy("normalized_email")
    )


def order_total_mismatch(cur: CurrentRows) -> DataFrame:
    items = cur.order_items.groupBy("order_id").agg(
        F.sum("revenue").cast("decimal(18,2)").alias("items_total"), F.count(F.lit(1)).alias("item_count"))
    return (
        cur.orders.select(F.col("id").alias("order_id"), "total_amount")
        .join(items, "order_id", "left")
        .select(
            "order_id", "total_amount",
            F.coalesce("items_total", F.lit(0).cast("decimal(18,2)")).alias("items_total"),
            F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
        )
        .filter(F.col("total_amount") != F.col("items_total"))
        .orderBy("order_id")
    )


def payment_amount_mismatch(cur: CurrentRows) -> DataFrame:
    orders = cur.orders.select(F.col("id").alias("order_id"), F.col("total_amount").alias("order_total"))
    return (
        cur.payments.filter(F.col("status") == "success")
        .select(F.col("id").alias("payment_id"), "order_id", "amount")
        .join(orders, "order_id")
        .filter(F.col("amount") != F.col("order_total"))
        .select("payment_id", "order_id", "amount", "order_total")
        .orderBy("payment_id")
    )


def order_wide_snapshot(cur: CurrentRows) -> DataFrame:
    """One denormalized row per current order: customer, item totals and latest payment."""
    customers = cur.customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("customer_name"), "country")
    items = cur.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("quantity").cast("bigint").alias("units"))
    pay = cur.payments.groupBy("order_id").agg(F.max(F.struct("id", "status", "method")).alias("p"))
    orders = cur.orders.select(F.col("id").alias("order_id"), "customer_id", "status", "total_amount", "created_at")
    return (
        join_spread(orders, customers, "customer_id", "left", cur.heavy.get("customer_id", ()))
        .join(items, "order_id", "left")
        .join(pay, "order_id", "left")
        .select(
            "order_id", "status", "total_amount", "created_at", "customer_name", "country",
            F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
            F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
            F.col("p.status").alias("payment_status"),
            F.col("p.method").alias("payment_method"),
        )
    )


# ---- DuckDB statements of the current-row reports (at 2026-11-17 18:00 UTC, default parameters) ----

_CUT_SQL = "WHERE event_time <= TIMESTAMP '2026-11-17 18:00:00'"


def _current_sql(source: str, key: str, data: tuple[str, ...], cut: str = _CUT_SQL) -> str:
    """Live winner per key over a decoded table's statement, cut at the default instant."""
    from tidemark.operators import decode

    order = ", ".join(f"{c} DESC" for c in data)
    return f"""
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _version DESC, is_deleted DESC, event_time DESC,
        op DESC, {order}) AS rn
    FROM ({getattr(decode, source)}) {cut}
) WHERE rn = 1 AND is_deleted = 0
"""


CURRENT_ORDERS_SQL = _current_sql("ORDER_CHANGES_SQL", "order_id", ("customer_id", "status", "total_amount", "created_at", "updated_at"))
CURRENT_ITEMS_SQL = _current_sql("FACT_ORDER_ITEMS_SQL", "order_item_id", ("order_id", "product_id", "quantity", "unit_price", "revenue"))
CURRENT_PAYMENTS_SQL = _current_sql("FACT_PAYMENTS_SQL", "payment_id",
                         ("order_id", "method", "status", "amount", "created_at", "updated_at"))

WORK_BACKLOG_SQL = f"""
(SELECT 'settle_payment' AS queue, payment_id AS id, created_at AS since FROM ({CURRENT_PAYMENTS_SQL})
 WHERE status = 'pending' ORDER BY created_at, payment_id LIMIT 5)
UNION ALL
(SELECT 'ship_order', order_id, updated_at FROM ({CURRENT_ORDERS_SQL}) WHERE status = 'paid' ORDER BY updated_at, order_id LIMIT 3)
"""

ORDER_PATH_FAULTS_SQL = f"""
WITH steps AS (
    SELECT order_id, status, event_time, op, row_number() OVER w AS step, lag(status) OVER w AS from_status
    FROM ({ORDER_CHANGES_SQL}) WHERE is_deleted = 0
    WINDOW w AS (PARTITION BY order_id ORDER BY event_time, _version, op)
), judged AS (
    SELECT *, CASE
        WHEN status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled') THEN 'unknown'
        WHEN step = 1 AND status <> 'pending' AND op <> 'r' THEN 'no_start'
        WHEN step = 1 THEN NULL
        WHEN from_status = status THEN 'repeat'
        WHEN from_status = 'pending' AND status IN ('shipped', 'delivered') THEN 'skip'
        WHEN (from_status, status) NOT IN (('pending', 'paid'), ('pending', 'cancelled'), ('paid', 'shipped'),
                                           ('paid', 'delivered'), ('shipped', 'delivered')) THEN 'reverse' END AS fault
    FROM steps
)
SELECT order_id, step, fault, from_status, status AS to_status, event_time FROM judged
WHERE fault IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY step) = 1
"""

ORDER_TOTAL_MISMATCH_SQL = f"""
WITH items AS (SELECT order_id, CAST(sum(revenue) AS DECIMAL(18, 2)) AS items_total, count(*) AS item_count
               FROM ({CURRENT_ITEMS_SQL}) GROUP BY order_id)
SELECT o.order_id, o.total_amount, coalesce(i.items_total, 0) AS items_total, coalesce(i.item_count, 0) AS item_count
FROM ({CURRENT_ORDERS_SQL}) o LEFT JOIN items i USING (order_id)
WHERE o.total_amount <> coalesce(i.items_total, 0)
"""

PAYMENT_AMOUNT_MISMATCH_SQL = f"""
SELECT p.payment_id, p.order_id, p.amount, o.total_amount AS order_total
FROM ({CURRENT_PAYMENTS_SQL}) p JOIN ({CURRENT_ORDERS_SQL}) o USING (order_id)
WHERE p.status = 'success' AND p.amount <> o.total_amount
"""

PURGE_CANCELLED_ORDERS_SQL = f"""
WITH selected AS (
    SELECT order_id FROM ({CURRENT_ORDERS_SQL})
    WHERE status = 'cancelled' AND updated_at < TIMESTAMP '2026-11-17 18:00:00' - INTERVAL 10 SECOND
)
SELECT 'orders' AS table_name, order_id AS id, order_id FROM selected
UNION ALL
SELECT 'order_items', order_item_id, order_id FROM ({CURRENT_ITEMS_SQL}) WHERE order_id IN (SELECT order_id FROM selected)
UNION ALL
SELECT 'payments', payment_id, order_id FROM ({CURRENT_PAYMENTS_SQL}) WHERE order_id IN (SELECT order_id FROM selected)
"""

OPEN_ORDER_DEMAND_SQL = f"""
SELECT i.product_id, count(*) AS open_items, count(DISTINCT i.order_id) AS open_orders,
       CAST(sum(i.quantity) AS BIGINT) AS units, CAST(sum(i.revenue) AS DECIMAL(18, 2)) AS value
FROM ({CURRENT_ITEMS_SQL}) i WHERE i.order_id IN (SELECT order_id FROM ({CURRENT_ORDERS_SQL}) WHERE status = 'pending')
GROUP BY i.product_id ORDER BY units DESC, product_id
"""



def _current_products_sql() -> str:
    from tidemark.operators.decode import DIM_PRODUCTS_SQL

    return f"""
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, is_deleted DESC, event_time DESC, src DESC,
        sku DESC, name DESC, category DESC, price DESC, stock_qty DESC, updated_at DESC) AS rn
    FROM (
        SELECT id, sku, name, category, price, stock_qty, updated_at AT TIME ZONE 'UTC' AS updated_at,
               80000000000000 AS _version, 0 AS is_deleted, TIMESTAMP '2026-10-18 00:00:00' AS event_time, 0 AS src
        FROM product_catalog
        UNION ALL
        SELECT id, sku, name, category, price, stock_qty, updated_at, _version, is_deleted, event_time, 1
        FROM ({DIM_PRODUCTS_SQL})
    )
) WHERE rn = 1 AND is_deleted = 0
"""


def _current_rows_sql() -> str:
    from tidemark.operators.decode import INVENTORY_LEDGER_SQL
    from tidemark.operators.state import SNAPSHOT_BACKFILL_SQL

    return f"""
cust AS ({SNAPSHOT_BACKFILL_SQL}),
prod AS ({_current_products_sql()}),
ord AS ({_current_sql("ORDER_CHANGES_SQL", "order_id", ("customer_id", "status", "total_amount", "created_at", "updated_at"), "")}),
item AS ({_current_sql("FACT_ORDER_ITEMS_SQL", "order_item_id", ("order_id", "product_id", "quantity", "unit_price", "revenue"), "")}),
pay AS ({_current_sql("FACT_PAYMENTS_SQL", "payment_id", ("order_id", "method", "status", "amount", "created_at", "updated_at"), "")}),
inv AS ({INVENTORY_LEDGER_SQL})
"""


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH {_current_rows_sql()}
SELECT 'customers' AS table_name, 'email_unique' AS rule,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM cust GROUP BY email HAVING count(*) > 1)), 0) AS BIGINT) AS violations
UNION ALL SELECT 'products', 'sku_unique',
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM prod GROUP BY sku HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'products', 'price_non_negative', (SELECT count(*) FROM prod WHERE NOT coalesce(price >= 0, false))
UNION ALL SELECT 'products', 'stock_non_negative', (SELECT count(*) FROM prod WHERE NOT coalesce(stock_qty >= 0, false))
UNION ALL SELECT 'orders', 'status_allowed',
       (SELECT count(*) FROM ord WHERE NOT coalesce(status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled'), false))
UNION ALL SELECT 'orders', 'total_non_negative', (SELECT count(*) FROM ord WHERE NOT coalesce(total_amount >= 0, false))
UNION ALL SELECT 'order_items', 'quantity_positive', (SELECT count(*) FROM item WHERE NOT coalesce(quantity > 0, false))
UNION ALL SELECT 'order_items', 'unit_price_non_negative', (SELECT count(*) FROM item WHERE NOT coalesce(unit_price >= 0, false))
UNION ALL SELECT 'payments', 'method_allowed',
       (SELECT count(*) FROM pay WHERE NOT coalesce(method IN ('card', 'bank_transfer', 'ewallet'), false))
UNION ALL SELECT 'payments', 'status_allowed',
       (SELECT count(*) FROM pay WHERE NOT coalesce(status IN ('pending', 'success', 'failed'), false))
UNION ALL SELECT 'payments', 'amount_non_negative', (SELECT count(*) FROM pay WHERE NOT coalesce(amount >= 0, false))
UNION ALL SELECT 'inventory_events', 'reason_allowed',
       (SELECT count(*) FROM inv WHERE NOT coalesce(reason IN ('sale', 'restock', 'adjustment'), false))
"""

ORPHAN_ROWS_SQL = f"""
WITH {_current_rows_sql()}
SELECT 'orders' AS child_table, order_id AS child_id, 'customer_id' AS fk, customer_id AS parent_id
FROM ord WHERE customer_id NOT IN (SELECT id FROM cust)
UNION ALL SELECT 'order_items', order_item_id, 'order_id', order_id FROM item WHERE order_id NOT IN (SELECT order_id FROM ord)
UNION ALL SELECT 'order_items', order_item_id, 'product_id', product_id FROM item WHERE product_id NOT IN (SELECT id FROM prod)
UNION ALL SELECT 'payments', payment_id, 'order_id', order_id FROM pay WHERE order_id NOT IN (SELECT order_id FROM ord)
UNION ALL SELECT 'inventory_events', event_id, 'product_id', product_id FROM inv WHERE product_id NOT IN (SELECT id FROM prod)
"""



def _customers_at_sql(cut: str) -> str:
    from tidemark.operators.decode import DIM_CUSTOMERS_SQL

    return f"""
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, is_deleted DESC, event_time DESC, src DESC,
        email DESC, full_name DESC, country DESC, created_at DESC, updated_at DESC) AS rn
    FROM (
        SELECT id, email, full_name, country, created_at AT TIME ZONE 'UTC' AS created_at,
               updated_at AT TIME ZONE 'UTC' AS updated_at, 80000000000000 AS _version, 0 AS is_deleted,
               TIMESTAMP '2026-10-18 00:00:00' AS event_time, 0 AS src
        FROM customer_accounts
        UNION ALL
        SELECT id, email, full_name, country, created_at, updated_at, _version, is_deleted, event_time, 1
        FROM ({DIM_CUSTOMERS_SQL}) {cut}
    )
) WHERE rn = 1 AND is_deleted = 0
"""


ORDER_WIDE_SNAPSHOT_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}), c AS ({_customers_at_sql(_CUT_SQL)}), i AS ({CURRENT_ITEMS_SQL}), p AS ({CURRENT_PAYMENTS_SQL}),
items AS (SELECT order_id, count(*) AS item_count, CAST(sum(quantity) AS BIGINT) AS units FROM i GROUP BY order_id),
pay AS (SELECT order_id, arg_max(status, payment_id) AS payment_status, arg_max(method, payment_id) AS payment_method
        FROM p GROUP BY order_id)
SELECT o.order_id, o.status, o.total_amount, o.created_at, c.full_name AS customer_name, c.country,
       coalesce(items.item_count, 0) AS item_count, coalesce(items.units, 0) AS units,
       pay.payment_status, pay.payment_method
FROM o LEFT JOIN c ON c.id = o.customer_id LEFT JOIN items USING (order_id) LEFT JOIN pay USING (order_id)
"""


def _backfill_sql() -> str:
    from tidemark.operators.decode import changes_sql

    return f"""
WITH {_current_rows_sql()},
rows AS (
    SELECT 'customers' AS table_name, id, _version FROM cust
    UNION ALL SELECT 'products', id, _version FROM prod
    UNION ALL SELECT 'orders', order_id, _version FROM ord
    UNION ALL SELECT 'order_items', order_item_id, _version FROM item
    UNION ALL SELECT 'payments', payment_id, _version FROM pay
    UNION ALL SELECT 'inventory_events', event_id, NULL FROM inv
), seeded AS (
    SELECT 'customers' AS table_name, id FROM customer_accounts
    UNION SELECT 'products', id FROM product_catalog
    UNION SELECT table_name, row_id FROM ({changes_sql()}) WHERE op = 'r'
)
SELECT r.table_name, r.id, r._version, s.id IS NOT NULL AS in_snapshot
FROM rows r LEFT JOIN seeded s ON s.table_name = r.table_name AND s.id = r.id
"""


# DuckDB SQL for the ids and versions of all current rows, and whether the source's snapshot had them.
BACKFILL_SQL = _backfill_sql()
