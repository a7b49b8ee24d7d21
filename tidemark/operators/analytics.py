"""Shop analytics over decoded logs: revenue, funnel, payments, customers and products.

Every function takes decoded tables (already cut to an ``as_of`` instant where the question is
about a moment) plus its parameters and returns a DataFrame. Sorted top-k answers end in
``orderBy(...).limit(n)``, which Spark plans as a per-partition top-k (TakeOrderedAndProject)
rather than a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import pct, to_datetime, ts_lit, zero_money
from tidemark.operators import state
from tidemark.specs import PAID_STATES

LIFECYCLE = ("pending", "paid", "shipped", "delivered", "cancelled")


def _since(as_of, span: timedelta) -> Column:
    return ts_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(span.total_seconds()))


def _today(as_of) -> Column:
    return F.to_date(ts_lit(as_of))


def revenue_recent_minutes(revenue: DataFrame, n: int = 15) -> DataFrame:
    return revenue.orderBy(F.desc("minute")).limit(n).select("minute", "order_count", "revenue")


def revenue_today(revenue: DataFrame, as_of) -> DataFrame:
    today = revenue.filter(F.to_date("minute") == _today(as_of))
    return today.agg(
        F.coalesce(F.sum("revenue").cast("decimal(18,2)"), zero_money(18)).alias("revenue_today"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("orders_today"),
    )


def top_products_today(product_sales: DataFrame, products: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Today's best sellers by units, grouped by product name and category as stored."""
    today = product_sales.filter(F.col("day") == _today(as_of))
    names = products.select(F.col("id").alias("product_id"), "name", "category")
    return (
        today.join(names, "product_id")
        .groupBy(F.col("name").alias("product"), "category")
        .agg(
            F.sum("units_sold").cast("bigint").alias("units_sold"),
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        )
        .orderBy(F.desc("units_sold"), "product", "category")
        .limit(n)
    )


def _success_failed(payment_status: DataFrame, keys: Sequence[str]) -> DataFrame:
    return payment_status.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("status") == "success", F.col("payment_count"))), F.lit(0)).cast("bigint").alias("success"),
        F.coalesce(F.sum(F.when(F.col("status") == "failed", F.col("payment_count"))), F.lit(0)).cast("bigint").alias("failed"),
    )


def payment_success_hourly(payment_status: DataFrame, n: int = 24) -> DataFrame:
    return (
        _success_failed(payment_status, ["hour"])
        .withColumn("success_rate_pct", pct(F.col("success"), F.col("success") + F.col("failed")))
        .orderBy(F.desc("hour"))
        .limit(n)
    )


def payment_success_rate(payment_status: DataFrame, as_of, span: timedelta = timedelta(hours=24)) -> DataFrame:
    recent = payment_status.filter(F.col("hour") >= _since(as_of, span))
    s = F.coalesce(F.sum(F.when(F.col("status") == "success", F.col("payment_count"))), F.lit(0))
    f = F.coalesce(F.sum(F.when(F.col("status") == "failed", F.col("payment_count"))), F.lit(0))
    return recent.agg(pct(s, s + f).alias("success_rate_pct"))


def order_conversion(live_orders: DataFrame) -> DataFrame:
    return live_orders.agg(
        F.count_if(F.col("status") == "paid").cast("bigint").alias("paid_orders"),
        F.count(F.lit(1)).alias("total_orders"),
    ).withColumn("conversion_pct", pct(F.col("paid_orders"), F.col("total_orders")))


def customer_lifetime_value(live_orders: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """Highest value of live paid-state orders per customer name and country."""
    # Orders are summed per customer id before the join, so a shared guest account joins as one
    # row instead of sending all its orders to one task; each id has one name, so this is exact.
    per_customer = (
        live_orders.filter(F.col("status").isin(*PAID_STATES))
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("value"), F.count(F.lit(1)).alias("orders"))
    )
    names = customers.select(F.col("id").alias("customer_id"), "full_name", "country")
    return (
        per_customer.join(names, "customer_id")
        .groupBy(F.col("full_name").alias("customer"), "country")
        .agg(
            F.sum("value").cast("decimal(18,2)").alias("lifetime_value"),
            F.sum("orders").cast("bigint").alias("total_orders"),
        )
        .orderBy(F.desc("lifetime_value"), "customer", "country")
        .limit(n)
    )


def inventory_movement(ledger: DataFrame, products: DataFrame, as_of, n: int = 20) -> DataFrame:
    """Today's stock movement per product name; best sellers (most negative sold) first."""
    today = ledger.filter((F.to_date("created_at") == _today(as_of)) & (F.col("created_at") <= ts_lit(as_of)))
    names = products.select(F.col("id").alias("product_id"), "name")
    qty = F.col("change_qty").cast("bigint")
    # Summed per product id first: a flash-sale product joins as one row, not as all its events.
    per_product = today.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("reason") == "sale", qty)), F.lit(0)).alias("sold"),
        F.coalesce(F.sum(F.when(F.col("reason") == "restock", qty)), F.lit(0)).alias("restocked"),
        F.sum(qty).alias("net_change"),
    )
    return (
        per_product.join(names, "product_id")
        .groupBy(F.col("name").alias("product"))
        .agg(
            F.sum("sold").cast("bigint").alias("sold"),
            F.sum("restocked").cast("bigint").alias("restocked"),
            F.sum("net_change").cast("bigint").alias("net_change"),
        )
        .orderBy("sold", "product")
        .limit(n)
    )


def newest_orders(orders: DataFrame, n: int) -> DataFrame:
    """The n orders with the greatest created_at (ties by order id, descending)."""
    return (
        orders.orderBy(F.desc("created_at"), F.desc("order_id"))
        .limit(n)
        .select("order_id", "status", F.col("total_amount").alias("amount"), "created_at")
    )


def cancel_rate_daily(order_log: DataFrame) -> DataFrame:
    """Share of orders per creation day whose latest status is cancelled, deletes included."""
    first_created = F.min(F.when(F.col("is_deleted") == 0, F.col("created_at")))
    orders = state.resolve(order_log, "order_id", ("status",), include_deleted=True,
                           extra_aggs={"first_created": first_created})
    return (
        orders.filter(F.col("first_created").isNotNull())
        .groupBy(F.to_date("first_created").alias("day"))
        .agg(
            F.count_if(F.col("status") == "cancelled").cast("bigint").alias("cancelled"),
            F.count(F.lit(1)).alias("total"),
        )
        .withColumn("cancel_rate_pct", pct(F.col("cancelled"), F.col("total")))
        .orderBy(F.desc("day"))
    )


def failed_payments(payment_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Customer and creation time of each payment that failed, deleted ones included."""
    payments = state.resolve(payment_log, "payment_id", ("order_id", "status", "created_at"), include_deleted=True)
    orders = state.resolve(order_log, "order_id", ("customer_id",), include_deleted=True)
    failed = payments.filter(F.col("status") == "failed").select("order_id", "created_at")
    return failed.join(orders.select("order_id", "customer_id"), "order_id").select("customer_id", "created_at")


def densest_windows(failed: DataFrame, min_failures: int = 5, max_minutes: int = 30) -> DataFrame:
    """For each customer the window of ``max_minutes`` with the most failed payments, if there are ``min_failures``.

    ``failed`` has customer_id and created_at. A customer's history is cut into spans, and the payments that a window begun in a span may
    still reach are copied into it from the next one. So no task orders the whole history of a shared account.
    """
    span = max(60, max_minutes + 1)
    minute = F.floor(F.unix_seconds("created_at") / 60)
    placed = failed.select("customer_id", "created_at", minute.alias("minute")).withColumn("own", F.floor(F.col("minute") / span))
    reached = F.col("minute") - F.col("own") * span < max_minutes
    placed = placed.withColumn("span", F.explode(F.when(reached, F.array("own", F.col("own") - 1)).otherwise(F.array("own"))))
    ahead = Window.partitionBy("customer_id", "span").orderBy("minute").rangeBetween(0, max_minutes)
    same_minute = Window.partitionBy("customer_id", "span", "minute").orderBy("created_at")
    # A window begins at its payment, not at the start of that minute.
    windows = placed.select(
        "customer_id", "created_at", "own", "span",
        (F.count("*").over(ahead) - F.rank().over(same_minute) + 1).alias("failures"), F.max("created_at").over(ahead).alias("until"))
    best = F.max(F.struct("failures", (-F.unix_micros("created_at")).alias("earliest"), "created_at", "until"))
    return (
        windows.filter(F.col("span") == F.col("own")).groupBy("customer_id")
        .agg(best.alias("best"), F.count("*").alias("failed_payments"))
        .filter(F.col("best.failures") >= min_failures)
        .select("customer_id", F.col("best.failures").alias("window_failures"), F.col("best.created_at").alias("window_start"),
                F.col("best.until").alias("window_end"), "failed_payments")
    )


def failed_payment_bursts(payment_log: DataFrame, order_log: DataFrame, min_failures: int = 5,
                          max_minutes: int = 30) -> DataFrame:
    """Customers whose failed payments reach ``min_failures`` within ``max_minutes``.

    Payments and orders are each resolved by their own key, so the join is between two tables
    already hash-partitioned on their keys; the per-customer aggregate combines map-side, which
    keeps a shared guest-checkout account from landing in one task.
    """
    per_customer = (
        failed_payments(payment_log, order_log)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("failed_payments"),
            F.min("created_at").alias("first_failed"),
            F.max("created_at").alias("last_failed"),
        )
    )
    minutes = F.timestamp_diff("MINUTE", F.date_trunc("minute", "first_failed"), F.date_trunc("minute", "last_failed"))
    return per_customer.filter((F.col("failed_payments") >= min_failures) & (minutes <= max_minutes)).orderBy(
        F.desc("failed_payments"), "customer_id"
    )


def revenue_last_hour(revenue: DataFrame, as_of, span: timedelta = timedelta(hours=1)) -> DataFrame:
    return (
        revenue.filter(F.col("minute") >= _since(as_of, span))
        .select(F.col("minute").alias("time"), "revenue", F.col("order_count").alias("orders"))
        .orderBy("time")
    )


def active_orders(live_orders: DataFrame) -> DataFrame:
    return live_orders.agg(F.count(F.lit(1)).alias("latest_orders"))


WINDOWS = (("5 minutes", timedelta(minutes=5)), ("15 minutes", timedelta(minutes=15)), ("1 hour", timedelta(hours=1)))


def multi_window_metrics(live_orders: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """Count and revenue of live paid-state orders created within each trailing window.

    One scan with conditional aggregates serves every window; ``stack`` turns the single row into
    one row per window, so a window with no orders still shows 0 and 0.00.
    """
    paid = live_orders.filter(F.col("status").isin(*PAID_STATES))
    aggs = []
    for i, (_, span) in enumerate(windows):
        inside = F.col("created_at") >= _since(as_of, span)
        aggs.append(F.count_if(inside).cast("bigint").alias(f"o{i}"))
        aggs.append(F.coalesce(F.sum(F.when(inside, F.col("total_amount"))).cast("decimal(18,2)"), zero_money(18)).alias(f"r{i}"))
    one = paid.agg(*aggs)
    stack_args = ", ".join(f"'{label}', o{i}, r{i}" for i, (label, _) in enumerate(windows))
    return one.selectExpr(f"stack({len(windows)}, {stack_args}) as (window, orders, revenue)")


def _sort_order(status: Column) -> Column:
    expr = F.lit(len(LIFECYCLE) + 1)
    for i, s in reversed(list(enumerate(LIFECYCLE, start=1))):
        expr = F.when(status == s, F.lit(i)).otherwise(expr)
    return expr


def order_funnel(live_orders: DataFrame) -> DataFrame:
    return (
        live_orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("sort_order", _sort_order(F.col("status")).cast("int"))
        .orderBy("sort_order", "status")
    )


def payment_status_recent(payment_status: DataFrame, n: int = 20) -> DataFrame:
    return payment_status.orderBy(F.desc("hour"), "status").limit(n).select(
        "hour", "status", "payment_count", "total_amount"
    )


def _recent_events(order_log: DataFrame, as_of, span: timedelta) -> DataFrame:
    return order_log.filter((F.col("is_deleted") == 0) & (F.col("created_at") >= _since(as_of, span)))


def unique_customers_per_minute(order_log: DataFrame, as_of, span: timedelta = timedelta(hours=1),
                                lg_k: int = 12) -> DataFrame:
    """Approximate distinct customers (HyperLogLog, 2^lg_k registers) and order events per minute."""
    return (
        _recent_events(order_log, as_of, span)
        .groupBy(F.date_trunc("minute", "created_at").alias("time"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("approx_unique_customers"),
            F.count(F.lit(1)).alias("order_events"),
        )
        .orderBy("time")
    )


def unique_customers_compare(order_log: DataFrame, as_of, span: timedelta = timedelta(hours=1)) -> DataFrame:
    """Exact distinct customers beside 4096- and 131072-register sketch estimates."""
    return _recent_events(order_log, as_of, span).agg(
        F.count_distinct("customer_id").alias("exact_unique_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 12)).alias("hll_unique_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 17)).alias("combined_unique_customers"),
        F.count(F.lit(1)).alias("total_order_events"),
    )


def rollup_vs_fact(revenue: DataFrame, live_orders: DataFrame, as_of, span: timedelta = timedelta(hours=1)) -> DataFrame:
    since = _since(as_of, span)
    pre = revenue.filter(F.col("minute") >= since).agg(
        F.lit("pre_aggregated_table").alias("source"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue").cast("decimal(18,2)"), zero_money(18)).alias("revenue"),
    )
    scan = live_orders.filter(F.col("status").isin(*PAID_STATES) & (F.col("created_at") >= since)).agg(
        F.lit("fact_table_scan").alias("source"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount").cast("decimal(18,2)"), zero_money(18)).alias("revenue"),
    )
    return pre.unionByName(scan)


def status_at_instants(order_log: DataFrame, instants: Sequence[tuple[str, object]]) -> DataFrame:
    """Live orders per status at several instants, from one pass over the history.

    Each instant is a conditional ``max`` of the ranking struct over changes committed by then, so
    k snapshots cost one shuffle instead of k.
    """
    ranked = state.winner_struct(order_log, state.ORDER_DATA)
    aggs = [F.max(F.when(F.col("event_time") <= ts_lit(t), ranked)).alias(f"s{i}") for i, (_, t) in enumerate(instants)]
    per_order = order_log.groupBy("order_id").agg(*aggs)
    snaps = F.array(*[
        F.struct(F.lit(label).alias("snapshot"), F.col(f"s{i}").alias("w")) for i, (label, _) in enumerate(instants)
    ])
    return (
        per_order.select(F.explode(snaps).alias("x"))
        .filter(F.col("x.w").isNotNull() & (F.col("x.w.is_deleted") == 0))
        .groupBy(F.col("x.snapshot").alias("snapshot"), F.col("x.w.status").alias("status"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def status_now_vs_past(order_log: DataFrame, as_of, ago: timedelta = timedelta(minutes=5)) -> DataFrame:
    minutes = int(ago.total_seconds() // 60)
    label = f"{minutes} minutes ago" if minutes != 1 else "1 minute ago"
    t = to_datetime(as_of)
    return status_at_instants(order_log, [("current", t), (label, t - ago)]).orderBy("snapshot", "status")


def recent_history(history: DataFrame, n: int = 30) -> DataFrame:
    return (
        history.orderBy(F.desc("event_time"), F.desc("order_id"), F.desc("_version"))
        .limit(n)
        .select("order_id", "event_time", "op", "status", "total_amount", "is_deleted", "_version")
    )


def status_timeline(history: DataFrame, start, end) -> DataFrame:
    """Live orders per status at every whole hour from ``start`` to ``end``.

    Instead of resolving the history once per hour, each order's state is turned into intervals:
    a running max of the ranking struct over its changes in commit order gives the winner from each
    commit until the next. An interval adds +1 at the first whole hour inside it and -1 at the first
    whole hour after it; a running sum per status over hours then gives every snapshot. The work
    grows with the number of changes, not with changes x hours.
    """
    ranked = state.winner_struct(history, state.ORDER_DATA)
    per_commit = history.groupBy("order_id", "event_time").agg(F.max(ranked).alias("m"))
    w = Window.partitionBy("order_id").orderBy("event_time")
    running = per_commit.withColumn(
        "w", F.max("m").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("until", F.lead("event_time").over(w))

    def ceil_hour(c: Column) -> Column:
        floor = F.date_trunc("hour", c)
        return F.when(floor == c, floor).otherwise(floor + F.expr("INTERVAL 1 HOUR"))

    start_c, end_c = ts_lit(start), ts_lit(end)
    live = running.filter(F.col("w.is_deleted") == 0).select(
        F.col("w.status").alias("status"),
        F.greatest(ceil_hour(F.col("event_time")), start_c).alias("h_on"),
        F.when(F.col("until").isNotNull(), ceil_hour(F.col("until"))).alias("h_off"),
    ).filter(F.col("h_off").isNull() | (F.col("h_off") > F.col("h_on")))
    deltas = live.select("status", F.col("h_on").alias("hour"), F.lit(1).alias("d")).unionByName(
        live.filter(F.col("h_off").isNotNull()).select("status", F.col("h_off").alias("hour"), F.lit(-1).alias("d"))
    ).filter(F.col("hour") <= end_c)
    per_hour = deltas.groupBy("status", "hour").agg(F.sum("d").alias("d"))
    grid = (
        per_hour.select("status").distinct()
        .select("status", F.explode(F.sequence(start_c, end_c, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    )
    filled = grid.join(per_hour, ["status", "hour"], "left").withColumn("d", F.coalesce("d", F.lit(0)))
    ws = Window.partitionBy("status").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        filled.withColumn("orders", F.sum("d").over(ws).cast("bigint"))
        .filter(F.col("orders") > 0)
        .select(F.col("hour").alias("snapshot_hour"), "status", "orders")
        .orderBy("snapshot_hour", "status")
    )


def lifecycle_durations(history: DataFrame) -> DataFrame:
    """When each order first reached each status, from its change history."""
    live = F.col("is_deleted") == 0

    def first(status: str) -> Column:
        return F.min(F.when(live & (F.col("status") == status), F.col("event_time")))

    per_order = history.groupBy("order_id").agg(
        F.max(F.struct("_version", "is_deleted", "event_time")).alias("_w"),
        F.max(F.when(live, F.struct("_version", "event_time", "created_at"))).alias("_nd"),
        first("paid").alias("first_paid_at"),
        first("shipped").alias("first_shipped_at"),
        first("delivered").alias("first_delivered_at"),
        first("cancelled").alias("first_cancelled_at"),
    )
    return per_order.filter(F.col("_nd").isNotNull()).select(
        "order_id",
        F.col("_nd.created_at").alias("created_at"),
        "first_paid_at", "first_shipped_at", "first_delivered_at", "first_cancelled_at",
        (F.col("_w.is_deleted") == 1).alias("deleted"),
    )


def approx_customers_daily_sketches(order_log: DataFrame, lg_k: int = 12) -> DataFrame:
    """Daily HyperLogLog sketches of ordering customers, stored so days can be merged later."""
    return (
        order_log.filter(F.col("is_deleted") == 0)
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("order_events"),
            F.count_distinct("customer_id").alias("exact_customers"),
            F.hll_sketch_agg("customer_id", lg_k).alias("sketch"),
        )
    )


def approx_customers_daily(sketches: DataFrame, order_log: DataFrame) -> DataFrame:
    """Per-day estimates from stored sketches, plus a whole-history row merged from them."""
    days = sketches.select("day", "order_events", "exact_customers",
                           F.hll_sketch_estimate("sketch").alias("approx_customers"))
    merged = sketches.agg(
        F.sum("order_events").cast("bigint").alias("order_events"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )
    exact = order_log.filter(F.col("is_deleted") == 0).agg(F.count_distinct("customer_id").alias("exact_customers"))
    # Two one-row results side by side: a union and a global max, not a join.
    total = merged.unionByName(exact, allowMissingColumns=True).agg(
        F.lit(None).cast("date").alias("day"),
        F.coalesce(F.max("order_events"), F.lit(0).cast("bigint")).alias("order_events"),
        F.max("exact_customers").alias("exact_customers"),
        F.max("approx_customers").alias("approx_customers"),
    )
    return days.unionByName(total).orderBy(F.col("day").asc_nulls_last())



def _live_at_sql(as_of: str) -> str:
    from tidemark.operators.state import _latest_orders_sql

    return _latest_orders_sql(f"WHERE event_time <= TIMESTAMP '{as_of}'")


def daily_customer_sets(order_log: DataFrame, log_entries: int = 13) -> DataFrame:
    """One sketch for each day of the customers with order events, from which sets can be compared."""
    return (
        order_log.filter(F.col("is_deleted") == 0).groupBy(F.to_date("created_at").alias("day"))
        .agg(F.theta_sketch_agg("customer_id", log_entries).alias("customers"))
    )


def returning_and_lost(sets: DataFrame) -> DataFrame:
    """For every two days the estimated customers of both, of the first alone and of the second alone.

    ``sets`` comes from :func:`daily_customer_sets` and is read several times, so store it first. Days are few, so one task lists them.
    """
    later = F.collect_list("day").over(Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1))
    pairs = sets.select(F.col("day").alias("day_a"), later.alias("later")).select("day_a", F.explode("later").alias("day_b"))
    side = lambda name: sets.select(F.col("day").alias(f"day_{name}"), F.col("customers").alias(name))
    size = lambda sketch: F.theta_sketch_estimate(sketch)
    return pairs.join(side("a"), "day_a").join(side("b"), "day_b").select(
        "day_a", "day_b", size(F.theta_intersection("a", "b")).alias("returning"), size(F.theta_difference("a", "b")).alias("lost"),
        size(F.theta_difference("b", "a")).alias("gained"))


# DuckDB SQL for the order funnel and the active-order count at 2026-11-17 18:00 UTC.
ORDER_FUNNEL_SQL = f"""
WITH live AS ({_live_at_sql('2026-11-17 18:00:00')})
SELECT status, count(*) AS orders,
    CASE status WHEN 'pending' THEN 1 WHEN 'paid' THEN 2 WHEN 'shipped' THEN 3
                WHEN 'delivered' THEN 4 WHEN 'cancelled' THEN 5 ELSE 6 END AS sort_order
FROM live GROUP BY status ORDER BY sort_order, status
"""

ACTIVE_ORDERS_SQL = f"""
WITH live AS ({_live_at_sql('2026-11-17 18:00:00')})
SELECT count(*) AS latest_orders FROM live
"""

_AS_OF_SQL = "TIMESTAMP '2026-11-17 18:00:00'"


def _cut_log_sql(source: str) -> str:
    from tidemark.operators import decode

    return f"SELECT * FROM ({getattr(decode, source)}) WHERE event_time <= {_AS_OF_SQL}"


# DuckDB SQL for dashboard queries at 2026-11-17 18:00 UTC with their default parameters.
LIVE_ORDERS_SQL = f"""
WITH live AS ({_live_at_sql('2026-11-17 18:00:00')})
SELECT order_id, status, total_amount AS amount, created_at FROM live
ORDER BY created_at DESC, order_id DESC LIMIT 25
"""

ORDER_CONVERSION_SQL = f"""
WITH live AS ({_live_at_sql('2026-11-17 18:00:00')})
SELECT count(*) FILTER (WHERE status = 'paid') AS paid_orders, count(*) AS total_orders,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE round_even(count(*) FILTER (WHERE status = 'paid') * 100.0 / count(*), 2) END AS conversion_pct
FROM live
"""

MULTI_WINDOW_METRICS_SQL = f"""
WITH live AS ({_live_at_sql('2026-11-17 18:00:00')}),
paid AS (SELECT * FROM live WHERE status IN ('paid', 'shipped', 'delivered'))
""" + "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS "window", count(*) FILTER (WHERE created_at >= {_AS_OF_SQL} - INTERVAL {span}) AS orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE created_at >= {_AS_OF_SQL} - INTERVAL {span}), 0)
            AS DECIMAL(18, 2)) AS revenue FROM paid"""
    for label, span in (("5 minutes", "5 MINUTE"), ("15 minutes", "15 MINUTE"), ("1 hour", "1 HOUR"))
)

_REVENUE_ROLLUP_SQL = f"""
SELECT date_trunc('minute', created_at) AS minute, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(18, 2)) AS revenue
FROM ({_cut_log_sql('ORDER_CHANGES_SQL')}) WHERE status = 'paid' AND is_deleted = 0 GROUP BY 1
"""

REVENUE_TODAY_SQL = f"""
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS revenue_today,
       CAST(coalesce(sum(order_count), 0) AS BIGINT) AS orders_today
FROM ({_REVENUE_ROLLUP_SQL}) WHERE CAST(minute AS DATE) = DATE '2026-11-17'
"""

REVENUE_RECENT_MINUTES_SQL = f"""
SELECT * FROM ({_REVENUE_ROLLUP_SQL}) ORDER BY minute DESC LIMIT 15
"""

PAYMENT_SUCCESS_HOURLY_SQL = f"""
WITH rollup AS (
    SELECT date_trunc('hour', created_at) AS hour, status, count(*) AS payment_count
    FROM ({_cut_log_sql('FACT_PAYMENTS_SQL')}) WHERE is_deleted = 0 GROUP BY 1, 2
), per_hour AS (
    SELECT hour, coalesce(sum(payment_count) FILTER (WHERE status = 'success'), 0) AS success,
           coalesce(sum(payment_count) FILTER (WHERE status = 'failed'), 0) AS failed
    FROM rollup GROUP BY hour
)
SELECT hour, CAST(success AS BIGINT) AS success, CAST(failed AS BIGINT) AS failed,
       CASE WHEN success + failed = 0 THEN NULL ELSE round_even(success * 100.0 / (success + failed), 2) END
         AS success_rate_pct
FROM per_hour ORDER BY hour DESC LIMIT 24
"""


def open_order_demand(live_orders: DataFrame, current_items: DataFrame, statuses: Sequence[str] = ("pending",)) -> DataFrame:
    """Units per product on live orders still waiting for payment: demand not yet sold.

    Items and orders are both resolved by their own keys and joined on the order id; the sum per
    product combines map-side, so a flash-sale product does not land in one task.
    """
    open_orders = live_orders.filter(F.col("status").isin(*statuses)).select("order_id")
    return (
        current_items.join(open_orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("open_items"),
            F.count_distinct("order_id").alias("open_orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("revenue").cast("decimal(18,2)").alias("value"),
        )
        .orderBy(F.desc("units"), "product_id")
    )


def payment_method_mix_daily(current_payments: DataFrame) -> DataFrame:
    """Current payments per creation day and method: outcome counts and success rate of settled ones."""
    status = F.col("status")
    per_day = current_payments.groupBy(F.to_date("created_at").alias("day"), "method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(status == "success").cast("bigint").alias("success"),
        F.count_if(status == "failed").cast("bigint").alias("failed"),
        F.count_if(status == "pending").cast("bigint").alias("pending"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
    )
    return per_day.withColumn(
        "success_rate_pct", pct(F.col("success"), F.col("success") + F.col("failed"))
    ).orderBy("day", "method")


_CUT_SQL = f"WHERE event_time <= {_AS_OF_SQL}"


def _order_changes_sql() -> str:
    from tidemark.operators.decode import ORDER_CHANGES_SQL

    return ORDER_CHANGES_SQL


def _all_at_sql() -> str:
    from tidemark.operators.state import _all_orders_sql

    return _all_orders_sql(_CUT_SQL)


RECENT_ORDERS_SQL = f"""
WITH o AS ({_all_at_sql()})
SELECT order_id, status, total_amount AS amount, created_at FROM o ORDER BY created_at DESC, order_id DESC LIMIT 50
"""

CANCEL_RATE_DAILY_SQL = f"""
WITH o AS ({_all_at_sql()})
SELECT CAST(first_created AS DATE) AS day, count(*) FILTER (WHERE status = 'cancelled') AS cancelled, count(*) AS total,
       round_even(count(*) FILTER (WHERE status = 'cancelled') * 100.0 / count(*), 2) AS cancel_rate_pct
FROM o WHERE first_created IS NOT NULL GROUP BY 1 ORDER BY 1 DESC
"""

RECENT_HISTORY_SQL = f"""
SELECT order_id, event_time, op, status, total_amount, is_deleted, _version
FROM ({_cut_log_sql('ORDER_CHANGES_SQL')}) ORDER BY event_time DESC, order_id DESC, _version DESC LIMIT 30
"""

REVENUE_LAST_HOUR_SQL = f"""
SELECT minute AS time, revenue, order_count AS orders FROM ({_REVENUE_ROLLUP_SQL})
WHERE minute >= {_AS_OF_SQL} - INTERVAL 1 HOUR ORDER BY 1
"""

_PAYMENT_ROLLUP_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, status, count(*) AS payment_count,
       CAST(sum(amount) AS DECIMAL(18, 2)) AS total_amount
FROM ({_cut_log_sql('FACT_PAYMENTS_SQL')}) WHERE is_deleted = 0 GROUP BY 1, 2
"""

PAYMENT_SUCCESS_24H_SQL = f"""
WITH t AS (
    SELECT coalesce(sum(payment_count) FILTER (WHERE status = 'success'), 0) AS s,
           coalesce(sum(payment_count) FILTER (WHERE status = 'failed'), 0) AS f
    FROM ({_PAYMENT_ROLLUP_SQL}) WHERE hour >= {_AS_OF_SQL} - INTERVAL 24 HOUR
)
SELECT CASE WHEN s + f = 0 THEN NULL ELSE round_even(s * 100.0 / (s + f), 2) END AS success_rate_pct FROM t
"""

PAYMENT_STATUS_RECENT_SQL = f"""
SELECT hour, status, payment_count, total_amount FROM ({_PAYMENT_ROLLUP_SQL}) ORDER BY hour DESC, status LIMIT 20
"""

REBUILD_ROLLUPS_SQL = f"""
SELECT 'revenue_per_minute' AS rollup, minute AS bucket, CAST(NULL AS BIGINT) AS product_id, CAST(NULL AS VARCHAR) AS status,
       order_count AS events, revenue AS amount FROM ({_REVENUE_ROLLUP_SQL})
UNION ALL
SELECT 'product_sales_daily', CAST(CAST(event_time AS DATE) AS TIMESTAMP), product_id, NULL,
       CAST(sum(quantity) AS BIGINT), CAST(sum(revenue) AS DECIMAL(18, 2))
FROM ({_cut_log_sql('FACT_ORDER_ITEMS_SQL')}) WHERE is_deleted = 0 GROUP BY 2, 3
UNION ALL
SELECT 'payment_status_hourly', hour, NULL, status, payment_count, total_amount FROM ({_PAYMENT_ROLLUP_SQL})
"""

LIFECYCLE_DURATIONS_SQL = f"""
WITH log AS ({_order_changes_sql()}),
w AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _version DESC, is_deleted DESC, event_time DESC) AS rn FROM log),
nd AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _version DESC, event_time DESC, created_at DESC) AS rn
       FROM log WHERE is_deleted = 0)
SELECT nd.order_id, nd.created_at,
       (SELECT min(event_time) FROM log l WHERE l.order_id = nd.order_id AND l.is_deleted = 0 AND l.status = 'paid') AS first_paid_at,
       (SELECT min(event_time) FROM log l WHERE l.order_id = nd.order_id AND l.is_deleted = 0 AND l.status = 'shipped') AS first_shipped_at,
       (SELECT min(event_time) FROM log l WHERE l.order_id = nd.order_id AND l.is_deleted = 0 AND l.status = 'delivered') AS first_delivered_at,
       (SELECT min(event_time) FROM log l WHERE l.order_id = nd.order_id AND l.is_deleted = 0 AND l.status = 'cancelled') AS first_cancelled_at,
       w.is_deleted = 1 AS deleted
FROM nd JOIN w ON w.order_id = nd.order_id AND w.rn = 1
WHERE nd.rn = 1
"""

STATUS_NOW_VS_PAST_SQL = f"""
SELECT 'current' AS snapshot, status, count(*) AS orders FROM ({_live_at_sql('2026-11-17 18:00:00')}) GROUP BY status
UNION ALL
SELECT '5 minutes ago', status, count(*) FROM ({_live_at_sql('2026-11-17 17:55:00')}) GROUP BY status
"""


def _all_orders_full_sql(cut: str = _CUT_SQL) -> str:
    from tidemark.operators.state import _all_orders_sql

    return _all_orders_sql(cut)


def _payments_all_sql(cut: str = _CUT_SQL) -> str:
    from tidemark.operators.decode import FACT_PAYMENTS_SQL

    return f"""
WITH log AS (SELECT * FROM ({FACT_PAYMENTS_SQL}) {cut}),
w AS (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY _version DESC, is_deleted DESC, event_time DESC,
        op DESC, order_id DESC, status DESC, created_at DESC) AS rn FROM log),
nd AS (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY _version DESC, event_time DESC,
        order_id DESC, status DESC, created_at DESC) AS rn FROM log WHERE is_deleted = 0)
SELECT w.payment_id,
       CASE WHEN w.is_deleted = 1 AND nd.payment_id IS NOT NULL THEN nd.order_id ELSE w.order_id END AS order_id,
       CASE WHEN w.is_deleted = 1 AND nd.payment_id IS NOT NULL THEN nd.status ELSE w.status END AS status,
       CASE WHEN w.is_deleted = 1 AND nd.payment_id IS NOT NULL THEN nd.created_at ELSE w.created_at END AS created_at
FROM w LEFT JOIN nd ON nd.payment_id = w.payment_id AND nd.rn = 1 WHERE w.rn = 1
"""


def _bursts_sql(cut: str) -> str:
    return f"""
WITH p AS ({_payments_all_sql(cut)}), o AS ({_all_orders_full_sql(cut)}),
per_customer AS (
    SELECT o.customer_id, count(*) AS failed_payments, min(p.created_at) AS first_failed, max(p.created_at) AS last_failed
    FROM p JOIN o USING (order_id) WHERE p.status = 'failed' GROUP BY o.customer_id
)
SELECT * FROM per_customer
WHERE failed_payments >= 5
  AND date_diff('minute', date_trunc('minute', first_failed), date_trunc('minute', last_failed)) <= 30
ORDER BY failed_payments DESC, customer_id
"""


FAILED_PAYMENT_BURSTS_SQL = _bursts_sql(_CUT_SQL)

DENSEST_WINDOWS_SQL = f"""
WITH p AS ({_payments_all_sql(_CUT_SQL)}), o AS ({_all_orders_full_sql(_CUT_SQL)}),
f AS (SELECT o.customer_id, p.created_at, p.payment_id FROM p JOIN o USING (order_id) WHERE p.status = 'failed'),
windows AS (
    SELECT a.customer_id, a.payment_id, a.created_at, count(*) AS failures, max(b.created_at) AS until
    FROM f a JOIN f b ON a.customer_id = b.customer_id AND b.created_at >= a.created_at
     AND date_diff('minute', date_trunc('minute', a.created_at), date_trunc('minute', b.created_at)) <= 30
    GROUP BY ALL
)
SELECT customer_id, failures AS window_failures, created_at AS window_start, until AS window_end,
       count(*) OVER (PARTITION BY customer_id) AS failed_payments
FROM windows QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY failures DESC, created_at) = 1 AND failures >= 5
"""
# The streaming alerts end with the bursts over the whole log (no cut).
ALL_TIME_BURSTS_SQL = _bursts_sql("")

PAYMENT_METHOD_MIX_DAILY_SQL = f"""
WITH log AS (SELECT * FROM ({_cut_log_sql('FACT_PAYMENTS_SQL')})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY _version DESC, is_deleted DESC, event_time DESC,
        op DESC, order_id DESC, method DESC, status DESC, amount DESC, created_at DESC, updated_at DESC) AS rn FROM log),
cur AS (SELECT * FROM ranked WHERE rn = 1 AND is_deleted = 0)
SELECT CAST(created_at AS DATE) AS day, method, count(*) AS payments,
       count(*) FILTER (WHERE status = 'success') AS success, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'pending') AS pending, CAST(sum(amount) AS DECIMAL(18, 2)) AS amount,
       CASE WHEN count(*) FILTER (WHERE status IN ('success', 'failed')) = 0 THEN NULL
            ELSE round_even(count(*) FILTER (WHERE status = 'success') * 100.0
                            / count(*) FILTER (WHERE status IN ('success', 'failed')), 2) END AS success_rate_pct
FROM cur GROUP BY 1, 2 ORDER BY 1, 2
"""


def _named_sql(export: str, source: str, columns: tuple[str, ...], cut: str) -> str:
    """Latest non-delete version per id among an export's snapshot rows and decoded rows."""
    from tidemark.operators import decode

    cols = ", ".join(columns)
    return f"""
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, event_time DESC, src DESC) AS rn FROM (
        SELECT id, {cols}, 80000000000000 AS _version, TIMESTAMP '2026-10-18 00:00:00' AS event_time, 0 AS src
        FROM {export}
        UNION ALL
        SELECT id, {cols}, _version, event_time, 1 FROM ({getattr(decode, source)}) WHERE is_deleted = 0 {cut}
    )
) WHERE rn = 1
"""


TOP_PRODUCTS_TODAY_SQL = f"""
WITH sales AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue
    FROM ({_cut_log_sql('FACT_ORDER_ITEMS_SQL')}) WHERE is_deleted = 0 AND CAST(event_time AS DATE) = DATE '2026-11-17'
    GROUP BY product_id
), names AS ({_named_sql('product_catalog', 'DIM_PRODUCTS_SQL', ('name', 'category'), f"AND event_time <= {_AS_OF_SQL}")})
SELECT n.name AS product, n.category, CAST(sum(s.units_sold) AS BIGINT) AS units_sold,
       CAST(sum(s.revenue) AS DECIMAL(18, 2)) AS revenue
FROM sales s JOIN names n ON n.id = s.product_id
GROUP BY 1, 2 ORDER BY units_sold DESC, product, category LIMIT 10
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH live AS ({_live_at_sql('2026-11-17 18:00:00')}),
names AS ({_named_sql('customer_accounts', 'DIM_CUSTOMERS_SQL', ('full_name', 'country'), f"AND event_time <= {_AS_OF_SQL}")})
SELECT n.full_name AS customer, n.country, CAST(sum(l.total_amount) AS DECIMAL(18, 2)) AS lifetime_value,
       count(*) AS total_orders
FROM live l JOIN names n ON n.id = l.customer_id
WHERE l.status IN ('paid', 'shipped', 'delivered')
GROUP BY 1, 2 ORDER BY lifetime_value DESC, customer, country LIMIT 20
"""


def _inventory_sql() -> str:
    from tidemark.operators.decode import INVENTORY_LEDGER_SQL

    return INVENTORY_LEDGER_SQL


INVENTORY_MOVEMENT_SQL = f"""
WITH e AS (
    SELECT * FROM ({_inventory_sql()})
    WHERE CAST(created_at AS DATE) = DATE '2026-11-17' AND created_at <= {_AS_OF_SQL}
), names AS ({_named_sql('product_catalog', 'DIM_PRODUCTS_SQL', ('name',), '')})
SELECT n.name AS product,
       CAST(coalesce(sum(e.change_qty) FILTER (WHERE e.reason = 'sale'), 0) AS BIGINT) AS sold,
       CAST(coalesce(sum(e.change_qty) FILTER (WHERE e.reason = 'restock'), 0) AS BIGINT) AS restocked,
       CAST(sum(e.change_qty) AS BIGINT) AS net_change
FROM e JOIN names n ON n.id = e.product_id
GROUP BY 1 ORDER BY sold, product LIMIT 20
"""


ORDER_STATUS_TIMELINE_SQL = f"""
WITH log AS ({_cut_log_sql('ORDER_CHANGES_SQL')}),
hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-10-18 01:00:00', TIMESTAMP '2026-11-17 18:00:00', INTERVAL 1 HOUR)) AS h
),
ranked AS (
    SELECT h, order_id, status, is_deleted,
           row_number() OVER (PARTITION BY h, order_id ORDER BY _version DESC, is_deleted DESC, event_time DESC, op DESC,
               customer_id DESC, status DESC, total_amount DESC, created_at DESC, updated_at DESC) AS rn
    FROM hours JOIN log ON log.event_time <= hours.h
)
SELECT h AS snapshot_hour, status, count(*) AS orders FROM ranked WHERE rn = 1 AND is_deleted = 0
GROUP BY 1, 2 ORDER BY 1, 2
"""


def _rollups_long_sql(cut: str) -> str:
    from tidemark.operators import decode

    def log(source: str) -> str:
        return f"SELECT * FROM ({getattr(decode, source)}) {cut}"

    return f"""
SELECT 'revenue_per_minute' AS rollup, date_trunc('minute', created_at) AS bucket, CAST(NULL AS BIGINT) AS product_id,
       CAST(NULL AS VARCHAR) AS status, count(*) AS events, CAST(sum(total_amount) AS DECIMAL(18, 2)) AS amount
FROM ({log('ORDER_CHANGES_SQL')}) WHERE status = 'paid' AND is_deleted = 0 GROUP BY 2
UNION ALL
SELECT 'product_sales_daily', CAST(CAST(event_time AS DATE) AS TIMESTAMP), product_id, NULL,
       CAST(sum(quantity) AS BIGINT), CAST(sum(revenue) AS DECIMAL(18, 2))
FROM ({log('FACT_ORDER_ITEMS_SQL')}) WHERE is_deleted = 0 GROUP BY 2, 3
UNION ALL
SELECT 'payment_status_hourly', date_trunc('hour', created_at), NULL, status, count(*),
       CAST(sum(amount) AS DECIMAL(18, 2))
FROM ({log('FACT_PAYMENTS_SQL')}) WHERE is_deleted = 0 GROUP BY 2, 4
"""


# The streaming rollups end with the three rollups over the whole log (no cut).
ALL_TIME_ROLLUPS_SQL = _rollups_long_sql("")
