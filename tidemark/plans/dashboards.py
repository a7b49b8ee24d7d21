"""Dashboard refreshes: every panel of a dashboard computed together from one decoded log.

A refresh returns one DataFrame with a row per panel row: ``panel`` names the panel, ``row_no``
orders rows within it and ``data`` holds the row as JSON, which is what a dashboard renders. All
panels share the decode of the change log, so Spark reuses its exchanges across panels. A live
dashboard calls :func:`refresh` on a timer with the current instant.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import analytics
from tidemark.plans.shop import ShopLog


def _panel(name: str, df: DataFrame) -> DataFrame:
    ordered = df.withColumn("_k", F.monotonically_increasing_id())
    return ordered.select(
        F.lit(name).alias("panel"),
        F.row_number().over(Window.partitionBy(F.lit(name)).orderBy("_k")).alias("row_no"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("data"),
    )


def _union(panels: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in panels.items():
        p = _panel(name, df)
        out = p if out is None else out.unionByName(p)
    return out


def shop_overview(log: ShopLog, as_of) -> DataFrame:
    """Hourly revenue, day's success rate, active orders, top products and live orders."""
    live = log.live_orders(as_of)
    return _union({
        "revenue_last_hour": analytics.revenue_last_hour(log.revenue_per_minute(as_of), as_of),
        "payment_success_24h": analytics.payment_success_rate(log.payment_status_hourly(as_of), as_of),
        "active_orders": analytics.active_orders(live),
        "top_products_today": analytics.top_products_today(
            log.product_sales_daily(as_of), log.current_products(as_of, live_only=True), as_of),
        "live_orders": analytics.newest_orders(live, 25),
    })


def analytics_features(log: ShopLog, as_of) -> DataFrame:
    """Multi-window metrics, funnel, payment status, sketches, rollup check, time travel, history."""
    live = log.live_orders(as_of)
    history = log.history(as_of)
    return _union({
        "multi_window_metrics": analytics.multi_window_metrics(live, as_of),
        "order_funnel": analytics.order_funnel(live),
        "payment_status_recent": analytics.payment_status_recent(log.payment_status_hourly(as_of)),
        "unique_customers_per_minute": analytics.unique_customers_per_minute(log.fact_orders(as_of), as_of),
        "unique_customers_compare": analytics.unique_customers_compare(log.fact_orders(as_of), as_of),
        "rollup_vs_fact": analytics.rollup_vs_fact(log.revenue_per_minute(as_of), live, as_of),
        "status_now_vs_past": analytics.status_now_vs_past(history, as_of),
        "recent_history": analytics.recent_history(history),
    })


def refresh(build: Callable[[ShopLog, object], DataFrame], log: ShopLog, as_of) -> list:
    """One refresh of a dashboard: the panel rows, collected (each panel is a small top-k)."""
    return build(log, as_of).orderBy("panel", "row_no").collect()
