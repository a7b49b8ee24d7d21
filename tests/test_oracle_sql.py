"""Each DuckDB statement of a query, over the same tables, gives the same rows as the Spark job."""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from tidemark import jobs
from tidemark.operators import analytics, catalog, decode, inventory, monitoring, quality, rollups, sales, state

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("cdc_messages", "consumer_offsets", "dead_letters", "catalog_feed", "product_catalog", "customer_accounts")

CASES = [
    ("stock_outages", inventory.STOCK_OUTAGES_SQL),
    ("rows_to_refetch", monitoring.ROWS_TO_REFETCH_SQL),
    ("item_price_at_sale", sales.ITEM_PRICES_SQL),
    ("densest_failure_windows", analytics.DENSEST_WINDOWS_SQL),
    ("order_path_faults", quality.ORDER_PATH_FAULTS_SQL),
    ("customer_country_normalized", sales.CUSTOMER_COUNTRIES_SQL),
    ("order_payment_conflicts", sales.ORDER_PAYMENT_CONFLICTS_SQL),
    ("products_bought_together", sales.BOUGHT_TOGETHER_SQL),
    ("snapshot_backfill_all", quality.BACKFILL_SQL),
    ("insert_if_absent", catalog.INSERT_IF_ABSENT_SQL),
    ("late_arrivals", monitoring.LATE_ARRIVALS_SQL),
    ("unknown_field_report", monitoring.UNKNOWN_FIELDS_SQL),
    ("recent_errors", monitoring.RECENT_ERRORS_SQL),
    ("order_wide_snapshot", quality.ORDER_WIDE_SNAPSHOT_SQL),
    ("stock_drift", inventory.STOCK_DRIFT_SQL),
    ("dim_customers_scd2", state.CUSTOMER_HISTORY_SQL),
    ("constraint_violations", quality.CONSTRAINT_VIOLATIONS_SQL),
    ("orphan_rows", quality.ORPHAN_ROWS_SQL),
    ("ingest_change_topics", rollups.INGEST_COUNTS_SQL),
    ("order_status_timeline", analytics.ORDER_STATUS_TIMELINE_SQL),
    ("compact_versions", state.COMPACT_ORDERS_SQL),
    ("top_products_today", analytics.TOP_PRODUCTS_TODAY_SQL),
    ("customer_lifetime_value", analytics.CUSTOMER_LIFETIME_VALUE_SQL),
    ("inventory_movement", analytics.INVENTORY_MOVEMENT_SQL),
    ("work_backlog", quality.WORK_BACKLOG_SQL),
    ("order_total_mismatch", quality.ORDER_TOTAL_MISMATCH_SQL),
    ("payment_amount_mismatch", quality.PAYMENT_AMOUNT_MISMATCH_SQL),
    ("purge_cancelled_orders", quality.PURGE_CANCELLED_ORDERS_SQL),
    ("open_order_demand", quality.OPEN_ORDER_DEMAND_SQL),
    ("sink_partitioned_table", decode.ORDERS_BY_MONTH_SQL),
    ("order_status_history", decode.ORDER_HISTORY_SQL),
    ("incomplete_transactions", decode.INCOMPLETE_TRANSACTIONS_SQL),
    ("merge_rollup", rollups.MERGED_REVENUE_SQL),
    ("cdc_snapshot_backfill", state.SNAPSHOT_BACKFILL_SQL),
    ("duplicate_customers", state.DUPLICATE_CUSTOMERS_SQL),
    ("status_now_vs_past", analytics.STATUS_NOW_VS_PAST_SQL),
    ("failed_payment_bursts", analytics.FAILED_PAYMENT_BURSTS_SQL),
    ("payment_method_mix_daily", analytics.PAYMENT_METHOD_MIX_DAILY_SQL),
    ("stock_balance", inventory.STOCK_BALANCE_SQL),
    ("recent_orders", analytics.RECENT_ORDERS_SQL),
    ("cancel_rate_daily", analytics.CANCEL_RATE_DAILY_SQL),
    ("recent_history", analytics.RECENT_HISTORY_SQL),
    ("revenue_last_hour", analytics.REVENUE_LAST_HOUR_SQL),
    ("payment_success_24h", analytics.PAYMENT_SUCCESS_24H_SQL),
    ("payment_status_recent", analytics.PAYMENT_STATUS_RECENT_SQL),
    ("rebuild_rollups_as_of", analytics.REBUILD_ROLLUPS_SQL),
    ("order_lifecycle_durations", analytics.LIFECYCLE_DURATIONS_SQL),
    ("cdc_parse_envelope", decode.PARSE_ENVELOPE_SQL),
    ("cdc_row_image", decode.ROW_IMAGE_SQL),
    ("cdc_version", decode.VERSION_SQL),
    ("cdc_source_raw", decode.SOURCE_RAW_SQL),
    ("table_row_counts", decode.TABLE_ROW_COUNTS_SQL),
    ("dead_letter_summary", monitoring.DEAD_LETTER_SUMMARY_SQL),
    ("most_changed_keys", monitoring.MOST_CHANGED_KEYS_SQL),
    ("version_anomalies", monitoring.VERSION_ANOMALIES_SQL),
    ("fact_orders", decode.ORDER_CHANGES_SQL),
    ("dim_customers", decode.DIM_CUSTOMERS_SQL),
    ("dim_products", decode.DIM_PRODUCTS_SQL),
    ("fact_order_items", decode.FACT_ORDER_ITEMS_SQL),
    ("fact_payments", decode.FACT_PAYMENTS_SQL),
    ("fact_inventory_events", decode.INVENTORY_LEDGER_SQL),
    ("cdc_dead_letter", decode.DEAD_LETTER_SQL),
    ("cdc_route_tables", decode.ROUTE_COUNTS_SQL),
    ("state_as_of", state.STATE_AS_OF_SQL),
    ("agg_product_sales_daily", rollups.PRODUCT_SALES_DAILY_SQL),
    ("agg_payment_status_hourly", rollups.PAYMENT_STATUS_HOURLY_SQL),
    ("live_orders", analytics.LIVE_ORDERS_SQL),
    ("order_conversion", analytics.ORDER_CONVERSION_SQL),
    ("multi_window_metrics", analytics.MULTI_WINDOW_METRICS_SQL),
    ("revenue_today", analytics.REVENUE_TODAY_SQL),
    ("revenue_recent_minutes", analytics.REVENUE_RECENT_MINUTES_SQL),
    ("payment_success_hourly", analytics.PAYMENT_SUCCESS_HOURLY_SQL),
    ("latest_state", state.LATEST_ORDERS_SQL),
    ("order_funnel", analytics.ORDER_FUNNEL_SQL),
    ("active_orders", analytics.ACTIVE_ORDERS_SQL),
    ("agg_revenue_per_minute", rollups.REVENUE_PER_MINUTE_SQL),
    ("offset_gaps", monitoring.OFFSET_GAPS_SQL),
    ("topic_message_rates", monitoring.TOPIC_MESSAGE_RATES_SQL),
    ("duplicate_deliveries", monitoring.DUPLICATE_DELIVERIES_SQL),
    ("ingest_lag", monitoring.INGEST_LAG_SQL),
    ("connector_error_summary", monitoring.CONNECTOR_ERROR_SUMMARY_SQL),
    ("catalog_feed_rejects", catalog.FEED_REJECTS_SQL),
]


def _norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sample", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sample_dir, odd_dir, which, name, sql):
    folder = sample_dir if which == "sample" else odd_dir
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    want = _rows(run_sql(folder, sql))
    assert got == want
