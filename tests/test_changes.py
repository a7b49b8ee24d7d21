"""Net changes between two moments, and runs that bring stored tables and reports up to date."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans.reports import refresh
from tidemark.plans.shop import ShopLog
from tidemark.plans.store import Store
from tidemark.sources import read_table
from tidemark.specs import SHOP_TABLES

DROPPED = {"_version", "is_deleted"}


def states(spark, folder, moment):
    """Current rows of the versioned tables at ``moment``, by table and id, times cut to milliseconds."""
    log = ShopLog.from_dir(spark, folder)
    rows = {"customers": log.current_customers(moment), "products": log.current_products(moment), "orders": log.live_orders(moment),
            "order_items": log.current_items(moment), "payments": log.current_payments(moment)}
    found = {}
    for name, df in rows.items():
        times = {f.name: F.date_trunc("millisecond", f.name) for f in df.schema if f.dataType.typeName() == "timestamp"}
        key = SHOP_TABLES[name].key
        for r in df.withColumns(times).collect():
            found[name, r[key]] = {k: v for k, v in r.asDict().items() if k not in DROPPED | {key}}
    events = log.changes.where("table_name = 'inventory_events' and op in ('c', 'r')").where(F.col("event_time") <= F.lit(moment).cast("timestamp"))
    return found | {("inventory_events", r.row_id): {} for r in events.select("row_id").distinct().collect()}


@pytest.mark.parametrize("which,since,until,kinds", [
    ("sample_dir", jobs.PAST, jobs.AS_OF, {"insert", "update"}),
    ("odd_dir", jobs.AS_OF, jobs.PAST, {"delete", "update"}),  # backwards, rows that came are rows that go
])
def test_net_changes_lead_from_one_state_to_the_other(spark, which, since, until, kinds, request):
    folder = request.getfixturevalue(which)
    old, new = (states(spark, folder, t) for t in (since, until))
    want = {k: ("insert", None) for k in new.keys() - old.keys()} | {k: ("delete", None) for k in old.keys() - new.keys()}
    for k in old.keys() & new.keys():
        if differing := sorted(c for c in new[k] if new[k][c] != old[k][c]):
            want[k] = "update", differing
    got = jobs.export_net_changes(spark, folder, since, until).collect()
    assert {(r.table_name, r.id): (r.change, r.changed_columns) for r in got} == want
    assert len(got) == len(want) > 100 and {r.change for r in got} >= kinds


def test_nothing_changes_within_one_moment(spark, sample_dir):
    assert jobs.export_net_changes(spark, sample_dir, since=jobs.AS_OF).isEmpty()


def test_report_tables_do_not_depend_on_how_records_are_divided(spark, sample_dir, tmp_path):
    records = read_table(spark, sample_dir, "cdc_messages")
    log = ShopLog.from_dir(spark, sample_dir)
    late = F.pmod(F.hash("topic", "partition", "offset"), F.lit(3)) == 0
    whole, parts = Store(spark, str(tmp_path / "whole")), Store(spark, str(tmp_path / "parts"))
    want = sorted(refresh(spark, whole, records, log.accounts, log.catalog, jobs.AS_OF).collect())
    refresh(spark, parts, records.where(late), log.accounts, log.catalog, jobs.AS_OF)
    assert sorted(refresh(spark, parts, records, log.accounts, log.catalog, jobs.AS_OF).collect()) == want
    loaded = parts.next_batch_id()
    assert loaded == 2
    assert sorted(refresh(spark, parts, records, log.accounts, log.catalog, jobs.AS_OF).collect()) == want
    assert parts.next_batch_id() == loaded  # nothing new, so nothing is loaded
    for name, query in (("sales_mart_daily", jobs.sales_mart_daily), ("order_wide_snapshot", jobs.order_wide_snapshot),
                        ("dim_customers_scd2", jobs.dim_customers_scd2)):
        rows = sorted(query(spark, sample_dir).collect(), key=repr)
        assert rows == sorted(parts.current_generation(name).collect(), key=repr) == sorted(whole.current_generation(name).collect(), key=repr)
        assert len(rows) == {r.report: r.rows for r in want}[name] > 0
