"""Physical plans: no Python in the hot path, one JSON parse per record, pruned partition scans."""

from __future__ import annotations

import pytest

from tidemark import jobs
from tidemark.plans.store import append_new, scan_months


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "fact_orders", "latest_state", "order_funnel", "failed_payment_bursts", "late_arrivals",
    "stock_balance", "order_status_timeline", "constraint_violations", "unknown_field_report",
])
def test_no_python_and_no_cartesian(spark, sample_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sample_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_json_parsed_once(spark, sample_dir):
    plan = _plan(jobs.latest_state(spark, sample_dir))
    assert plan.count("from_json(") == 1


def test_month_scan_is_pruned(spark, sample_dir, tmp_path):
    path = str(tmp_path / "orders")
    append_new(spark, jobs.latest_state(spark, sample_dir).drop("_version"), path, ["order_id"], "created_at")
    scan = scan_months(spark, path, [202611])
    plan = _plan(scan)
    assert "PartitionFilters: [isnotnull(yyyymm" in plan
    assert {r.yyyymm for r in scan.select("yyyymm").distinct().collect()} <= {202611}


@pytest.mark.parametrize("name", ["orphan_rows", "features_dashboard", "late_arrivals", "constraint_violations"])
def test_shared_tables_are_decoded_before_the_report(spark, sample_dir, name):
    assert "from_json(" not in _plan(getattr(jobs, name)(spark, sample_dir))


@pytest.mark.parametrize("name", ["topic_message_rates", "duplicate_deliveries", "unknown_field_report"])
def test_no_message_text_is_shuffled(spark, sample_dir, name):
    query = getattr(jobs, name)(spark, sample_dir)._jdf.queryExecution()
    nodes = spark._jvm.PythonSQLUtils.explainString(query, "formatted").split("\n\n")
    exchanges = [node for node in nodes if ") Exchange\n" in node]
    assert exchanges and not any("message#" in node for node in exchanges)
