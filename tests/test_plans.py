"""Physical plans of the read-only reports: JVM-side expressions, no pair explosion, pushed cutoffs."""

import contextlib
import io

import pytest

from wharf.plans import audits, sales, workload


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_sales_cutoff_reaches_the_scan(spark, data_root):
    df = sales.revenue_by_country(spark, str(data_root / "sf0.001"))
    plan = _plan(df)
    assert "GreaterThanOrEqual(order_ts,2025-12-01T00:00)" in plan
    assert "BroadcastHashJoin" in plan


def test_history_cutoffs_reach_the_scan(spark, data_root):
    plan = _plan(workload.cache_usage(spark, str(data_root / "sf0.001")))
    assert "GreaterThanOrEqual(start_time,2025-11-30T12:00)" in plan
    plan = _plan(audits.shared_warehouses(spark, str(data_root / "sf0.001")))
    assert "GreaterThanOrEqual(start_time,2025-12-01T00:00)" in plan


def test_top_k_without_global_sort(spark, data_root):
    plan = _plan(workload.top_remote_spillers(spark, str(data_root / "sf0.001")))
    assert "TakeOrderedAndProject" in plan
