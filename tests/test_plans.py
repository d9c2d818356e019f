"""Physical plans: no cross products, pushdown into the price scan, Python only
where HTML is parsed."""

from __future__ import annotations

import pytest

from tickerbook.plans import audit, backfill, gaps, pages, vendor
from tests.conftest import data_root

READ_ONLY_JOBS = {
    "missing_price_ranges": gaps.missing_price_ranges,
    "missing_prices": gaps.missing_prices,
    "gap_islands": gaps.gap_islands,
    "prioritize_gaps": gaps.prioritize_gaps,
    "missing_ranges_by_session": gaps.missing_ranges_by_session,
    "missing_ranges_per_event": gaps.missing_ranges_per_event,
    "coverage_by_month": gaps.coverage_by_month,
    "coverage_by_ticker": gaps.coverage_by_ticker,
    "gap_length_quantiles": gaps.gap_length_quantiles,
    "calendar_grid": gaps.calendar_grid,
    "timeline_per_event": gaps.timeline_per_event,
    "membership_spells": gaps.membership_spells,
    "members_on_date": gaps.members_on_date,
    "daily_member_counts": gaps.daily_member_counts,
    "constituent_log_conflicts": gaps.constituent_log_conflicts,
    "describe_calendar": gaps.describe_calendar,
    "audit_changes": audit.audit_changes,
    "flag_raw_changes": audit.flag_raw_changes,
    "coverage_status": audit.coverage_status,
    "quarantine_invalid_prices": audit.quarantine_invalid_prices,
    "normalize_tickers": audit.normalize_tickers,
    "latest_vendor_bars": vendor.latest_vendor_bars,
    "vendor_restatements": vendor.vendor_restatements,
    "redelivery_counts": vendor.redelivery_counts,
    "request_outcomes": vendor.request_outcomes,
    "unfillable_ranges": vendor.unfillable_ranges,
    "fetch_batches": backfill.fetch_batches,
    "backfill_plan": backfill.backfill_plan,
    "fetch_prices": backfill.fetch_prices,
    "stamp_rows": backfill.stamp_rows,
    "changed_snapshots": pages.changed_snapshots,
    "html_table_records": pages.html_table_records,
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.001")


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_no_cross_products(spark, folder, name):
    plan = _plan(READ_ONLY_JOBS[name](spark, folder))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_python_only_parses_html(spark, folder, name):
    plan = _plan(READ_ONLY_JOBS[name](spark, folder))
    has_python = any(node in plan for node in PYTHON_NODES)
    assert has_python == name.startswith("html_")


def test_price_scan_is_pruned_and_filtered(spark, folder):
    df = gaps.missing_prices(spark, folder)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "price_history" in line]
    assert scans
    for line in scans:
        assert "PushedFilters: [IsNotNull(open), IsNotNull(date), GreaterThanOrEqual(date,2022-01-06), LessThan(date,2027-01-01)]" in line
        assert "ReadSchema: struct<ticker:string,date:date,open:double>" in line
