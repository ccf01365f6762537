"""Physical plans: dimensions broadcast, filters pushed to the scan, no Python evaluation."""

import pytest

from ledgerlens.operators import analysis, dashboard, hierarchy, kpis, learn, quality, reports


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "fn",
    [kpis.monthly_summary, kpis.gross_margin, kpis.mom_growth, kpis.budget_variance, kpis.expense_ratio_rank,
     dashboard.headline_totals, dashboard.department_spend, reports.report_budget_vs_actual, analysis.pnl_rollup],
)
def test_dimensions_broadcast_and_no_python(ledger, fn):
    plan = plan_text(fn(ledger))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_year_filter_reaches_scan(ledger):
    plan = plan_text(reports.report_budget_vs_actual(ledger, 2024))
    assert "GreaterThanOrEqual(transaction_date,2024-01-01)" in plan
    assert "LessThan(transaction_date,2025-01-01)" in plan


def test_scan_reads_only_needed_columns(ledger):
    plan = plan_text(kpis.monthly_summary(ledger))
    assert "ReadSchema: struct<transaction_date:date,account_id:bigint,amount:decimal(15,2),transaction_type:string>" in plan


@pytest.mark.parametrize("fn", [analysis.cash_flow_projection, hierarchy.category_tree_rollup, learn.department_spend_clusters])
def test_later_steps_start_from_written_totals(ledger, fn):
    assert "postings.parquet" not in plan_text(fn(ledger))


def test_validation_reads_postings_for_row_rules_and_for_the_key(ledger):
    plan = plan_text(quality.violations(ledger))
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "postings.parquet" in line]
    assert len(scans) == 2
