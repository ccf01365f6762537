"""A hand-built ledger of thirteen postings with exact expected results.

The rows are made up for the test: five departments, ten accounts with one category
each, and postings chosen to hit boundaries (exactly 110% of budget, one cent above,
a zero budget, months without revenue, contra postings, a rank tie).
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.model import SCHEMAS, Ledger
from ledgerlens.operators import analysis, dashboard, kpis, reports

CATS = [
    (1, "Product Revenue", "REVENUE", 11), (2, "Service Revenue", "REVENUE", 11), (3, "Cost of Goods Sold", "COGS", None),
    (4, "Salaries & Wages", "EXPENSE", 12), (5, "Marketing Spend", "EXPENSE", 12), (6, "Office & Admin", "EXPENSE", 13),
    (7, "Software & Tools", "EXPENSE", 13), (8, "Travel & Expenses", "EXPENSE", 13), (9, "Fixed Assets", "ASSET", None),
    (10, "Payables", "LIABILITY", None), (11, "All Revenue", "REVENUE", None), (12, "Operating Expenses", "EXPENSE", None),
    (13, "Overheads", "EXPENSE", 12),
]
DEPTS = [(1, "Sales"), (2, "Operations"), (3, "Marketing"), (4, "Finance"), (5, "IT")]
POSTINGS = [
    (1, "2023-11-15", 1, 1, "160.00", "CREDIT"), (2, "2023-11-30", 1, 3, "137.00", "DEBIT"),
    (3, "2023-12-31", 2, 4, "100.00", "DEBIT"), (4, "2024-01-01", 1, 1, "300.00", "CREDIT"),
    (5, "2024-01-10", 1, 1, "50.00", "DEBIT"), (6, "2024-01-15", 1, 4, "110.00", "DEBIT"),
    (7, "2024-01-20", 1, 5, "100.00", "DEBIT"), (8, "2024-01-25", 2, 4, "110.01", "DEBIT"),
    (9, "2024-01-31", 2, 4, "20.00", "CREDIT"), (10, "2024-03-05", 3, 2, "150.00", "CREDIT"),
    (11, "2024-03-06", 3, 5, "210.00", "DEBIT"), (12, "2024-03-07", 4, 9, "500.00", "DEBIT"),
    (13, "2024-04-01", 5, 2, "90.00", "CREDIT"),
]
BUDGETS = [(1, 1, 4, 1, "100.00"), (2, 1, 5, 1, "100.00"), (3, 2, 4, 1, "100.00"), (4, 2, 4, 2, "80.00"), (5, 3, 5, 3, "0.00")]
LOAD = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def edge(spark):
    cats = spark.createDataFrame(CATS, SCHEMAS["transaction_categories"])
    accts = spark.createDataFrame([(i, f"{4000 + i}", f"Account {i}", i, True) for i in range(1, 11)], SCHEMAS["accounts"])
    depts = spark.createDataFrame([(i, n, None, f"CC-00{i}", LOAD) for i, n in DEPTS], SCHEMAS["departments"])
    posts = spark.createDataFrame(
        [(i, dt.date.fromisoformat(d), dep, acc, None, D(a), side, None, LOAD) for i, d, dep, acc, a, side in POSTINGS],
        SCHEMAS["postings"],
    )
    buds = spark.createDataFrame(
        [(i, dep, acc, 2024, m, D(a), LOAD) for i, dep, acc, m, a in BUDGETS], SCHEMAS["budgets"]
    )
    return Ledger(posts, accts, cats, depts, buds)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_summary_and_margin(edge):
    assert rows(kpis.monthly_summary(edge)) == [
        ("2023-11", D("160.00"), D("137.00"), D("0.00")),
        ("2023-12", D("0.00"), D("0.00"), D("100.00")),
        ("2024-01", D("300.00"), D("0.00"), D("320.01")),
        ("2024-03", D("150.00"), D("0.00"), D("210.00")),
        ("2024-04", D("90.00"), D("0.00"), D("0.00")),
    ]
    margins = [r.gross_margin_pct for r in kpis.gross_margin(edge).collect()]
    assert margins == [D("14.38"), None, D("100.00"), D("100.00"), D("100.00")]
    nets = [r.net_profit for r in dashboard.net_profit_trend(edge).collect()]
    assert nets == [D("23.00"), D("-100.00"), D("-20.01"), D("-60.00"), D("90.00")]


def test_growth_across_gaps(edge):
    assert [(r.fiscal_month, r.mom_growth_pct) for r in kpis.mom_growth(edge).collect()] == [
        ("2023-11", None), ("2024-01", D("87.50")), ("2024-03", D("-50.00")), ("2024-04", D("-40.00")),
    ]
    assert [(r.fiscal_year, r.annual_revenue, r.yoy_growth_pct) for r in kpis.yoy_growth(edge).collect()] == [
        (2023, D("160.00"), None), (2024, D("540.00"), D("237.50")),
    ]


def test_budget_variance_bands(edge):
    got = sorted((r.budget_id, r.actual, r.variance_pct, r.budget_status) for r in kpis.budget_variance(edge).collect())
    assert got == [
        (1, D("110.00"), D("10.00"), kpis.SLIGHTLY_OVER),
        (2, D("100.00"), D("0.00"), kpis.ON_TRACK),
        (3, D("110.01"), D("10.01"), kpis.OVER_BUDGET),
        (4, D("0.00"), D("-100.00"), kpis.ON_TRACK),
        (5, D("210.00"), None, kpis.OVER_BUDGET),
    ]


def test_expense_rank_ties_and_company_revenue(edge):
    got = rows(kpis.expense_ratio_rank(edge))
    assert got == [
        ("Operations", D("210.01"), D("30.00"), 1),
        ("Marketing", D("210.00"), D("30.00"), 2),
        ("Sales", D("210.00"), D("30.00"), 2),
        ("Finance", D("0.00"), D("0.00"), 4),
    ]


def test_budget_report_double_counting_and_correct(edge):
    compat = {(r.Department, r.Month): (r.Actual, r.Budget) for r in reports.report_budget_vs_actual_compat(edge).collect()}
    assert compat == {
        ("Marketing", 3): (D("360.00"), D("0.00")),
        ("Operations", 1): (D("130.01"), D("200.00")),
        ("Operations", 2): (D("0.00"), D("80.00")),
        ("Sales", 1): (D("1120.00"), D("800.00")),
    }
    fixed = {(r.Department, r.Month): (r.Actual, r.Budget) for r in reports.report_budget_vs_actual(edge).collect()}
    assert fixed == {
        ("Marketing", 3): (D("210.00"), D("0.00")),
        ("Operations", 1): (D("110.01"), D("100.00")),
        ("Operations", 2): (D("0.00"), D("80.00")),
        ("Sales", 1): (D("210.00"), D("200.00")),
    }


def test_empty_ledger_headline_is_one_row(edge):
    empty = edge.replace(postings=edge.postings.where(F.lit(False)))
    assert rows(dashboard.headline_totals(empty)) == [(D("0.00"), D("0.00"), D("0.00"), None, None)]
    assert kpis.monthly_summary(empty).count() == 0


def test_rollup_levels_sum_up(edge):
    r = analysis.pnl_rollup(edge)
    totals = {lvl: r.where(F.col("level") == lvl).agg(F.sum("net_profit")).first()[0] for lvl in range(4)}
    assert len(set(totals.values())) == 1
    assert r.where(F.col("level") == 3).count() == 1
