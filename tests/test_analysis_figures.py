"""The analyses over a ledger small enough to work out every figure by hand.

All rows are made up for the test. Revenue by month: 100, 300, 50 and 150; costs are few.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlens.model import SCHEMAS, Ledger
from ledgerlens.operators import analysis, partners

POSTINGS = [
    ("2023-01-10", 1, 11, 100, "CREDIT"),
    ("2023-01-20", 1, 21, 40, "DEBIT"),
    ("2023-01-25", 1, 31, 30, "DEBIT"),
    ("2023-04-05", 2, 12, 300, " credit"),
    ("2023-04-06", 2, 31, 250, "DEBIT"),
    ("2023-07-01", 1, 11, 50, "CREDIT"),
    ("2023-07-02", 1, 21, 30, "DEBIT"),
    ("2024-01-15", 1, 11, 150, "CREDIT"),
    ("2024-01-16", 3, 32, 60, "DEBIT"),
    ("2024-01-17", 1, 11, 20, "DEBIT"),  # taken back: counts as cash, not as revenue
    ("2024-01-20", 99, 31, 10, "DEBIT"),  # unknown department
    (None, 2, 13, 25, "CREDIT"),
    ("2024-02-01", 2, 41, 999, "DEBIT"),  # neither revenue nor cost
]
BUDGETS = [(1, 31, 2023, 1, 20), (1, 31, 2023, 2, 5), (2, 31, 2023, 4, 200), (3, 32, 2024, 1, 100)]


@pytest.fixture(scope="module")
def small(spark):
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    postings = [(i, d and dt.date.fromisoformat(d), dep, acc, None, D(a), side, None, None) for i, (d, dep, acc, a, side) in enumerate(POSTINGS)]
    accounts = {11: ("Products", 1, True), 12: ("Services", 1, True), 13: ("Licences", 1, None), 21: ("Goods", 2, True)}
    accounts |= {31: ("Salaries", 3, True), 32: ("Travel", 3, False), 41: ("Cash", 4, None)}
    return Ledger(
        frame("postings", postings),
        frame("accounts", [(i, f"{i}", name, category, active) for i, (name, category, active) in accounts.items()]),
        frame("transaction_categories", [(i, t, t, None) for i, t in enumerate(("REVENUE", "COGS", "EXPENSE", "ASSET"), 1)]),
        frame("departments", [(i, name, None, f"C{i}", None) for i, name in ((1, "North"), (2, "South"), (3, "North"))]),
        frame("budgets", [(i, *line, D(amount), None) for i, (*line, amount) in enumerate(BUDGETS)]),
    )


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _money(rows):
    """``rows`` with figures given as text turned into decimals."""
    return [tuple(D(x[1:]) if isinstance(x, str) and x.startswith("=") else x for x in row) for row in rows]


def test_revenue_by_month(small):
    assert _rows(analysis.revenue_lead(small)) == [
        ("2023-01", 100, 300, 200),
        ("2023-04", 300, 50, -250),
        ("2023-07", 50, 150, 100),
        ("2024-01", 150, None, None),
    ]
    assert _rows(analysis.yoy_monthly(small)) == [
        ("2023-01", 100, None, None),
        ("2023-04", 300, None, None),
        ("2023-07", 50, None, None),
        ("2024-01", 150, 100, 50),
    ]
    assert _rows(analysis.revenue_seasonality(small)) == _money([
        (2023, 1, 100, "=22.22", False, False),
        (2023, 2, 300, "=66.67", True, False),
        (2023, 3, 50, "=11.11", False, True),
        (2024, 1, 150, 100, True, True),
    ])


def test_revenue_by_account(small):
    """Products and services earn 300 each, licences 25, all dates included."""
    assert _rows(analysis.top_bottom_performers(small, k=1)) == [
        (11, "Products", 300, 1, 2),
        (12, "Services", 300, 1, 2),
        (13, "Licences", 25, 3, 1),
    ]
    assert _rows(analysis.revenue_concentration(small)) == [(3, 1, 300, 625, 48)]
    assert _rows(analysis.revenue_concentration(small, top=0.5)) == [(3, 2, 600, 625, 96)]


def test_expense_ratios(small):
    assert _rows(analysis.expense_ratio_overall(small)) == _money([
        (2023, 450, 280, "=62.22"),
        (2024, 150, 70, "=46.67"),
        (None, 600, 350, "=58.33"),
    ])
    departments = [(1, "North", 300, 70, 30, 200, 10), (2, "South", 325, 0, 250, 75, "=76.92"), (3, "North", 0, 0, 60, -60, None)]
    assert _rows(analysis.department_pnl(small)) == _money([(*d, False) for d in departments])
    assert _rows(analysis.department_pnl(small, threshold=76.9)) == _money([(*d, d[0] == 2) for d in departments])


def test_margin_trend(small):
    assert _rows(analysis.margin_trend(small)) == [
        ("2023-01", 60, None, None, None),
        ("2023-04", 100, None, None, None),
        ("2023-07", 40, -20, -50, -25),
        ("2024-01", 100, 60, 200, -100),
        ("2024-02", None, None, None, None),
    ]


def test_spend_against_budget(small):
    """Both departments named North count together."""
    assert _rows(analysis.cost_reduction(small)) == _money([("South", 50, 250, 20, 1), ("North", 10, 90, "=11.11", 2)])
    assert _rows(analysis.ytd_budget_variance(small)) == [
        ("North", 2023, 1, 30, 20, 30, 20, 10, 150),
        ("North", 2023, 2, 0, 5, 30, 25, 5, 120),
        ("North", 2024, 1, 60, 100, 60, 100, -40, 60),
        ("South", 2023, 4, 250, 200, 250, 200, 50, 125),
    ]


def test_cash_flow(small):
    flows = [30, 0, 0, 50, 0, 0, 20, 0, 0, 0, 0, 0, 60]
    balances = [30, 30, 30, 80, 80, 80, 100, 100, 100, 100, 100, 100, 160]
    means = ["30", "15", "10", "16.67", "16.67", "16.67", "6.67", "6.67", "6.67", "0", "0", "0", "20"]
    months = [f"2023-{m:02}" for m in range(1, 13)] + ["2024-01"]
    actual = [(m, f, b, D(t), False) for m, f, b, t in zip(months, flows, balances, means, strict=True)]
    projected = [(f"2024-0{m}", 20, 160 + 20 * k, 20, True) for k, m in enumerate((2, 3, 4), 1)]
    assert _rows(analysis.cash_flow_projection(small)) == actual + projected


def test_report_of_one_department(small):
    dates = dt.date(2023, 1, 20), dt.date(2023, 7, 1)
    assert _rows(analysis.parameterized_report(small, *dates, departments=(1,))) == [("2023-01", 0, 40, 30), ("2023-07", 50, 0, 0)]


def test_growth_of_expenses_and_inactive_accounts(small):
    assert _rows(analysis.department_expense_growth(small)) == [
        ("North", 2023, 30, None, None),
        ("North", 2024, 60, 30, 100),
        ("South", 2023, 250, None, None),
    ]
    assert _rows(analysis.inactive_account_postings(small)) == [(32, "32", 2024, 1, 60)]


def test_margin_change_by_department(small):
    rows = sorted(_rows(analysis.margin_change_drivers(small)))
    assert [r[:4] for r in rows] == [(2024, 1, 0, -70), (2024, 2, -300, 0)]
    assert [r[4] for r in rows] == pytest.approx([0, -300 * 70 / (450 * 150) * 100])
    assert [r[5] for r in rows] == pytest.approx([70 / 150 * 100, 0])
    before, now = 100 - 70 / 450 * 100, 100
    assert sum(r[4] + r[5] for r in rows) == pytest.approx(now - before)


def test_partner_spend_merges_spellings(spark, small):
    texts = [
        ("Office lease - Ünal Works", 31, 10, "DEBIT"),
        ("Office lease — Ünal Works ✓ réf. 12", 31, 20, "DEBIT"),
        (" office  lease UNAL-WORKS 04/23 ", 31, 30, "DEBIT"),
        ('Repairs, "Ünal Works", batch 7', 21, 40, "DEBIT"),
        ("Repairs for Acme S.A.: pump, valve - and seal", 31, 50, "DEBIT"),
        ("Repairs Acme S.A.", 11, 60, "CREDIT"),
        ("Unknown activity", 31, 50, "DEBIT"),
        ("word", 11, 20, "CREDIT"),
        ("", 11, 10, "CREDIT"),
        (None, 11, 10, "CREDIT"),
        ("Repairs Acme S.A.", 11, 70, "DEBIT"),  # taken back: no revenue
    ]
    postings = [(i, None, 1, acc, text, D(a), side, None, None) for i, (text, acc, a, side) in enumerate(texts)]
    ledger = small.replace(postings=spark.createDataFrame(postings, SCHEMAS["postings"]))
    assert sorted(_rows(partners.partner_spend(ledger)), key=str) == [
        ("Acme S.A.", 1, 2, 50, 25, 60, 60),
        ("Ünal Works", 2, 4, 100, 50, 0, 0),
        (None, 0, 4, 50, 25, 40, 40),
    ]
    nothing = small.replace(postings=ledger.postings.limit(0))
    assert partners.partner_spend(nothing).isEmpty()
    assert analysis.margin_change_drivers(nothing).isEmpty()
