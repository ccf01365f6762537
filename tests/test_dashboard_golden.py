"""The dashboard's published figures, rebuilt from a ledger of three postings a month.

Each month posts its revenue as a CREDIT to a revenue account, its expenses as a
DEBIT to an expense account and its COGS as a DEBIT to a COGS account; the headline
cards, margins, net profits and annual cards must come out as published.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlens.model import SCHEMAS, Ledger
from ledgerlens.operators import dashboard

# (month, revenue, expenses, cogs, gross margin %, net profit) as published.
SERIES = [
    ("2023-01", 367313, 150456, 37264, "89.9", 179593), ("2023-02", 312493, 117259, 55180, "82.3", 140054),
    ("2023-03", 321601, 216247, 31273, "90.3", 74081), ("2023-04", 407182, 143830, 30044, "92.6", 233308),
    ("2023-05", 464497, 142377, 29885, "93.6", 292235), ("2023-06", 340447, 167487, 49267, "85.5", 123693),
    ("2023-07", 359813, 161032, 28214, "92.2", 170567), ("2023-08", 466993, 143779, 62525, "86.6", 260689),
    ("2023-09", 340352, 156019, 36914, "89.2", 147419), ("2023-10", 508417, 223448, 21405, "95.8", 263564),
    ("2023-11", 384608, 164217, 43702, "88.6", 176689), ("2023-12", 382221, 146083, 22507, "94.1", 213631),
    ("2024-01", 394335, 174551, 40493, "89.7", 179291), ("2024-02", 492425, 171095, 48448, "90.2", 272882),
    ("2024-03", 407481, 154573, 27255, "93.3", 225653), ("2024-04", 428194, 175091, 48955, "88.6", 204148),
    ("2024-05", 442355, 170690, 51058, "88.5", 220607), ("2024-06", 247775, 173455, 41529, "83.2", 32791),
    ("2024-07", 379075, 212352, 36969, "90.2", 129754), ("2024-08", 446585, 150954, 19586, "95.6", 276045),
    ("2024-09", 296504, 190793, 55442, "81.3", 50269), ("2024-10", 470987, 192323, 33644, "92.9", 245020),
    ("2024-11", 609983, 130898, 34065, "94.4", 445020), ("2024-12", 474109, 221950, 20404, "95.7", 231755),
]
# (department, actual, budget) of the dashboard's budget table, and its published outputs.
BUDGET_TABLE = [
    ("Sales", 1034690, 1089070, -54380, "95.0", "95.0", "On Track"),
    ("Operations", 1039114, 1125523, -86409, "92.3", "92.3", "On Track"),
    ("Marketing", 923532, 995413, -71881, "92.8", "92.8", "On Track"),
    ("Finance", 1011981, 885272, 126709, "114.3", "100.0", "Over Budget"),
    ("IT", 947671, 1194854, -247183, "79.3", "79.3", "On Track"),
]
CATS = [(1, "Revenue", "REVENUE", None), (3, "COGS", "COGS", None), (4, "Salaries", "EXPENSE", None)]
LOAD = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def golden(spark):
    posts, i = [], 0
    for month, rev, exp, cogs, _, _ in SERIES:
        day = dt.date.fromisoformat(f"{month}-15")
        for acct, amount, side in ((1, rev, "CREDIT"), (4, exp, "DEBIT"), (3, cogs, "DEBIT")):
            i += 1
            posts.append((i, day, 1, acct, None, D(amount), side, None, LOAD))
    depts = [(n + 1, name, None, f"CC-00{n + 1}", LOAD) for n, (name, *_rest) in enumerate(BUDGET_TABLE)]
    budgets = []
    for n, (_, actual, budget, *_rest) in enumerate(BUDGET_TABLE):
        budgets.append((n + 1, n + 1, 4, 2025, 1, D(budget), LOAD))
        i += 1
        posts.append((i, dt.date(2025, 1, 10), n + 1, 4, None, D(actual), "DEBIT", None, LOAD))
    accounts = [(a, f"{a}000", f"Account {a}", a, True) for a in (1, 3, 4)]
    return Ledger(
        spark.createDataFrame(posts, SCHEMAS["postings"]),
        spark.createDataFrame(accounts, SCHEMAS["accounts"]),
        spark.createDataFrame(CATS, SCHEMAS["transaction_categories"]),
        spark.createDataFrame(depts, SCHEMAS["departments"]),
        spark.createDataFrame(budgets, SCHEMAS["budgets"]),
    )


def test_monthly_margins_and_net_profit(golden):
    trend = {r.fiscal_month: r.gross_margin_pct for r in dashboard.monthly_trend(golden).collect()}
    nets = {r.fiscal_month: r.net_profit for r in dashboard.net_profit_trend(golden).collect()}
    for month, _, _, _, margin, net in SERIES:
        assert trend[month] == D(margin)
        assert nets[month] == D(net)


def test_headline_cards(golden):
    two_years = golden.replace(postings=golden.postings.where("transaction_date < '2025-01-01'"))
    h = dashboard.headline_totals(two_years).first()
    assert (h.total_revenue, h.total_expenses, h.net_profit) == (D(9745745), D(4050959), D(4788758))
    assert (h.net_margin_pct, h.gross_margin_pct) == (D("49.1"), D("90.7"))


def test_annual_cards(golden):
    cards = {r.fiscal_year: (r.revenue, r.yoy_growth_pct) for r in dashboard.annual_revenue_cards(golden).collect()}
    assert cards[2023] == (D(4655937), None)
    assert cards[2024] == (D(5089808), D("9.3"))


def test_budget_table(golden):
    got = {r.department_name: r for r in dashboard.budget_scorecard(golden).collect()}
    labels = {r.department_name: r for r in dashboard.budget_scorecard_labels(golden).collect()}
    for name, actual, budget, variance, util, capped, status in BUDGET_TABLE:
        r = got[name]
        assert (r.actual, r.budget, r.variance) == (D(actual), D(budget), D(variance))
        assert (r.utilization_pct, r.capped_pct, r.status) == (D(util), D(capped), status)
    assert labels["Finance"].variance_label == "+$127K"
    assert labels["Sales"].variance_label == "$-54K"
    assert labels["Sales"].actual_label == "$1035K"
