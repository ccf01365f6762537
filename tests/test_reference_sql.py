"""Each query against its reference SQL, run by DuckDB over the same stored tables."""

import pytest

from ledgerlens.model import Ledger
from ledgerlens.operators import analysis, approx, dashboard, dedup, hierarchy, kpis, quality, reports

from .conftest import data_root
from .oracle import assert_same

CASES = {
    "monthly_summary": (kpis.monthly_summary, kpis.MONTHLY_SUMMARY_SQL),
    "gross_margin": (kpis.gross_margin, kpis.GROSS_MARGIN_SQL),
    "mom_growth": (kpis.mom_growth, kpis.MOM_GROWTH_SQL),
    "budget_variance": (kpis.budget_variance, kpis.BUDGET_VARIANCE_SQL),
    "yoy_growth": (kpis.yoy_growth, kpis.YOY_GROWTH_SQL),
    "expense_ratio_rank": (kpis.expense_ratio_rank, kpis.EXPENSE_RATIO_RANK_SQL),
    "report_monthly_revenue": (reports.report_monthly_revenue, reports.REPORT_MONTHLY_REVENUE_SQL),
    "report_gross_margin": (reports.report_gross_margin, reports.REPORT_GROSS_MARGIN_SQL),
    "report_budget_vs_actual": (reports.report_budget_vs_actual, reports.REPORT_BUDGET_VS_ACTUAL_SQL),
    "posting_dedup": (dedup.posting_dedup, dedup.POSTING_DEDUP_SQL),
    "category_ancestry": (hierarchy.category_ancestry, hierarchy.CATEGORY_ANCESTRY_SQL),
    "category_tree_rollup": (hierarchy.category_tree_rollup, hierarchy.CATEGORY_TREE_ROLLUP_SQL),
    "amount_outliers": (approx.amount_outliers, approx.AMOUNT_OUTLIERS_SQL),
}
for _mod in (dashboard, analysis, quality):
    for _name in dir(_mod):
        if _name.endswith("_SQL") and not _name.startswith("_"):
            _fn = _name[:-4].lower()
            CASES[_fn] = (getattr(_mod, _fn), getattr(_mod, _name))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def located(request, spark):
    location = f"{data_root()}/{request.param}"
    return Ledger.load(spark, location), location


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(located, name):
    ledger, location = located
    fn, sql = CASES[name]
    assert_same(fn(ledger), sql, location)
