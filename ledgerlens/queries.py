"""Every query of the library as a function of ``(spark, location)``.

``location`` is a folder holding the stored tables as ``<name>.parquet``. Read-only
queries load the ledger lazily and return a lazy DataFrame. Jobs that write (exports,
loads, streams) write into a fresh folder under the session's ``spark.checkpoint.dir``
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.model import Ledger, read_table
from ledgerlens.operators import (
    aging,
    analysis,
    approx,
    budget_versions,
    dashboard,
    dedup,
    digits,
    hierarchy,
    kpis,
    learn,
    partners,
    quality,
    reports,
    resent_files,
)
from ledgerlens.plans import anonymized, bi_extract, exports, loads, month_end
from ledgerlens.session import work_path
from ledgerlens.sources import csv_feed, synth

# Load time stamped on rows written by the load jobs registered here.
LOAD_TIME = dt.datetime(2025, 1, 1)


def _ledger(spark: SparkSession, location: str) -> Ledger:
    return Ledger.load(spark, location)


# --- KPIs ------------------------------------------------------------------------------


def monthly_summary(spark: SparkSession, location: str) -> DataFrame:
    return kpis.monthly_summary(_ledger(spark, location))


def gross_margin(spark: SparkSession, location: str) -> DataFrame:
    return kpis.gross_margin(_ledger(spark, location))


def mom_growth(spark: SparkSession, location: str) -> DataFrame:
    return kpis.mom_growth(_ledger(spark, location))


def budget_variance(spark: SparkSession, location: str) -> DataFrame:
    return kpis.budget_variance(_ledger(spark, location))


def yoy_growth(spark: SparkSession, location: str) -> DataFrame:
    return kpis.yoy_growth(_ledger(spark, location))


def expense_ratio_rank(spark: SparkSession, location: str) -> DataFrame:
    return kpis.expense_ratio_rank(_ledger(spark, location))


# --- Reports and dashboard ---------------------------------------------------------------


def report_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    return reports.report_monthly_revenue(_ledger(spark, location))


def report_gross_margin(spark: SparkSession, location: str) -> DataFrame:
    return reports.report_gross_margin(_ledger(spark, location))


def report_budget_vs_actual_compat(spark: SparkSession, location: str) -> DataFrame:
    return reports.report_budget_vs_actual_compat(_ledger(spark, location))


def report_budget_vs_actual(spark: SparkSession, location: str) -> DataFrame:
    return reports.report_budget_vs_actual(_ledger(spark, location))


def headline_totals(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.headline_totals(_ledger(spark, location))


def ledger_coverage(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.ledger_coverage(_ledger(spark, location))


def monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.monthly_trend(_ledger(spark, location))


def net_profit_trend(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.net_profit_trend(_ledger(spark, location))


def department_spend(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.department_spend(_ledger(spark, location))


def annual_revenue_cards(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.annual_revenue_cards(_ledger(spark, location))


def budget_scorecard(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.budget_scorecard(_ledger(spark, location))


def budget_scorecard_labels(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.budget_scorecard_labels(_ledger(spark, location))


# --- Analyses ------------------------------------------------------------------------------


def pnl_rollup(spark: SparkSession, location: str) -> DataFrame:
    return analysis.pnl_rollup(_ledger(spark, location))


def revenue_lead(spark: SparkSession, location: str) -> DataFrame:
    return analysis.revenue_lead(_ledger(spark, location))


def yoy_monthly(spark: SparkSession, location: str) -> DataFrame:
    return analysis.yoy_monthly(_ledger(spark, location))


def expense_ratio_overall(spark: SparkSession, location: str) -> DataFrame:
    return analysis.expense_ratio_overall(_ledger(spark, location))


def department_pnl(spark: SparkSession, location: str) -> DataFrame:
    return analysis.department_pnl(_ledger(spark, location))


def top_bottom_performers(spark: SparkSession, location: str) -> DataFrame:
    return analysis.top_bottom_performers(_ledger(spark, location))


def revenue_concentration(spark: SparkSession, location: str) -> DataFrame:
    return analysis.revenue_concentration(_ledger(spark, location))


def revenue_seasonality(spark: SparkSession, location: str) -> DataFrame:
    return analysis.revenue_seasonality(_ledger(spark, location))


def margin_trend(spark: SparkSession, location: str) -> DataFrame:
    return analysis.margin_trend(_ledger(spark, location))


def margin_change_drivers(spark: SparkSession, location: str) -> DataFrame:
    return analysis.margin_change_drivers(_ledger(spark, location))


def partner_spend(spark: SparkSession, location: str) -> DataFrame:
    return partners.partner_spend(_ledger(spark, location))


def cost_reduction(spark: SparkSession, location: str) -> DataFrame:
    return analysis.cost_reduction(_ledger(spark, location))


def cash_flow_projection(spark: SparkSession, location: str) -> DataFrame:
    return analysis.cash_flow_projection(_ledger(spark, location))


def parameterized_report(spark: SparkSession, location: str) -> DataFrame:
    return analysis.parameterized_report(_ledger(spark, location))


def trial_balance(spark: SparkSession, location: str) -> DataFrame:
    return analysis.trial_balance(_ledger(spark, location))


def department_monthly_pnl(spark: SparkSession, location: str) -> DataFrame:
    return analysis.department_monthly_pnl(_ledger(spark, location))


def variance_status_counts(spark: SparkSession, location: str) -> DataFrame:
    return analysis.variance_status_counts(_ledger(spark, location))


def orphan_spend(spark: SparkSession, location: str) -> DataFrame:
    return analysis.orphan_spend(_ledger(spark, location))


def unbudgeted_spend(spark: SparkSession, location: str) -> DataFrame:
    return analysis.unbudgeted_spend(_ledger(spark, location))


def close_restatement(spark: SparkSession, location: str) -> DataFrame:
    return analysis.close_restatement(_ledger(spark, location))


def late_postings(spark: SparkSession, location: str) -> DataFrame:
    return analysis.late_postings(_ledger(spark, location))


def possible_double_entries(spark: SparkSession, location: str) -> DataFrame:
    return analysis.possible_double_entries(_ledger(spark, location))


def ytd_budget_variance(spark: SparkSession, location: str) -> DataFrame:
    return analysis.ytd_budget_variance(_ledger(spark, location))


def department_expense_growth(spark: SparkSession, location: str) -> DataFrame:
    return analysis.department_expense_growth(_ledger(spark, location))


def inactive_account_postings(spark: SparkSession, location: str) -> DataFrame:
    return analysis.inactive_account_postings(_ledger(spark, location))


def open_balance_aging(spark: SparkSession, location: str) -> DataFrame:
    return aging.open_balance_aging(_ledger(spark, location))


def first_digit_test(spark: SparkSession, location: str) -> DataFrame:
    return digits.first_digit_test(_ledger(spark, location))


def budget_in_force(spark: SparkSession, location: str) -> DataFrame:
    ledger = _ledger(spark, location)
    return budget_versions.budget_in_force(ledger.postings, ledger.budgets, read_table(spark, location, "budget_submissions"))


def category_ancestry(spark: SparkSession, location: str) -> DataFrame:
    return hierarchy.category_ancestry(_ledger(spark, location))


def category_tree_rollup(spark: SparkSession, location: str) -> DataFrame:
    return hierarchy.category_tree_rollup(_ledger(spark, location))


def posting_dedup(spark: SparkSession, location: str) -> DataFrame:
    return dedup.posting_dedup(_ledger(spark, location))


# --- Sketches, samples, learning ---------------------------------------------------------------


def approx_distinct_references(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_distinct_references(_ledger(spark, location))


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_amount_quantiles(_ledger(spark, location))


def approx_top_descriptions(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_top_descriptions(_ledger(spark, location))


def stratified_audit_sample(spark: SparkSession, location: str) -> DataFrame:
    return approx.stratified_audit_sample(_ledger(spark, location))


def amount_outliers(spark: SparkSession, location: str) -> DataFrame:
    return approx.amount_outliers(_ledger(spark, location))


def auto_code_postings(spark: SparkSession, location: str) -> DataFrame:
    return learn.auto_code_postings(_ledger(spark, location))


def revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    return learn.revenue_forecast(_ledger(spark, location))


def department_spend_clusters(spark: SparkSession, location: str) -> DataFrame:
    return learn.department_spend_clusters(_ledger(spark, location))


# --- Checks -----------------------------------------------------------------------------------


def check_required(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_required(_ledger(spark, location))


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_unique(_ledger(spark, location))


def check_references(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_references(_ledger(spark, location))


def check_domains(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_domains(_ledger(spark, location))


def ledger_validation(spark: SparkSession, location: str) -> DataFrame:
    return exports.ledger_validation(_ledger(spark, location), work_path(spark, "ledger_validation"))


# --- Sources and sinks ---------------------------------------------------------------------------


def surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    batch = read_table(spark, location, "budget_submissions").select("submission_id")
    budgets = read_table(spark, location, "budgets")
    out = loads.stable_surrogate_keys(batch, budgets, "budget_id", "budget_id", work_path(spark, "surrogate_keys"))
    return out.select("submission_id", "budget_id")


def budget_insert_ignore(spark: SparkSession, location: str) -> DataFrame:
    ledger = _ledger(spark, location)
    subs = read_table(spark, location, "budget_submissions")
    return loads.budget_insert_ignore(ledger.budgets, subs, ledger)


def budget_submission_merge(spark: SparkSession, location: str) -> DataFrame:
    ledger = _ledger(spark, location)
    store = loads.LedgerStore(spark, work_path(spark, "budget_merge"), {"budgets": ledger.budgets})
    subs = read_table(spark, location, "budget_submissions")
    return loads.budget_submission_merge(store, subs, ledger, LOAD_TIME)


def csv_parse_quarantine(spark: SparkSession, location: str) -> DataFrame:
    rows, rejected = csv_feed.csv_parse_quarantine(read_table(spark, location, "feed_lines"))
    rejected.write.parquet(work_path(spark, "feed_quarantine"))
    return rows


def feed_ingest(spark: SparkSession, location: str) -> DataFrame:
    ledger = _ledger(spark, location)
    store = loads.LedgerStore(spark, work_path(spark, "feed_ingest"), {"postings": ledger.postings})
    return loads.feed_ingest(store, read_table(spark, location, "feed_lines"), ledger, LOAD_TIME)


def resent_feed_files(spark: SparkSession, location: str) -> DataFrame:
    return resent_files.resent_feed_files(read_table(spark, location, "feed_lines"))


def month_end_run(spark: SparkSession, location: str) -> DataFrame:
    """Month-end job over the stored ledger and everything waiting to be loaded."""
    ledger, folder = _ledger(spark, location), work_path(spark, "month_end")
    store = loads.LedgerStore(spark, f"{folder}/store", {"budgets": ledger.budgets})
    lines, submissions = read_table(spark, location, "feed_lines"), read_table(spark, location, "budget_submissions")
    return month_end.month_end_run(store, ledger, lines, submissions, LOAD_TIME, f"{folder}/reports", year=2024)


def synth_postings(spark: SparkSession, location: str) -> DataFrame:
    """As many synthetic postings as the stored ledger holds, over 2023-2024."""
    ledger = _ledger(spark, location)
    n = ledger.postings.count()
    return synth.synth_postings(ledger, n)


def synth_budgets(spark: SparkSession, location: str) -> DataFrame:
    return synth.synth_budgets(_ledger(spark, location), 2024)


def seed_sample_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Seed as many new postings as the stored ledger holds, with 2025 budgets."""
    ledger = _ledger(spark, location)
    store = loads.LedgerStore(
        spark, work_path(spark, "seed_ledger"), {"postings": ledger.postings, "budgets": ledger.budgets}
    )
    n = ledger.postings.count()
    return loads.seed_sample_ledger(store, ledger, n, year=2025, seed=42, load_time=LOAD_TIME)


# --- Exports -------------------------------------------------------------------------------------


def kpi_workbook_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.kpi_workbook_export(_ledger(spark, location), work_path(spark, "kpi_workbook"), "2024-12")


def dashboard_refresh(spark: SparkSession, location: str) -> DataFrame:
    return exports.dashboard_refresh(_ledger(spark, location), work_path(spark, "dashboard"))


def kpi_suite_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.kpi_suite_export(_ledger(spark, location), work_path(spark, "kpi_suite"))


def bi_ledger_extract(spark: SparkSession, location: str) -> DataFrame:
    return bi_extract.bi_ledger_extract(_ledger(spark, location), work_path(spark, "bi_extract"))


def anonymized_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The setting ``ledgerlens.anonymization.secret`` keeps keys alike between runs; without
    it every run has a secret of its own."""
    secret = spark.conf.get("ledgerlens.anonymization.secret", None) or secrets.token_hex(32)
    postings = read_table(spark, location, "postings")
    return anonymized.anonymized_ledger(postings, secret.encode(), work_path(spark, "anonymized_ledger"))


def summary_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Build the stored summary, then refresh its two latest months."""
    postings = read_table(spark, location, "postings")
    target = work_path(spark, "summary")
    exports.summary_refresh(postings, target)
    latest = (
        exports.read_summary(spark, target)
        .select("fiscal_month")
        .distinct()
        .orderBy(F.desc("fiscal_month"))
        .limit(2)
        .collect()
    )
    exports.summary_refresh(postings, target, [r["fiscal_month"] for r in latest])
    return exports.read_summary(spark, target)


# --- Streams ---------------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"
