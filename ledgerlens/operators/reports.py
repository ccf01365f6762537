"""Report datasets: the monthly report sheets and the budget-versus-actual sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import sqltext as q
from ledgerlens.functions.money import typed, zero
from ledgerlens.model import Ledger
from ledgerlens.operators import kpis

DEFAULT_YEAR = 2024


def report_monthly_revenue(ledger: Ledger) -> DataFrame:
    """Monthly revenue, COGS and expenses under the report's column names."""
    m = kpis.monthly_summary(ledger)
    return typed(
        m.select(
            F.col("fiscal_month").alias("Month"),
            F.round("total_revenue", 2).alias("Revenue"),
            F.round("total_cogs", 2).alias("COGS"),
            F.round("total_expenses", 2).alias("Expenses"),
        ),
        "Month string, Revenue decimal(25,2), COGS decimal(25,2), Expenses decimal(25,2)",
    )


def report_gross_margin(ledger: Ledger) -> DataFrame:
    """Monthly gross margin under the report's column names."""
    g = kpis.gross_margin(ledger)
    return typed(
        g.select(
            F.col("fiscal_month").alias("Month"),
            F.col("revenue").alias("Revenue"),
            F.col("cogs").alias("COGS"),
            F.round("gross_profit", 2).alias("Gross_Profit"),
            F.col("gross_margin_pct").alias("Gross_Margin_Pct"),
        ),
        "Month string, Revenue decimal(25,2), COGS decimal(25,2), Gross_Profit decimal(26,2), "
        "Gross_Margin_Pct decimal(38,2)",
    )


def report_budget_vs_actual_compat(ledger: Ledger, year: int = DEFAULT_YEAR) -> DataFrame:
    """Budget versus actual for one year as the compatibility sheet defines it.

    The sheet joins budget rows to raw postings on department, year and month only,
    so with ``m`` budget rows and ``n`` postings in a department-month, Actual is
    ``m`` times the posting sum (all sides and accounts) and Budget is ``max(n, 1)``
    times the budget sum. It is kept so existing sheets can be reproduced;
    :func:`report_budget_vs_actual` is the correct report. Both sides are aggregated
    to (department, month) first and the same totals are produced from those counts
    and sums, without the many-to-many join.
    """
    names = ledger.dim("departments").select("department_id", "department_name")
    b = (
        ledger.budgets.where(F.col("fiscal_year") == year)
        .join(names.select("department_id"), "department_id", "left_semi")
        .groupBy("department_id", "fiscal_month")
        .agg(F.count(F.lit(1)).alias("m"), F.sum("budget_amount").alias("B"))
    )
    p = (
        ledger.postings.where(kpis.year_range(year))
        .groupBy("department_id", F.month("transaction_date").alias("fiscal_month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("S"))
    )
    joined = b.join(p, ["department_id", "fiscal_month"], "left").join(names, "department_id", "inner")
    actual = F.col("m") * F.coalesce(F.col("S"), zero())
    budget = F.greatest(F.coalesce(F.col("n"), F.lit(0)), F.lit(1)) * F.col("B")
    out = (
        joined.groupBy(F.col("department_name").alias("Department"), F.col("fiscal_month").alias("Month"))
        .agg(F.sum(actual).alias("Actual"), F.sum(budget).alias("Budget"))
        .withColumn("Variance", F.col("Actual") - F.col("Budget"))
        .select(
            "Department",
            "Month",
            F.round("Actual", 2).alias("Actual"),
            F.round("Budget", 2).alias("Budget"),
            F.round("Variance", 2).alias("Variance"),
        )
    )
    return typed(
        kpis.small_sorted(out, "Department", "Month"),
        "Department string, Month int, Actual decimal(38,2), Budget decimal(38,2), Variance decimal(38,2)",
    )


def report_budget_vs_actual(ledger: Ledger, year: int = DEFAULT_YEAR) -> DataFrame:
    """Budget lines of one year and their actual debits, per department name and month."""
    lines = kpis.budget_lines(ledger, year)
    out = (
        lines.groupBy(F.col("department_name").alias("Department"), F.col("fiscal_month").alias("Month"))
        .agg(F.sum("actual").alias("Actual"), F.sum("budget_amount").alias("Budget"))
        .withColumn("Variance", F.col("Actual") - F.col("Budget"))
    )
    return typed(
        kpis.small_sorted(out, "Department", "Month"),
        "Department string, Month int, Actual decimal(35,2), Budget decimal(25,2), Variance decimal(36,2)",
    )


REPORT_MONTHLY_REVENUE_SQL = f"""
SELECT {q.MONTH} AS "Month",
       round({q.sum_if(q.REVENUE)}, 2) AS "Revenue",
       round({q.sum_if(q.COGS)}, 2) AS "COGS",
       round({q.sum_if(q.EXPENSE)}, 2) AS "Expenses"
FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

REPORT_GROSS_MARGIN_SQL = f"""
WITH m AS (
  SELECT {q.MONTH} AS fiscal_month, {q.sum_if(q.REVENUE)} AS revenue, {q.sum_if(q.COGS)} AS cogs
  FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL GROUP BY 1)
SELECT fiscal_month AS "Month", revenue AS "Revenue", cogs AS "COGS",
       round(revenue - cogs, 2) AS "Gross_Profit", {q.pct('revenue - cogs', 'revenue')} AS "Gross_Margin_Pct"
FROM m ORDER BY 1
"""


def report_budget_vs_actual_sql(year: int = DEFAULT_YEAR) -> str:
    return f"""
WITH v AS ({kpis.BUDGET_VARIANCE_SQL.replace('ORDER BY fiscal_year, fiscal_month, department_name, account_name, budget_id', '')})
SELECT department_name AS "Department", fiscal_month AS "Month", sum(actual) AS "Actual",
       sum(budget) AS "Budget", sum(actual) - sum(budget) AS "Variance"
FROM v WHERE fiscal_year = {year} GROUP BY 1, 2 ORDER BY 1, 2
"""


REPORT_BUDGET_VS_ACTUAL_SQL = report_budget_vs_actual_sql()
