"""The six KPI queries of the ledger.

Every query aggregates postings before anything is joined to a non-dimension table,
so the only shuffles carry partial aggregates. Windows without a partition run over
at most one row per month, year or department name, never over postings.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import (
    DEBIT,
    classified,
    is_expense,
    is_revenue,
    monthly_measures,
    monthly_revenue,
    side,
    sum_if,
)
from ledgerlens.functions import sqltext as q
from ledgerlens.functions.money import month_key, pct, typed, zero
from ledgerlens.model import Ledger

# Status bands of a budget line: over by more than the tolerance, over, or on track.
OVER_BUDGET = "🔴 Over Budget"
SLIGHTLY_OVER = "🟡 Slightly Over"
ON_TRACK = "🟢 On Track"
TOLERANCE = Decimal("1.1")


def year_range(year: int) -> Column:
    """Date bounds of a calendar year as a filter that reaches the Parquet scan."""
    col = F.col("transaction_date")
    return (col >= F.lit(dt.date(year, 1, 1))) & (col < F.lit(dt.date(year + 1, 1, 1)))


def small_sorted(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort a result bounded by calendar periods or dimension rows in one task,
    avoiding the sampling job of a range-partitioned sort.

    Only finished rows move to that task; what computes them stays parallel."""
    return df.repartition(1).sortWithinPartitions(*cols)


def monthly_summary(ledger: Ledger) -> DataFrame:
    """Revenue, COGS and expenses for each month with any classified posting."""
    m = monthly_measures(ledger).select(
        "mi",
        month_key(F.col("mi")).alias("fiscal_month"),
        F.col("revenue").alias("total_revenue"),
        F.col("cogs").alias("total_cogs"),
        F.col("expenses").alias("total_expenses"),
    )
    return typed(
        small_sorted(m, "mi"),
        "fiscal_month string, total_revenue decimal(25,2), total_cogs decimal(25,2), total_expenses decimal(25,2)",
    )


def gross_margin(ledger: Ledger) -> DataFrame:
    """Monthly revenue, COGS, gross profit and gross margin percentage."""
    m = monthly_measures(ledger).select(
        "mi",
        month_key(F.col("mi")).alias("fiscal_month"),
        "revenue",
        "cogs",
        (F.col("revenue") - F.col("cogs")).alias("gross_profit"),
    )
    m = m.withColumn("gross_margin_pct", pct(F.col("gross_profit"), F.col("revenue")))
    return typed(
        small_sorted(m, "mi"),
        "fiscal_month string, revenue decimal(25,2), cogs decimal(25,2), gross_profit decimal(26,2), "
        "gross_margin_pct decimal(38,2)",
    )


def mom_growth(ledger: Ledger) -> DataFrame:
    """Month-over-month revenue growth across the months that have revenue postings.

    The previous month is the previous month *present*: months without revenue
    postings are absent, so the comparison reaches across gaps.
    """
    m = monthly_revenue(ledger)
    prev = F.lag("revenue").over(Window.orderBy("mi"))
    m = m.select("mi", month_key(F.col("mi")).alias("fiscal_month"), "revenue", prev.alias("prev_month_revenue"))
    m = m.withColumn("mom_growth_pct", pct(F.col("revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue")))
    return typed(
        small_sorted(m, "mi"),
        "fiscal_month string, revenue decimal(25,2), prev_month_revenue decimal(25,2), mom_growth_pct decimal(38,2)",
    )


def debit_actuals(ledger: Ledger, year: int | None = None) -> DataFrame:
    """DEBIT postings of any category summed per (department, account, year, month)."""
    p = ledger.postings
    if year is not None:
        p = p.where(year_range(year))
    return (
        p.where(F.col("transaction_date").isNotNull() & (side() == DEBIT))
        .groupBy(
            "department_id",
            "account_id",
            F.year("transaction_date").alias("fiscal_year"),
            F.month("transaction_date").alias("fiscal_month"),
        )
        .agg(F.sum("amount").alias("actual"))
    )


def budget_status(actual: Column, budget: Column, over: str, slightly: str, on_track: str) -> Column:
    return (
        F.when(actual > budget * F.lit(TOLERANCE), F.lit(over))
        .when(actual > budget, F.lit(slightly))
        .otherwise(F.lit(on_track))
    )


def budget_lines(ledger: Ledger, year: int | None = None) -> DataFrame:
    """Budget rows with known department and account, their names and actual debits.

    Postings are aggregated to the four-part key first; the join to budgets then
    moves one row per key, not one per posting. With ``year`` both sides are
    filtered to that year before anything else (a date range on postings, which the
    Parquet scan can use).
    """
    names = ledger.dim("departments").select("department_id", "department_name")
    accounts = ledger.dim("accounts").select("account_id", "account_name")
    budgets = ledger.budgets if year is None else ledger.budgets.where(F.col("fiscal_year") == year)
    b = (
        budgets.select(
            "budget_id", "department_id", "account_id", "fiscal_year", "fiscal_month", "budget_amount"
        )
        .join(names, "department_id", "inner")
        .join(accounts, "account_id", "inner")
    )
    keys = ["department_id", "account_id", "fiscal_year", "fiscal_month"]
    return b.join(debit_actuals(ledger, year), keys, "left").withColumn(
        "actual", F.coalesce(F.col("actual"), zero())
    )


def budget_variance(ledger: Ledger) -> DataFrame:
    """Each budget line against actual debits on its department, account and month."""
    b = budget_lines(ledger)
    variance = F.col("actual") - F.col("budget_amount")
    out = b.select(
        "budget_id",
        "department_name",
        "fiscal_year",
        "fiscal_month",
        "account_name",
        "actual",
        F.col("budget_amount").alias("budget"),
        variance.alias("variance"),
        pct(variance, F.col("budget_amount")).alias("variance_pct"),
        budget_status(F.col("actual"), F.col("budget_amount"), OVER_BUDGET, SLIGHTLY_OVER, ON_TRACK).alias(
            "budget_status"
        ),
    ).orderBy("fiscal_year", "fiscal_month", "department_name", "account_name", "budget_id")
    return typed(
        out,
        "budget_id bigint, department_name string, fiscal_year int, fiscal_month int, account_name string, "
        "actual decimal(25,2), budget decimal(15,2), variance decimal(26,2), variance_pct decimal(38,2), "
        "budget_status string",
    )


def yearly_revenue(ledger: Ledger) -> DataFrame:
    rows = classified(ledger, None, "transaction_date").where(is_revenue() & F.col("transaction_date").isNotNull())
    return rows.groupBy(F.year("transaction_date").alias("fiscal_year")).agg(F.sum("amount").alias("revenue"))


def yoy_growth(ledger: Ledger) -> DataFrame:
    """Annual revenue against the previous year present, with growth percentage."""
    y = yearly_revenue(ledger)
    prior = F.lag("revenue").over(Window.orderBy("fiscal_year"))
    y = y.select("fiscal_year", F.col("revenue").alias("annual_revenue"), prior.alias("prior_year_revenue"))
    y = y.withColumn(
        "yoy_growth_pct", pct(F.col("annual_revenue") - F.col("prior_year_revenue"), F.col("prior_year_revenue"))
    )
    return typed(
        small_sorted(y, "fiscal_year"),
        "fiscal_year int, annual_revenue decimal(25,2), prior_year_revenue decimal(25,2), yoy_growth_pct decimal(38,2)",
    )


def expense_ratio_rank(ledger: Ledger) -> DataFrame:
    """All-time expenses per department name as a share of company revenue, ranked.

    One scan: postings are classified and tagged with their department name, then
    grouped by name. Company revenue (all departments, known or not) is the sum of
    the per-name revenue over a window of at most one row per name.
    """
    names = ledger.dim("departments").select("department_id", "department_name")
    rows = classified(ledger, None, "department_id").join(names, "department_id", "left")
    known_debit = F.col("department_name").isNotNull() & (F.col("side") == DEBIT)
    per_name = rows.groupBy("department_name").agg(
        sum_if(is_expense() & F.col("department_name").isNotNull()).alias("total_expenses"),
        F.sum(F.when(is_revenue(), F.col("amount"))).alias("revenue"),
        F.max(known_debit).alias("has_debit"),
    )
    company_revenue = F.sum("revenue").over(Window.partitionBy())
    ranked = (
        per_name.withColumn("company_revenue", company_revenue)
        .where(F.col("has_debit"))
        .withColumn("expense_ratio_pct", pct(F.col("total_expenses"), F.col("company_revenue")))
        .withColumn("expense_rank", F.rank().over(Window.orderBy(F.desc("total_expenses"))))
    )
    return typed(
        small_sorted(ranked, "expense_rank", "department_name"),
        "department_name string, total_expenses decimal(25,2), expense_ratio_pct decimal(38,2), expense_rank int",
    )


# Reference SQL of each KPI, over views named after the stored tables.

MONTHLY_SUMMARY_SQL = f"""
SELECT {q.MONTH} AS fiscal_month,
       {q.sum_if(q.REVENUE)} AS total_revenue,
       {q.sum_if(q.COGS)} AS total_cogs,
       {q.sum_if(q.EXPENSE)} AS total_expenses
FROM {q.CLASSIFIED}
WHERE p.transaction_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

GROSS_MARGIN_SQL = f"""
WITH m AS (
  SELECT {q.MONTH} AS fiscal_month, {q.sum_if(q.REVENUE)} AS revenue, {q.sum_if(q.COGS)} AS cogs
  FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL GROUP BY 1)
SELECT fiscal_month, revenue, cogs, revenue - cogs AS gross_profit,
       {q.pct('revenue - cogs', 'revenue')} AS gross_margin_pct
FROM m ORDER BY 1
"""

MOM_GROWTH_SQL = f"""
WITH m AS (
  SELECT {q.MONTH} AS fiscal_month, sum(p.amount) AS revenue
  FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL AND {q.REVENUE} GROUP BY 1),
l AS (SELECT fiscal_month, revenue, lag(revenue) OVER (ORDER BY fiscal_month) AS prev_month_revenue FROM m)
SELECT fiscal_month, revenue, prev_month_revenue,
       {q.pct('revenue - prev_month_revenue', 'prev_month_revenue')} AS mom_growth_pct
FROM l ORDER BY 1
"""

BUDGET_VARIANCE_SQL = f"""
WITH actuals AS (
  SELECT p.department_id, p.account_id, year(p.transaction_date) AS fiscal_year,
         month(p.transaction_date) AS fiscal_month, sum(p.amount) AS actual
  FROM postings p WHERE p.transaction_date IS NOT NULL AND {q.SIDE} = 'DEBIT' GROUP BY 1, 2, 3, 4),
lines AS (
  SELECT b.budget_id, d.department_name, b.fiscal_year, b.fiscal_month, a.account_name,
         coalesce(x.actual, 0) AS actual, b.budget_amount AS budget
  FROM budgets b JOIN departments d ON b.department_id = d.department_id
  JOIN accounts a ON b.account_id = a.account_id
  LEFT JOIN actuals x ON x.department_id = b.department_id AND x.account_id = b.account_id
   AND x.fiscal_year = b.fiscal_year AND x.fiscal_month = b.fiscal_month)
SELECT budget_id, department_name, fiscal_year, fiscal_month, account_name, actual, budget,
       actual - budget AS variance, {q.pct('actual - budget', 'budget')} AS variance_pct,
       CASE WHEN actual > budget * 1.1 THEN '{OVER_BUDGET}'
            WHEN actual > budget THEN '{SLIGHTLY_OVER}' ELSE '{ON_TRACK}' END AS budget_status
FROM lines ORDER BY fiscal_year, fiscal_month, department_name, account_name, budget_id
"""

YOY_GROWTH_SQL = f"""
WITH y AS (
  SELECT CAST(year(p.transaction_date) AS INTEGER) AS fiscal_year, sum(p.amount) AS annual_revenue
  FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL AND {q.REVENUE} GROUP BY 1),
l AS (SELECT *, lag(annual_revenue) OVER (ORDER BY fiscal_year) AS prior_year_revenue FROM y)
SELECT fiscal_year, annual_revenue, prior_year_revenue,
       {q.pct('annual_revenue - prior_year_revenue', 'prior_year_revenue')} AS yoy_growth_pct
FROM l ORDER BY 1
"""

EXPENSE_RATIO_RANK_SQL = f"""
WITH e AS (
  SELECT d.department_name, {q.sum_if(q.EXPENSE)} AS total_expenses
  FROM {q.CLASSIFIED} JOIN departments d ON p.department_id = d.department_id
  WHERE {q.SIDE} = 'DEBIT' GROUP BY 1),
r AS (SELECT sum(p.amount) AS revenue FROM {q.CLASSIFIED} WHERE {q.REVENUE})
SELECT department_name, total_expenses, {q.pct('total_expenses', 'r.revenue')} AS expense_ratio_pct,
       CAST(rank() OVER (ORDER BY total_expenses DESC) AS INTEGER) AS expense_rank
FROM e, r ORDER BY expense_rank, department_name
"""
