"""Dashboard datasets: headline cards, chart series and the budget table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import sqltext as q
from ledgerlens.functions.ledger import (
    COGS,
    DEBIT,
    EXPENSE,
    classified,
    measure_aggs,
    monthly_measures,
)
from ledgerlens.functions.money import month_key, month_label, pct, thousands_label, typed
from ledgerlens.model import Ledger
from ledgerlens.operators import kpis


def headline_totals(ledger: Ledger) -> DataFrame:
    """One row: total revenue, expenses, net profit, and net and gross margins.

    Margins are ratios of the totals, not means of monthly margins. A global
    aggregate always yields exactly one row, also on an empty ledger.
    """
    rows = classified(ledger, None, "transaction_date").where(F.col("transaction_date").isNotNull())
    t = rows.agg(*measure_aggs())
    net = F.col("revenue") - F.col("cogs") - F.col("expenses")
    out = t.select(
        F.col("revenue").alias("total_revenue"),
        F.col("expenses").alias("total_expenses"),
        net.alias("net_profit"),
        pct(net, F.col("revenue"), 1).alias("net_margin_pct"),
        pct(F.col("revenue") - F.col("cogs"), F.col("revenue"), 1).alias("gross_margin_pct"),
    )
    return typed(
        out,
        "total_revenue decimal(25,2), total_expenses decimal(25,2), net_profit decimal(27,2), "
        "net_margin_pct decimal(38,1), gross_margin_pct decimal(38,1)",
    )


def ledger_coverage(ledger: Ledger) -> DataFrame:
    """One row: posting count, departments with postings, first and last year."""
    known = ledger.dim("departments").select("department_id", F.lit(True).alias("known"))
    p = ledger.postings.select("department_id", "transaction_date").join(known, "department_id", "left")
    out = p.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct(F.when(F.col("known"), F.col("department_id"))).alias("department_count"),
        F.min(F.year("transaction_date")).alias("first_year"),
        F.max(F.year("transaction_date")).alias("last_year"),
    )
    return typed(out, "transaction_count bigint, department_count bigint, first_year int, last_year int")


def monthly_trend(ledger: Ledger) -> DataFrame:
    """Chart series per month: label, revenue, expenses, COGS and gross margin to 1 place."""
    m = monthly_measures(ledger)
    out = m.select(
        "mi",
        month_key(F.col("mi")).alias("fiscal_month"),
        month_label(F.col("mi")).alias("month_label"),
        "revenue",
        "expenses",
        "cogs",
        pct(F.col("revenue") - F.col("cogs"), F.col("revenue"), 1).alias("gross_margin_pct"),
    )
    return typed(
        kpis.small_sorted(out, "mi"),
        "fiscal_month string, month_label string, revenue decimal(25,2), expenses decimal(25,2), "
        "cogs decimal(25,2), gross_margin_pct decimal(38,1)",
    )


def net_profit_trend(ledger: Ledger) -> DataFrame:
    """Monthly net profit and whether the month is profitable (zero counts as profitable)."""
    m = monthly_measures(ledger)
    net = F.col("revenue") - F.col("cogs") - F.col("expenses")
    out = m.select("mi", month_key(F.col("mi")).alias("fiscal_month"), net.alias("net_profit"))
    out = out.withColumn("is_profitable", F.col("net_profit") >= 0)
    return typed(kpis.small_sorted(out, "mi"), "fiscal_month string, net_profit decimal(27,2), is_profitable boolean")


def department_spend(ledger: Ledger) -> DataFrame:
    """Spend per department name: expenses plus cost of goods sold."""
    names = ledger.dim("departments").select("department_id", "department_name")
    rows = (
        classified(ledger, None, "department_id")
        .where((F.col("side") == DEBIT) & F.col("category_type").isin(EXPENSE, COGS))
        .join(names, "department_id", "inner")
    )
    out = rows.groupBy("department_name").agg(F.sum("amount").alias("spend"))
    return typed(kpis.small_sorted(out, "department_name"), "department_name string, spend decimal(25,2)")


def annual_revenue_cards(ledger: Ledger) -> DataFrame:
    """Revenue per year and growth over the previous year present, to one decimal."""
    y = kpis.yearly_revenue(ledger)
    prev = F.lag("revenue").over(Window.orderBy("fiscal_year"))
    out = y.withColumn("prev", prev).withColumn(
        "yoy_growth_pct", pct(F.col("revenue") - F.col("prev"), F.col("prev"), 1)
    )
    return typed(
        kpis.small_sorted(out, "fiscal_year"), "fiscal_year int, revenue decimal(25,2), yoy_growth_pct decimal(38,1)"
    )


def scorecard_totals(ledger: Ledger) -> DataFrame:
    """Budget lines of all years summed per department name: actual, budget, variance."""
    lines = kpis.budget_lines(ledger)
    return (
        lines.groupBy("department_name")
        .agg(F.sum("actual").alias("actual"), F.sum("budget_amount").alias("budget"))
        .withColumn("variance", F.col("actual") - F.col("budget"))
    )


def budget_scorecard(ledger: Ledger) -> DataFrame:
    """Budget table per department name with utilisation, capped utilisation and status."""
    t = scorecard_totals(ledger)
    util = pct(F.col("actual"), F.col("budget"), 1)
    out = (
        t.withColumn("utilization_pct", util)
        .withColumn(
            "capped_pct", F.when(F.col("utilization_pct") > 100, F.lit(100)).otherwise(F.col("utilization_pct"))
        )
        .withColumn(
            "status", kpis.budget_status(F.col("actual"), F.col("budget"), "Over Budget", "Slightly Over", "On Track")
        )
    )
    return typed(
        kpis.small_sorted(out, "department_name"),
        "department_name string, actual decimal(35,2), budget decimal(25,2), variance decimal(36,2), "
        "utilization_pct decimal(38,1), capped_pct decimal(38,1), status string",
    )


def budget_scorecard_labels(ledger: Ledger) -> DataFrame:
    """The budget table as thousands labels: ``$1,035K`` style, variance signed."""
    t = scorecard_totals(ledger)
    out = t.select(
        "department_name",
        thousands_label(F.col("actual")).alias("actual_label"),
        thousands_label(F.col("budget")).alias("budget_label"),
        thousands_label(F.col("variance"), signed=True).alias("variance_label"),
    )
    return typed(
        kpis.small_sorted(out, "department_name"),
        "department_name string, actual_label string, budget_label string, variance_label string",
    )


_MEASURES = f"""{q.sum_if(q.REVENUE)} AS revenue, {q.sum_if(q.COGS)} AS cogs, {q.sum_if(q.EXPENSE)} AS expenses"""

HEADLINE_TOTALS_SQL = f"""
WITH t AS (SELECT {_MEASURES} FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL)
SELECT revenue AS total_revenue, expenses AS total_expenses, revenue - cogs - expenses AS net_profit,
       {q.pct('revenue - cogs - expenses', 'revenue', 1)} AS net_margin_pct,
       {q.pct('revenue - cogs', 'revenue', 1)} AS gross_margin_pct
FROM t
"""

LEDGER_COVERAGE_SQL = """
SELECT count(*) AS transaction_count,
       count(DISTINCT CASE WHEN d.department_id IS NOT NULL THEN p.department_id END) AS department_count,
       CAST(min(year(p.transaction_date)) AS INTEGER) AS first_year,
       CAST(max(year(p.transaction_date)) AS INTEGER) AS last_year
FROM postings p LEFT JOIN departments d ON p.department_id = d.department_id
"""

MONTHLY_TREND_SQL = f"""
WITH m AS (SELECT {q.MONTH} AS fiscal_month, min(p.transaction_date) AS d, {_MEASURES}
           FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL GROUP BY 1)
SELECT fiscal_month, strftime(d, '%b') || ' ''' || strftime(d, '%y') AS month_label,
       revenue, expenses, cogs, {q.pct('revenue - cogs', 'revenue', 1)} AS gross_margin_pct
FROM m ORDER BY 1
"""

NET_PROFIT_TREND_SQL = f"""
WITH m AS (SELECT {q.MONTH} AS fiscal_month, {_MEASURES}
           FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL GROUP BY 1)
SELECT fiscal_month, revenue - cogs - expenses AS net_profit, revenue - cogs - expenses >= 0 AS is_profitable
FROM m ORDER BY 1
"""

DEPARTMENT_SPEND_SQL = f"""
SELECT d.department_name, sum(p.amount) AS spend
FROM {q.CLASSIFIED} JOIN departments d ON p.department_id = d.department_id
WHERE {q.SIDE} = 'DEBIT' AND c.category_type IN ('EXPENSE', 'COGS')
GROUP BY 1 ORDER BY 1
"""

ANNUAL_REVENUE_CARDS_SQL = f"""
WITH y AS (SELECT CAST(year(p.transaction_date) AS INTEGER) AS fiscal_year, sum(p.amount) AS revenue
           FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL AND {q.REVENUE} GROUP BY 1),
l AS (SELECT *, lag(revenue) OVER (ORDER BY fiscal_year) AS prev FROM y)
SELECT fiscal_year, revenue, {q.pct('revenue - prev', 'prev', 1)} AS yoy_growth_pct FROM l ORDER BY 1
"""

_SCORECARD_TOTALS = f"""
WITH v AS ({kpis.BUDGET_VARIANCE_SQL.replace('ORDER BY fiscal_year, fiscal_month, department_name, account_name, budget_id', '')}),
t AS (SELECT department_name, sum(actual) AS actual, sum(budget) AS budget, sum(actual) - sum(budget) AS variance
      FROM v GROUP BY 1)
"""

BUDGET_SCORECARD_SQL = f"""{_SCORECARD_TOTALS},
u AS (SELECT *, {q.pct('actual', 'budget', 1)} AS utilization_pct FROM t)
SELECT department_name, actual, budget, variance, utilization_pct,
       CASE WHEN utilization_pct > 100 THEN 100 ELSE utilization_pct END AS capped_pct,
       CASE WHEN actual > budget * 1.1 THEN 'Over Budget' WHEN actual > budget THEN 'Slightly Over'
            ELSE 'On Track' END AS status
FROM u ORDER BY 1
"""


def _label_sql(x: str) -> str:
    return (
        f"'$' || CASE WHEN {x} < 0 THEN '-' ELSE '' END || "
        f"CAST(CAST(round(abs({x}) / 1000.0) AS HUGEINT) AS VARCHAR) || 'K'"
    )


BUDGET_SCORECARD_LABELS_SQL = f"""{_SCORECARD_TOTALS}
SELECT department_name, {_label_sql('actual')} AS actual_label, {_label_sql('budget')} AS budget_label,
       CASE WHEN variance > 0 THEN '+' ELSE '' END || {_label_sql('variance')} AS variance_label
FROM t ORDER BY 1
"""
