"""Ledger analyses beyond the KPI set: rollups, trends, rankings, balances and audits.

Postings are always reduced by a grouped aggregation (partial aggregation before the
shuffle) before any window, rollup or non-dimension join runs, so the windows below
see at most one row per month, year, account or department.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import (
    COGS,
    CREDIT,
    DEBIT,
    EXPENSE,
    REVENUE,
    classified,
    is_cogs,
    is_expense,
    is_revenue,
    measure_aggs,
    monthly_measures,
    monthly_revenue,
    side,
    sum_if,
)
from ledgerlens.functions import sqltext as q
from ledgerlens.functions.money import month_key, pct, typed, zero
from ledgerlens.model import Ledger
from ledgerlens.operators import kpis
from ledgerlens.session import materialize

def net():
    """Net profit of a row carrying the three measures."""
    return F.col("revenue") - F.col("cogs") - F.col("expenses")


def pnl_rollup(ledger: Ledger) -> DataFrame:
    """Measures and net profit by year, department and account, with subtotals.

    ``level`` 0 is the detail (year, department, account), 1 the year and department
    subtotal, 2 the year subtotal and 3 the grand total; rolled-up columns are NULL.
    Postings are summed to the detail grain first, and the rollup runs over those
    sums, so the row expansion of a rollup never touches raw postings.
    """
    rows = classified(ledger, None, "transaction_date", "department_id").where(
        F.col("transaction_date").isNotNull()
    )
    detail = rows.groupBy(F.year("transaction_date").alias("fiscal_year"), "department_id", "account_id").agg(
        *measure_aggs()
    )
    rolled = detail.rollup("fiscal_year", "department_id", "account_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("cogs").alias("cogs"),
        F.sum("expenses").alias("expenses"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    out = rolled.select(
        level.alias("level"),
        "fiscal_year",
        "department_id",
        "account_id",
        F.coalesce("revenue", zero()).alias("revenue"),
        F.coalesce("cogs", zero()).alias("cogs"),
        F.coalesce("expenses", zero()).alias("expenses"),
    ).withColumn("net_profit", net())
    return typed(
        out.orderBy("level", "fiscal_year", "department_id", "account_id"),
        "level int, fiscal_year int, department_id bigint, account_id bigint, revenue decimal(25,2), "
        "cogs decimal(25,2), expenses decimal(25,2), net_profit decimal(27,2)",
    )


def revenue_lead(ledger: Ledger) -> DataFrame:
    """Monthly revenue with the next month present's revenue and the change to it."""
    m = monthly_revenue(ledger)
    nxt = F.lead("revenue").over(Window.orderBy("mi"))
    out = m.select("mi", month_key(F.col("mi")).alias("fiscal_month"), "revenue", nxt.alias("next_month_revenue"))
    out = out.withColumn("change_to_next", F.col("next_month_revenue") - F.col("revenue"))
    return typed(
        kpis.small_sorted(out, "mi"),
        "fiscal_month string, revenue decimal(25,2), next_month_revenue decimal(25,2), change_to_next decimal(26,2)",
    )


def _months_back(col: str, months: int):
    """Value of ``col`` in the month exactly ``months`` calendar months earlier, if present."""
    return F.max(col).over(Window.orderBy("mi").rangeBetween(-months, -months))


def yoy_monthly(ledger: Ledger) -> DataFrame:
    """Each month's revenue against the same calendar month one year earlier."""
    m = monthly_revenue(ledger)
    out = m.select(
        "mi", month_key(F.col("mi")).alias("fiscal_month"), "revenue", _months_back("revenue", 12).alias("prior")
    )
    out = out.withColumn("yoy_growth_pct", pct(F.col("revenue") - F.col("prior"), F.col("prior")))
    return typed(
        kpis.small_sorted(out.withColumnRenamed("prior", "prior_year_revenue"), "mi"),
        "fiscal_month string, revenue decimal(25,2), prior_year_revenue decimal(25,2), yoy_growth_pct decimal(38,2)",
    )


def expense_ratio_overall(ledger: Ledger) -> DataFrame:
    """Expenses as a percentage of revenue per year, plus a whole-ledger row (year NULL)."""
    rows = classified(ledger, None, "transaction_date").where(F.col("transaction_date").isNotNull())
    yearly = rows.groupBy(F.year("transaction_date").alias("fiscal_year")).agg(
        sum_if(is_revenue()).alias("revenue"), sum_if(is_expense()).alias("expenses")
    )
    both = yearly.rollup("fiscal_year").agg(F.sum("revenue").alias("revenue"), F.sum("expenses").alias("expenses"))
    both = both.select(
        "fiscal_year",
        F.coalesce("revenue", zero()).alias("revenue"),
        F.coalesce("expenses", zero()).alias("expenses"),
    ).withColumn("expense_ratio_pct", pct(F.col("expenses"), F.col("revenue")))
    return typed(
        kpis.small_sorted(both, F.col("fiscal_year").asc_nulls_last()),
        "fiscal_year int, revenue decimal(25,2), expenses decimal(25,2), expense_ratio_pct decimal(38,2)",
    )


def department_pnl(ledger: Ledger, threshold: float = 78) -> DataFrame:
    """Profit and loss per department with its own expense ratio, flagged above a threshold."""
    names = ledger.dim("departments").select("department_id", "department_name")
    rows = classified(ledger, None, "department_id")
    per = rows.groupBy("department_id").agg(*measure_aggs()).join(names, "department_id", "inner")
    out = per.withColumn("net_profit", net()).withColumn(
        "expense_ratio_pct", pct(F.col("expenses"), F.col("revenue"))
    )
    out = out.withColumn(
        "high_expense_ratio",
        F.coalesce(F.col("expense_ratio_pct") > F.lit(Decimal(str(threshold))), F.lit(False)),
    )
    return typed(
        kpis.small_sorted(out, "department_id"),
        "department_id bigint, department_name string, revenue decimal(25,2), cogs decimal(25,2), "
        "expenses decimal(25,2), net_profit decimal(27,2), expense_ratio_pct decimal(38,2), high_expense_ratio boolean",
    )


def revenue_by_account(ledger: Ledger) -> DataFrame:
    """Accounts with at least one REVENUE-type CREDIT posting and their revenue (any date)."""
    rows = classified(ledger).where(is_revenue())
    return rows.groupBy("account_id").agg(F.coalesce(F.sum("amount"), zero()).alias("revenue"))


def top_bottom_performers(ledger: Ledger, k: int = 5) -> DataFrame:
    """Revenue accounts ranked within ``k`` of the top or the bottom; ties are kept."""
    names = ledger.dim("accounts").select("account_id", "account_name")
    items = revenue_by_account(ledger).join(names, "account_id", "inner")
    ranked = items.withColumn("top_rank", F.rank().over(Window.orderBy(F.desc("revenue")))).withColumn(
        "bottom_rank", F.rank().over(Window.orderBy(F.asc("revenue")))
    )
    out = ranked.where((F.col("top_rank") <= k) | (F.col("bottom_rank") <= k))
    return typed(
        kpis.small_sorted(out, "top_rank", "account_id"),
        "account_id bigint, account_name string, revenue decimal(25,2), top_rank int, bottom_rank int",
    )


def revenue_concentration(ledger: Ledger, top: float = 0.2) -> DataFrame:
    """Share of revenue earned by the top ``ceil(top * n)`` of ``n`` revenue accounts."""
    items = revenue_by_account(ledger)
    order = Window.orderBy(F.desc("revenue"), F.asc("account_id"))
    ranked = items.withColumn("rn", F.row_number().over(order)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy())
    )
    share = F.lit(Decimal(str(top)))
    in_top = F.col("rn") <= F.ceil(share * F.col("n"))
    t = ranked.agg(
        F.count(F.lit(1)).alias("item_count"),
        F.coalesce(F.sum(F.when(in_top, F.col("revenue"))), zero()).alias("top_revenue"),
        F.coalesce(F.sum("revenue"), zero()).alias("total_revenue"),
    )
    out = t.select(
        "item_count",
        F.ceil(share * F.col("item_count")).alias("top_count"),
        "top_revenue",
        "total_revenue",
        pct(F.col("top_revenue"), F.col("total_revenue")).alias("top_share_pct"),
    )
    return typed(
        out,
        "item_count bigint, top_count bigint, top_revenue decimal(35,2), total_revenue decimal(35,2), "
        "top_share_pct decimal(38,2)",
    )


def revenue_seasonality(ledger: Ledger) -> DataFrame:
    """Revenue by year and quarter, share of the year, and the peak and trough quarters."""
    rows = classified(ledger, None, "transaction_date").where(is_revenue() & F.col("transaction_date").isNotNull())
    qr = rows.groupBy(
        F.year("transaction_date").alias("fiscal_year"), F.quarter("transaction_date").alias("quarter")
    ).agg(F.sum("amount").alias("revenue"))
    year = Window.partitionBy("fiscal_year")
    out = (
        qr.withColumn("share_of_year_pct", pct(F.col("revenue"), F.sum("revenue").over(year)))
        .withColumn("is_peak", F.col("revenue") == F.max("revenue").over(year))
        .withColumn("is_trough", F.col("revenue") == F.min("revenue").over(year))
    )
    return typed(
        kpis.small_sorted(out, "fiscal_year", "quarter"),
        "fiscal_year int, quarter int, revenue decimal(25,2), share_of_year_pct decimal(38,2), "
        "is_peak boolean, is_trough boolean",
    )


def margin_trend(ledger: Ledger, months: int = 6) -> DataFrame:
    """Gross-margin change in points over ``months`` calendar months, with growth rates."""
    m = monthly_measures(ledger).withColumn("gm", pct(F.col("revenue") - F.col("cogs"), F.col("revenue")))
    base = m.select(
        "mi",
        "revenue",
        "cogs",
        "gm",
        _months_back("gm", months).alias("base_gm"),
        _months_back("revenue", months).alias("base_revenue"),
        _months_back("cogs", months).alias("base_cogs"),
        F.max(F.lit(1)).over(Window.orderBy("mi").rangeBetween(-months, -months)).alias("has_base"),
    )
    present = F.col("has_base").isNotNull()
    out = base.select(
        "mi",
        month_key(F.col("mi")).alias("fiscal_month"),
        F.col("gm").alias("gross_margin_pct"),
        F.when(present, F.col("gm") - F.col("base_gm")).alias("margin_change_pts"),
        F.when(present, pct(F.col("revenue") - F.col("base_revenue"), F.col("base_revenue"))).alias(
            "revenue_growth_pct"
        ),
        F.when(present, pct(F.col("cogs") - F.col("base_cogs"), F.col("base_cogs"))).alias("cogs_growth_pct"),
    )
    return typed(
        kpis.small_sorted(out, "mi"),
        "fiscal_month string, gross_margin_pct decimal(38,2), margin_change_pts decimal(38,2), "
        "revenue_growth_pct decimal(38,2), cogs_growth_pct decimal(38,2)",
    )


def margin_change_drivers(ledger: Ledger) -> DataFrame:
    """How many points of gross margin each department added or cost against the year before.

    A department's revenue counts at last year's company-wide cost per unit of revenue,
    its COGS at this year's revenue. Over a year the effects therefore add up to the change
    in gross margin. Years without revenue, or following one without, are left out.

    Every yearly sum is used twice, as a figure of its own year and as the earlier
    figure of the next, so years meet by grouping and departments without an id stay.
    """
    rows = classified(ledger, None, "transaction_date", "department_id").where(
        F.col("transaction_date").isNotNull() & (is_revenue() | is_cogs())
    )
    sums = rows.groupBy(F.year("transaction_date").alias("year"), "department_id").agg(
        sum_if(is_revenue()).alias("r"), sum_if(is_cogs()).alias("c")
    )
    nil = zero()
    uses = F.array(
        F.struct(F.col("year").alias("fiscal_year"), "r", "c", nil.alias("r0"), nil.alias("c0")),
        F.struct((F.col("year") + 1).alias("fiscal_year"), nil.alias("r"), nil.alias("c"), F.col("r").alias("r0"), F.col("c").alias("c0")),
    )
    measures = ("r", "c", "r0", "c0")
    pairs = materialize(
        sums.select("department_id", F.inline(uses)).groupBy("fiscal_year", "department_id").agg(*[F.sum(m).alias(m) for m in measures]),
        "yearly_margins",
    )
    company = pairs.groupBy("fiscal_year").agg(*[F.sum(m).cast("double").alias(f"all_{m}") for m in measures])
    # One row per calendar year.
    both = pairs.join(F.broadcast(company.where("all_r <> 0 AND all_r0 <> 0")), "fiscal_year")
    revenue_change, cogs_change = F.col("r") - F.col("r0"), F.col("c") - F.col("c0")
    return typed(
        both.withColumns(
            {
                "revenue_change": revenue_change,
                "cogs_change": cogs_change,
                "revenue_effect": revenue_change.cast("double") * F.col("all_c0") / (F.col("all_r0") * F.col("all_r")) * 100,
                "cogs_effect": (F.col("c0") - F.col("c")).cast("double") / F.col("all_r") * 100,
            }
        ),
        "fiscal_year int, department_id bigint, revenue_change decimal(26,2), cogs_change decimal(26,2), "
        "revenue_effect double, cogs_effect double",
    )


def cost_reduction(ledger: Ledger) -> DataFrame:
    """Per department name: total overspend against budget as a share of actual spend."""
    lines = kpis.budget_lines(ledger)
    variance = F.col("actual") - F.col("budget_amount")
    per = lines.groupBy("department_name").agg(
        F.coalesce(F.sum(F.when(variance > 0, variance)), zero()).alias("overspend"),
        F.sum("actual").alias("actual"),
    )
    out = per.withColumn("overspend_pct", pct(F.col("overspend"), F.col("actual"))).withColumn(
        "overspend_rank", F.rank().over(Window.orderBy(F.desc("overspend")))
    )
    return typed(
        kpis.small_sorted(out, "overspend_rank", "department_name"),
        "department_name string, overspend decimal(36,2), actual decimal(35,2), overspend_pct decimal(38,2), "
        "overspend_rank int",
    )


def cash_flow_projection(ledger: Ledger, window: int = 3, horizon: int = 3) -> DataFrame:
    """Monthly operating net flow, running balance, trailing mean and a flat projection.

    Net flow is CREDIT minus DEBIT on REVENUE, COGS and EXPENSE accounts. Every month
    from the first to the last is present (gaps as 0); the projection repeats the
    last trailing mean for ``horizon`` months. A proxy for cash, since the ledger
    keeps no cash account.

    Postings are scanned and aggregated once, to a written table of one row per month. The month spine
    (first month to last month plus the horizon, at most one row per calendar month
    of the date range) is joined to those sums, and windows over the spine compute
    the running figures and fill the projected months.
    """
    rows = classified(ledger, None, "transaction_date").where(
        F.col("transaction_date").isNotNull()
        & F.col("category_type").isin(REVENUE, COGS, EXPENSE)
        & F.col("side").isin(DEBIT, CREDIT)
    )
    signed = F.when(F.col("side") == CREDIT, F.col("amount")).otherwise(-F.col("amount"))
    mi = F.year("transaction_date") * 12 + F.month("transaction_date") - 1
    flows = materialize(rows.groupBy(mi.alias("mi")).agg(F.coalesce(F.sum(signed), zero()).alias("flow")), "monthly_flows")
    spine = (
        flows.agg(F.min("mi").alias("lo"), F.max("mi").alias("hi"))
        .where(F.col("lo").isNotNull())
        .select("hi", F.explode(F.sequence("lo", F.col("hi") + horizon)).alias("mi"))
    )
    months = spine.join(F.broadcast(flows), "mi", "left").withColumn("is_projection", F.col("mi") > F.col("hi"))
    actual = F.when(~F.col("is_projection"), F.coalesce("flow", zero()))
    order = Window.orderBy("mi")
    whole = Window.partitionBy()
    filled = (
        months.withColumn("a", actual)
        .withColumn("bal", F.sum("a").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("tm", F.round(F.avg("a").over(order.rowsBetween(-(window - 1), 0)), 2))
        .withColumn("last_tm", F.max(F.when(F.col("mi") == F.col("hi"), F.col("tm"))).over(whole))
        .withColumn("last_bal", F.max(F.when(F.col("mi") == F.col("hi"), F.col("bal"))).over(whole))
    )
    k = F.col("mi") - F.col("hi")
    proj = F.col("is_projection")
    out = filled.select(
        "mi",
        month_key(F.col("mi")).alias("fiscal_month"),
        F.when(proj, F.col("last_tm")).otherwise(F.col("a")).alias("net_flow"),
        F.when(proj, F.col("last_bal") + k * F.col("last_tm")).otherwise(F.col("bal")).alias("running_balance"),
        F.when(proj, F.col("last_tm")).otherwise(F.col("tm")).alias("trailing_mean"),
        "is_projection",
    )
    return typed(
        kpis.small_sorted(out, "mi"),
        "fiscal_month string, net_flow decimal(38,2), running_balance decimal(38,2), trailing_mean decimal(38,2), "
        "is_projection boolean",
    )


def parameterized_report(
    ledger: Ledger,
    start: dt.date = dt.date(2022, 1, 1),
    end: dt.date = dt.date(2023, 6, 30),
    departments: tuple[int, ...] = (100100,),
) -> DataFrame:
    """The monthly summary over postings first filtered to a date range and departments.

    The filters are applied to the postings before anything else, so they reach the
    Parquet scan and also narrow every later step.
    """
    p = ledger.postings.where(
        (F.col("transaction_date") >= F.lit(start))
        & (F.col("transaction_date") <= F.lit(end))
        & F.col("department_id").isin(list(departments))
    )
    return kpis.monthly_summary(ledger.replace(postings=p))


def trial_balance(ledger: Ledger) -> DataFrame:
    """Per account and month: debits, credits, net movement and closing balance."""
    codes = ledger.dim("accounts").select("account_id", "account_code")
    rows = (
        ledger.postings.select("account_id", "transaction_date", "amount", side().alias("side"))
        .where(F.col("transaction_date").isNotNull() & F.col("side").isin(DEBIT, CREDIT))
    )
    per = rows.groupBy("account_id", (F.year("transaction_date") * 12 + F.month("transaction_date") - 1).alias("mi")).agg(
        sum_if(F.col("side") == DEBIT).alias("debit_total"), sum_if(F.col("side") == CREDIT).alias("credit_total")
    )
    per = per.withColumn("net_debit", F.col("debit_total") - F.col("credit_total"))
    running = Window.partitionBy("account_id").orderBy("mi").rowsBetween(Window.unboundedPreceding, 0)
    out = per.withColumn("closing_balance", F.sum("net_debit").over(running)).join(codes, "account_id", "inner")
    out = out.withColumn("fiscal_month", month_key(F.col("mi")))
    return typed(
        out.orderBy("account_id", "mi"),
        "account_id bigint, account_code string, fiscal_month string, debit_total decimal(25,2), "
        "credit_total decimal(25,2), net_debit decimal(26,2), closing_balance decimal(36,2)",
    )


def department_monthly_pnl(ledger: Ledger) -> DataFrame:
    """Revenue, COGS, expenses and net profit per department and month."""
    rows = classified(ledger, None, "transaction_date", "department_id").where(
        F.col("transaction_date").isNotNull() & F.col("department_id").isNotNull()
    )
    per = rows.groupBy(
        "department_id", (F.year("transaction_date") * 12 + F.month("transaction_date") - 1).alias("mi")
    ).agg(*measure_aggs())
    out = per.withColumn("net_profit", net()).withColumn("fiscal_month", month_key(F.col("mi")))
    return typed(
        out.orderBy("department_id", "mi"),
        "department_id bigint, fiscal_month string, revenue decimal(25,2), cogs decimal(25,2), "
        "expenses decimal(25,2), net_profit decimal(27,2)",
    )


def variance_status_counts(ledger: Ledger) -> DataFrame:
    """Budget lines per status band, per year and department name."""
    lines = kpis.budget_lines(ledger)
    a, b = F.col("actual"), F.col("budget_amount")
    over = a > b * F.lit(kpis.TOLERANCE)
    slightly = ~over & (a > b)
    out = lines.groupBy("fiscal_year", "department_name").agg(
        F.count(F.when(over, 1)).alias("over_budget"),
        F.count(F.when(slightly, 1)).alias("slightly_over"),
        F.count(F.when(~over & ~slightly, 1)).alias("on_track"),
        F.count(F.lit(1)).alias("budget_lines"),
    )
    return typed(
        kpis.small_sorted(out, "fiscal_year", "department_name"),
        "fiscal_year int, department_name string, over_budget bigint, slightly_over bigint, on_track bigint, "
        "budget_lines bigint",
    )


def orphan_spend(ledger: Ledger) -> DataFrame:
    """Postings with a missing or unknown department or account, per reason and year."""
    depts = ledger.dim("departments").select("department_id", F.lit(True).alias("dept_ok"))
    accts = ledger.dim("accounts").select("account_id", F.lit(True).alias("acct_ok"))
    p = (
        ledger.postings.select("department_id", "account_id", "transaction_date", "amount")
        .join(depts, "department_id", "left")
        .join(accts, "account_id", "left")
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("dept_ok").isNull(), F.lit("missing_department")),
            F.when(F.col("acct_ok").isNull(), F.lit("missing_account")),
        )
    )
    out = (
        p.where(F.col("dept_ok").isNull() | F.col("acct_ok").isNull())
        .select(F.explode(reasons).alias("reason"), F.year("transaction_date").alias("fiscal_year"), "amount")
        .groupBy("reason", "fiscal_year")
        .agg(F.count(F.lit(1)).alias("posting_count"), F.coalesce(F.sum("amount"), zero()).alias("amount_total"))
    )
    return typed(
        kpis.small_sorted(out, "reason", "fiscal_year"),
        "reason string, fiscal_year int, posting_count bigint, amount_total decimal(25,2)",
    )


def unbudgeted_spend(ledger: Ledger) -> DataFrame:
    """Expense and COGS debits with no budget line for their department, account and month."""
    rows = classified(ledger, None, "transaction_date", "department_id").where(
        F.col("transaction_date").isNotNull()
        & F.col("department_id").isNotNull()
        & (F.col("side") == DEBIT)
        & F.col("category_type").isin(EXPENSE, COGS)
    )
    keys = ["department_id", "account_id", "fiscal_year", "fiscal_month"]
    per_key = rows.groupBy(
        "department_id",
        "account_id",
        F.year("transaction_date").alias("fiscal_year"),
        F.month("transaction_date").alias("fiscal_month"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    b = ledger.budgets.select(*keys)
    years = ledger.budgets.select("fiscal_year").distinct()
    missing = per_key.join(years, "fiscal_year", "left_semi").join(b, keys, "left_anti")
    out = missing.groupBy("department_id", "fiscal_year").agg(
        F.sum("n").alias("posting_count"), F.sum("s").alias("unbudgeted_amount")
    )
    return typed(
        kpis.small_sorted(out, "department_id", "fiscal_year"),
        "department_id bigint, fiscal_year int, posting_count bigint, unbudgeted_amount decimal(25,2)",
    )


def _close_instant(close_days: int):
    """Midnight starting day ``close_days + 1`` after the last day of the posting's month."""
    return F.date_add(F.last_day("transaction_date"), close_days + 1).cast("timestamp_ntz")


def close_restatement(ledger: Ledger, close_days: int = 5) -> DataFrame:
    """Monthly measures as known at each month's close against their final values."""
    rows = classified(ledger, None, "transaction_date", "created_at").where(F.col("transaction_date").isNotNull())
    known = F.coalesce(F.col("created_at") < _close_instant(close_days), F.lit(False))
    per = rows.groupBy((F.year("transaction_date") * 12 + F.month("transaction_date") - 1).alias("mi")).agg(
        sum_if(is_revenue() & known).alias("revenue_at_close"),
        sum_if(is_revenue()).alias("revenue_final"),
        sum_if(is_cogs() & known).alias("cogs_at_close"),
        sum_if(is_cogs()).alias("cogs_final"),
        sum_if(is_expense() & known).alias("expenses_at_close"),
        sum_if(is_expense()).alias("expenses_final"),
    )
    restated = (
        (F.col("revenue_at_close") != F.col("revenue_final"))
        | (F.col("cogs_at_close") != F.col("cogs_final"))
        | (F.col("expenses_at_close") != F.col("expenses_final"))
    )
    out = per.withColumn("restated", restated).withColumn("fiscal_month", month_key(F.col("mi")))
    return typed(
        kpis.small_sorted(out, "mi"),
        "fiscal_month string, revenue_at_close decimal(25,2), revenue_final decimal(25,2), "
        "cogs_at_close decimal(25,2), cogs_final decimal(25,2), expenses_at_close decimal(25,2), "
        "expenses_final decimal(25,2), restated boolean",
    )


def late_postings(ledger: Ledger, close_days: int = 5) -> DataFrame:
    """Postings loaded more than ``close_days`` days after their month's last day."""
    p = ledger.postings.where(F.col("transaction_date").isNotNull() & F.col("created_at").isNotNull())
    days = F.datediff(F.to_date("created_at"), F.last_day("transaction_date"))
    out = p.withColumn("days_after_month_end", days).where(F.col("days_after_month_end") > close_days)
    return typed(
        out,
        "transaction_id bigint, department_id bigint, transaction_date date, created_at timestamp_ntz, "
        "days_after_month_end int",
    )


def possible_double_entries(ledger: Ledger) -> DataFrame:
    """Groups of distinct postings equal in department, account, date, amount, side and
    description: the same entry possibly made twice.

    Copies sharing a transaction id are first reduced to one row per id, then each
    group keeps its sorted distinct ids.
    """
    keys = ["department_id", "account_id", "transaction_date", "amount", "side", "description"]
    p = ledger.postings.where(
        F.col("transaction_date").isNotNull()
        & F.col("department_id").isNotNull()
        & F.col("account_id").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("transaction_type").isNotNull()
    ).withColumn("side", side())
    distinct_ids = p.select(*keys, "transaction_id").distinct()
    groups = distinct_ids.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entry_count"), F.array_sort(F.collect_list("transaction_id")).alias("transaction_ids")
    )
    out = groups.where(F.col("entry_count") >= 2)
    return typed(
        out,
        "department_id bigint, account_id bigint, transaction_date date, amount decimal(15,2), side string, "
        "description string, transaction_ids array<bigint>, entry_count int",
    )



def ytd_budget_variance(ledger: Ledger) -> DataFrame:
    """Year-to-date actual against year-to-date budget per department name and month.

    Budget lines (known department and account, actual = same-key DEBIT postings)
    are summed per department name, year and month; running sums within each year
    give the year-to-date figures and utilisation to one decimal.
    """
    lines = kpis.budget_lines(ledger)
    per = lines.groupBy("department_name", "fiscal_year", "fiscal_month").agg(
        F.sum("actual").alias("actual"), F.sum("budget_amount").alias("budget")
    )
    ytd = Window.partitionBy("department_name", "fiscal_year").orderBy("fiscal_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = (
        per.withColumn("ytd_actual", F.sum("actual").over(ytd))
        .withColumn("ytd_budget", F.sum("budget").over(ytd))
        .withColumn("ytd_variance", F.col("ytd_actual") - F.col("ytd_budget"))
        .withColumn("ytd_utilization_pct", pct(F.col("ytd_actual"), F.col("ytd_budget"), 1))
    )
    return typed(
        out.orderBy("department_name", "fiscal_year", "fiscal_month"),
        "department_name string, fiscal_year int, fiscal_month int, actual decimal(35,2), budget decimal(25,2), "
        "ytd_actual decimal(38,2), ytd_budget decimal(35,2), ytd_variance decimal(38,2), ytd_utilization_pct decimal(38,1)",
    )


def department_expense_growth(ledger: Ledger) -> DataFrame:
    """Expenses per department name and year, with growth over the previous year present."""
    names = ledger.dim("departments").select("department_id", "department_name")
    rows = (
        classified(ledger, None, "transaction_date", "department_id")
        .where(is_expense() & F.col("transaction_date").isNotNull())
        .join(names, "department_id", "inner")
    )
    per = rows.groupBy("department_name", F.year("transaction_date").alias("fiscal_year")).agg(
        F.coalesce(F.sum("amount"), zero()).alias("expenses")
    )
    prior = F.lag("expenses").over(Window.partitionBy("department_name").orderBy("fiscal_year"))
    out = per.withColumn("prior_year_expenses", prior).withColumn(
        "growth_pct", pct(F.col("expenses") - F.col("prior_year_expenses"), F.col("prior_year_expenses"))
    )
    return typed(
        out.orderBy("department_name", "fiscal_year"),
        "department_name string, fiscal_year int, expenses decimal(25,2), prior_year_expenses decimal(25,2), "
        "growth_pct decimal(38,2)",
    )


def inactive_account_postings(ledger: Ledger) -> DataFrame:
    """Postings to accounts flagged inactive, counted and summed per account and year.

    An account is inactive only when ``is_active`` is false; NULL means the flag was
    never set, and the declared default is active. Postings are aggregated per
    account and year first, then joined to the (size-checked) account list.
    """
    inactive = ledger.dim("accounts").where(F.col("is_active") == F.lit(False)).select("account_id", "account_code")
    per = ledger.postings.groupBy("account_id", F.year("transaction_date").alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("posting_count"), F.coalesce(F.sum("amount"), zero()).alias("amount_total")
    )
    out = per.join(inactive, "account_id", "inner")
    return typed(
        out.orderBy("account_id", F.col("fiscal_year").asc_nulls_last()),
        "account_id bigint, account_code string, fiscal_year int, posting_count bigint, amount_total decimal(25,2)",
    )


# Reference SQL, over views named after the stored tables.
_M = f"{q.sum_if(q.REVENUE)} AS revenue, {q.sum_if(q.COGS)} AS cogs, {q.sum_if(q.EXPENSE)} AS expenses"
_YEAR = "CAST(year(p.transaction_date) AS INTEGER)"
_REV_MONTHS = f"""SELECT {q.MONTH} AS fiscal_month, year(p.transaction_date) * 12 + month(p.transaction_date) AS mi,
  sum(p.amount) AS revenue FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL AND {q.REVENUE} GROUP BY 1, 2"""
_BUDGET_LINES = kpis.BUDGET_VARIANCE_SQL.replace(
    "ORDER BY fiscal_year, fiscal_month, department_name, account_name, budget_id", ""
)

PNL_ROLLUP_SQL = f"""
WITH d AS (SELECT {_YEAR} AS fiscal_year, p.department_id, p.account_id, {_M}
           FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT CAST(CASE grouping(fiscal_year, department_id, account_id) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2
       ELSE 3 END AS INTEGER) AS level, fiscal_year, department_id, account_id,
       sum(revenue) AS revenue, sum(cogs) AS cogs, sum(expenses) AS expenses,
       sum(revenue) - sum(cogs) - sum(expenses) AS net_profit
FROM d GROUP BY ROLLUP (fiscal_year, department_id, account_id)
"""

REVENUE_LEAD_SQL = f"""
WITH m AS ({_REV_MONTHS}), l AS (SELECT *, lead(revenue) OVER (ORDER BY mi) AS next_month_revenue FROM m)
SELECT fiscal_month, revenue, next_month_revenue, next_month_revenue - revenue AS change_to_next FROM l
"""

YOY_MONTHLY_SQL = f"""
WITH m AS ({_REV_MONTHS})
SELECT m.fiscal_month, m.revenue, b.revenue AS prior_year_revenue,
       {q.pct('m.revenue - b.revenue', 'b.revenue')} AS yoy_growth_pct
FROM m LEFT JOIN m b ON b.mi = m.mi - 12
"""

EXPENSE_RATIO_OVERALL_SQL = f"""
WITH y AS (SELECT {_YEAR} AS fiscal_year, {q.sum_if(q.REVENUE)} AS revenue, {q.sum_if(q.EXPENSE)} AS expenses
           FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL GROUP BY 1),
a AS (SELECT fiscal_year, revenue, expenses FROM y
      UNION ALL SELECT NULL, coalesce(sum(revenue), 0), coalesce(sum(expenses), 0) FROM y)
SELECT fiscal_year, revenue, expenses, {q.pct('expenses', 'revenue')} AS expense_ratio_pct FROM a
"""

DEPARTMENT_PNL_SQL = f"""
WITH d AS (SELECT p.department_id, dd.department_name, {_M}
           FROM {q.CLASSIFIED} JOIN departments dd ON p.department_id = dd.department_id GROUP BY 1, 2)
SELECT department_id, department_name, revenue, cogs, expenses, revenue - cogs - expenses AS net_profit,
       {q.pct('expenses', 'revenue')} AS expense_ratio_pct,
       coalesce({q.pct('expenses', 'revenue')} > 78, false) AS high_expense_ratio
FROM d
"""

_ITEMS = f"""SELECT p.account_id, coalesce(sum(p.amount), 0) AS revenue FROM {q.CLASSIFIED}
  WHERE {q.REVENUE} GROUP BY 1"""

TOP_BOTTOM_PERFORMERS_SQL = f"""
WITH i AS ({_ITEMS}),
r AS (SELECT i.account_id, a.account_name, i.revenue,
             CAST(rank() OVER (ORDER BY i.revenue DESC) AS INTEGER) AS top_rank,
             CAST(rank() OVER (ORDER BY i.revenue ASC) AS INTEGER) AS bottom_rank
      FROM i JOIN accounts a ON i.account_id = a.account_id)
SELECT * FROM r WHERE top_rank <= 5 OR bottom_rank <= 5
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH i AS ({_ITEMS}),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, account_id) AS rn, count(*) OVER () AS n FROM i),
t AS (SELECT count(*) AS item_count, CAST(ceil(0.2 * count(*)) AS BIGINT) AS top_count,
             coalesce(sum(CASE WHEN rn <= ceil(0.2 * n) THEN revenue END), 0) AS top_revenue,
             coalesce(sum(revenue), 0) AS total_revenue FROM r)
SELECT item_count, top_count, top_revenue, total_revenue, {q.pct('top_revenue', 'total_revenue')} AS top_share_pct
FROM t
"""

REVENUE_SEASONALITY_SQL = f"""
WITH r AS (SELECT {_YEAR} AS fiscal_year, CAST(quarter(p.transaction_date) AS INTEGER) AS quarter,
                  sum(p.amount) AS revenue
           FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL AND {q.REVENUE} GROUP BY 1, 2),
w AS (SELECT *, sum(revenue) OVER (PARTITION BY fiscal_year) AS y, max(revenue) OVER (PARTITION BY fiscal_year) AS hi,
             min(revenue) OVER (PARTITION BY fiscal_year) AS lo FROM r)
SELECT fiscal_year, quarter, revenue, {q.pct('revenue', 'y')} AS share_of_year_pct,
       revenue = hi AS is_peak, revenue = lo AS is_trough FROM w
"""

MARGIN_TREND_SQL = f"""
WITH m AS (SELECT {q.MONTH} AS fiscal_month, year(p.transaction_date) * 12 + month(p.transaction_date) AS mi, {_M}
           FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, {q.pct('revenue - cogs', 'revenue')} AS gm FROM m)
SELECT g.fiscal_month, g.gm AS gross_margin_pct, g.gm - b.gm AS margin_change_pts,
       {q.pct('g.revenue - b.revenue', 'b.revenue')} AS revenue_growth_pct,
       {q.pct('g.cogs - b.cogs', 'b.cogs')} AS cogs_growth_pct
FROM g LEFT JOIN g b ON b.mi = g.mi - 6
"""

MARGIN_CHANGE_DRIVERS_SQL = """
WITH s AS (
  SELECT year(p.transaction_date) AS y, p.department_id AS d,
         coalesce(sum(p.amount) FILTER (WHERE t.category_type = 'REVENUE'), 0) AS r,
         coalesce(sum(p.amount) FILTER (WHERE t.category_type = 'COGS'), 0) AS c
  FROM postings p JOIN accounts a USING (account_id) JOIN transaction_categories t USING (category_id)
  WHERE p.transaction_date IS NOT NULL
    AND (t.category_type, upper(trim(p.transaction_type))) IN (('REVENUE', 'CREDIT'), ('COGS', 'DEBIT'))
  GROUP BY ALL),
w AS (SELECT y, sum(r)::DOUBLE AS r, sum(c)::DOUBLE AS c FROM s GROUP BY y),
k AS (SELECT y, d FROM s UNION SELECT y + 1, d FROM s)
SELECT k.y, k.d, coalesce(n.r, 0) - coalesce(o.r, 0), coalesce(n.c, 0) - coalesce(o.c, 0),
       (coalesce(n.r, 0) - coalesce(o.r, 0))::DOUBLE * wo.c / (wo.r * wn.r) * 100,
       (coalesce(o.c, 0) - coalesce(n.c, 0))::DOUBLE / wn.r * 100
FROM k JOIN w wn ON wn.y = k.y JOIN w wo ON wo.y = k.y - 1
LEFT JOIN s n ON n.y = k.y AND n.d IS NOT DISTINCT FROM k.d
LEFT JOIN s o ON o.y = k.y - 1 AND o.d IS NOT DISTINCT FROM k.d
WHERE wn.r <> 0 AND wo.r <> 0
"""

COST_REDUCTION_SQL = f"""
WITH v AS ({_BUDGET_LINES}),
d AS (SELECT department_name, coalesce(sum(CASE WHEN actual - budget > 0 THEN actual - budget END), 0) AS overspend,
             sum(actual) AS actual FROM v GROUP BY 1)
SELECT department_name, overspend, actual, {q.pct('overspend', 'actual')} AS overspend_pct,
       CAST(rank() OVER (ORDER BY overspend DESC) AS INTEGER) AS overspend_rank FROM d
"""

CASH_FLOW_PROJECTION_SQL = f"""
WITH f AS (SELECT year(p.transaction_date) * 12 + month(p.transaction_date) - 1 AS mi,
                  coalesce(sum(CASE WHEN {q.SIDE} = 'CREDIT' THEN p.amount ELSE -p.amount END), 0) AS net_flow
           FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL
             AND c.category_type IN ('REVENUE', 'COGS', 'EXPENSE') AND {q.SIDE} IN ('DEBIT', 'CREDIT') GROUP BY 1),
s AS (SELECT unnest(generate_series(min(mi), max(mi))) AS mi FROM f),
a AS (SELECT s.mi, coalesce(f.net_flow, 0) AS net_flow FROM s LEFT JOIN f ON s.mi = f.mi),
w AS (SELECT mi, net_flow, sum(net_flow) OVER (ORDER BY mi ROWS UNBOUNDED PRECEDING) AS running_balance,
             CAST(round(CAST(sum(net_flow) OVER (ORDER BY mi ROWS 2 PRECEDING) AS DECIMAL(38,2)) * 100
                  / count(*) OVER (ORDER BY mi ROWS 2 PRECEDING)) / 100 AS DECIMAL(38,2)) AS trailing_mean,
             false AS is_projection FROM a),
l AS (SELECT * FROM w ORDER BY mi DESC LIMIT 1),
pr AS (SELECT l.mi + k AS mi, l.trailing_mean AS net_flow, l.running_balance + k * l.trailing_mean AS running_balance,
              l.trailing_mean, true AS is_projection FROM l, range(1, 4) t(k)),
u AS (SELECT * FROM w UNION ALL SELECT * FROM pr)
SELECT printf('%04d-%02d', mi // 12, mi % 12 + 1) AS fiscal_month, CAST(net_flow AS DECIMAL(38,2)) AS net_flow,
       CAST(running_balance AS DECIMAL(38,2)) AS running_balance, trailing_mean, is_projection FROM u
"""

PARAMETERIZED_REPORT_SQL = f"""
SELECT {q.MONTH} AS fiscal_month, {q.sum_if(q.REVENUE)} AS total_revenue, {q.sum_if(q.COGS)} AS total_cogs,
       {q.sum_if(q.EXPENSE)} AS total_expenses
FROM {q.CLASSIFIED}
WHERE p.transaction_date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30' AND p.department_id IN (100100)
GROUP BY 1
"""

TRIAL_BALANCE_SQL = f"""
WITH t AS (SELECT p.account_id, a.account_code, {q.MONTH} AS fiscal_month,
                  coalesce(sum(CASE WHEN {q.SIDE} = 'DEBIT' THEN p.amount END), 0) AS debit_total,
                  coalesce(sum(CASE WHEN {q.SIDE} = 'CREDIT' THEN p.amount END), 0) AS credit_total
           FROM postings p JOIN accounts a ON p.account_id = a.account_id
           WHERE p.transaction_date IS NOT NULL AND {q.SIDE} IN ('DEBIT', 'CREDIT') GROUP BY 1, 2, 3)
SELECT account_id, account_code, fiscal_month, debit_total, credit_total, debit_total - credit_total AS net_debit,
       sum(debit_total - credit_total) OVER (PARTITION BY account_id ORDER BY fiscal_month) AS closing_balance
FROM t
"""

DEPARTMENT_MONTHLY_PNL_SQL = f"""
SELECT p.department_id, {q.MONTH} AS fiscal_month, {_M},
       {q.sum_if(q.REVENUE)} - {q.sum_if(q.COGS)} - {q.sum_if(q.EXPENSE)} AS net_profit
FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL AND p.department_id IS NOT NULL GROUP BY 1, 2
"""

VARIANCE_STATUS_COUNTS_SQL = f"""
WITH v AS ({_BUDGET_LINES})
SELECT fiscal_year, department_name,
       count(*) FILTER (WHERE budget_status = '{kpis.OVER_BUDGET}') AS over_budget,
       count(*) FILTER (WHERE budget_status = '{kpis.SLIGHTLY_OVER}') AS slightly_over,
       count(*) FILTER (WHERE budget_status = '{kpis.ON_TRACK}') AS on_track,
       count(*) AS budget_lines
FROM v GROUP BY 1, 2
"""

ORPHAN_SPEND_SQL = """
WITH r AS (
  SELECT 'missing_department' AS reason, p.transaction_date, p.amount FROM postings p
  WHERE p.department_id IS NULL OR p.department_id NOT IN (SELECT department_id FROM departments)
  UNION ALL
  SELECT 'missing_account', p.transaction_date, p.amount FROM postings p
  WHERE p.account_id IS NULL OR p.account_id NOT IN (SELECT account_id FROM accounts))
SELECT reason, CAST(year(transaction_date) AS INTEGER) AS fiscal_year, count(*) AS posting_count,
       coalesce(sum(amount), 0) AS amount_total
FROM r GROUP BY 1, 2
"""

UNBUDGETED_SPEND_SQL = f"""
SELECT p.department_id, {_YEAR} AS fiscal_year, count(*) AS posting_count, sum(p.amount) AS unbudgeted_amount
FROM {q.CLASSIFIED}
WHERE p.transaction_date IS NOT NULL AND p.department_id IS NOT NULL AND {q.SIDE} = 'DEBIT'
  AND c.category_type IN ('EXPENSE', 'COGS')
  AND year(p.transaction_date) IN (SELECT fiscal_year FROM budgets)
  AND NOT EXISTS (SELECT 1 FROM budgets b WHERE b.department_id = p.department_id AND b.account_id = p.account_id
                  AND b.fiscal_year = year(p.transaction_date) AND b.fiscal_month = month(p.transaction_date))
GROUP BY 1, 2
"""

_KNOWN = "coalesce(p.created_at < CAST(last_day(p.transaction_date) + 6 AS TIMESTAMP), false)"

CLOSE_RESTATEMENT_SQL = f"""
WITH m AS (
  SELECT {q.MONTH} AS fiscal_month,
         {q.sum_if(q.REVENUE + ' AND ' + _KNOWN)} AS revenue_at_close, {q.sum_if(q.REVENUE)} AS revenue_final,
         {q.sum_if(q.COGS + ' AND ' + _KNOWN)} AS cogs_at_close, {q.sum_if(q.COGS)} AS cogs_final,
         {q.sum_if(q.EXPENSE + ' AND ' + _KNOWN)} AS expenses_at_close, {q.sum_if(q.EXPENSE)} AS expenses_final
  FROM {q.CLASSIFIED} WHERE p.transaction_date IS NOT NULL GROUP BY 1)
SELECT *, revenue_at_close <> revenue_final OR cogs_at_close <> cogs_final
          OR expenses_at_close <> expenses_final AS restated FROM m
"""

LATE_POSTINGS_SQL = """
SELECT transaction_id, department_id, transaction_date, created_at,
       CAST(CAST(created_at AS DATE) - last_day(transaction_date) AS INTEGER) AS days_after_month_end
FROM postings
WHERE transaction_date IS NOT NULL AND created_at IS NOT NULL
  AND CAST(created_at AS DATE) - last_day(transaction_date) > 5
"""

POSSIBLE_DOUBLE_ENTRIES_SQL = """
WITH d AS (SELECT DISTINCT department_id, account_id, transaction_date, amount,
                  upper(trim(transaction_type)) AS side, description, transaction_id FROM postings
           WHERE transaction_date IS NOT NULL AND department_id IS NOT NULL AND account_id IS NOT NULL
             AND amount IS NOT NULL AND transaction_type IS NOT NULL)
SELECT department_id, account_id, transaction_date, amount, side, description,
       list_sort(list(transaction_id)) AS transaction_ids, CAST(count(*) AS INTEGER) AS entry_count
FROM d GROUP BY department_id, account_id, transaction_date, amount, side, description HAVING count(*) >= 2
"""

YTD_BUDGET_VARIANCE_SQL = f"""
WITH v AS ({_BUDGET_LINES}),
m AS (SELECT department_name, fiscal_year, fiscal_month, sum(actual) AS actual, sum(budget) AS budget
      FROM v GROUP BY 1, 2, 3),
y AS (SELECT *, sum(actual) OVER w AS ytd_actual, sum(budget) OVER w AS ytd_budget FROM m
      WINDOW w AS (PARTITION BY department_name, fiscal_year ORDER BY fiscal_month ROWS UNBOUNDED PRECEDING))
SELECT department_name, fiscal_year, fiscal_month, actual, budget, ytd_actual, ytd_budget,
       ytd_actual - ytd_budget AS ytd_variance, {q.pct('ytd_actual', 'ytd_budget', 1)} AS ytd_utilization_pct
FROM y
"""

DEPARTMENT_EXPENSE_GROWTH_SQL = f"""
WITH e AS (SELECT d.department_name, {_YEAR} AS fiscal_year, coalesce(sum(p.amount), 0) AS expenses
           FROM {q.CLASSIFIED} JOIN departments d ON p.department_id = d.department_id
           WHERE p.transaction_date IS NOT NULL AND {q.EXPENSE} GROUP BY 1, 2),
l AS (SELECT *, lag(expenses) OVER (PARTITION BY department_name ORDER BY fiscal_year) AS prior_year_expenses FROM e)
SELECT department_name, fiscal_year, expenses, prior_year_expenses,
       {q.pct('expenses - prior_year_expenses', 'prior_year_expenses')} AS growth_pct
FROM l
"""

INACTIVE_ACCOUNT_POSTINGS_SQL = """
SELECT p.account_id, a.account_code, CAST(year(p.transaction_date) AS INTEGER) AS fiscal_year,
       count(*) AS posting_count, coalesce(sum(p.amount), 0) AS amount_total
FROM postings p JOIN accounts a ON p.account_id = a.account_id
WHERE a.is_active = false
GROUP BY 1, 2, 3
"""
