"""Export jobs: report sheets per period, dashboard and KPI datasets, the stored
monthly summary and the violations table.

Datasets that must stay readable while they are replaced are published as versions:
a run writes a new version folder and then a marker naming it; readers take the
newest marked version, so a failed run leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import CREDIT, DEBIT, side
from ledgerlens.functions.money import month_key, zero
from ledgerlens.model import Ledger
from ledgerlens.operators import dashboard, kpis, quality, reports
from ledgerlens.session import materialize


def _manifest(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# --- Versioned datasets ---------------------------------------------------------------


def publish(df: DataFrame, target: str, dataset: str) -> int:
    """Write ``df`` as a new version of ``dataset`` under ``target``; return its row count."""
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = f"{target}/{dataset}/versions/{version}"
    df.write.mode("errorifexists").parquet(folder)
    count = df.sparkSession.read.parquet(folder).count()
    marker = df.sparkSession.createDataFrame([(version, count)], "version string, row_count bigint")
    marker.coalesce(1).write.mode("errorifexists").json(f"{target}/{dataset}/_current/{version}")
    return count


def read_published(spark: SparkSession, target: str, dataset: str) -> DataFrame:
    """The newest committed version of ``dataset``."""
    marks = spark.read.schema("version string, row_count bigint").option("recursiveFileLookup", "true").json(
        f"{target}/{dataset}/_current"
    )
    latest = marks.agg(F.max("version").alias("v")).collect()[0]["v"]
    if latest is None:
        raise FileNotFoundError(f"no committed version of {dataset} under {target}")
    return spark.read.parquet(f"{target}/{dataset}/versions/{latest}")


def publish_all(spark: SparkSession, target: str, datasets: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    rows = [(name, publish(df, target, name)) for name, df in datasets]
    return _manifest(spark, rows, "dataset string, row_count bigint")


def with_monthly_totals(ledger: Ledger) -> Ledger:
    """``ledger`` with its postings summed by month, department, account and side.

    Datasets made of sums by month or year come out the same, so a job that writes
    several of them reads the postings once. Counts of postings do not.
    """
    totals = ledger.postings.groupBy(
        F.trunc("transaction_date", "month").alias("transaction_date"),
        "department_id",
        "account_id",
        side().alias("transaction_type"),
    ).agg(F.sum("amount").alias("amount"))
    return ledger.replace(postings=materialize(totals, "monthly_totals"))


KPI_SUITE: dict[str, Callable[[Ledger], DataFrame]] = {
    "monthly_summary": kpis.monthly_summary,
    "gross_margin": kpis.gross_margin,
    "mom_growth": kpis.mom_growth,
    "budget_variance": kpis.budget_variance,
    "yoy_growth": kpis.yoy_growth,
    "expense_ratio_rank": kpis.expense_ratio_rank,
}

DASHBOARD: dict[str, Callable[[Ledger], DataFrame]] = {
    "headline_totals": dashboard.headline_totals,
    "ledger_coverage": dashboard.ledger_coverage,
    "monthly_trend": dashboard.monthly_trend,
    "net_profit_trend": dashboard.net_profit_trend,
    "department_spend": dashboard.department_spend,
    "annual_revenue_cards": dashboard.annual_revenue_cards,
    "budget_scorecard": dashboard.budget_scorecard,
}


def kpi_suite_export(ledger: Ledger, target: str) -> DataFrame:
    """Write the six KPI results, each as a new version of its own dataset."""
    totals = with_monthly_totals(ledger)
    return publish_all(totals.postings.sparkSession, target, ((name, fn(totals)) for name, fn in KPI_SUITE.items()))


def dashboard_refresh(ledger: Ledger, target: str) -> DataFrame:
    """Recompute and publish the seven dashboard datasets."""
    totals = with_monthly_totals(ledger)
    # Coverage counts single postings.
    sources = {"ledger_coverage": ledger}
    datasets = ((name, fn(sources.get(name, totals))) for name, fn in DASHBOARD.items())
    return publish_all(ledger.postings.sparkSession, target, datasets)


# --- Report workbook -------------------------------------------------------------------

def _sheet_folder(target: str, sheet: str, period: str) -> str:
    return f"{target}/{sheet.lower().replace(' ', '_')}/period={period}"


def report_datasets(ledger: Ledger, year: int) -> dict[str, DataFrame]:
    return {
        "Monthly Revenue": reports.report_monthly_revenue(ledger),
        "Gross Margin": reports.report_gross_margin(ledger),
        "Budget vs Actual": reports.report_budget_vs_actual(ledger, year),
    }


def read_report(spark: SparkSession, target: str, sheet: str, period: str, schema) -> DataFrame:
    """Read one exported sheet back with its typed schema (decimals parse exactly)."""
    return spark.read.schema(schema).option("header", "true").csv(_sheet_folder(target, sheet, period))


def kpi_workbook_export(ledger: Ledger, target: str, period: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Write the three report sheets as CSV with a header under ``<sheet>/period=<period>``.

    A rerun for the same period overwrites only that period's folders. Returns one
    manifest row per sheet with the number of rows read back.
    """
    spark = ledger.postings.sparkSession
    rows = []
    for sheet, df in report_datasets(with_monthly_totals(ledger), year).items():
        (
            df.coalesce(1)
            .write.mode("overwrite")
            .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(_sheet_folder(target, sheet, period))
        )
        rows.append((sheet, period, read_report(spark, target, sheet, period, df.schema).count()))
    return _manifest(spark, rows, "dataset string, period string, row_count bigint")


# --- Stored monthly summary -------------------------------------------------------------

def summary_rows(postings: DataFrame) -> DataFrame:
    """Sums and counts by month, department, account and side (DEBIT or CREDIT)."""
    p = postings.where(F.col("transaction_date").isNotNull()).withColumn("side", side()).where(
        F.col("side").isin(DEBIT, CREDIT)
    )
    mi = F.year("transaction_date") * 12 + F.month("transaction_date") - 1
    return p.groupBy(month_key(mi).alias("fiscal_month"), "department_id", "account_id", "side").agg(
        F.coalesce(F.sum("amount"), zero()).alias("amount_total"), F.count(F.lit(1)).alias("posting_count")
    )


def _tombstones(spark: SparkSession, months: list[str]) -> DataFrame:
    """One marker row per month: refreshing a month whose groups all vanished still
    replaces its stored partition. Readers drop the markers (side is NULL)."""
    return spark.createDataFrame([(m,) for m in months], "fiscal_month string").select(
        "fiscal_month",
        F.lit(None).cast("bigint").alias("department_id"),
        F.lit(None).cast("bigint").alias("account_id"),
        F.lit(None).cast("string").alias("side"),
        zero().cast("decimal(25,2)").alias("amount_total"),
        F.lit(0).cast("bigint").alias("posting_count"),
    )


def _month_bounds(months: list[str]):
    cond = F.lit(False)
    for m in months:
        first = dt.date.fromisoformat(f"{m}-01")
        nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
        cond = cond | ((F.col("transaction_date") >= F.lit(first)) & (F.col("transaction_date") < F.lit(nxt)))
    return cond


def summary_refresh(postings: DataFrame, target: str, months: list[str] | None = None) -> None:
    """Build (``months`` None) or refresh the stored summary, partitioned by month.

    A full build replaces everything stored, so months that have vanished go too. A
    refresh replaces only the listed months' partitions (dynamic partition overwrite);
    each listed month also gets a marker row, so a month with no postings left is
    replaced by an empty partition. The postings filter is a date range per month,
    which reaches the Parquet scan. A stopped run leaves the previous partitions, and
    a rerun writes the same content.
    """
    spark = postings.sparkSession
    rows = summary_rows(postings if months is None else postings.where(_month_bounds(months)))
    if months:
        rows = rows.unionByName(_tombstones(spark, months))
    (
        rows.repartition("fiscal_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if months is None else "dynamic")
        .partitionBy("fiscal_month")
        .parquet(target)
    )


def read_summary(spark: SparkSession, target: str) -> DataFrame:
    schema = (
        "department_id bigint, account_id bigint, side string, amount_total decimal(25,2), "
        "posting_count bigint, fiscal_month string"
    )
    return spark.read.schema(schema).parquet(target).where(F.col("side").isNotNull()).select(
        "fiscal_month", "department_id", "account_id", "side", "amount_total", "posting_count"
    )


# --- Violations table --------------------------------------------------------------------


def ledger_validation(ledger: Ledger, target: str) -> DataFrame:
    """Run every ledger check in one job and write the violations, replacing the
    previous run's table. Returns the table read back."""
    spark = ledger.postings.sparkSession
    quality.violations(ledger).write.mode("overwrite").parquet(target)
    return spark.read.schema("check string, table_name string, rule string, row_key string").parquet(target)


SUMMARY_REFRESH_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS fiscal_month, department_id, account_id,
       upper(trim(transaction_type)) AS side, coalesce(sum(amount), 0) AS amount_total, count(*) AS posting_count
FROM postings
WHERE transaction_date IS NOT NULL AND upper(trim(transaction_type)) IN ('DEBIT', 'CREDIT')
GROUP BY 1, 2, 3, 4
"""
