"""The month-end job: everything that arrived goes into the ledger, then the reports are renewed.

Every step looks at what earlier runs have committed and does only the rest. A run that
stops anywhere is continued by running the job again, and a finished run changes nothing
when repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import classified, measure_aggs, with_month
from ledgerlens.functions.money import month_key, pct, typed, zero
from ledgerlens.model import Ledger
from ledgerlens.operators.dedup import posting_dedup
from ledgerlens.plans.exports import kpi_workbook_export
from ledgerlens.plans.loads import LedgerStore, budget_submission_merge, feed_ingest


def without_resent_files(lines: DataFrame) -> DataFrame:
    """``lines`` without files that equal, line by line, a file with a smaller name.

    A file is known by the number of its lines and two sums of hashes that cover each line
    and its place, so no file is ever gathered or sorted.
    """
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), "line_number", "line").cast("decimal(38,0)"))
    files = lines.groupBy("file_name").agg(F.struct(F.count(F.lit(1)), total(1), total(2)).alias("content"))
    first = files.groupBy("content").agg(F.min("file_name").alias("file_name"))
    return lines.join(first.select("file_name"), "file_name", "left_semi")


def monthly_overview(ledger: Ledger) -> DataFrame:
    """Postings, measures, margin and budget of every month with any of them."""
    postings = with_month(classified(ledger, None, "transaction_date")).groupBy("mi").agg(F.count(F.lit(1)).alias("posting_count"), *measure_aggs())
    month = F.col("fiscal_year") * 12 + F.col("fiscal_month") - 1
    budgets = ledger.budgets.where("fiscal_month BETWEEN 1 AND 12").groupBy(month.alias("mi")).agg(F.sum("budget_amount").alias("budget_total"))
    filled = {c: F.coalesce(c, zero()) for c in ("revenue", "cogs", "expenses", "budget_total")}
    months = postings.join(budgets, "mi", "full").withColumns({**filled, "posting_count": F.coalesce("posting_count", F.lit(0))})
    out = months.select(
        month_key(F.col("mi")).alias("fiscal_month"),
        "posting_count",
        F.col("revenue").alias("total_revenue"),
        F.col("cogs").alias("total_cogs"),
        F.col("expenses").alias("total_expenses"),
        pct(F.col("revenue") - F.col("cogs"), F.col("revenue")).alias("gross_margin_pct"),
        "budget_total",
    )
    return typed(
        out,
        "fiscal_month string, posting_count bigint, total_revenue decimal(25,2), total_cogs decimal(25,2), "
        "total_expenses decimal(25,2), gross_margin_pct decimal(38,2), budget_total decimal(25,2)",
    )


def month_end_run(
    store: LedgerStore, ledger: Ledger, lines: DataFrame, submissions: DataFrame, load_time: dt.datetime, reports: str, year: int
) -> DataFrame:
    """Bring new export files and budget submissions into ``store`` and renew the reports.

    1. The ledger starts with the deduplicated postings of ``ledger``.
    2. Export lines of files that are not resent are checked and loaded, rejects quarantined.
    3. Budget submissions are checked and added where their line is new.
    4. The report sheets of ``year`` are written to the folder ``reports``.

    Returns the monthly overview of the new ledger. ``lines`` holds all files received so
    far; those loaded by earlier runs are passed over.
    """
    if not store.holds("postings"):
        store.commit({"postings": posting_dedup(ledger)})
    feed_ingest(store, without_resent_files(lines), ledger, load_time)
    budget_submission_merge(store, submissions, ledger, load_time)
    current = ledger.replace(postings=store.table("postings"), budgets=store.table("budgets"))
    kpi_workbook_export(current, reports, f"{year}-12", year)
    return monthly_overview(current)
