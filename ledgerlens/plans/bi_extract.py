"""One wide table of the whole ledger for dashboards and pivot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import is_cogs, is_expense, is_revenue, side
from ledgerlens.functions.money import month_index, month_key, typed
from ledgerlens.model import Ledger
from ledgerlens.plans.exports import publish, read_published

DATASET = "bi_ledger_extract"


def extract_rows(ledger: Ledger) -> DataFrame:
    """Every posting with its names, calendar fields and the measure it counts towards.

    Nothing is dropped: what is unknown or missing is NULL. Summing ``amount`` by month and
    ``measure`` gives the monthly summary.
    """
    departments = ledger.dim("departments").select("department_id", "department_name", "cost_center")
    accounts = ledger.dim("accounts").select("account_id", "account_code", "account_name", "category_id")
    categories = ledger.dim("categories").select("category_id", "category_name", "category_type")
    day = F.col("transaction_date")
    rows = (
        ledger.postings.join(departments, "department_id", "left")
        .join(accounts, "account_id", "left")
        .join(categories, "category_id", "left")
        .withColumn("side", side())
        .withColumns({"fiscal_year": F.year(day), "fiscal_quarter": F.quarter(day)})
        .withColumn("fiscal_month", F.when(day.isNotNull(), month_key(month_index(day))))
    )
    measure = F.when(is_revenue(), "revenue").when(is_cogs(), "cogs").when(is_expense(), "expenses")
    return typed(
        rows.withColumn("measure", measure),
        "transaction_id bigint, transaction_date date, fiscal_year int, fiscal_quarter int, fiscal_month string, "
        "department_name string, cost_center string, account_code string, account_name string, "
        "category_name string, category_type string, measure string, amount decimal(15,2)",
    )


def bi_ledger_extract(ledger: Ledger, target: str) -> DataFrame:
    """Publish the extract under ``target`` in place of the earlier one; returns it read back."""
    publish(extract_rows(ledger), target, DATASET)
    return read_published(ledger.postings.sparkSession, target, DATASET)


BI_LEDGER_EXTRACT_SQL = """
SELECT p.transaction_id, p.transaction_date, year(p.transaction_date) AS fiscal_year, quarter(p.transaction_date) AS fiscal_quarter,
       strftime(p.transaction_date, '%Y-%m') AS fiscal_month, d.department_name, d.cost_center, a.account_code, a.account_name,
       c.category_name, c.category_type,
       CASE WHEN c.category_type = 'REVENUE' AND upper(trim(p.transaction_type)) = 'CREDIT' THEN 'revenue'
            WHEN c.category_type = 'COGS' AND upper(trim(p.transaction_type)) = 'DEBIT' THEN 'cogs'
            WHEN c.category_type = 'EXPENSE' AND upper(trim(p.transaction_type)) = 'DEBIT' THEN 'expenses' END AS measure,
       p.amount
FROM postings p LEFT JOIN departments d USING (department_id) LEFT JOIN accounts a USING (account_id)
LEFT JOIN transaction_categories c USING (category_id)
"""
