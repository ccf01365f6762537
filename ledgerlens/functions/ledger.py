"""Shared ledger vocabulary: posting sides, classified postings and the three measures.

*Classified postings* are postings inner-joined to accounts and their categories;
a posting whose account or category is unknown drops out. The three measures are

* revenue  – sum of ``amount`` over REVENUE-type CREDIT postings,
* cogs     – sum over COGS-type DEBIT postings,
* expenses – sum over EXPENSE-type DEBIT postings.

Contra postings (a DEBIT to revenue, a CREDIT to an expense) are ignored, not netted.
The side is ``transaction_type`` with surrounding blanks removed and case ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import zero, month_index
from ledgerlens.model import Ledger

REVENUE, COGS, EXPENSE = "REVENUE", "COGS", "EXPENSE"
DEBIT, CREDIT = "DEBIT", "CREDIT"


def side(col: Column | str = "transaction_type") -> Column:
    """Normalised posting side: trimmed and upper-cased ``transaction_type``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def typed_accounts(ledger: Ledger) -> DataFrame:
    """``account_id -> category_type`` for accounts whose category exists (small)."""
    accounts = ledger.dim("accounts").select("account_id", "category_id")
    categories = ledger.dim("categories").select("category_id", "category_type")
    joined = accounts.join(categories, "category_id", "inner").select("account_id", "category_type")
    small = all(ledger.bounded("accounts", "categories").values())
    return F.broadcast(joined) if small else joined


def classified(ledger: Ledger, postings: DataFrame | None = None, *columns: str) -> DataFrame:
    """Postings joined to their account's category type, with a normalised ``side``.

    Only ``columns`` of the postings (plus ``amount``, ``transaction_type`` and
    ``account_id``) are read, so the scan is pruned to what the caller needs.
    """
    p = ledger.postings if postings is None else postings
    keep = list(dict.fromkeys(["account_id", "amount", "transaction_type", *columns]))
    return (
        p.select(*keep)
        .join(typed_accounts(ledger), "account_id", "inner")
        .withColumn("side", side())
    )


def is_revenue() -> Column:
    return (F.col("category_type") == REVENUE) & (F.col("side") == CREDIT)


def is_cogs() -> Column:
    return (F.col("category_type") == COGS) & (F.col("side") == DEBIT)


def is_expense() -> Column:
    return (F.col("category_type") == EXPENSE) & (F.col("side") == DEBIT)


def sum_if(cond: Column, amount: str = "amount") -> Column:
    """Conditional sum of an amount; 0 when no row matches."""
    return F.coalesce(F.sum(F.when(cond, F.col(amount))), zero())


def measure_aggs() -> list[Column]:
    """The three measures as aggregate expressions, computed in one pass."""
    return [
        sum_if(is_revenue()).alias("revenue"),
        sum_if(is_cogs()).alias("cogs"),
        sum_if(is_expense()).alias("expenses"),
    ]


def with_month(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Add the integer month key ``mi`` (rows with a NULL date are dropped)."""
    return df.where(F.col(date_col).isNotNull()).withColumn("mi", month_index(F.col(date_col)))


def monthly_measures(ledger: Ledger, postings: DataFrame | None = None) -> DataFrame:
    """One row per month with any classified posting: ``mi, revenue, cogs, expenses``.

    Grouping is on an integer month key; partial aggregation runs before the shuffle,
    so the shuffle carries at most one row per month per task.
    """
    rows = with_month(classified(ledger, postings, "transaction_date"))
    return rows.groupBy("mi").agg(*measure_aggs())


def revenue_rows(ledger: Ledger, *columns: str) -> DataFrame:
    """Classified REVENUE-type CREDIT postings (any date)."""
    return classified(ledger, None, *columns).where(is_revenue())


def monthly_revenue(ledger: Ledger) -> DataFrame:
    """One row per month with a revenue posting: ``mi, revenue`` (NULL if all amounts are)."""
    rows = with_month(revenue_rows(ledger, "transaction_date"))
    return rows.groupBy("mi").agg(F.sum("amount").alias("revenue"))
