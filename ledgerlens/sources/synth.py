"""Synthetic ledgers of any size, generated on the executors.

Every value is a pure function of the row number, a seed and a salt (a 64-bit hash
mapped to ``[0, 1)``), so the same parameters give the same rows however the job is
partitioned, and no row is built on the driver. Dimension choices are made by
joining a drawn index to a numbered copy of the (size-checked) dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import COGS, CREDIT, DEBIT, EXPENSE, REVENUE
from ledgerlens.model import Ledger

# Amount ranges per kind of posting, in currency units (both ends possible).
AMOUNT_RANGES = {REVENUE: (500, 25000), EXPENSE: (200, 8000), COGS: (300, 10000)}
DEFAULT_WEIGHTS = {REVENUE: 0.4, EXPENSE: 0.6, COGS: 0.0}
BUDGET_RANGE = (3000, 15000)
ACCOUNT_GROUPS = 32
_SCALE = 1 << 53


def draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """A uniform number in ``[0, 1)`` determined by ``seed``, ``salt`` and ``keys``."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / float(_SCALE)


def draw_int(u: Column, n: Column | int) -> Column:
    """Uniform integer in ``[0, n)`` from a uniform draw."""
    return F.floor(u * n).cast("bigint")


def _money(u: Column, lo: int, hi: int) -> Column:
    cents = F.lit(lo * 100) + draw_int(u, (hi - lo) * 100 + 1)
    return (cents.cast("decimal(15,0)") / 100).cast("decimal(15,2)")


def _numbered(df: DataFrame, part: str | None, order: str) -> DataFrame:
    w = Window.orderBy(order) if part is None else Window.partitionBy(part).orderBy(order)
    return df.withColumn("idx", F.row_number().over(w) - 1)


def synth_postings(ledger: Ledger, n: int, start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2024, 12, 31),
                   seed: int = 42, weights: dict[str, float] | None = None, first_id: int = 1) -> DataFrame:
    """``n`` postings with the seeder's mix: revenue CREDITs, expense and COGS DEBITs.

    Dates are uniform in ``[start, end]``, departments uniform over the departments
    table, accounts uniform over the accounts of the drawn kind's category type.
    """
    spark: SparkSession = ledger.postings.sparkSession
    w = {**DEFAULT_WEIGHTS, **(weights or {})}
    days = (end - start).days + 1
    rid = F.col("id")
    base = spark.range(0, n).withColumn("u_kind", draw(seed, "kind", rid))
    kind = (
        F.when(F.col("u_kind") < w[REVENUE], F.lit(REVENUE))
        .when(F.col("u_kind") < w[REVENUE] + w[EXPENSE], F.lit(EXPENSE))
        .otherwise(F.lit(COGS))
    )
    bounded = all(ledger.bounded("departments", "accounts", "categories").values())
    small = F.broadcast if bounded else lambda df: df
    depts = _numbered(ledger.dim("departments").select("department_id"), None, "department_id")
    n_depts = depts.count()
    accts = ledger.dim("accounts").select("account_id", "category_id", "account_name").join(
        ledger.dim("categories").select("category_id", "category_type"), "category_id"
    )
    accts = accts.where(F.col("category_type").isin(REVENUE, EXPENSE, COGS))
    accts = _numbered(accts, "category_type", "account_id").withColumn(
        "n_kind", F.count(F.lit(1)).over(Window.partitionBy("category_type"))
    )
    counts = accts.select("category_type", "n_kind").distinct().withColumnRenamed("category_type", "kind")
    rows = base.withColumn("kind", kind).join(F.broadcast(counts), "kind", "inner")
    rows = rows.withColumn("dept_idx", draw_int(draw(seed, "department", rid), n_depts)).withColumn(
        "acct_idx", draw_int(draw(seed, "account", rid), F.col("n_kind"))
    )
    rows = rows.join(small(depts.withColumnRenamed("idx", "dept_idx")), "dept_idx", "inner")
    pick = accts.select(F.col("category_type").alias("kind"), F.col("idx").alias("acct_idx"), "account_id", "account_name")
    rows = rows.join(small(pick), ["kind", "acct_idx"], "inner")
    amount = F.lit(None).cast("decimal(15,2)")
    for k, (lo, hi) in AMOUNT_RANGES.items():
        amount = F.when(F.col("kind") == k, _money(draw(seed, "amount", rid), lo, hi)).otherwise(amount)
    return rows.select(
        (rid + first_id).alias("transaction_id"),
        F.date_add(F.lit(start), draw_int(draw(seed, "date", rid), days).cast("int")).alias("transaction_date"),
        "department_id",
        "account_id",
        F.concat(F.col("account_name"), F.lit(" #"), (rid + first_id).cast("string")).alias("description"),
        amount.alias("amount"),
        F.when(F.col("kind") == REVENUE, F.lit(CREDIT)).otherwise(F.lit(DEBIT)).alias("transaction_type"),
        F.concat(F.lit("REF-"), (F.lit(10000) + draw_int(draw(seed, "reference", rid), 90000)).cast("string")).alias(
            "reference_number"
        ),
    )


def synth_budgets(ledger: Ledger, year: int = 2024, seed: int = 42) -> DataFrame:
    """One budget per department, EXPENSE-type account and month of ``year``.

    Every department meets every account, which is exactly the result. Accounts are dealt
    into groups and each department is paired with each group, so the product is formed in
    as many places as there are groups and no table is gathered in one of them.
    """
    accts = ledger.dim("accounts").select("account_id", "category_id").join(
        ledger.dim("categories").select("category_id", "category_type"), "category_id"
    )
    group = F.pmod(F.xxhash64("account_id"), F.lit(ACCOUNT_GROUPS))
    dealt = accts.where(F.col("category_type") == EXPENSE).select("account_id", group.alias("account_group"))
    groups = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(ACCOUNT_GROUPS - 1).cast("bigint")))
    depts = ledger.dim("departments").select("department_id", groups.alias("account_group"))
    rows = depts.join(dealt, "account_group").select(
        "department_id",
        "account_id",
        F.lit(year).alias("fiscal_year"),
    ).withColumn("fiscal_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    u = draw(seed, "budget", "department_id", "account_id", "fiscal_year", "fiscal_month")
    return rows.withColumn("budget_amount", _money(u, *BUDGET_RANGE)).select(
        "department_id", "account_id", F.col("fiscal_year").cast("int"), F.col("fiscal_month").cast("int"),
        "budget_amount"
    )
