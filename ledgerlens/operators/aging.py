"""Age of open balances: what is unpaid, and for how long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import CREDIT, DEBIT, classified
from ledgerlens.functions.money import typed, zero
from ledgerlens.model import Ledger

ASSET, LIABILITY = "ASSET", "LIABILITY"
# Columns of unpaid amounts with the first day of age that each takes.
AGE_BANDS = {"open_0_30": 0, "open_31_60": 31, "open_61_90": 61, "open_over_90": 91}


def open_balance_aging(ledger: Ledger, as_of: dt.date | None = None) -> DataFrame:
    """Unpaid items of asset and liability accounts by age, per department and account.

    Debits open items on asset accounts and credits settle them; on liability accounts it
    is the other way round, and a negative amount counts as positive on the other side.
    All settlements together pay off the oldest items first. So an item is unpaid as far
    as the running total of items exceeds the sum settled, and no item is matched with a
    settlement. What exceeds all items is ``unapplied``.

    ``as_of`` defaults to the latest posting date. Rows are summed by date first, so at most
    one row per day of an account is ever ordered.
    """
    as_of = as_of or ledger.postings.agg(F.max("transaction_date")).first()[0]
    rows = classified(ledger, None, "department_id", "transaction_date").where(
        F.col("category_type").isin(ASSET, LIABILITY)
        & F.col("side").isin(DEBIT, CREDIT)
        & F.col("department_id").isNotNull()
        & F.col("amount").isNotNull()
        & (F.col("transaction_date") <= F.lit(as_of).cast("date"))
    )
    opening_side = (F.col("category_type") == ASSET) == (F.col("side") == DEBIT)
    opens = opening_side == (F.col("amount") >= 0)
    size = F.abs("amount")
    keys = ["department_id", "account_id", "category_type"]
    days = rows.groupBy(*keys, "transaction_date").agg(
        F.coalesce(F.sum(F.when(opens, size)), zero()).alias("items"),
        F.coalesce(F.sum(F.when(~opens, size)), zero()).alias("settled"),
    )
    account = Window.partitionBy(*keys)
    days = days.withColumns(
        {
            "items_so_far": F.sum("items").over(account.orderBy("transaction_date")),
            "settled_in_all": F.sum("settled").over(account),
            "age": F.datediff(F.lit(as_of).cast("date"), "transaction_date"),
        }
    )
    unpaid = F.greatest(F.least(F.col("items"), F.col("items_so_far") - F.col("settled_in_all")), zero())
    bands, ends = list(AGE_BANDS), [*list(AGE_BANDS.values())[1:], None]
    in_band = {
        name: (F.col("age") >= AGE_BANDS[name]) & (F.lit(True) if end is None else F.col("age") < end)
        for name, end in zip(bands, ends, strict=True)
    }
    out = days.groupBy(*keys).agg(
        *[F.sum(F.when(in_band[name], unpaid).otherwise(zero())).alias(name) for name in bands],
        F.greatest(F.max("settled_in_all") - F.sum("items"), zero()).alias("unapplied"),
    )
    money = ", ".join(f"{name} decimal(25,2)" for name in [*bands, "unapplied"])
    return typed(out, f"department_id bigint, account_id bigint, category_type string, {money}")


OPEN_BALANCE_AGING_SQL = """
WITH latest AS (SELECT max(transaction_date) AS as_of FROM postings),
r AS (
  SELECT p.department_id, p.account_id, c.category_type, p.transaction_date AS day, abs(p.amount) AS size,
         ((c.category_type = 'ASSET') = (upper(trim(p.transaction_type)) = 'DEBIT')) = (p.amount >= 0) AS opens
  FROM postings p JOIN accounts a USING (account_id) JOIN transaction_categories c USING (category_id)
  WHERE c.category_type IN ('ASSET', 'LIABILITY') AND upper(trim(p.transaction_type)) IN ('DEBIT', 'CREDIT')
    AND p.department_id IS NOT NULL AND p.amount IS NOT NULL AND p.transaction_date IS NOT NULL),
s AS (
  SELECT *, coalesce(sum(size) FILTER (opens) OVER (PARTITION BY department_id, account_id ORDER BY day, size
                                                    ROWS UNBOUNDED PRECEDING), 0) AS so_far,
         coalesce(sum(size) FILTER (NOT opens) OVER (PARTITION BY department_id, account_id), 0) AS settled,
         coalesce(sum(size) FILTER (opens) OVER (PARTITION BY department_id, account_id), 0) AS items
  FROM r),
u AS (
  SELECT *, CASE WHEN opens THEN greatest(least(size, so_far - settled), 0) ELSE 0 END AS unpaid,
         date_diff('day', day, (SELECT as_of FROM latest)) AS age
  FROM s)
SELECT department_id, account_id, category_type,
       sum(CASE WHEN age <= 30 THEN unpaid ELSE 0 END) AS open_0_30,
       sum(CASE WHEN age BETWEEN 31 AND 60 THEN unpaid ELSE 0 END) AS open_31_60,
       sum(CASE WHEN age BETWEEN 61 AND 90 THEN unpaid ELSE 0 END) AS open_61_90,
       sum(CASE WHEN age > 90 THEN unpaid ELSE 0 END) AS open_over_90,
       greatest(max(settled) - max(items), 0) AS unapplied
FROM u GROUP BY ALL
"""
