"""Budgets change: each posting against the budget that was in force when it was loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import DEBIT, side
from ledgerlens.functions.money import local_time, typed

LINE = ["department_id", "account_id", "fiscal_year", "fiscal_month"]
# Before every load time.
START = dt.datetime(1, 1, 1)


def budget_periods(budgets: DataFrame, submissions: DataFrame) -> DataFrame:
    """The versions of every budget line with the time from and until which each holds.

    A version holds until the next one of its line. A submission follows a stored budget of
    the same time, and among equals the larger id is last. Each line begins with a period
    without a budget, so that every posting of a line falls into exactly one period.
    """
    nothing = F.lit(None)
    stored = budgets.select(*LINE, "budget_amount", F.col("created_at").alias("since"), nothing.cast("bigint").alias("submission_id"), F.lit(1).alias("kind"), F.col("budget_id").alias("id"))
    sent = submissions.where("budget_amount IS NOT NULL").select(
        *LINE, "budget_amount", F.col("submitted_at").alias("since"), "submission_id", F.lit(2).alias("kind"), F.col("submission_id").alias("id")
    )
    versions = stored.unionByName(sent)
    before = versions.select(*LINE).distinct()
    before = before.select("*", *[nothing.cast(versions.schema[c].dataType).alias(c) for c in ("budget_amount", "since", "submission_id")], F.lit(0).alias("kind"), nothing.cast("bigint").alias("id"))
    versions = versions.unionByName(before).withColumn("from", F.coalesce("since", local_time(START)))
    following = F.lead("from").over(Window.partitionBy(*LINE).orderBy("from", "kind", "id"))
    # Versions replaced at the time they came are never in force.
    return versions.withColumn("until", following).where("until IS NULL OR until > `from`").drop("kind", "id")


def budget_in_force(postings: DataFrame, budgets: DataFrame, submissions: DataFrame) -> DataFrame:
    """Every debit posting of a budgeted line with the budget in force at its load time.

    A posting without a load time takes the latest version. Later versions never change the
    result of earlier postings. Each posting meets its line's few periods by an equality
    join, so the postings of one very large line need no order among themselves.
    """
    debits = postings.where(side() == DEBIT).select(
        "transaction_id",
        "department_id",
        "account_id",
        F.year("transaction_date").alias("fiscal_year"),
        F.month("transaction_date").alias("fiscal_month"),
        "amount",
        F.col("created_at").alias("loaded"),
    )
    at = F.col("loaded")
    holds = F.when(at.isNull(), F.col("until").isNull()).otherwise((F.col("from") <= at) & (F.col("until").isNull() | (at < F.col("until"))))
    found = debits.join(budget_periods(budgets, submissions), LINE).where(holds).withColumnRenamed("since", "in_force_since")
    return typed(
        found,
        "transaction_id bigint, department_id bigint, account_id bigint, fiscal_year int, fiscal_month int, "
        "amount decimal(15,2), budget_amount decimal(15,2), in_force_since timestamp_ntz, submission_id bigint",
    )


BUDGET_IN_FORCE_SQL = """
WITH v AS (
  SELECT department_id, account_id, fiscal_year, fiscal_month, budget_amount, created_at AS since, NULL AS submission_id,
         1 AS kind, budget_id AS id FROM budgets
  UNION ALL
  SELECT department_id, account_id, fiscal_year, fiscal_month, budget_amount, submitted_at, submission_id, 2, submission_id
  FROM budget_submissions WHERE budget_amount IS NOT NULL),
p AS (
  SELECT row_number() OVER () AS n, * FROM postings WHERE upper(trim(transaction_type)) = 'DEBIT'),
m AS (
  SELECT p.n, p.transaction_id, p.department_id, p.account_id, v.fiscal_year, v.fiscal_month, p.amount, v.budget_amount,
         v.since, v.submission_id, v.since IS NULL OR p.created_at IS NULL OR v.since <= p.created_at AS known,
         row_number() OVER (PARTITION BY p.n ORDER BY
           v.since IS NULL OR p.created_at IS NULL OR v.since <= p.created_at DESC, v.since DESC NULLS LAST, v.kind DESC, v.id DESC) AS nth
  FROM p JOIN v ON v.department_id = p.department_id AND v.account_id = p.account_id
    AND v.fiscal_year = year(p.transaction_date) AND v.fiscal_month = month(p.transaction_date))
SELECT transaction_id, department_id, account_id, fiscal_year, fiscal_month, amount,
       CASE WHEN known THEN budget_amount END, CASE WHEN known THEN since END, CASE WHEN known THEN submission_id END
FROM m WHERE nth = 1
"""
