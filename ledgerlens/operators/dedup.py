"""Posting deduplication: one row per transaction id, the earliest load winning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import POSTING_COLUMNS, Ledger


def load_order() -> Column:
    """Order of loads of one id: earliest ``created_at`` first, a NULL load time last."""
    return F.struct(F.col("created_at").isNull().alias("unknown"), F.col("created_at").alias("at"))


def first_load(postings: DataFrame, key: str = "transaction_id", partitions: int | None = None) -> DataFrame:
    """Keep, per ``key``, the copy with the smallest ``created_at`` (NULL counts as latest).

    Rows are brought together by key before they are grouped, so they are sorted only
    once. Few rows are copies, so little would be saved by grouping before the shuffle.
    With ``partitions``, the result has that many, ready for a table with as many buckets.
    """
    cols = [c for c in postings.columns if c != key]
    best = F.min_by(F.struct(*cols), load_order()).alias("row")
    together = postings.repartition(partitions, key) if partitions else postings.repartition(key)
    return together.groupBy(key).agg(best).select(key, *[F.col(f"row.{c}").alias(c) for c in cols])


def posting_dedup(ledger: Ledger) -> DataFrame:
    """One row per transaction id: exact copies and reloads dropped, earliest load kept."""
    return first_load(ledger.postings).select(*POSTING_COLUMNS)


POSTING_DEDUP_SQL = """
SELECT transaction_id, transaction_date, department_id, account_id, description, amount, transaction_type,
       reference_number, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY created_at IS NULL, created_at) AS rn FROM postings)
WHERE rn = 1
"""
