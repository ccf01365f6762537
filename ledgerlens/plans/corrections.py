"""Corrections to a stored ledger, with its monthly summary kept up to date from the changes.

The ledger is kept as signed rows: an addition is a row with sign 1, a removal the same row
with sign -1, and a correction is both. What a posting looks like now is what its signs leave
over. The summary is additive, so the signed rows of a load, summed by group, are all that it
needs; it is never built again. Both are committed by one load, so they always agree.

The signed rows are stored in buckets of ``transaction_id``. Changes are sent to the buckets
of their ids, and the stored ledger is read where it lies instead of being shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerlens.functions.ledger import CREDIT, DEBIT, side
from ledgerlens.functions.money import month_index, month_key, typed, zero
from ledgerlens.model import POSTING_COLUMNS, SCHEMAS
from ledgerlens.plans.loads import LedgerStore

SIGNED = "signed_postings"
BUCKETS = 200
TOTALS = "summary_changes"
GROUP = ["fiscal_month", "department_id", "account_id", "side"]
SIGNED_SCHEMA = StructType([*SCHEMAS["postings"].fields, StructField("sign", IntegerType())])
TOTALS_SCHEMA = (
    "fiscal_month string, department_id bigint, account_id bigint, side string, amount_total decimal(25,2), posting_count bigint"
)


def _signed_table(store: LedgerStore) -> str:
    """The name of the table of signed rows, one partition per load; buckets are known to the catalog only."""
    name = f"{SIGNED}_{uuid.uuid5(uuid.NAMESPACE_URL, store.root).hex}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SIGNED_SCHEMA)
    folder = f"{store.root}/{SIGNED}".replace("\\", "\\\\").replace("'", "\\'")
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, load_id string) USING parquet PARTITIONED BY (load_id) "
        f"CLUSTERED BY (transaction_id) INTO {BUCKETS} BUCKETS LOCATION '{folder}'"
    )
    return name


def current_postings(store: LedgerStore, ids: DataFrame | None = None) -> DataFrame:
    """The postings as they are now: all, or those with a ``transaction_id`` in ``ids``."""
    loads = [load_id for load_id, tables in store.committed().items() if SIGNED in tables]
    table = _signed_table(store)
    if loads:
        # Other sessions may have written some of them.
        store.spark.catalog.recoverPartitions(table)
    rows = store.spark.table(table).where(F.col("load_id").isin(loads or ["none"]))
    if ids is not None and loads:
        rows = rows.join(ids.select("transaction_id"), "transaction_id", "left_semi")
    return rows.groupBy(*POSTING_COLUMNS).agg(F.sum("sign").alias("left")).where("left > 0").drop("left")


def summary_changes(signed: DataFrame) -> DataFrame:
    """What signed rows add to the sums and counts of each group."""
    rows = signed.withColumn("side", side()).where(F.col("transaction_date").isNotNull() & F.col("side").isin(DEBIT, CREDIT))
    month = month_key(month_index(F.col("transaction_date")))
    totals = rows.groupBy(month.alias("fiscal_month"), *GROUP[1:]).agg(
        F.coalesce(F.sum(F.col("amount") * F.col("sign")), zero()).alias("amount_total"), F.sum("sign").alias("posting_count")
    )
    return typed(totals, TOTALS_SCHEMA)


def apply_changes(store: LedgerStore, changes: DataFrame) -> None:
    """Bring ``changes`` (one per transaction_id) into the ledger and its summary.

    A change holds the posting as it shall be, or ``removed`` = true. Only what differs from
    the ledger counts: a change that arrives again alters nothing, and a run that stopped
    before its commit is simply repeated.
    """
    row = F.struct(*POSTING_COLUMNS)
    now = current_postings(store, changes).select("transaction_id", row.alias("old"))
    # A merge join brings the changes into the buckets of the ledger, in which they are then written.
    wanted = changes.select("transaction_id", F.when(~F.col("removed"), row).alias("new"))
    both = wanted.join(now.hint("merge"), "transaction_id", "left").where(~F.col("new").eqNullSafe(F.col("old")))
    signs = F.array(F.struct(F.col("old").alias("row"), F.lit(-1).alias("sign")), F.struct(F.col("new").alias("row"), F.lit(1).alias("sign")))
    signed = both.select(F.inline(signs)).where("row IS NOT NULL").select("row.*", "sign")
    load_id = store.new_load()
    table = _signed_table(store)
    signed.withColumn("load_id", F.lit(load_id)).write.insertInto(table)
    stored = store.spark.table(table).where(F.col("load_id") == load_id)
    if not stored.isEmpty():
        summary_changes(stored).write.parquet(store.folder(load_id, TOTALS))
        store.mark(load_id, [SIGNED, TOTALS])


def read_summary(store: LedgerStore) -> DataFrame:
    """The stored summary: one row for each group that still has postings."""
    changes = store.loaded(TOTALS, TOTALS_SCHEMA)
    if changes is None:
        return store.spark.createDataFrame([], TOTALS_SCHEMA)
    totals = changes.groupBy(*GROUP).agg(F.sum("amount_total").alias("amount_total"), F.sum("posting_count").alias("posting_count"))
    return typed(totals.where("posting_count > 0"), TOTALS_SCHEMA)
