"""Many small loads of postings into few files that filters can skip.

Loads come in by time, so a filter on a department or an account finds a bit of it in every
file. Compaction cuts the ranges of date, department and account into halves, again and
again, and keeps the rows of each resulting cell together. Cells are numbered along a
space-filling curve, whose bits take turns between the three columns. A filter on any one of
them alone then needs only the cells of its slice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import POSTING_COLUMNS, SCHEMAS
from ledgerlens.plans.loads import LedgerStore

FILTERED = ("transaction_date", "department_id", "account_id")
ROWS_PER_FILE = 2_000_000
# Halvings of each column: at least two, so that a filter can skip three quarters.
MIN_HALVINGS = 2
MAX_HALVINGS = 6


def _number(column: str) -> Column:
    return F.unix_date(column).cast("bigint") if column == "transaction_date" else F.col(column)


def cell(cuts: dict[str, list[int]], halvings: int) -> Column:
    """The cell of a row on the curve; NULL lies in the first slice of its column.

    ``cuts`` has the values at which the slices of each column begin, from the second on.
    """
    number = F.lit(0)
    for place, (column, starts) in enumerate(cuts.items()):
        piece = sum((F.coalesce((_number(column) >= start).cast("int"), F.lit(0)) for start in starts), F.lit(0))
        for bit in range(halvings):
            number = number + F.shiftleft(F.shiftright(piece, bit).bitwiseAND(F.lit(1)), bit * len(cuts) + place)
    return number


def slice_starts(postings: DataFrame, slices: int) -> dict[str, list[int]]:
    """For each filtered column, the values that cut its rows into ``slices`` of about equal size.

    Rows are counted by value first: there are few dates, departments and accounts beside postings.
    """
    shares = F.array(*[F.lit(i / slices) for i in range(1, slices)])
    found = {}
    for column in FILTERED:
        values = postings.groupBy(_number(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        starts = values.agg(F.percentile("value", shares, F.col("rows")).alias("starts")).first()["starts"]
        found[column] = [math.ceil(start) for start in starts or []]
    return found


def clustered(postings: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """``postings`` with each cell in a partition of its own; slices hold about equal numbers of rows."""
    rows = postings.count()
    halvings = math.ceil(math.log2(max(rows / rows_per_file, 1)) / len(FILTERED))
    halvings = min(max(halvings, MIN_HALVINGS), MAX_HALVINGS)
    cuts = slice_starts(postings, 2**halvings)
    return postings.repartitionById(2 ** (halvings * len(FILTERED)), cell(cuts, halvings)).sortWithinPartitions(*FILTERED)


def compact_postings(store: LedgerStore, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Replace all loads of postings in ``store`` by one of few files; returns the postings.

    Readers find the old loads until the new one is committed, and then only the new one. A
    run that stops midway changes nothing, and loads that arrive meanwhile are kept. The
    files of replaced loads stay where they are.
    """
    old = [load_id for load_id, tables in store.committed().items() if "postings" in tables]
    rows = store.loaded("postings", SCHEMAS["postings"])
    if rows is not None:
        store.commit({"postings": clustered(rows.select(*POSTING_COLUMNS), rows_per_file)}, replaces=old)
    return store.table("postings")
