"""What differs between two copies of the ledger.

Every range of transaction ids gets a digest of its rows, and wider ranges get digests made
from those. Two copies are compared from the widest ranges down: where the digests agree,
nothing below is looked at. Only rows of the narrowest ranges that differ are brought
together and compared value by value, so little moves where the copies agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import POSTING_COLUMNS
from ledgerlens.session import materialize

KEY = "transaction_id"
# Ids in the narrowest range, and ranges that a wider one covers.
RANGE_IDS = 64
FAN_OUT = 256
LEVELS = 3


def range_digests(postings: DataFrame) -> DataFrame:
    """(range, rows, a, b) for the narrowest ranges: the row count and two digests.

    NULL is hashed as a value of its own, so that values moved between columns are noticed.
    """
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in POSTING_COLUMNS])
    digest = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), missing, *POSTING_COLUMNS))
    ranges = postings.groupBy(F.floor(F.col(KEY) / RANGE_IDS).alias("range"))
    return ranges.agg(F.count(F.lit(1)).alias("rows"), digest(1).alias("a"), digest(2).alias("b"))


def _widened(digests: DataFrame, width: int) -> DataFrame:
    wide = digests.groupBy(F.floor(F.col("range") / width).alias("range"))
    mixed = lambda c: F.bit_xor(F.xxhash64("range", c)).alias(c)
    return wide.agg(F.sum("rows").alias("rows"), mixed("a"), mixed("b"))


def _unequal(first: DataFrame, second: DataFrame) -> DataFrame:
    """The ranges whose digests differ, or that only one side has."""
    other = second.select(F.col("range").alias("other"), F.struct("rows", "a", "b").alias("theirs"))
    both = first.select("range", F.struct("rows", "a", "b").alias("ours")).join(other, F.col("range") == F.col("other"), "full")
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs"))).select(F.coalesce("range", "other").alias("range"))


def differing_ranges(first: DataFrame, second: DataFrame) -> DataFrame:
    """The narrowest ranges that differ between two tables of :func:`range_digests`."""
    found = None
    for level in range(LEVELS - 1, -1, -1):
        sides = [_widened(d, FAN_OUT**level) if level else d for d in (first, second)]
        if found is not None:
            parents = found.withColumnRenamed("range", "parent")
            below = F.floor(F.col("range") / FAN_OUT) == F.col("parent")
            sides = [side.join(parents, below, "left_semi") for side in sides]
        found = materialize(_unequal(*sides), "differing_ranges")
    return found


def ledger_comparison(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every posting added, removed or changed from ``first`` to ``second``.

    Both copies have unique transaction ids. Values compare exactly, text with case and
    blanks, and NULL equals NULL. ``changed_columns`` keeps the order of the table.
    """
    digests = [materialize(range_digests(copy), "range_digests") for copy in (first, second)]
    ranges = differing_ranges(*digests)
    in_range = lambda copy: copy.withColumn("range", F.floor(F.col(KEY) / RANGE_IDS)).join(ranges, "range", "left_semi")
    ours, theirs = (in_range(copy).select(KEY, F.struct(*POSTING_COLUMNS).alias(name)) for copy, name in ((first, "ours"), (second, "theirs")))
    differs = [F.when(~F.col(f"ours.{c}").eqNullSafe(F.col(f"theirs.{c}")), F.lit(c)) for c in POSTING_COLUMNS]
    none = F.array().cast("array<string>")
    rows = ours.join(theirs, KEY, "full").withColumns(
        {
            "difference": F.when(F.col("theirs").isNull(), "removed").when(F.col("ours").isNull(), "added").otherwise("changed"),
            "changed_columns": F.array_compact(F.array(*differs)),
        }
    )
    rows = rows.where((F.col("difference") != "changed") | (F.size("changed_columns") > 0))
    return rows.select(KEY, "difference", F.when(F.col("difference") == "changed", F.col("changed_columns")).otherwise(none).alias("changed_columns"))
