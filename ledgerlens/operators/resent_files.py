"""Export files that repeat another file, whole or in large part.

A file sent twice would load its postings twice. Two files are alike if they share most of
the lines of the smaller one. Not every pair is compared: if a file shares at least a given
part of its lines, then one of its rarest lines must be among them, since the others alone
are too few. Files are therefore brought together only by their rarest lines; a line that
every file has creates no pairs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import pct, typed
from ledgerlens.session import materialize
from ledgerlens.sources.csv_feed import FEED_HEADER

MIN_OVERLAP = 0.8


def data_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line) with the digest of each distinct line that carries data."""
    body = lines.where(F.col("line").rlike(r"\S") & (F.col("line") != FEED_HEADER) & F.col("file_name").isNotNull())
    return body.select("file_name", F.md5("line").alias("line")).distinct()


def rare_lines(lines: DataFrame, needed: Column) -> DataFrame:
    """The rarest lines of each file that are found elsewhere too, enough of them that any
    ``needed`` shared lines include one.

    ``lines`` has file_name, line, size (of the file) and files (that hold the line). Lines
    are not ranked one by one: counting them by rarity is enough to see how far to go.
    """
    rarity = lines.groupBy("file_name", "size", "files").agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("file_name").orderBy("files").rowsBetween(Window.unboundedPreceding, -1)
    wanted = rarity.withColumn("rarer", F.coalesce(F.sum("n").over(so_far), F.lit(0))).where(F.col("rarer") <= F.col("size") - needed)
    return lines.where("files > 1").join(wanted.select("file_name", "files"), ["file_name", "files"], "left_semi")


def resent_feed_files(lines: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Pairs of files that share at least ``min_overlap`` of the lines of the smaller one.

    Lines count once per file, whatever their order; blank lines and headers don't count.
    """
    part = F.lit(Decimal(str(min_overlap)))
    own = materialize(data_lines(lines), "feed_data_lines")
    sizes = own.groupBy("file_name").agg(F.count(F.lit(1)).alias("size"))
    spread = own.groupBy("line").agg(F.count(F.lit(1)).alias("files"))
    full = materialize(own.join(sizes, "file_name").join(spread, "line"), "feed_line_spread")

    held = full.where("files > 1").select("line", F.struct("size", "file_name").alias("larger"))
    rare = rare_lines(full, F.ceil(part * F.col("size"))).select("line", F.struct("size", "file_name").alias("smaller"))
    pairs = rare.join(held, "line").where("smaller < larger").select("smaller", "larger").distinct()

    first = full.where("files > 1").select(F.col("file_name").alias("first"), "line")
    second = full.where("files > 1").select(F.col("file_name").alias("second"), "line")
    named = pairs.select(F.col("smaller.file_name").alias("first"), F.col("larger.file_name").alias("second"), F.col("smaller.size").alias("size"))
    shared = named.join(first, "first").join(second, ["second", "line"]).groupBy("first", "second", "size").agg(F.count(F.lit(1)).alias("shared_lines"))
    out = shared.where(F.col("shared_lines") >= part * F.col("size")).select(
        F.least("first", "second").alias("file_name"),
        F.greatest("first", "second").alias("other_file_name"),
        "shared_lines",
        pct(F.col("shared_lines"), F.col("size")).alias("overlap_pct"),
    )
    return typed(out, "file_name string, other_file_name string, shared_lines bigint, overlap_pct decimal(38,2)")


RESENT_FEED_FILES_SQL = f"""
WITH l AS (
  SELECT DISTINCT file_name, line FROM feed_lines
  WHERE regexp_matches(line, '\\S') AND line <> '{FEED_HEADER}'),
n AS (SELECT file_name, count(*) AS size FROM l GROUP BY 1),
s AS (
  SELECT a.file_name, b.file_name AS other_file_name, count(*) AS shared_lines
  FROM l a JOIN l b ON a.line = b.line AND a.file_name < b.file_name GROUP BY 1, 2)
SELECT s.file_name, s.other_file_name, s.shared_lines,
       CAST((20000 * s.shared_lines + least(a.size, b.size)) // (2 * least(a.size, b.size)) AS DECIMAL(38,2)) / 100 AS overlap_pct
FROM s JOIN n a ON a.file_name = s.file_name JOIN n b ON b.file_name = s.other_file_name
WHERE 10 * s.shared_lines >= 8 * least(a.size, b.size)
"""
