"""Removing lines that other documents already have.

Lines are normalised and hashed, and the distinct documents of each hash are counted.
A line found in more documents than allowed stays only in the first of them; every
document is then put together again from the lines that remain, in their order.

Only hashes and positions are grouped. Each text moves once, to meet the positions of
its dropped lines. The few lines that make up a large share of all lines are looked up in
a small table instead of being gathered by their hash, so none fills a task.

Edge cases: a null or empty text is one empty line; the first document is the one with
the smallest doc_id (null last), then the first row; rows that repeat are separate
documents; short lines always stay.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import read_documents, row_number, stripped
from ledgerlens.session import materialize

MAX_DOCUMENTS = 1
MIN_LINE_CHARS = 10
# A line is common if more than one in this many lines is a copy of it. There are fewer
# common lines than this number, whatever the size of the corpus.
COMMON_SHARE = 1000


def hashed_lines(documents: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """(row, doc_id, at, key) of every line long enough to be compared.

    A key holds two hashes, as one of 64 bits would confuse some lines of a huge corpus.
    """
    numbered = documents.select(row_number(documents).alias("row"), "doc_id", "text")
    lines = numbered.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    bare = lines.withColumn("line", stripped(F.col("line"))).where(F.length("line") >= min_chars)
    lower = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    return bare.select("row", "doc_id", "at", F.struct(F.xxhash64(lower).alias("a"), F.xxhash64(F.lit(1), lower).alias("b")).alias("key"))


def _with_first_rows(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """``lines`` of the keys in ``shared`` (key, documents, first_row), with its columns."""
    common = F.broadcast(shared.where(F.col("documents") * COMMON_SHARE > lines.count()))
    others = lines.join(common, "key", "left_anti").join(shared.hint("merge"), "key")
    return lines.join(common, "key").unionByName(others)


def deduplicated_lines(documents: DataFrame, max_documents: int = MAX_DOCUMENTS, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """doc_id, n_lines (before), n_dropped and the remaining text of every document."""
    lines = materialize(hashed_lines(documents, min_chars), "hashed_lines")
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    shared = (
        lines.groupBy("key", "row", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("documents"), F.min(document).alias("first"))
        .where(F.col("documents") > max_documents)
        .select("key", "documents", F.col("first.row").alias("first_row"))
    )
    dropped = (
        _with_first_rows(lines, materialize(shared, "shared_lines"))
        .where(F.col("row") != F.col("first_row"))
        .groupBy("row")
        .agg(F.collect_list("at").alias("dropped"))
    )
    texts = documents.select(row_number(documents).alias("row"), "doc_id", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    remaining = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(kept, lambda i: F.get("lines", i)))
    return texts.join(dropped.hint("merge"), "row", "left").select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.array_join(remaining, "\n").alias("text"),
    )


def line_deduplication(spark: SparkSession, location: str) -> DataFrame:
    """Line counts and the digest of the remaining text of every stored document."""
    return deduplicated_lines(read_documents(spark, location)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
