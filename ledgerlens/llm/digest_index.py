"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. Each load computes the digests of
its texts, keeps one row per digest, removes those already indexed with a sort-merge
anti-join that moves only the new digests, and appends the rest. Texts themselves are
never shuffled.

Texts are equal when they agree after all white space is removed; null counts as
empty. Of equal texts in a load, the row with the longest original text stays, then
the one with the smallest doc_id (null last), then the first row. A text that an
earlier load has indexed is dropped from later ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import WHITE_RUN, read_documents, row_number
from ledgerlens.session import materialize, work_path

INDEX_SCHEMA = "digest binary, load string, keep_row struct<file: bigint, position: bigint>, keep_id bigint"
# Buckets of a new index. Choose it so that one bucket's digests fit a task.
INDEX_BUCKETS = 64


def open_index(spark: SparkSession, path: str, buckets: int = INDEX_BUCKETS) -> str:
    """The name of the session table over the digest index at ``path``, made if absent.

    An index that earlier sessions wrote is taken over as it is; ``buckets`` must then
    be the number it was made with.
    """
    name = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({INDEX_SCHEMA}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def text_digests(documents: DataFrame) -> DataFrame:
    """One short row per document: row, doc_id, length and digest of the bare text."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        row_number(documents).alias("row"),
        "doc_id",
        F.length(text).alias("n_chars"),
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_RUN, ""), 256)).alias("digest"),
    )


def deduplicate(documents: DataFrame, index: str, load: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Adds the new texts of ``documents`` (doc_id, text) to ``index`` and says, for
    every row, which row stays.

    Returns row, doc_id, keep_id, group_size (rows of this load with the text), kept and
    digest. Repeating a load under the same ``load`` name, say after a failure, changes
    neither the index nor the result.
    """
    spark = documents.sparkSession
    digests = materialize(text_digests(documents), "digests")
    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    texts = materialize(
        digests.groupBy("digest")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", "group_size", F.col("first.row").alias("keep_row"), F.col("first.doc_id").alias("keep_id")),
        "texts",
    )
    new = texts.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    # Spark numbers buckets by this hash, so each bucket gets one file from one task.
    (
        new.select("digest", F.lit(load).alias("load"), "keep_row", "keep_id")
        .repartition(F.pmod(F.hash("digest"), F.lit(buckets)))
        .write.insertInto(index)
    )
    indexed = spark.table(index).withColumn("is_new", F.col("load") == load).drop("load")
    kept = materialize(texts.select("digest", "group_size").join(indexed.hint("merge"), "digest"), "kept_texts")
    return digests.join(kept, "digest").select(
        "row",
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("is_new") & (F.col("row") == F.col("keep_row"))).alias("kept"),
        "digest",
    )


def deduplicate_once(documents: DataFrame) -> DataFrame:
    """:func:`deduplicate` against a new index in the session's work folder."""
    index = open_index(documents.sparkSession, work_path(documents.sparkSession, "digest_index"))
    return deduplicate(documents, index, "first")


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """For every stored document, the copy of its text that stays."""
    return deduplicate_once(read_documents(spark, location)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
