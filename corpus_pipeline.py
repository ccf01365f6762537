"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote: documents pass quality rules, exact and
near copies go, secrets are masked, and the rest is packed into sequences. All stages but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.credentials import redact_documents
from ledgerlens.llm.digest_index import deduplicate_once
from ledgerlens.llm.line_frequency import clean_documents
from ledgerlens.llm.packing import pack_with_stored_tokenizer
from ledgerlens.llm.rows import read_documents, without_rows
from ledgerlens.llm.simhash import near_duplicate_groups
from ledgerlens.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops short, repetitive and depleted documents, and lines shared across a host."""
    return clean_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return without_rows(docs, materialize(deduplicate_once(docs).where("NOT kept").select("row"), "copies"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar texts."""
    return without_rows(docs, materialize(near_duplicate_groups(docs).where("NOT kept").select("row"), "near_copies"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials."""
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences."""
    return pack_with_stored_tokenizer(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written and read again by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
