"""Token counts of the documents in flat token files.

A flat token file is nothing but token ids of fixed width, one document after the other,
each closed by an end-of-document id. There is no index, so the documents are found by
searching for that id.

Files are cut into blocks that are searched independently, so one large file keeps the
whole cluster busy. A document may begin blocks before it ends. A running maximum over
the block summaries carries the last boundary, and a running sum the number of
documents, into each block.

Edge cases: two separators in a row enclose an empty document; ids after the last
separator form a document that is not ``closed``; an empty file has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.token_files import storage
from ledgerlens.session import materialize

BLOCK_TOKENS = 1 << 22
BLOCKS = "path string, at bigint, n_ids bigint, boundaries array<bigint>"


def searched_blocks(spark: SparkSession, path: str, separator: int, id_bytes: int, block_tokens: int) -> DataFrame:
    """One row per block: where it starts, its number of ids and the places of separators."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, name = storage(row["path"])
                with system.open_input_file(name) as f:
                    ids = np.frombuffer(f.read_at(block_tokens * id_bytes, row["at"] * id_bytes), dtype=f"<u{id_bytes}")
                found = {**row, "n_ids": len(ids), "boundaries": np.flatnonzero(ids == separator) + row["at"]}
                yield pa.RecordBatch.from_pylist(
                    [found], pa.schema({"path": pa.string(), "at": pa.int64(), "n_ids": pa.int64(), "boundaries": pa.list_(pa.int64())})
                )

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    starts = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("length") - 1) / id_bytes), F.lit(block_tokens).cast("bigint"))
    return files.select("path", F.explode(starts).alias("at")).repartition("path", "at").mapInArrow(search, BLOCKS)


def token_counts(
    spark: SparkSession, path: str, separator: int, id_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """(path, nth, start, n_tokens, closed) of every document in the token files at ``path``.

    ``nth`` counts the documents of a file from 0, ``start`` is the position of the first
    id, and ``n_tokens`` leaves the separator out.
    """
    blocks = materialize(searched_blocks(spark, path, separator, id_bytes, block_tokens), "token_blocks")
    summary = blocks.select("path", "at", "n_ids", F.size("boundaries").alias("n"), F.get("boundaries", F.size("boundaries") - 1).alias("last"))
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "path",
        "at",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("nth"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("start"),
    )
    closed = (
        blocks.join(carried, ["path", "at"])
        .select("path", "nth", "start", "boundaries", F.posexplode("boundaries").alias("i", "end"))
        .select(
            "path",
            (F.col("nth") + F.col("i")).alias("nth"),
            F.when(F.col("i") == 0, F.col("start")).otherwise(F.get("boundaries", F.col("i") - 1) + 1).alias("start"),
            "end",
            F.lit(True).alias("closed"),
        )
    )
    files = summary.groupBy("path").agg(
        F.sum("n").alias("nth"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"), F.max(F.col("at") + F.col("n_ids")).alias("end")
    )
    rest = files.where("end > start").withColumn("closed", F.lit(False))
    return closed.unionByName(rest).select("path", "nth", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "closed")
