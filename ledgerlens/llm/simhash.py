"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Each document gets a 64-bit fingerprint from the hashes of its word shingles; similar
texts differ in few bits. The fingerprint is cut into segments on a ring. If two
fingerprints differ in at most ``d`` of all bits, then from some segment on every chain
of consecutive segments stays within its proportional share of ``d``. Candidates are
therefore joined only on chains that begin within budget, and checked against the
budgets of the longer chains before the full distance is computed.

Equal fingerprints are merged before the join, so copies never form pairs. Each then joins
the group of the lowest similar fingerprint that represents one of its chain keys. The
search returns only pairs between groups, by their groups, so a dense cluster gives few.

Edge cases: a text of fewer words than a shingle is one shingle; null, empty and
white-space texts have fingerprint zero and are compared like any other; rows that
repeat, or share a doc_id, are separate documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.rows import read_documents, row_number
from ledgerlens.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 64
# More segments give longer join keys: 26 bits with 5 segments and 32 with 8 (for three
# bits of distance), at 10 and 24 keys per fingerprint. Use 8 from some hundred million
# distinct fingerprints on.
SEGMENTS = 5
HASHES_AT_A_TIME = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text``: each bit is set if more than half of the shingle hashes set it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, shingles, HASHES_AT_A_TIME):
        end = min(start + HASHES_AT_A_TIME, shingles)
        columns = [words[start + i : end + i] for i in range(min(shingle_words, len(words)))]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*columns, strict=True)), np.uint64, end - start)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """row, doc_id and fingerprint (a signed 64-bit number) of every document."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select(row_number(documents).alias("row"), "doc_id", simhash("text").alias("fingerprint"))


def _segments(n: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``n`` nearly equal segments."""
    edges = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _part(value: Column, segment: tuple[int, int]) -> Column:
    low, width = segment
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))


def chain_keys(value: Column, max_bits: int, segments: int) -> Column:
    """An array of (start, key) structs; two fingerprints whose chain from ``start`` keeps
    within budget share a key.

    The first segments of a chain must agree while the budget is below one bit. Over the
    next ones, while it is below two, at most one segment differs; one key leaves out
    each of them in turn.
    """
    parts = _segments(segments)
    exact = max(k for k in range(1, segments + 1) if k * max_bits < segments)
    reach = max(k for k in range(1, segments + 1) if k * max_bits < 2 * segments)
    keys = []
    for start in range(segments):
        ring = [parts[(start + k) % segments] for k in range(reach)]
        for left_out in range(exact, reach) if reach > exact else [reach]:
            key = F.lit(left_out).cast("bigint")
            for k, part in enumerate(ring):
                if k != left_out:
                    key = F.shiftleft(key, part[1]).bitwiseOR(_part(value, part))
            keys.append(F.struct(F.lit(start).alias("start"), key.alias("key")))
    return F.array(*keys)


def within_budgets(difference: Column, start: Column, max_bits: int, segments: int) -> Column:
    """Whether every chain from ``start`` stays within its share of ``max_bits``."""
    counts = F.array(*[F.bit_count(_part(difference, p)) for p in _segments(segments)])
    total, good = F.lit(0), F.lit(True)
    for k in range(segments):
        total = total + F.get(counts, (start + k) % segments)
        good = good & (total * segments <= (k + 1) * max_bits)
    return good


def _keyed(distinct: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """``distinct`` with the ``start`` and ``key`` of every chain, a row for each."""
    if not 0 < max_bits < segments:
        raise ValueError("the number of segments must exceed the distance")
    return distinct.select("*", F.inline(chain_keys(F.col("fingerprint"), max_bits, segments)))


def similar_fingerprints(
    distinct: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS, group: str = "fingerprint"
) -> DataFrame:
    """The pairs (a, b) of distinct fingerprints that differ in at most ``max_bits`` bits.

    With ``group``, a column of ``distinct``, pairs within a group are left out and the
    others are given by their groups.
    """
    keyed = _keyed(distinct, max_bits, segments)
    a, b = keyed.alias("a"), keyed.alias("b")
    difference = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    return a.join(
        b,
        (F.col("a.start") == F.col("b.start"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.col(f"a.{group}") != F.col(f"b.{group}"))
        & within_budgets(difference, F.col("a.start"), max_bits, segments)
        & (F.bit_count(difference) <= max_bits),
    ).select(F.col(f"a.{group}").alias("a"), F.col(f"b.{group}").alias("b"))


def representative_links(distinct: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (a, b) of similar fingerprints, at most one for each fingerprint and chain key.

    ``a`` is the lowest fingerprint with the key. Keys of one or two are left to the
    search for pairs.
    """
    keyed = _keyed(distinct, max_bits, segments)
    lowest = keyed.groupBy("start", "key").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("sharing"))
    difference = F.col("a").bitwiseXOR(F.col("fingerprint"))
    return (
        keyed.join(lowest.where("sharing > 2"), ["start", "key"])
        .where((F.col("a") != F.col("fingerprint")) & (F.bit_count(difference) <= max_bits))
        .select("a", F.col("fingerprint").alias("b"))
    )


def fingerprint_components(distinct: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """``distinct`` with the ``component`` of each fingerprint, named by one of its fingerprints.

    Fingerprints with the same lowest representative form a group, and similar pairs from
    different groups connect these. Only such pairs are returned by the search.
    """
    lowest = representative_links(distinct.select("fingerprint"), max_bits, segments)
    lowest = lowest.groupBy(F.col("b").alias("fingerprint")).agg(F.min("a").alias("lowest"))
    grouped = distinct.join(lowest, "fingerprint", "left").withColumn("group", F.coalesce("lowest", "fingerprint")).drop("lowest")
    grouped = materialize(grouped, "represented")
    links = similar_fingerprints(grouped.select("fingerprint", "group"), max_bits, segments, "group")
    components = connected_components(links).withColumnRenamed("node", "group")
    return grouped.join(components, "group", "left").withColumn("component", F.coalesce("component", "group")).drop("group")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, segments: int = SEGMENTS
) -> DataFrame:
    """row, doc_id, fingerprint, component_id and kept for every document (doc_id, text).

    A component holds the documents that links between fingerprints connect, directly or
    through others. Its id is its smallest doc_id (null if it has none), and its first
    row with that doc_id is the one kept.
    """
    prints = materialize(fingerprints(documents, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    distinct = materialize(prints.groupBy("fingerprint").agg(first), "distinct_fingerprints")
    rooted = fingerprint_components(distinct, max_bits, segments)
    firsts = rooted.groupBy("component").agg(F.min("first").alias("first"))
    groups = materialize(rooted.drop("first").join(firsts, "component").select("fingerprint", "first"), "fingerprint_groups")
    return prints.join(groups, "fingerprint").select(
        "row",
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every stored document."""
    return near_duplicate_groups(read_documents(spark, location)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
