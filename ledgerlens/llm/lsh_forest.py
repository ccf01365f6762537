"""Near-duplicate documents by MinHash signatures in an LSH forest.

A document is the set of its five-word shingles, and two documents are linked if their sets
overlap enough. A signature of :data:`HASHES` one-byte MinHash values stands for a set. The
forest sorts all signatures in :data:`ORDERS` orders, each starting at another value, so
that the sets with the longest common prefix are neighbours. How long that prefix is
follows from the region: a few values where signatures are sparse, many in a crowd of
similar texts.

Neighbours whose signatures agree often enough form loose clusters, and only these are
compared as full sets. A cluster that fits one comparison gets exactly one. A larger one is
cut into pieces of consecutive documents in every order, so that no task ever holds more
than a piece and every document meets its closest relatives in several of them. Edited
copies are often similar to their original alone; so the documents with the most links then
meet every other one of their cluster.

Equal sets are merged first, so copies never form pairs.

Edge cases: a text of fewer than five words is one shingle; null, empty and white-space
texts have no shingles and are linked with nothing; rows that repeat, or share a doc_id,
are separate documents; other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.rows import read_documents, row_number
from ledgerlens.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 85
ORDERS = 12
HASHES = 120
# Neighbours on either side that a signature is compared with, and the values that the
# prefix shared with them has at least.
NEIGHBOURS = 64
MIN_PREFIX = 3
# Signatures of sets with the required overlap differ by chance: four and a half standard
# deviations below it, one such pair in some hundred thousand is missed.
DEVIATIONS = 4.5
# Full sets compared at once: documents, and shingles in them.
PIECE_DOCUMENTS = 1000
PIECE_SHINGLES = 2_000_000
# Documents of a large cluster that all others are compared with.
HUBS = 20
SHINGLES_AT_A_TIME = 4096

_ODD = np.random.default_rng(20).integers(0, 2**63, size=(HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of ``text`` as sorted 64-bit hashes."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    n = len(words) - width + 1 if words else 0
    shingles = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        shingles = (shingles ^ hashes[i : i + n]) * _MIX
        shingles ^= shingles >> np.uint64(32)
    return np.unique(shingles)


def signature(shingles: np.ndarray) -> bytes:
    """One byte of the smallest value under each of :data:`HASHES` orderings of the shingles."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), SHINGLES_AT_A_TIME):
        lowest = np.minimum(lowest, (shingles[start : start + SHINGLES_AT_A_TIME] * _ODD).min(axis=1))
    return ((lowest * _MIX) >> np.uint64(56)).astype(np.uint8).tobytes()


def sketches(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """row, doc_id, n_shingles, digest of the shingle set and signature of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t.as_py(), shingle_words) for t in batch["text"]]
            out = batch.select(["row", "doc_id"]).append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
            out = out.append_column("digest", pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets], pa.binary()))
            yield out.append_column("signature", pa.array([signature(s) if len(s) else None for s in sets], pa.binary()))

    columns = "row struct<file:bigint,position:bigint>, doc_id bigint, n_shingles bigint, digest binary, signature binary"
    return documents.select(row_number(documents).alias("row"), "doc_id", "text").mapInArrow(sketch, columns)


class _Groups:
    """Rows of a batch that links connect."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Joins the groups of ``a[i]`` and ``b[i]``, for every i."""
        apart = self.root[a] != self.root[b]
        root = self.root.tolist()
        for x, y in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        self.root = np.array(root, dtype=np.int64)
        while not np.array_equal(self.root, self.root[self.root]):
            self.root = self.root[self.root]

    def links(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row that is not its group's first, with the first one."""
        others = np.flatnonzero(self.root != np.arange(len(self.root)))
        return names[others], names[self.root[others]]


def _in_order(sets: DataFrame, *first: str) -> DataFrame:
    """``sets`` once for each order, sorted by the signature from another value on."""
    starts = F.explode(F.sequence(F.lit(0), F.lit(HASHES - 1), F.lit(HASHES // ORDERS))).alias("start")
    turned = F.concat(F.expr("substring(signature, start + 1)"), F.expr("substring(signature, 1, start)"))
    rows = sets.select("*", starts).withColumn("signature", turned)
    keys = ["start", *first, "signature", "digest"]
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint8).reshape(-1, HASHES)


def loose_links(sets: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Links (a, b) between digests that connect all neighbours with similar signatures.

    Neighbours are compared within a part of the sort. Two sets on either side of a border
    meet in the other orders.
    """
    share = min_percent / 100
    least = HASHES * share - DEVIATIONS * (HASHES * share * (1 - share)) ** 0.5

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            now = np.asarray(batch["start"]), _matrix(batch["signature"]), np.array(batch["digest"].to_pylist(), dtype=object)
            start, values, digests = now if last is None else [np.concatenate(p) for p in zip(last, now, strict=True)]
            groups = _Groups(len(digests))
            for k in range(1, min(NEIGHBOURS, len(digests) - 1) + 1):
                near = (start[k:] == start[:-k]) & (values[k:, :MIN_PREFIX] == values[:-k, :MIN_PREFIX]).all(axis=1)
                at = np.flatnonzero(near)
                if not len(at):
                    break
                at = at[groups.root[at] != groups.root[at + k]]
                at = at[(values[at] == values[at + k]).sum(axis=1) >= least]
                groups.link(at, at + k)
            a, b = groups.links(digests)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])
            last = start[-NEIGHBOURS:], values[-NEIGHBOURS:], digests[-NEIGHBOURS:]

    return _in_order(sets.select("digest", "signature")).mapInArrow(compare, "a binary, b binary").distinct()


def _pieces(members: DataFrame) -> DataFrame:
    """(start, cluster, digest, piece): parts of large clusters, in every order, small enough to compare."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, piece, documents, shingles, last = TaskContext.get().partitionId(), 0, 0, 0, None
        for batch in batches:
            names = []
            for *region, n in zip(batch["start"].to_pylist(), batch["cluster"].to_pylist(), batch["n_shingles"].to_pylist(), strict=True):
                # At least two documents meet, however long they are.
                full = documents >= PIECE_DOCUMENTS or (documents > 1 and shingles + n > PIECE_SHINGLES)
                if full or region != last:
                    piece, documents, shingles, last = piece + 1, 0, 0, region
                documents, shingles = documents + 1, shingles + n
                names.append(f"{part}/{piece}".encode())
            yield batch.select(["start", "cluster", "digest"]).append_column("piece", pa.array(names, pa.binary()))

    return _in_order(members, "cluster").mapInArrow(cut, "start int, cluster binary, digest binary, piece binary")


def _around_hubs(pieces: DataFrame, links: DataFrame) -> DataFrame:
    """(digest, piece): each large cluster once more, its best linked documents in every piece."""
    whole = pieces.where("start = 0")
    most = Window.partitionBy("cluster").orderBy(F.desc("links"), "digest")
    best = links.groupBy(F.col("a").alias("digest")).agg(F.max("links").alias("links"))
    hubs = whole.join(best, "digest").withColumn("nth", F.row_number().over(most)).where(F.col("nth") <= HUBS).select("cluster", "digest")
    everywhere = whole.select("cluster", "piece").distinct().join(hubs, "cluster")
    return whole.select("digest", "piece").union(everywhere.select("digest", "piece")).distinct()


def similar_groups(texts: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Connects all similar sets of each piece of ``texts`` (piece, digest, text).

    Returns each set ``a`` with the first set ``b`` of its group, itself perhaps, and the
    number of sets in the piece that it is similar to.
    """

    def confirm(piece: pa.Table) -> pa.Table:
        digests = np.array(piece["digest"].to_pylist(), dtype=object)
        sets = [shingle_hashes(t.as_py(), shingle_words) for t in piece["text"]]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles of a single document are in no intersection.
        shared = uses > 1
        owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        both = np.zeros((len(sets), len(sets)), dtype=np.int64)
        for first in range(0, int(shared.sum()), SHINGLES_AT_A_TIME):
            a, b = np.searchsorted(column, [first, first + SHINGLES_AT_A_TIME])
            held = np.zeros((len(sets), SHINGLES_AT_A_TIME), dtype=np.float32)
            held[owner[a:b], column[a:b] - first] = 1
            both += (held @ held.T).astype(np.int64)
        either = sizes[:, None] + sizes[None, :] - both
        groups = _Groups(len(sets))
        similar = 100 * both >= min_percent * either
        groups.link(*np.nonzero(np.triu(similar, 1)))
        first = pa.array(digests[groups.root], pa.binary())
        return pa.table({"a": piece["digest"], "b": first, "links": similar.sum(axis=1) - 1})

    return texts.groupBy("piece").applyInArrow(confirm, "a binary, b binary, links bigint")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """row, doc_id, n_shingles, component_id and kept for every document (doc_id, text).

    A component holds the documents that links connect, directly or through others. Its id
    is its smallest doc_id (null if it has none), and its first row with that doc_id is
    the one kept.
    """
    drawn = materialize(sketches(documents, shingle_words), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    sets = drawn.where("n_shingles > 0").groupBy("digest").agg(first, F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    sets = materialize(sets, "distinct_sets")

    clusters = connected_components(loose_links(sets, min_percent)).select(F.col("node").alias("digest"), F.col("component").alias("cluster"))
    members = materialize(sets.join(clusters, "digest"), "cluster_members")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("documents"), F.sum("n_shingles").alias("shingles"))
    large = materialize(sizes.where((F.col("documents") > PIECE_DOCUMENTS) | (F.col("shingles") > PIECE_SHINGLES)).select("cluster"), "large_clusters")
    places = members.select("digest", "first.row")

    def compared(pieces: DataFrame) -> DataFrame:
        # Each text is joined once, whatever number of pieces it is in.
        wanted = places.join(pieces.groupBy("digest").agg(F.collect_list("piece").alias("pieces")), "digest")
        # The sets grow as the table does, so they are never broadcast.
        wanted = materialize(wanted, "set_pieces").hint("merge")
        texts = documents.select(row_number(documents).alias("row"), "text").join(wanted, "row")
        texts = texts.select("digest", "text", F.explode("pieces").alias("piece"))
        return materialize(similar_groups(texts, shingle_words, min_percent), "set_links")

    whole = members.join(large, "cluster", "left_anti").select("digest", F.col("cluster").alias("piece"))
    parts = members.join(large, "cluster", "left_semi").select("digest", "signature", "n_shingles", "cluster")
    parts = materialize(_pieces(parts), "cluster_pieces")
    links = compared(whole.union(parts.select("digest", "piece")))
    if not parts.isEmpty():
        links = links.union(compared(_around_hubs(parts, links)))
    components = connected_components(links.select("a", "b"))

    rooted = sets.select("digest", "first").join(components.withColumnRenamed("node", "digest"), "digest", "left")
    rooted = rooted.withColumn("component", F.coalesce("component", "digest"))
    firsts = rooted.groupBy("component").agg(F.min("first").alias("first"))
    groups = materialize(rooted.drop("first").join(firsts, "component").select("digest", "first"), "set_groups")
    alone = F.col("first").isNull()
    return drawn.join(groups, "digest", "left").select(
        "row",
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
    )


def overlapping_documents(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate group of every stored document, by overlap of its shingles."""
    return near_duplicate_groups(read_documents(spark, location)).drop("row")
