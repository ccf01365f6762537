r"""The best documents for each of a set of texts, by the words they have in common.

A document scores for every distinct term it shares with an item: more for rare terms, for
repeated ones and for short documents. The search is exact and prunes by a dual tree. Items
and documents are both arranged in hierarchies, and each node holds the maximum of every
coordinate below it. The product of two nodes bounds all scores between them; if it is
below the weakest of the best scores that every item there has already, the whole batch of
pairs is passed over.

Documents are read in two steps: the first keeps the counts of the items' terms and gathers
the statistics of the corpus, the second searches. Each task returns its best documents per
item, and these are ranked together. Items are taken in blocks of :data:`BLOCK_ITEMS`, so
what a task holds does not grow with their number.

Edge cases: null and empty texts have no terms; an item without terms, or an empty table on
either side, gives no rows; rows that repeat, or share a doc_id, are ranked separately, and
documents without a doc_id come last among equal scores; items that repeat are all
answered; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import read_documents
from ledgerlens.session import materialize

BEST = 10
BLOCK_ITEMS = 256
FAN_OUT = 8
# Coordinates of the documents arranged in one hierarchy.
COORDINATES = 4_000_000
SCORE_SCALE = 1_000_000
# Stands for a missing doc_id, which sorts last.
NO_ID = np.iinfo(np.int64).max

# Letters and digits stay, lower-cased where they are ASCII; other ASCII characters separate terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of ``text``, in order and with repeats."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_counts(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, n_terms, and the number and count of each ``vocabulary`` term in the document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {t: i for i, t in enumerate(vocabulary)}
        for batch in batches:
            found, lengths = [], []
            for text in batch["text"]:
                all_terms = terms(text.as_py())
                lengths.append(len(all_terms))
                found.append({numbers[t]: n for t, n in Counter(all_terms).items() if t in numbers})
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(lengths, pa.int64()),
                    pa.array([list(f) for f in found], pa.list_(pa.int32())),
                    pa.array([list(f.values()) for f in found], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_terms", "terms", "counts"],
            )

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>")


class _ItemNode:
    """Items with the maximum weight of each term that any of them has."""

    def __init__(self, weights: np.ndarray, items: np.ndarray) -> None:
        self.items = items
        self.terms = np.flatnonzero(weights[items].any(axis=0))
        self.weights = weights[np.ix_(items, self.terms)]
        self.highest = self.weights.max(axis=0)
        size = -(-len(items) // FAN_OUT)
        self.children = [_ItemNode(weights, items[i : i + size]) for i in range(0, len(items), size)] if len(items) > FAN_OUT else []


class _Best:
    """The best documents of every item so far, the weakest last."""

    def __init__(self, items: int, best: int) -> None:
        self.scores = np.zeros((items, best))
        self.ids = np.full((items, best), NO_ID)

    def offer(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[item], scores]), np.concatenate([self.ids[item], ids])
        chosen = np.lexsort((ids, -scores))[: self.scores.shape[1]]
        self.scores[item], self.ids[item] = scores[chosen], ids[chosen]


def _search(node: _ItemNode, maxima: list[np.ndarray], level: int, at: int, ids: np.ndarray, best: _Best) -> None:
    """Offers the documents below entry ``at`` of ``level`` to the items of ``node``.

    ``maxima[0]`` holds the documents themselves, ``maxima[i]`` the maxima of eight entries
    of the level below. A pair of nodes is passed over if no item can gain from it; a
    document as good as an item's weakest may still win by its doc_id.
    """
    bound = maxima[level][at, node.terms] @ node.highest
    if bound <= 0 or bound < best.scores[node.items, -1].min():
        return
    below = slice(at * FAN_OUT, (at + 1) * FAN_OUT)
    if node.children and (level == 1 or len(node.items) >= FAN_OUT**level):
        for part in node.children:
            _search(part, maxima, level, at, ids, best)
    elif level > 1:
        for child in range(*below.indices(len(maxima[level - 1]))):
            _search(node, maxima, level - 1, child, ids, best)
    else:
        scores = node.weights @ maxima[0][below, node.terms].T
        for item, own in zip(node.items, scores, strict=True):
            good = (own > 0) & (own >= best.scores[item, -1])
            if good.any():
                best.offer(item, own[good], ids[below][good])


def _block_of_items(documents: DataFrame, items: list[tuple[int | None, list[bytes]]], best: int) -> DataFrame:
    """item (its number in ``items``), doc_id and score of each task's best documents."""
    vocabulary = sorted({t for _, own in items for t in own})
    counts = materialize(term_counts(documents, vocabulary), "term_counts")
    filled, total = counts.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    # At most one row for each term of the block.
    for r in counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect():
        holders[r["term"]] = r["n"]
    value = [math.floor(1000 * math.log((2 * filled + 2) / (2 * int(n) + 1))) for n in holders]
    # Sums of scores stay whole numbers in floating point up to 2**53.
    if max((len(own) for _, own in items), default=0) * max(value, default=0) * SCORE_SCALE >= 2**53:
        raise ValueError("an item has too many terms to be scored exactly")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {t: i for i, t in enumerate(vocabulary)}
        weights = np.zeros((len(items), len(vocabulary)))
        for i, (_, own) in enumerate(items):
            at = [numbers[t] for t in own]
            weights[i, at] = np.array(value)[at]
        # Items of one language or topic share their most common terms.
        root = _ItemNode(weights, np.array(sorted(range(len(items)), key=lambda i: sorted(-holders[numbers[t]] for t in items[i][1])[:4])))
        found = _Best(len(items), best)
        size = max(FAN_OUT, COORDINATES // len(vocabulary))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lengths, per_row = np.asarray(part["n_terms"]), np.asarray(pc.list_value_length(part["terms"]))
                row, term = np.repeat(np.arange(part.num_rows), per_row), np.asarray(pc.list_flatten(part["terms"]))
                count = np.asarray(pc.list_flatten(part["counts"]))
                length = 10 + 90 * lengths * filled // total
                points = np.zeros((part.num_rows, len(vocabulary)))
                points[row, term] = 1_000_000_000 * count // (1000 * count + 8 * length[row])
                # Documents with the same leading term lie together.
                order = np.argsort(points.argmax(axis=1), kind="stable")
                maxima = [points[order]]
                while len(maxima) == 1 or len(maxima[-1]) > 1:
                    maxima.append(np.maximum.reduceat(maxima[-1], np.arange(0, len(maxima[-1]), FAN_OUT), axis=0))
                ids = np.asarray(part["doc_id"].fill_null(NO_ID))[order]
                _search(root, maxima, len(maxima) - 1, 0, ids, found)
        item, place = np.nonzero(found.scores)
        ids = found.ids[item, place]
        columns = [
            pa.array(item, pa.int64()),
            pa.array(ids, pa.int64(), mask=ids == NO_ID),
            pa.array(found.scores[item, place].astype(np.int64)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    relevant = counts.where(F.size("terms") > 0)
    return relevant.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def search(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) with a score for each row of ``items`` (item_id, text).

    Returns item_id, rank, doc_id and score; equal scores rank by doc_id.
    """
    results = []
    # One block of items is held at a time.
    for block in batched(items.select("item_id", "text").toLocalIterator(), BLOCK_ITEMS):
        queries = [(r["item_id"], sorted(set(terms(r["text"])))) for r in block]
        if any(own for _, own in queries):
            found = _block_of_items(documents, queries, best)
            names = documents.sparkSession.createDataFrame([(i, q[0]) for i, q in enumerate(queries)], "item bigint, item_id bigint")
            order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            results.append(materialize(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "best_documents"))
    if not results:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, results)


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The stored documents closest to each benchmark item."""
    return search(read_documents(spark, location), spark.read.parquet(f"{location.rstrip('/')}/benchmark.parquet"))
