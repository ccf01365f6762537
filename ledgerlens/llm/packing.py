"""Packing tokenised documents into training sequences of fixed size.

Documents are tokenised, ended with a separator token and cut only where longer than a
sequence. Pieces are then combined by length alone. Gaps are filled by exact complement:
a single piece, a pair or a triple whose lengths add up to the gap, as often as the
counts allow; what finds no exact partners is filled best-fit, largest piece first.

There are only as many lengths as a sequence has places, so the plan is computed from a
histogram of bounded size, however large the corpus. The pieces themselves stay in the
cluster: each gets a rank among the pieces of its length and looks its place up in the
plan.

Edge cases: null and empty texts are a single separator; rows that repeat, or share a
doc_id, are packed separately.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import read_documents
from ledgerlens.llm.word_tokens import word_encoder
from ledgerlens.session import materialize

SEQUENCE_TOKENS = 4096
SEPARATOR = 1
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
PIECE_NAMES = [field.split()[0] for field in PIECES.split(", ")]
PIECE_TYPES = [pa.int32() if field.endswith(" int") else pa.int64() for field in PIECES.split(", ")]
PLACES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def tokenized_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, separator: int = SEPARATOR) -> DataFrame:
    """The pieces of every document (doc_id, text), with a checksum of their ids.

    ``tokenizer`` is the content of a tokenizer file. ``nth`` counts the pieces of one
    length within the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = word_encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        end = np.array([separator], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    n = len(part) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(part), task, seen[n]))
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)], PIECE_NAMES)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


class _Lengths:
    """How many pieces of each length are left, with an index of sums.

    The available lengths are the set bits of a number, and of its mirror image. Laying
    one over the other, shifted by a total, shows every pair with that sum at once.
    """

    def __init__(self, counts: dict[int, int], size: int) -> None:
        self.size, self.left, self.bits, self.mirror = size, Counter(), 0, 0
        for length, n in counts.items():
            self.take(length, -n)

    def take(self, length: int, n: int = 1) -> None:
        had = self.left[length] > 0
        self.left[length] -= n
        if had != (self.left[length] > 0):
            self.bits ^= 1 << length
            self.mirror ^= 1 << (self.size - length)

    def largest(self, most: int) -> int:
        """The largest available length up to ``most``, or 0."""
        return max(0, (self.bits & ((2 << most) - 1)).bit_length() - 1)

    def pair(self, total: int) -> tuple[int, ...]:
        """Two available lengths with the sum ``total``."""
        both = self.bits & (self.mirror >> (self.size - total))
        if total % 2 == 0 and self.left[total // 2] == 1:
            both &= ~(1 << (total // 2))
        a = both.bit_length() - 1
        return (a, total - a) if both else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths with the sum ``gap``."""
        if self.left[gap] > 0:
            return (gap,)
        found = self.pair(gap)
        a = self.largest(gap - 2) if gap > 2 and not found else 0
        # The largest of three is at least a third of the gap.
        while not found and 3 * a >= gap:
            self.take(a)
            rest = self.pair(gap - a)
            self.take(a, -1)
            found = (a, *rest) if rest else ()
            a = self.largest(a - 1)
        return found


def packing_plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each; every piece is used once."""
    lengths, plan = _Lengths(counts, size), []
    while longest := lengths.largest(size):
        chosen, gap = [longest], size - longest
        lengths.take(longest)
        while gap and (fill := lengths.exact(gap) or (lengths.largest(gap),)) != (0,):
            for x in fill:
                lengths.take(x)
            chosen += fill
            gap -= sum(fill)
        # The same combination serves again while every one of its lengths lasts.
        uses = Counter(chosen)
        more = min(lengths.left[x] // n for x, n in uses.items())
        for x, n in uses.items():
            lengths.take(x, n * more)
        plan.append((tuple(chosen), more + 1))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each length, the ranks at which a new combination begins, and the place there."""
    used, rows, sequence = Counter(), [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    rows.sort()
    columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
    return dict(zip(("length", "rank", "sequence", "offset"), columns, strict=True))


def pack(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, separator: int = SEPARATOR) -> DataFrame:
    """Every piece of ``documents`` (doc_id, text) with its sequence and its place there."""
    pieces = materialize(tokenized_pieces(documents, tokenizer, size, separator), "pieces")
    by_task = materialize(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    # At most one row for each length up to the sequence size.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(packing_plan(counts, size))
    from_rank = "sum(n) OVER (PARTITION BY length ORDER BY task) - n AS before"
    # The counts grow with the number of tasks, so they are never broadcast.
    ranked = pieces.join(by_task.selectExpr("length", "task", from_rank).hint("merge"), ["length", "task"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ranks of one length stay below 2**50, so both fit one sorted key.
        keys = (places["length"] << 50) + places["rank"]
        for b in batches:
            rank = b["before"].to_numpy() + b["nth"].to_numpy()
            at = np.searchsorted(keys, (b["length"].to_numpy() << 50) + rank, side="right") - 1
            kept = b.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            kept = kept.append_column("sequence_id", pa.array(places["sequence"][at] + rank - places["rank"][at]))
            yield kept.append_column("offset", pa.array(places["offset"][at]))

    return ranked.mapInArrow(look_up, PLACES)


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of every stored document lies in the training sequences."""
    return pack_with_stored_tokenizer(read_documents(spark, location))


def pack_with_stored_tokenizer(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """:func:`pack` with ``word_bpe_49k.json`` from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return pack(documents, f.read())
