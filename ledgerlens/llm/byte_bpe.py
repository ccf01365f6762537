"""Byte-level BPE encoding in linear time, and decoding.

Merging the best pair again and again takes long for long stretches of text. The same
result is found from left to right: take the longest token that matches, go back to a
shorter one where it cannot stand beside its neighbour, and never try a position twice.
This is exact because a sequence of tokens is what merging gives if, and only if, each
two neighbours are what merging gives for their joint bytes. The answers about
neighbours are remembered.

Matches come from an Aho-Corasick automaton, which works on text, so each byte stands
for the Latin-1 character of the same number.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import read_documents

# How texts are split before encoding; the rank files belong to this pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces, and pairs of neighbours, that one encoder remembers before it starts anew.
MAX_REMEMBERED = 250_000
MAX_REMEMBERED_CHARS = 64
ENCODED = "doc_id bigint, ids binary"


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tokens


def decode(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that little-endian unsigned 32-bit ``ids`` stand for."""
    return b"".join(map(tokens.__getitem__, array("I", ids)))


class BytePairEncoder:
    """Encodes with the ranks of a vocabulary (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._bytes = token_bytes(ranks)
        self._lengths = [len(token) for token in self._bytes]
        self._match = ahocorasick.Automaton()
        for token, i in ranks.items():
            self._match.add_word(token.decode("latin-1"), (i, len(token) - 1))
        self._match.make_automaton()
        self._split = regex.compile(SPLIT)
        self._neighbours: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        self._prefixes: dict[int, int | None] = {}
        self._pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        known, out = self._pieces, []
        if len(known) > MAX_REMEMBERED:
            known.clear()
        for piece in self._split.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = array("I", self.encode_piece(piece.encode())).tobytes()
                if len(piece) <= MAX_REMEMBERED_CHARS:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids that merging gives for the bytes of one piece."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        # Of the tokens that begin at one place, the longest ends last and is kept.
        longest = {end - before: token for end, (token, before) in self._match.iter(piece.decode("latin-1"))}
        lengths, neighbours, shorter = self._lengths, self._neighbours, self._prefixes
        tokens, at, last, token = [], 0, None, longest[0]
        closed = set()
        while at < len(piece):
            while token is not None and (
                at + lengths[token] in closed
                or not (last is None or neighbours.get((last, token)) or self.can_follow(last, token))
            ):
                token = shorter[token] if token in shorter else self._shorter(token)
            if token is None:
                # Nothing can follow here: the token before must have been too long.
                closed.add(at)
                tokens.pop()
                at -= lengths[last]
                token = self._shorter(last)
            else:
                tokens.append(token)
                at += lengths[token]
                token = longest.get(at)
            last = tokens[-1] if tokens else None
        return tokens

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self._prefixes:
            whole = self._bytes[token]
            prefixes = (self._ranks.get(whole[:n]) for n in range(len(whole) - 1, 0, -1))
            self._prefixes[token] = next((p for p in prefixes if p is not None), None)
        return self._prefixes[token]

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side."""
        pair = (left, right)
        if pair not in self._neighbours:
            if len(self._neighbours) > MAX_REMEMBERED:
                self._neighbours.clear()
            self._neighbours[pair] = not self._would_merge(left, right)
        return self._neighbours[pair]

    def _would_merge(self, left: int, right: int) -> bool:
        """Whether some merge joins bytes of both tokens before each is complete.

        Beside the border lie ever larger parts of both tokens. Two parts merge if they
        form a token that comes before the next merge of either; of equal merges the
        left one comes first.
        """
        for a, a_until in self._border_parts(left, -1):
            for b, b_until in self._border_parts(right, 0):
                rank = self._ranks.get(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return True
        return False

    def _border_parts(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The parts that lie at one end of ``token`` while it is merged, from the whole to
        a single byte, each with the rank of the merge that ends it."""
        if (token, side) not in self._edges:
            parts, until = [], float("inf")
            part = self._bytes[token]
            while True:
                parts.append((part, until))
                if len(part) == 1:
                    break
                until = self._ranks[part]
                part = self._halves(part)[side]
            self._edges[token, side] = parts
        return self._edges[token, side]

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self._ranks.get(a + b, len(self._ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The vocabulary in the content of a rank file."""
    return {base64.b64decode(token): int(i) for token, i in map(bytes.split, rank_file.splitlines())}


@lru_cache(maxsize=1)
def byte_pair_encoder(rank_file: bytes) -> BytePairEncoder:
    """The encoder of this Python process, so that tasks share what it remembers."""
    return BytePairEncoder(read_ranks(rank_file))


@lru_cache(maxsize=1)
def _decoding_table(rank_file: bytes) -> list[bytes]:
    return token_bytes(read_ranks(rank_file))


def encoded_documents(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every document.

    Null texts count as empty and have no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(rank_file)
        for batch in batches:
            # One document at a time: ids take more room than text.
            for i in range(batch.num_rows):
                ids = encoder.encode(batch["text"][i].as_py() or "")
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(i, 1), pa.array([ids], pa.binary())], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, ENCODED)


def decoded(ids: Column, rank_file: bytes) -> Column:
    """The bytes that ``ids`` stand for."""

    @F.pandas_udf("binary")
    def to_bytes(column: pd.Series) -> pd.Series:
        tokens = _decoding_table(rank_file)
        return column.map(lambda x: decode(x, tokens))

    return to_bytes(ids)


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Token counts and digests of the ids, and of the bytes they decode to, for every
    stored document. The vocabulary is ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        rank_file = f.read()
    encoded = encoded_documents(read_documents(spark, location), rank_file)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), rank_file), 256).alias("decoded_sha256"),
    )
