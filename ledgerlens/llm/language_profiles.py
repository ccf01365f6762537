"""The language of documents by rank-order profiles.

A language is described by its most frequent n-grams, in order. A document is compared
with each profile by the out-of-place distance: how far each of its own most frequent
n-grams is from its place in the profile, with the full length for those it lacks.

Profiles are learned from labelled documents: from all of them, or for languages with
more than :data:`SAMPLE_DOCUMENTS` from about that many, drawn by a hash.

Edge cases: a text that is null or has no letters is ``und`` with score 0; between
profiles at the same distance the first by name wins; a table without labels gives
``und`` throughout; rows that repeat are predicted alike; a text counts as a whole, whatever
its length; other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import read_documents

PROFILE_GRAMS = 300
SAMPLE_DOCUMENTS = 5_000
UNDETERMINED = "und"
# Combining marks belong to the word around them, but are no letters alone.
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")
# A character takes 21 bits, so three of them fit a signed 64-bit number.
CHAR_BITS = 21
# Long texts are counted piece by piece, as the numbers take far more room than the text.
CHARS_AT_A_TIME = 1_000_000


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One ascending list of values and their counts out of several."""
    if len(found) == 1:
        return found[0]
    values, at = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
    return values, np.bincount(at, np.concatenate([c for _, c in found]), len(values)).astype(np.int64)


def _grams(text: str, n: int) -> np.ndarray:
    """The grams that begin in the first ``n`` characters of ``text``, numbered."""
    one = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.int64)
    two = (one[:-1] << CHAR_BITS) + one[1:]
    three = (two[:-1] << CHAR_BITS) + one[2:]
    space = one == ord(" ")
    return np.concatenate([one[:n][~space[:n]], two[:n], three[:n][~space[1:-1][:n]]])


def gram_counts(text: str, chars_at_a_time: int = CHARS_AT_A_TIME) -> tuple[np.ndarray, np.ndarray]:
    """The one- to three-letter grams of ``text`` as ascending numbers, and how often each
    occurs; words are padded by spaces."""
    letters = NOT_LETTERS.sub(" ", text.lower()).strip()
    if not LETTER.search(letters):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    padded = f" {letters} "
    pieces = (padded[at : at + chars_at_a_time + 2] for at in range(0, len(padded), chars_at_a_time))
    return _merged([np.unique(_grams(piece, chars_at_a_time), return_counts=True) for piece in pieces])


def most_frequent(values: np.ndarray, counts: np.ndarray, n: int = PROFILE_GRAMS) -> np.ndarray:
    """The ``n`` most frequent of the ascending ``values``, most frequent first, ties by value."""
    if len(values) > n:
        enough = counts >= np.partition(counts, -n)[-n]
        values, counts = values[enough], counts[enough]
    return values[np.argsort(-counts, kind="stable")[:n]]


def learn_profiles(labelled: DataFrame, n: int = PROFILE_GRAMS, sample: int = SAMPLE_DOCUMENTS) -> dict[str, list[int]]:
    """The profile of each language in ``labelled`` (doc_id, text, lang)."""
    labelled = labelled.where("lang IS NOT NULL").select("doc_id", "text", "lang")
    # One row for each language.
    shares = {r["lang"]: sample / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return {}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share
    sampled = labelled.where(drawn & F.col("text").isNotNull()).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                values, counts = _merged([gram_counts(t) for t in texts])
                yield pd.DataFrame({"lang": lang, "gram": values, "n": counts})

    counts = sampled.mapInPandas(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= n)
    # At most n rows for each language.
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def language_of(text: Column, profiles: dict[str, list[int]], n: int = PROFILE_GRAMS) -> Column:
    """A struct of lang_pred and score: the nearest profile, and one minus its distance as
    a share of the largest possible."""
    langs = sorted(profiles)
    known = np.unique(np.array([g for lang in langs for g in profiles[lang]] + [-1], dtype=np.int64))
    places = np.full((len(langs), len(known)), -1)
    for i, lang in enumerate(langs):
        places[i, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(content: str | None) -> tuple[str, float]:
        own = most_frequent(*gram_counts(content or ""), n)
        if not len(own) or not langs:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        place = np.where(known[at] == own, places[:, at], -1)
        distances = np.where(place < 0, n, np.abs(place - np.arange(len(own)))).sum(axis=1)
        best = int(distances.argmin())
        return langs[best], 1 - float(distances[best]) / (n * len(own))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every stored document. A quarter of the documents, chosen by a
    checksum of their ids, is held out from learning."""
    documents = read_documents(spark, location)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    profiles = learn_profiles(documents.where(~held_out))
    predicted = documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), profiles).alias("p"))
    return predicted.select("doc_id", "held_out", "p.lang_pred", "p.score")
