"""Quality rules for documents, with line frequencies counted across documents.

A line that many documents of one host share (navigation, notices, licences) says
nothing about any of them. Lines are normalised and hashed, the distinct documents
that hold each line are counted per host, lines above the limit are removed, and a
document that has little else is rejected. Two rules on the document alone come
first: a minimum length and a maximum share of repeated passages.

Exact copies of a text count as one document. Otherwise a text copied often enough would
lose every line, and the copy worth keeping would go with the others. Pages that differ,
however little, are counted each: a template does not get better by filling the page.

Edge cases: a null text has no words and is rejected as too short; documents without
a host form one host; rows that repeat get a verdict each, the same one; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.rows import WHITE_RUN, read_documents, row_number, stripped, words
from ledgerlens.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A line is removed when more distinct documents of its host hold it.
MAX_DOCUMENTS_PER_LINE = 10
# A document is depleted when less than this share of its words is left.
MIN_WORDS_LEFT_PERCENT = 20


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` loops over it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_in_repeated_windows(hashes: Column) -> Column:
    """The number of words covered by three-word windows that occur at least twice.

    ``hashes`` holds a hash for each window, by position. Sorting brings equal
    windows together, so the work stays close to linear in very long texts.
    """
    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = lambda s: F.filter(
        s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
    )
    starts = F.sort_array(F.transform(_let(by_hash, repeated), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(p - a["last"], F.lit(3))).alias("n"), p.alias("last")),
        lambda a: a["n"],
    )
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def line_key(host: Column, line: Column) -> Column:
    """Identifies a line of a host, whatever its case and surrounding white space."""
    return F.xxhash64(host, F.lower(stripped(line)))


def measured(documents: DataFrame) -> DataFrame:
    """One row per document: its own measures, and each line's key and word count.

    Reads every text once; what follows works on these short rows.
    """
    d = documents.select(
        row_number(documents).alias("row"), "doc_id", F.col("source").alias("host"), F.coalesce("text", F.lit("")).alias("text")
    )
    d = d.withColumns(
        {"tokens": words(F.col("text")), "lines": F.filter(F.split("text", "\n"), lambda x: F.length(stripped(x)) > 0)}
    )
    n = F.size("tokens")
    window = F.transform("tokens", lambda w, i: F.xxhash64(w, F.get("tokens", i + 1), F.get("tokens", i + 2)))
    d = d.withColumn("hashes", F.slice(window, F.lit(1), F.greatest(n - 2, F.lit(0))))
    long = lambda c: c.cast("bigint")
    return d.select(
        "row",
        "doc_id",
        long(n).alias("n_words"),
        long(F.length(F.array_join("tokens", ""))).alias("word_chars"),
        long(F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        long(words_in_repeated_windows(F.col("hashes"))).alias("n_repeat_words"),
        F.xxhash64("text").alias("text_hash"),
        F.transform(
            "lines",
            lambda x: F.struct(line_key(F.col("host"), x).alias("key"), F.size(F.split(stripped(x), WHITE_RUN)).alias("words")),
        ).alias("lines"),
    )


def frequent_lines(measures: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """The keys of lines held by more than ``max_documents`` distinct texts of a host."""
    held = measures.select(F.explode("lines.key").alias("key"), "text_hash").distinct()
    return held.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > max_documents).select("key")


def quality_verdicts(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    max_documents_per_line: int = MAX_DOCUMENTS_PER_LINE,
    min_words_left_percent: int = MIN_WORDS_LEFT_PERCENT,
) -> DataFrame:
    """One row per document (doc_id, source, text): measures, rule results and verdict.

    Columns: row, doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words_left (outside frequent lines), frequent (the keys of those lines),
    base_failed, kept.
    """
    measures = materialize(measured(documents), "line_frequency")
    removed = (
        measures.select("row", F.inline("lines"))
        .join(frequent_lines(measures, max_documents_per_line), "key")
        .groupBy("row")
        .agg(F.sum("words").alias("removed"), F.collect_set("key").alias("frequent"))
    )
    words_left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    depleted = 100 * words_left < min_words_left_percent * F.col("n_words")
    return (
        measures.drop("lines", "text_hash")
        .join(removed, "row", "left")
        .withColumns({"n_words_left": words_left, "base_failed": base_failed, "kept": ~base_failed & ~depleted})
        .drop("removed")
    )


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, without their frequent lines (text and n_chars follow).

    Other columns, and texts without such lines, pass through untouched.
    """
    verdicts = materialize(quality_verdicts(documents).where("kept").select("row", "frequent"), "quality_verdicts")
    lines = F.filter(
        F.split("kept_row.text", "\n"),
        lambda x: ~F.coalesce(F.array_contains("frequent", line_key(F.col("kept_row.source"), x)), F.lit(False)),
    )
    text = F.when(F.col("frequent").isNull(), F.col("kept_row.text")).otherwise(F.array_join(lines, "\n"))
    chars = F.when(F.col("frequent").isNull(), F.col("kept_row.n_chars")).otherwise(F.length(text))
    return (
        documents.select(F.struct("*").alias("kept_row"), row_number(documents).alias("row"))
        # A verdict for each row grows as the table does, so it is never broadcast.
        .join(verdicts.hint("merge"), "row")
        .select(F.col("kept_row").withField("text", text).withField("n_chars", chars.cast("bigint")).alias("kept_row"))
        .select("kept_row.*")
    )


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """The quality verdict on every stored document."""
    return quality_verdicts(read_documents(spark, location)).drop("row", "frequent")
