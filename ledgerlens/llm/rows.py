"""Shared pieces: word and line splitting, row numbers, dropping rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters that separate words: space, tab, line feed, vertical tab, form feed
# and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/documents.parquet")


def stripped(text: Column) -> Column:
    """``text`` without white space at either end."""
    return F.trim(text, F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """The words of ``text``; an empty array for null and for white space alone."""
    bare = stripped(text)
    return F.when(F.length(bare) > 0, F.split(bare, WHITE_RUN)).otherwise(F.array().cast("array<string>"))


def row_number(table: DataFrame) -> Column:
    """Identifies each row of ``table`` by its file and its position there.

    The same row gets the same value however often the files are read, with any number
    of executors and any split of the files. Steps that decide about rows rely on this
    to find them again without a unique column. A table that does not come straight from
    files is numbered by partition and position instead; persist or write it first if it
    would not be computed alike twice.
    """
    try:
        place = table.metadataColumn("_metadata")
    except AnalysisException:
        file, position = F.lit(0).cast("bigint"), F.monotonically_increasing_id()
    else:
        file, position = F.xxhash64(place["file_path"]), place["row_index"]
    return F.struct(file.alias("file"), position.alias("position"))


def without_rows(table: DataFrame, dropped: DataFrame) -> DataFrame:
    """``table`` without the rows whose :func:`row_number` is in ``dropped.row``.

    Every column of ``table`` passes through untouched, whatever its name.
    """
    numbered = table.select(F.struct("*").alias("kept_row"), row_number(table).alias("row"))
    return numbered.join(dropped.select("row"), "row", "left_anti").select("kept_row.*")
