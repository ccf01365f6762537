"""Typed parsing of raw CSV export lines, with malformed lines set aside.

Export files arrive as text lines (``file_name, line_number, line``). Every line is
one RFC 4180 record of seven fields. Parsing runs entirely in built-in column
expressions: a regular expression checks the record shape, ``from_csv`` splits the
fields (doubled quotes inside quoted fields unescaped), and typed casts validate
each field, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header line of every export file, in field order.
FEED_HEADER = "transaction_date,department_id,account_id,description,amount,transaction_type,reference_number"
FEED_FIELDS = FEED_HEADER.split(",")

# One RFC 4180 field: quoted (quotes doubled inside) or unquoted without quotes or commas.
# It never steps back, so long fields need no stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
SEVEN_FIELDS = rf"^{_FIELD}(?:,{_FIELD}){{6}}$"

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_TEXT = r"^-?[0-9]+$"
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
AMOUNT_LIMIT = 10**13


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse feed lines into typed fields plus a ``reason`` (NULL for a good line).

    Blank lines and header lines are dropped. ``reason`` is ``field_count`` when the
    line is not exactly seven fields, else the first field that fails its type:
    ``bad_date``, ``bad_department_id``, ``bad_account_id`` or ``bad_amount``.
    """
    body = lines.where((F.trim("line") != "") & (F.col("line") != FEED_HEADER))
    schema = ", ".join(f"{f} STRING" for f in FEED_FIELDS)
    opts = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    parsed = body.withColumn("shape_ok", F.col("line").rlike(SEVEN_FIELDS)).withColumn(
        "f", F.from_csv(F.col("line"), schema, opts)
    )
    raw = {f: _empty_to_null(F.col(f"f.{f}")) for f in FEED_FIELDS}
    date = F.when(raw["transaction_date"].rlike(DATE_TEXT), F.try_to_date(raw["transaction_date"], "yyyy-MM-dd"))
    dept = F.when(raw["department_id"].rlike(INTEGER_TEXT), raw["department_id"].try_cast("bigint"))
    acct = F.when(raw["account_id"].rlike(INTEGER_TEXT), raw["account_id"].try_cast("bigint"))
    amount_ok = raw["amount"].rlike(AMOUNT_TEXT) & (F.abs(raw["amount"].try_cast("decimal(20,2)")) < AMOUNT_LIMIT)
    amount = F.when(amount_ok, raw["amount"].try_cast("decimal(15,2)"))
    reason = (
        F.when(~F.col("shape_ok"), F.lit("field_count"))
        .when(raw["transaction_date"].isNotNull() & date.isNull(), F.lit("bad_date"))
        .when(raw["department_id"].isNotNull() & dept.isNull(), F.lit("bad_department_id"))
        .when(raw["account_id"].isNotNull() & acct.isNull(), F.lit("bad_account_id"))
        .when(raw["amount"].isNotNull() & amount.isNull(), F.lit("bad_amount"))
    )
    return parsed.select(
        "file_name",
        "line_number",
        "line",
        date.alias("transaction_date"),
        dept.alias("department_id"),
        acct.alias("account_id"),
        raw["description"].alias("description"),
        amount.alias("amount"),
        raw["transaction_type"].alias("transaction_type"),
        raw["reference_number"].alias("reference_number"),
        reason.alias("reason"),
    )


FEED_ROW_COLUMNS = [
    "file_name",
    "line_number",
    "transaction_date",
    "department_id",
    "account_id",
    "description",
    "amount",
    "transaction_type",
    "reference_number",
]


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*FEED_ROW_COLUMNS)


def malformed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")


def csv_parse_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)``: typed rows of well-formed lines and the malformed lines."""
    parsed = parse_feed(lines)
    return well_formed(parsed), malformed(parsed)
