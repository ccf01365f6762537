"""Column expressions for exact money arithmetic, percentages, labels and typing."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def zero() -> Column:
    """A decimal zero literal."""
    return F.lit(Decimal("0.00"))


def pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator * 100`` rounded half away from zero to ``places``.

    NULL when the denominator is 0 or NULL. The rounding is exact for any decimal
    inputs: the scaled quotient is split into an integral part and a remainder, so no
    digits are lost to the limited scale of decimal division.
    """
    scale = 10 ** (places + 2)
    d = F.when(denominator != 0, denominator)
    n = numerator * F.lit(scale)
    rem = n % d
    whole = ((n - rem) / d).cast("decimal(38,0)")
    away = F.when(F.abs(rem) * 2 >= F.abs(d), F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))).otherwise(
        F.lit(0)
    )
    return ((whole + away) / F.lit(Decimal(10 ** places))).cast(f"decimal(38,{places})")


def month_index(date_col: Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``): a compact integer month key."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_key(index_col: Column) -> Column:
    """Format a month index as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(index_col / 12).cast("int"), (index_col % 12 + 1).cast("int"))


def month_label(index_col: Column) -> Column:
    """Chart label of a month index, e.g. ``Jan '23``."""
    first = F.make_date(F.floor(index_col / 12).cast("int"), (index_col % 12 + 1).cast("int"), F.lit(1))
    return F.date_format(first, "MMM ''yy")


def thousands_label(x: Column, signed: bool = False) -> Column:
    """``$127K`` style label: ``$``, a minus for negatives, ``|x| / 1000`` rounded half
    away from zero, then ``K``. With ``signed`` a positive value gets a leading ``+``."""
    body = F.concat(
        F.lit("$"),
        F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
        F.round(F.abs(x) / F.lit(1000), 0).cast("decimal(38,0)").cast("string"),
        F.lit("K"),
    )
    if signed:
        body = F.when(x > 0, F.concat(F.lit("+"), body)).otherwise(body)
    return body


_SPLIT = re.compile(r",\s*(?![^()]*\))")


def typed(df: DataFrame, columns: str) -> DataFrame:
    """Project ``df`` to ``"name type, ..."`` in that order, casting each column."""
    out = []
    for part in _SPLIT.split(columns.strip()):
        name, dtype = part.strip().split(None, 1)
        out.append(F.col(name).cast(dtype).alias(name))
    return df.select(*out)


def local_time(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of the session
    time zone (the wall-clock text is cast, not an instant)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
