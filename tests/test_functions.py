"""Column helpers: exact percentages, labels and month keys."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.money import month_key, month_label, pct, thousands_label


@pytest.mark.parametrize(
    "n, d, places, want",
    [
        ("23.00", "160.00", 2, "14.38"),  # 14.375 rounds away from zero
        ("-23.00", "160.00", 2, "-14.38"),
        ("23.00", "-160.00", 2, "-14.38"),
        ("1.00", "3.00", 2, "33.33"),
        ("2.00", "3.00", 1, "66.7"),
        ("0.00", "5.00", 2, "0.00"),
        ("5.00", "0.00", 2, None),
        ("99999999999999999999999.99", "0.01", 2, "999999999999999999999999900.00"),
    ],
)
def test_pct_is_exact(spark, n, d, places, want):
    df = spark.createDataFrame([(D(n), D(d))], "n decimal(25,2), d decimal(25,2)")
    got = df.select(pct(F.col("n"), F.col("d"), places).alias("p")).first().p
    assert got == (None if want is None else D(want))


def test_thousands_labels(spark):
    values = [("-400.00",), ("0.00",), ("126709.00",), ("-54380.00",), ("500.00",), ("-500.00",), ("1499.99",)]
    df = spark.createDataFrame([(D(v),) for (v,) in values], "x decimal(20,2)")
    got = [r[0] for r in df.select(thousands_label(F.col("x"), signed=True)).collect()]
    assert got == ["$-0K", "$0K", "+$127K", "$-54K", "+$1K", "$-1K", "+$1K"]
    plain = [r[0] for r in df.select(thousands_label(F.col("x"))).collect()]
    assert plain[2] == "$127K" and plain[0] == "$-0K"


def test_month_key_and_label(spark):
    df = spark.createDataFrame([(2023 * 12 + 0,), (2024 * 12 + 11,)], "mi int")
    got = [tuple(r) for r in df.select(month_key(F.col("mi")), month_label(F.col("mi"))).collect()]
    assert got == [("2023-01", "Jan '23"), ("2024-12", "Dec '24")]
