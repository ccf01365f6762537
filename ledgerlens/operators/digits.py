"""First digits of amounts against Benford's law, an audit test for invented figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import typed
from ledgerlens.model import Ledger


def first_digit_test(ledger: Ledger) -> DataFrame:
    """How often each first digit occurs among an account's amounts, and how often it should.

    Amounts that grow or add up naturally start with 1 in 30% of cases and with 9 in 5%;
    people who make them up spread the digits more evenly. The first digit is the first one
    that is not zero, whatever the sign. Every account has nine rows, also for digits that
    never occur: each account is counted into nine columns in one pass, and only the finished
    counts are unfolded. ``mean_deviation`` tells how far the account is off altogether.
    """
    amounts = ledger.postings.where("account_id IS NOT NULL AND amount <> 0")
    first = F.substring(F.ltrim(F.abs("amount").cast("string"), F.lit("0.")), 1, 1).cast("int")
    counts = F.array(*[F.count_if(F.col("first") == digit) for digit in range(1, 10)]).alias("counts")
    accounts = amounts.select("account_id", first.alias("first")).groupBy("account_id").agg(counts, F.count(F.lit(1)).alias("total"))
    expected = lambda place: F.log10(1 + 1 / (place + 1))
    gaps = F.transform("counts", lambda n, place: F.abs(n / F.col("total") - expected(place)))
    accounts = accounts.withColumn("mean_deviation", F.aggregate(gaps, F.lit(0.0), lambda a, b: a + b) / 9)
    out = accounts.select("account_id", "total", "mean_deviation", F.posexplode("counts").alias("place", "posting_count"))
    out = out.withColumns(
        {"digit": F.col("place") + 1, "share": F.col("posting_count") / F.col("total"), "expected_share": expected(F.col("place"))}
    )
    return typed(
        out, "account_id bigint, digit int, posting_count bigint, share double, expected_share double, mean_deviation double"
    )


FIRST_DIGIT_TEST_SQL = """
WITH d AS (
  SELECT account_id, CAST(regexp_extract(CAST(abs(amount) AS VARCHAR), '[1-9]') AS INT) AS digit
  FROM postings WHERE account_id IS NOT NULL AND amount <> 0),
g AS (
  SELECT a.account_id, CAST(x.digit AS INT) AS digit, count(d.digit) AS posting_count
  FROM (SELECT DISTINCT account_id FROM d) a CROSS JOIN range(1, 10) x(digit)
  LEFT JOIN d ON d.account_id = a.account_id AND d.digit = x.digit GROUP BY 1, 2),
s AS (
  SELECT *, posting_count / sum(posting_count) OVER (PARTITION BY account_id) AS share, log10(1 + 1 / digit) AS expected_share
  FROM g)
SELECT *, avg(abs(share - expected_share)) OVER (PARTITION BY account_id) AS mean_deviation FROM s
"""
