"""Results do not depend on the session time zone."""

import datetime as dt

import pytest

from ledgerlens.operators import analysis, kpis


@pytest.mark.parametrize(
    "fn",
    [kpis.monthly_summary, analysis.close_restatement, analysis.late_postings, analysis.trial_balance],
)
def test_same_rows_in_two_time_zones(spark, ledger, fn):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(sorted(map(repr, fn(ledger).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
