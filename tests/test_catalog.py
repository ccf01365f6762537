"""Catalog tables and starter dimension rows."""

import tempfile

from ledgerlens.model import SCHEMAS, Ledger
from ledgerlens.operators import quality
from ledgerlens.sources import catalog


def test_ledger_create_is_idempotent(spark):
    location = tempfile.mkdtemp(prefix="run-")
    first = catalog.ledger_create(spark, "ledger_test", location)
    second = catalog.ledger_create(spark, "ledger_test", location)
    assert first == second
    assert spark.table("ledger_test.postings").count() == 0
    assert "txn_year" in spark.table("ledger_test.postings").columns


def test_seed_dimensions_are_clean(spark):
    depts = catalog.dimension_seed(spark, "departments")
    cats = catalog.dimension_seed(spark, "transaction_categories")
    accts = catalog.dimension_seed(spark, "accounts")
    assert (depts.count(), cats.count(), accts.count()) == (5, 8, 8)
    ledger = Ledger(
        spark.createDataFrame([], SCHEMAS["postings"]), accts, cats, depts, spark.createDataFrame([], SCHEMAS["budgets"])
    )
    assert quality.violations(ledger).count() == 0
