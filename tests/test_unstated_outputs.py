"""Queries whose output plain SQL cannot state exactly: checked by held-out accuracy,
rank bounds, laws and agreement with their batch counterparts."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerlens import queries as lq
from ledgerlens.operators import approx, learn, quality
from ledgerlens.plans import exports

from .conftest import sf_dir
from .oracle import duck


def test_auto_coding_held_out_accuracy(spark, ledger):
    out = learn.auto_code_postings(ledger).cache()
    n = out.count()
    held = (
        ledger.postings.where(F.col("description").isNotNull() & F.year("transaction_date").isin(2024))
        .join(ledger.accounts.select("account_id", "category_id"), "account_id")
        .join(ledger.categories.select("category_id"), "category_id", "left_semi")
        .count()
    )
    assert n == held
    assert out.where("predicted_category_id = true_category_id").count() >= 0.95 * n
    known = ledger.categories.select(F.col("category_id").alias("predicted_category_id"))
    assert out.join(known, "predicted_category_id", "left_anti").count() == 0


def test_quantile_ranks_within_one_percent(ledger):
    got = {r.account_id: r for r in approx.approx_amount_quantiles(ledger).collect()}
    con = duck(sf_dir())
    for account_id, r in list(got.items())[:40]:
        amounts = [a for (a,) in con.execute(
            f"SELECT amount FROM postings WHERE account_id = {account_id} AND amount IS NOT NULL ORDER BY amount"
        ).fetchall()]
        n = len(amounts)
        assert n == r.row_count
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, (account_id, value)
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * n), (account_id, q)


def test_surrogate_keys_unique_above_max_and_stable(spark, ledger):
    out = lq.surrogate_keys(spark, sf_dir())
    top = ledger.budgets.agg(F.max("budget_id")).first()[0]
    subs = spark.read.parquet(f"{sf_dir()}/budget_submissions.parquet")
    assert out.count() == subs.count() == out.select("budget_id").distinct().count()
    assert out.where(F.col("budget_id") <= top).count() == 0
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, out.collect()))


def test_validation_table_counts_and_replacement(spark, ledger):
    target = tempfile.mkdtemp(prefix="run-") + "/violations"
    first = exports.ledger_validation(ledger, target)
    counts = {r["check"]: r["count"] for r in first.groupBy("check").count().collect()}
    assert counts.get("required", 0) == quality.check_required(ledger).count()
    assert counts.get("unique", 0) == quality.check_unique(ledger).count()
    assert counts.get("references", 0) == quality.check_references(ledger).count()
    assert counts.get("domains", 0) == quality.check_domains(ledger).count()
    again = exports.ledger_validation(ledger, target)
    assert again.count() == sum(counts.values())


def test_dashboard_refresh_manifest(spark, ledger):
    target = tempfile.mkdtemp(prefix="run-")
    manifest = {r.dataset: r.row_count for r in exports.dashboard_refresh(ledger, target).collect()}
    assert manifest["headline_totals"] == 1 and manifest["ledger_coverage"] == 1
    for name, fn in exports.DASHBOARD.items():
        assert manifest[name] == fn(ledger).count() == exports.read_published(spark, target, name).count()


def test_forecast_and_clusters_shape(ledger):
    fc = learn.revenue_forecast(ledger).collect()
    assert len(fc) == 12 and fc[0].fiscal_month == "2025-01"
    cl = learn.department_spend_clusters(ledger).collect()
    assert len({r.department_id for r in cl}) == len(cl) > 0
    assert all(0 <= r.cluster < 4 for r in cl)


def test_clusters_take_more_categories_than_a_pivot(spark, ledger):
    expected = learn.department_spend_clusters(ledger).collect()
    spark.conf.set("spark.sql.pivotMaxValues", "2")
    try:
        assert learn.department_spend_clusters(ledger).collect() == expected
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")
