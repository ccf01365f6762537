"""Round trips, loads and their reruns, written into a fresh folder per test."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.model import SCHEMAS, read_table
from ledgerlens.operators import approx, hierarchy, quality
from ledgerlens.plans import exports, loads
from ledgerlens.sources import csv_feed, synth

from .conftest import sf_dir
from .oracle import duck

LOAD = dt.datetime(2025, 1, 1)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scan_rejects_mistyped_column(spark):
    bad = spark.createDataFrame([(1, "x")], "transaction_id int, description string")
    with pytest.raises(Exception, match="postings"):
        from ledgerlens.model import conform

        conform(bad, "postings")


def test_feed_parse_matches_counts_and_reruns_load_once(spark, ledger):
    lines = read_table(spark, sf_dir(), "feed_lines")
    rows, rejected = csv_feed.csv_parse_quarantine(lines)
    body = lines.where((F.trim("line") != "") & (F.col("line") != csv_feed.FEED_HEADER)).count()
    assert rows.count() + rejected.count() == body
    store = loads.LedgerStore(spark, scratch(), {"postings": ledger.postings})
    first = loads.feed_ingest(store, lines, ledger, LOAD).count()
    again = loads.feed_ingest(store, lines, ledger, LOAD).count()
    assert first == again > 0
    assert store.table("postings").count() == ledger.postings.count() + first
    assert store.table("postings").groupBy("transaction_id").count().where("count > 1").count() == (
        ledger.postings.groupBy("transaction_id").count().where("count > 1").count()
    )


def test_bad_feed_lines_are_quarantined(spark):
    # made-up export lines for the test: a bad date, a bad amount and a short line
    lines = spark.createDataFrame(
        [("f.csv", 1, csv_feed.FEED_HEADER), ("f.csv", 2, "2024-02-30,1,1,x,1.00,DEBIT,R"),
         ("f.csv", 3, "2024-02-01,1,1,x,abc,DEBIT,R"), ("f.csv", 4, "2024-02-01,1,1,x,1.00,DEBIT"),
         ("f.csv", 5, '2024-02-01,1,1,"a, ""b""",-1.5,DEBIT,')],
        SCHEMAS["feed_lines"],
    )
    rows, rejected = csv_feed.csv_parse_quarantine(lines)
    assert {r.line_number: r.reason for r in rejected.collect()} == {2: "bad_date", 3: "bad_amount", 4: "field_count"}
    good = rows.first()
    assert (good.description, good.amount, good.reference_number) == ('a, "b"', D("-1.50"), None)


def test_budget_merge_first_wins_and_rerun_adds_nothing(spark, ledger):
    subs = read_table(spark, sf_dir(), "budget_submissions")
    store = loads.LedgerStore(spark, scratch(), {"budgets": ledger.budgets})
    new = loads.budget_insert_ignore(ledger.budgets, subs, ledger)
    after = loads.budget_submission_merge(store, subs, ledger, LOAD)
    assert after.count() == ledger.budgets.count() + new.count()
    assert loads.budget_submission_merge(store, subs, ledger, LOAD).count() == after.count()
    top = ledger.budgets.agg(F.max("budget_id")).first()[0]
    added = after.join(ledger.budgets.select("budget_id"), "budget_id", "left_anti")
    assert added.where(F.col("budget_id") <= top).count() == 0
    assert added.select("budget_id").distinct().count() == added.count()
    assert loads.budget_insert_ignore(after, subs, ledger).count() == 0


def test_seed_commits_both_tables(spark, ledger):
    store = loads.LedgerStore(spark, scratch(), {"postings": ledger.postings, "budgets": ledger.budgets})
    first = dict(loads.seed_sample_ledger(store, ledger, 1000, 2025, 5, LOAD).collect())
    second = dict(loads.seed_sample_ledger(store, ledger, 1000, 2025, 5, LOAD).collect())
    assert first["postings"] == 1000 and first["budgets"] > 0
    assert second == {"postings": 1000, "budgets": 0}
    assert store.table("postings").count() == ledger.postings.count() + 2000


def test_synth_is_partitioning_independent(spark, ledger):
    a = synth.synth_postings(ledger, 20000, seed=3)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = synth.synth_postings(ledger, 20000, seed=3)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert same_rows(a, b)
    assert a.select("transaction_id").distinct().count() == 20000
    budgets = synth.synth_budgets(ledger, 2024, 3)
    assert budgets.where(~F.col("budget_amount").between(3000, 15000)).count() == 0


def test_stratified_sample_counts(spark, ledger):
    s = approx.stratified_audit_sample(ledger, 0.01, 9)
    got = {r[0]: r[1] for r in s.groupBy("department_id").count().collect()}
    want = {r[0]: -(-r[1] // 100) for r in ledger.postings.groupBy("department_id").count().collect()}
    assert got == want
    assert s.exceptAll(ledger.postings).count() == 0


def test_sketches_within_bounds(ledger):
    d = {r.fiscal_month: r.distinct_references for r in approx.approx_distinct_references(ledger).collect()}
    exact = dict(duck(sf_dir()).execute(approx.APPROX_DISTINCT_REFERENCES_SQL).fetchall())
    assert d.keys() == exact.keys()
    assert all(abs(d[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    q = approx.approx_amount_quantiles(ledger)
    assert q.where((F.col("p50") > F.col("p90")) | (F.col("p90") > F.col("p99"))).count() == 0


def test_cycle_in_category_tree_fails(spark, ledger):
    cats = ledger.categories.withColumn(
        "parent_id", F.when(F.col("category_id") == 1, F.lit(5)).otherwise(F.col("parent_id"))
    )
    looped = ledger.replace(categories=cats)
    with pytest.raises(hierarchy.CategoryCycle):
        hierarchy.category_tree_rollup(looped)
    flags = {r.category_id: r.on_cycle for r in hierarchy.category_ancestry(looped).collect()}
    assert flags[1] and flags[5] and not flags[20]


def test_injected_defects_are_reported(spark, ledger):
    p = ledger.postings.limit(3)
    # made-up defects: a NULL amount, an unknown department, an invalid side
    bad = p.withColumn("amount", F.lit(None).cast("decimal(15,2)")).withColumn("department_id", F.lit(99).cast("bigint"))
    bad = bad.withColumn("transaction_type", F.lit("TRANSFER"))
    clean = ledger.replace(postings=bad)
    required = {r.rule for r in quality.check_required(clean).where("table_name = 'postings'").collect()}
    refs = {r.rule for r in quality.check_references(clean).where("table_name = 'postings'").collect()}
    doms = {r.rule for r in quality.check_domains(clean).where("table_name = 'postings'").collect()}
    assert "not_null:amount" in required and "ref:department_id" in refs and "enum:transaction_type" in doms


def test_summary_refresh_replaces_only_listed_months(spark, ledger):
    target = scratch() + "/summary"
    exports.summary_refresh(ledger.postings, target)
    full = exports.read_summary(spark, target)
    assert same_rows(full, exports.summary_rows(ledger.postings))
    trimmed = ledger.postings.where(F.col("transaction_date") < F.lit(dt.date(2024, 12, 1)))
    exports.summary_refresh(trimmed, target, ["2024-12", "2024-11"])
    after = exports.read_summary(spark, target)
    assert after.where("fiscal_month = '2024-12'").count() == 0
    assert same_rows(after, exports.summary_rows(trimmed))


def test_exports_publish_versions(spark, ledger):
    target = scratch()
    manifest = {r.dataset: r.row_count for r in exports.kpi_suite_export(ledger, target).collect()}
    assert manifest["monthly_summary"] == exports.read_published(spark, target, "monthly_summary").count()
    sheets = exports.kpi_workbook_export(ledger, target, "2024-12").collect()
    assert len(sheets) == 3 and all(r.row_count > 0 for r in sheets)


def test_deep_tree_broken_link_and_cycle(spark, ledger):
    # a made-up tree: a 105-level chain under 1 (past the default recursion limit), a chain ending at a missing parent,
    # and a three-category loop
    rows = [(1, "root", "EXPENSE", None)] + [(i, f"c{i}", "EXPENSE", i - 1) for i in range(2, 106)]
    rows += [(500, "orphan child", "EXPENSE", 999), (501, "grandchild", "EXPENSE", 500)]
    rows += [(700, "a", "EXPENSE", 702), (701, "b", "EXPENSE", 700), (702, "c", "EXPENSE", 701), (703, "d", "EXPENSE", 700)]
    cats = spark.createDataFrame(rows, SCHEMAS["transaction_categories"])
    tree = ledger.replace(categories=cats)
    got = {r.category_id: (r.root_id, r.depth, r.broken_link, r.on_cycle) for r in hierarchy.category_ancestry(tree).collect()}
    assert got[105] == (1, 104, False, False)
    assert got[1] == (1, 0, False, False)
    assert got[501] == (500, 1, True, False)
    assert got[500] == (500, 0, True, False)
    assert got[700] == (None, None, False, True) and got[703] == (None, None, False, True)
    with pytest.raises(hierarchy.CategoryCycle, match="70[0-2]"):
        hierarchy.category_tree_rollup(tree)


def test_exports_from_monthly_totals_equal_those_from_postings(odd_ledger):
    totals = exports.with_monthly_totals(odd_ledger)
    for name, dataset in {**exports.KPI_SUITE, **exports.DASHBOARD}.items():
        if name != "ledger_coverage":
            got, want = dataset(totals), dataset(odd_ledger)
            assert got.dtypes == want.dtypes, name
            assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name
