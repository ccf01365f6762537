"""The month-end job, exports for others and the comparison of copies.

Secrets and altered rows are made up for the tests.
"""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from ledgerlens.model import read_table
from ledgerlens.operators import kpis
from ledgerlens.plans import anonymized, bi_extract, comparison, loads, month_end
from ledgerlens.session import work_path

from .conftest import data_root, sf_dir

LOAD = dt.datetime(2025, 1, 1)
SECRET = b"made up for this test only"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _run(spark, ledger, folder):
    lines, submissions = (read_table(spark, sf_dir(), t) for t in ("feed_lines", "budget_submissions"))
    # One file comes again under a later name.
    again = lines.where(F.col("file_name") == lines.agg(F.min("file_name")).first()[0]).withColumn("file_name", F.lit("zz"))
    store = loads.LedgerStore(spark, f"{folder}/store", {"budgets": ledger.budgets})
    overview = month_end.month_end_run(store, ledger, lines.union(again), submissions, LOAD, f"{folder}/reports", 2024)
    return store, _rows(overview)


def _contents(store):
    tables = [store.table("postings").drop("transaction_id"), store.table("budgets").drop("budget_id"), store.loaded("quarantine", "reason string")]
    return [t.groupBy(F.xxhash64(*t.columns)).count().agg(F.count(F.lit(1)), F.sum("count"), F.bit_xor(F.xxhash64("*"))).first() for t in tables]


@pytest.fixture(scope="module")
def finished(spark, ledger):
    return _run(spark, ledger, work_path(spark, "month_end_test"))


def test_month_end_loads_everything_once(spark, ledger, finished):
    store, overview = finished
    start = ledger.postings.select("transaction_id").distinct().count()
    accepted = store.loaded("feed_rows", "file_name string")
    assert accepted.where("file_name = 'zz'").isEmpty()
    ids = store.table("postings").select("transaction_id")
    assert ids.count() == ids.distinct().count() == start + accepted.count()
    current = ledger.replace(postings=store.table("postings"))
    summary = {r[0]: tuple(r[1:]) for r in kpis.monthly_summary(current).collect()}
    assert {r[0]: r[2:5] for r in overview if r[1]} == summary
    assert sum(r[6] for r in overview) == store.table("budgets").where("fiscal_month BETWEEN 1 AND 12").agg(F.sum("budget_amount")).first()[0]


@pytest.mark.parametrize("step", ["posting_dedup", "feed_ingest", "budget_submission_merge", "kpi_workbook_export"])
def test_month_end_goes_on_after_a_stop(spark, ledger, finished, monkeypatch, step):
    folder, whole = work_path(spark, "month_end_test"), getattr(month_end, step)

    def stops(*args):
        # The first step only prepares rows; the others have done their work when the job stops.
        if step != "posting_dedup":
            whole(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(month_end, step, stops)
        with pytest.raises(RuntimeError, match="stopped"):
            _run(spark, ledger, folder)
    store, overview = _run(spark, ledger, folder)
    assert overview == finished[1] and _contents(store) == _contents(finished[0])
    commits = store.committed()
    assert _run(spark, ledger, folder)[1] == overview and store.committed() == commits


def test_anonymized_ledger(spark):
    postings = read_table(spark, f"{data_root()}/odd", "postings")
    shared = anonymized.anonymized_ledger(postings, SECRET, work_path(spark, "anonymized_test"))
    expect = lambda column, value: None if value is None else hmac.new(SECRET, f"{column}:{value}".encode(), hashlib.sha256).hexdigest()
    names = [f.split()[0] for f in anonymized.COLUMNS.split(", ")]
    originals = {new: old for old, new in anonymized.KEYS.items()}
    rows = [tuple(expect(originals[n], r[originals[n]]) if n in originals else r[n] for n in names) for r in postings.collect()]
    assert _rows(shared) == sorted(rows, key=repr)
    assert all(file.endswith(".csv.gz") for file in shared.inputFiles())
    # Hashing every department without the secret finds none of the keys.
    keys = {r[0] for r in shared.select("department_key").distinct().collect()}
    tried = {hashlib.sha256(f"{p}{i}".encode()).hexdigest() for i in range(100_000, 101_000) for p in ("", "department_id:")}
    assert not keys & tried
    with pytest.raises(ValueError, match="secret"):
        anonymized.anonymized(postings, b"short")


def test_extract_adds_up_to_the_monthly_summary(spark, ledger):
    target = work_path(spark, "extract_test")
    bi_extract.bi_ledger_extract(ledger.replace(postings=ledger.postings.limit(5)), target)
    extract = bi_extract.bi_ledger_extract(ledger, target)
    assert extract.count() == ledger.postings.count()
    sums = extract.where("fiscal_month IS NOT NULL").groupBy("fiscal_month").pivot("measure", ["revenue", "cogs", "expenses"]).sum("amount")
    sums = {r[0]: tuple(x or 0 for x in r[1:]) for r in sums.collect()}
    assert sums == {r[0]: tuple(r[1:]) for r in kpis.monthly_summary(ledger).collect()}


def test_comparison_finds_every_difference_and_reads_little(spark, ledger):
    first = ledger.postings.dropDuplicates(["transaction_id"]).persist()
    ids = [r[0] for r in first.select("transaction_id").orderBy("transaction_id").limit(12).collect()]
    changed = F.col("transaction_id") == ids[3]
    moved = {
        "description": F.when(changed, F.lit(None)).otherwise(F.col("description")),
        "reference_number": F.when(changed, F.concat(F.lit("x"), F.col("transaction_id"))).otherwise(F.col("reference_number")),
    }
    second = first.where(F.col("transaction_id") != ids[7]).withColumns(moved).union(
        first.where(changed).withColumn("transaction_id", F.lit(10**12))
    )
    found = _rows(comparison.ledger_comparison(first, second))
    had = first.where(changed).first()
    columns = (["description"] if had.description is not None else []) + ["reference_number"]
    assert found == sorted([(ids[3], "changed", columns), (ids[7], "removed", []), (10**12, "added", [])], key=repr)
    swapped = {(r[0], r[1]) for r in _rows(comparison.ledger_comparison(second, first))}
    assert swapped == {(ids[3], "changed"), (ids[7], "added"), (10**12, "removed")}
    assert comparison.ledger_comparison(first, first.repartition(5)).isEmpty()
    ranges = comparison.differing_ranges(comparison.range_digests(first), comparison.range_digests(second))
    assert ranges.count() <= 3
