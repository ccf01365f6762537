"""Corrections and compaction of a stored ledger; the mix of generated postings.

All postings are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.model import SCHEMAS
from ledgerlens.plans import compaction, corrections, exports
from ledgerlens.plans.loads import LedgerStore
from ledgerlens.session import work_path
from ledgerlens.sources import synth


def _posting(rng, i):
    day = rng.choice([None, dt.date(2024, 1, 5), dt.date(2024, 2, 5)])
    amount = rng.choice([None, D(rng.randint(-5, 50))])
    return (i, day, rng.choice([None, 1, 2]), rng.choice([1, 2]), None, amount, rng.choice(["DEBIT", " credit", "TRANSFER", None]), None, None)


def test_summary_follows_the_changes(spark):
    """Late, corrected, removed and repeated postings against a summary built anew."""
    rng, ledger = random.Random(9), {}
    store = LedgerStore(spark, work_path(spark, "corrections_test"))
    schema = SCHEMAS["postings"]
    for _ in range(4):
        batch = {i: (_posting(rng, i), rng.random() < 0.3) for i in rng.sample(range(40), 25)}
        ledger = {i: row for i, row in ledger.items() if i not in batch} | {i: row for i, (row, removed) in batch.items() if not removed}
        rows = [(*row, removed) for row, removed in batch.values()]
        changes = spark.createDataFrame(rows, f"{schema.simpleString()[7:-1].replace(':', ' ')}, removed boolean")
        corrections.apply_changes(store, changes)
        commits = store.committed()
        corrections.apply_changes(store, changes)
        assert store.committed() == commits, "changes that arrive again alter nothing"
        current = spark.createDataFrame(list(ledger.values()), schema)
        assert sorted(map(tuple, corrections.current_postings(store).collect())) == sorted(map(tuple, current.collect()))
        expected = sorted(map(tuple, exports.summary_rows(current).collect()), key=repr)
        assert sorted(map(tuple, corrections.read_summary(store).collect()), key=repr) == expected


def test_a_group_with_a_total_of_zero_stays(spark):
    store = LedgerStore(spark, work_path(spark, "corrections_test"))
    assert corrections.read_summary(store).isEmpty() and corrections.current_postings(store).isEmpty()
    rows = [(i, dt.date(2024, 1, 1), 1, 1, None, D(a), "DEBIT", None, None) for i, a in ((1, 5), (2, -5))]
    corrections.apply_changes(store, spark.createDataFrame(rows, SCHEMAS["postings"]).withColumn("removed", F.lit(False)))
    assert [tuple(r) for r in corrections.read_summary(store).collect()] == [("2024-01", 1, 1, "DEBIT", 0, 2)]


def test_stored_postings_are_found_without_moving_them(spark, capsys):
    """Only the changes are shuffled, to the buckets of the ledger, however many loads it has."""
    store = LedgerStore(spark, work_path(spark, "corrections_test"))
    for start in (0, 50):
        rows = [(i, dt.date(2024, 1, 1), 1, 1, None, D(i), "DEBIT", None, None) for i in range(start, start + 100)]
        corrections.apply_changes(store, spark.createDataFrame(rows, SCHEMAS["postings"]).withColumn("removed", F.lit(False)))
    current = corrections.current_postings(store)
    assert sorted(r.transaction_id for r in current.collect()) == list(range(150))
    current.explain()
    assert "Exchange" not in capsys.readouterr().out


def _shares_read(rows, column):
    """For each value of ``column``, the share of rows in files whose range includes it."""
    files = rows.groupBy(F.input_file_name()).agg(F.min(column).alias("a"), F.max(column).alias("b"), F.count(F.lit(1)).alias("n")).collect()
    total = sum(f.n for f in files)
    values = [r[0] for r in rows.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") < total / 20).collect()]
    return [sum(f.n for f in files if f.a is not None and f.a <= v <= f.b) / total for v in values]


def test_slices_hold_equal_numbers_of_rows(spark):
    rows = [(dt.date(1970, 1, 10), i % 8, None) for i in range(400)]
    postings = spark.createDataFrame(rows, "transaction_date date, department_id bigint, account_id bigint")
    starts = compaction.slice_starts(postings, 4)
    assert starts == {"transaction_date": [9, 9, 9], "department_id": [2, 4, 6], "account_id": []}


def test_compaction(spark, ledger, monkeypatch):
    store = LedgerStore(spark, work_path(spark, "compaction_test"))
    assert compaction.compact_postings(store).isEmpty()
    loads = ledger.postings.randomSplit([1.0] * 4, seed=1)
    for rows in loads[:3]:
        store.commit({"postings": rows, "other": rows.select("transaction_id").limit(1)})
    before = store.committed()

    with monkeypatch.context() as patch:
        # Stops after the new files are written, before they are committed.
        patch.setattr(spark, "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            compaction.compact_postings(store)
    assert store.committed() == before

    compact = compaction.compact_postings(store)
    store.commit({"postings": loads[3]})
    everything = store.table("postings")
    assert everything.exceptAll(ledger.postings).isEmpty() and ledger.postings.exceptAll(everything).isEmpty()
    assert [t for t in store.committed().values()].count(["other"]) == 3
    assert len(compact.inputFiles()) <= 64
    for column in compaction.FILTERED:
        assert max(_shares_read(compact, column)) <= 0.5
    assert compaction.compact_postings(store).count() == ledger.postings.count()


def test_generated_postings_keep_their_mix(ledger):
    kinds = F.when(F.col("transaction_type") == "CREDIT", "revenue").otherwise("cost").alias("kind")
    rows = synth.synth_postings(ledger, 20_000).groupBy(kinds).count().collect()
    shares = {r.kind: r["count"] / 20_000 for r in rows}
    assert shares["revenue"] == pytest.approx(0.4, abs=0.015) and shares["cost"] == pytest.approx(0.6, abs=0.015)
    weights = {"REVENUE": 0.2, "EXPENSE": 0.5, "COGS": 0.3}
    typed = ledger.accounts.join(ledger.categories, "category_id").select("account_id", "category_type")
    rows = synth.synth_postings(ledger, 20_000, weights=weights).join(typed, "account_id").groupBy("category_type").count().collect()
    assert {r.category_type: r["count"] / 20_000 for r in rows} == pytest.approx(weights, abs=0.015)
