"""Jobs over tables stored as folders, repeated runs, and input that arrives in pieces.

The export lines and submissions here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import queries
from ledgerlens.model import SCHEMAS, Ledger
from ledgerlens.operators import kpis
from ledgerlens.plans import exports, loads
from ledgerlens.session import work_path
from ledgerlens.sources.csv_feed import parse_feed
from tests.conftest import sf_dir

LOAD_TIME = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """The small tables, with postings and feed lines as folders of several files."""
    folder = tmp_path_factory.mktemp("split")
    for name in os.listdir(sf_dir("sf0.001")):
        source = os.path.join(sf_dir("sf0.001"), name)
        if name in ("postings.parquet", "feed_lines.parquet"):
            spark.read.parquet(source).repartition(3).write.parquet(str(folder / name))
        else:
            (folder / name).symlink_to(source)
    return str(folder)


def _line(number, description='"a ""quoted"" text"'):
    return ("f.csv", number, f"2024-01-0{number},1,1,{description},10.00,DEBIT,R{number}")


def test_long_quoted_fields_parse(spark):
    long = '"' + 'x""' * 50_000 + '"'
    rows = parse_feed(spark.createDataFrame([_line(1, long), _line(2, long + "x")], SCHEMAS["feed_lines"])).collect()
    assert [r.reason for r in rows] == [None, "field_count"]
    assert rows[0].description == 'x"' * 50_000


def test_invalid_submissions_are_quarantined_without_new_keys(spark, tmp_path):
    ledger = Ledger.load(spark, sf_dir("sf0.001"))
    schema = SCHEMAS["budget_submissions"]
    values = {"submission_id": 1, "department_id": -1, "account_id": -1, "fiscal_year": 2024, "fiscal_month": 1}
    bad = spark.createDataFrame([tuple(values.get(f.name) for f in schema)] * 2, schema)
    store = loads.LedgerStore(spark, str(tmp_path))
    for _ in range(2):
        loads.budget_submission_merge(store, bad, ledger, LOAD_TIME)
        rows = store.loaded("quarantine", "submission_id bigint, reason string").collect()
        assert [tuple(r) for r in rows] == [(1, "unknown_department")]


def test_exported_sheets_keep_white_space(spark, monkeypatch):
    sheet = spark.createDataFrame([(" Treasury ", 1), ("Sales", 2)], "department string, n int")
    monkeypatch.setattr(exports, "report_datasets", lambda ledger, year: {"Sheet": sheet})
    target = work_path(spark, "sheets")
    exports.kpi_workbook_export(Ledger.load(spark, sf_dir("sf0.001")), target, "2024-01")
    assert exports.read_report(spark, target, "Sheet", "2024-01", sheet.schema).exceptAll(sheet).isEmpty()


def test_only_finished_rows_move_to_the_sorting_task(spark):
    frame = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    plan = kpis.small_sorted(frame, "k")._jdf.queryExecution().executedPlan().toString()
    top = plan[: plan.index("HashAggregate")]
    assert "Sort" in top and "Exchange SinglePartition" in top.replace("RoundRobinPartitioning(1)", "SinglePartition")
