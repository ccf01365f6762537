"""Load jobs: surrogate ids, budget inserts, the budget submission merge, the CSV feed
ingest and the sample-ledger seeder.

Parquet has no multi-table transactions, so loads are published through a
:class:`LedgerStore`: every run writes its new rows (for one or several tables) into
its own load folder and then writes a commit marker. Readers see the base tables plus
committed loads only, so a run stopped midway leaves no trace, tables written by one
load appear together, and a rerun sees exactly what earlier runs committed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.functions.ledger import CREDIT, DEBIT, side
from ledgerlens.functions.money import local_time
from ledgerlens.model import POSTING_COLUMNS, SCHEMAS, Ledger
from ledgerlens.operators.quality import violations
from ledgerlens.session import is_missing_path
from ledgerlens.sources.csv_feed import FEED_ROW_COLUMNS, parse_feed
from ledgerlens.sources.synth import synth_budgets, synth_postings

BUDGET_KEY = ["department_id", "account_id", "fiscal_year", "fiscal_month"]
MARKER = "load_id string, tables array<string>, replaces array<string>"
BUDGET_COLUMNS = [f.name for f in SCHEMAS["budgets"].fields]


class LedgerStore:
    """Base tables (read-only, possibly absent) plus committed loads under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base or {}

    def committed(self) -> dict[str, list[str]]:
        """The committed loads with their tables (a short list: one entry per run, not per row).

        The markers name the tables of each load, so no load is opened to find them. Tables
        that a later load replaces are left out.
        """
        try:
            reader = self.spark.read.schema(MARKER).option("recursiveFileLookup", "true")
            marks = reader.json(f"{self.root}/_commits").collect()
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return {}
        replaced = {(old, name) for r in marks for old in r["replaces"] for name in r["tables"]}
        return {r["load_id"]: [t for t in r["tables"] if (r["load_id"], t) not in replaced] for r in sorted(marks, key=lambda r: r["load_id"])}

    def holds(self, name: str) -> bool:
        """Whether any committed load has rows of table ``name``."""
        return bool(self._load_paths(name))

    def _load_paths(self, name: str) -> list[str]:
        return [self.folder(load_id, name) for load_id, tables in self.committed().items() if name in tables]

    def folder(self, load_id: str, name: str) -> str:
        return f"{self.root}/_loads/{load_id}/{name}"

    def loaded(self, name: str, schema) -> DataFrame | None:
        """Rows of table ``name`` added by committed loads, or None if there are none."""
        paths = self._load_paths(name)
        return self.spark.read.schema(schema).parquet(*paths) if paths else None

    def table(self, name: str) -> DataFrame:
        """The base table plus its rows from committed loads."""
        schema = SCHEMAS[name]
        parts = [self.base[name].select(*schema.fieldNames())] if name in self.base else []
        added = self.loaded(name, schema)
        if added is not None:
            parts.append(added)
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reduce(lambda a, b: a.unionByName(b), parts)

    def max_id(self, name: str, col: str) -> int:
        """Largest ``col`` of table ``name`` (0 when empty).

        One aggregate per stored part (the base table and each committed load), each
        directly over its scan and reading one column; the partial maxima are then
        combined.
        """
        schema = SCHEMAS[name]
        parts = [self.base[name]] if name in self.base else []
        parts += [self.spark.read.schema(schema).parquet(p) for p in self._load_paths(name)]
        if not parts:
            return 0
        maxima = [df.agg(F.max(col).alias("m")) for df in parts]
        row = reduce(lambda a, b: a.unionByName(b), maxima).agg(F.max("m").alias("m")).collect()[0]
        return int(row["m"] or 0)

    def commit(self, tables: dict[str, DataFrame], replaces: list[str] | None = None) -> str:
        """Write every table of one load, then mark the load committed.

        With ``replaces``, the tables take the place of those in the earlier loads named. The
        single marker makes both happen at once.
        """
        load_id = self.new_load()
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(self.folder(load_id, name))
        self.mark(load_id, list(tables), replaces)
        return load_id

    def new_load(self) -> str:
        return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def mark(self, load_id: str, names: list[str], replaces: list[str] | None = None) -> None:
        """Commit a load whose tables are already written to their folders."""
        mark = self.spark.createDataFrame([(load_id, names, replaces or [])], MARKER)
        mark.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{load_id}")


def max_id(df: DataFrame, col: str) -> int:
    """Largest value of an id column (0 for an empty table): one aggregate value."""
    row = df.agg(F.max(col).alias("m")).collect()[0]
    return int(row["m"] or 0)


def surrogate_keys(batch: DataFrame, existing: DataFrame | int, id_col: str, new_col: str | None = None) -> DataFrame:
    """Give every batch row a new unique id above the largest ``id_col`` of ``existing``
    (a table, or its current maximum when the caller already knows it).

    Ids are ``max + 1 + monotonically_increasing_id()``: unique and increasing within
    the job without a global sort, with gaps between partitions. They depend on the
    batch's partitioning, so callers write the result once before reusing it.
    """
    base = existing if isinstance(existing, int) else max_id(existing, id_col)
    return batch.withColumn(new_col or id_col, F.lit(base + 1) + F.monotonically_increasing_id())


def stable_surrogate_keys(batch: DataFrame, existing: DataFrame, id_col: str, new_col: str, folder: str) -> DataFrame:
    """:func:`surrogate_keys`, written once to ``folder`` and read back, so every read
    of the result sees the same assignment."""
    surrogate_keys(batch, existing, id_col, new_col).write.mode("errorifexists").parquet(folder)
    return batch.sparkSession.read.parquet(folder)


# --- Budget submissions ---------------------------------------------------------------

def classify_submissions(submissions: DataFrame, ledger: Ledger) -> DataFrame:
    """Submissions with ``reason``: NULL when valid, else the first failed rule, checked
    in this order: ``unknown_department``, ``unknown_account``, ``bad_month`` (outside
    1-12), ``missing_amount``."""
    depts = ledger.dim("departments").select("department_id", F.lit(True).alias("dept_ok"))
    accts = ledger.dim("accounts").select("account_id", F.lit(True).alias("acct_ok"))
    s = submissions.join(depts, "department_id", "left").join(accts, "account_id", "left")
    reason = (
        F.when(F.col("dept_ok").isNull(), F.lit("unknown_department"))
        .when(F.col("acct_ok").isNull(), F.lit("unknown_account"))
        .when(~F.col("fiscal_month").between(1, 12), F.lit("bad_month"))
        .when(F.col("budget_amount").isNull(), F.lit("missing_amount"))
    )
    return s.withColumn("reason", reason).drop("dept_ok", "acct_ok")


def budget_insert_ignore(budgets: DataFrame, submissions: DataFrame, ledger: Ledger) -> DataFrame:
    """Budget lines that an insert ignoring existing keys and invalid lines would add.

    The first valid submission of each new key wins, by ``submitted_at`` then
    ``submission_id``; keys already in ``budgets`` keep their amount.
    """
    valid = classify_submissions(submissions, ledger).where(F.col("reason").isNull())
    first = valid.groupBy(*BUDGET_KEY).agg(
        F.min_by(
            F.struct("budget_amount", "submission_id"), F.struct("submitted_at", "submission_id")
        ).alias("first")
    )
    new = first.join(budgets.select(*BUDGET_KEY), BUDGET_KEY, "left_anti")
    return new.select(*BUDGET_KEY, "first.budget_amount", "first.submission_id")


def budget_submission_merge(store: LedgerStore, submissions: DataFrame, ledger: Ledger,
                            load_time: dt.datetime) -> DataFrame:
    """Validate submissions, quarantine bad lines and add first submissions of new keys
    to budgets with fresh ids above the current maximum. Returns the budgets table.

    Each invalid submission is quarantined once, whether or not a key is new. A rerun
    with the same submissions finds everything present and commits nothing.
    """
    budgets = store.table("budgets")
    bad = classify_submissions(submissions, ledger).where(F.col("reason").isNotNull())
    bad = bad.select("submission_id", "reason").dropDuplicates(["submission_id"])
    known = store.loaded("quarantine", bad.schema)
    if known is not None:
        known = known.select(F.col("submission_id").alias("known_id"))
        bad = bad.join(known, F.col("submission_id").eqNullSafe(F.col("known_id")), "left_anti")
    new = budget_insert_ignore(budgets, submissions, ledger)
    tables = {}
    if not new.isEmpty():
        rows = surrogate_keys(new, store.max_id("budgets", "budget_id"), "budget_id")
        tables["budgets"] = rows.withColumn("created_at", local_time(load_time)).select(*BUDGET_COLUMNS)
    if not bad.isEmpty():
        tables["quarantine"] = bad
    if tables:
        store.commit(tables)
    return store.table("budgets")


# --- CSV feed ingest -------------------------------------------------------------------

def validate_feed_rows(rows: DataFrame, ledger: Ledger) -> DataFrame:
    """Typed feed rows with ``reason`` NULL when acceptable, and the side normalised.

    Rejection reasons, checked in this order: ``missing_field`` (date, department,
    account, amount or side), ``bad_side``, ``unknown_department``,
    ``unknown_account``, ``description_too_long`` (over 255 characters).
    """
    depts = ledger.dim("departments").select("department_id", F.lit(True).alias("dept_ok"))
    accts = ledger.dim("accounts").select("account_id", F.lit(True).alias("acct_ok"))
    r = rows.withColumn("transaction_type", side()).join(depts, "department_id", "left").join(
        accts, "account_id", "left"
    )
    required = ["transaction_date", "department_id", "account_id", "amount", "transaction_type"]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when(~F.col("transaction_type").isin(DEBIT, CREDIT), F.lit("bad_side"))
        .when(F.col("dept_ok").isNull(), F.lit("unknown_department"))
        .when(F.col("acct_ok").isNull(), F.lit("unknown_account"))
        .when(F.length("description") > 255, F.lit("description_too_long"))
    )
    return r.withColumn("reason", reason).drop("dept_ok", "acct_ok")


def feed_ingest(store: LedgerStore, lines: DataFrame, ledger: Ledger, load_time: dt.datetime) -> DataFrame:
    """Parse export files, quarantine rejects and append accepted lines to postings.

    Lines are identified by file name and number: those recorded by a committed load are
    skipped, so a rerun or a restart after a stop loads each line exactly once, also when
    a file arrives in pieces. Returns the accepted feed rows of every committed load.
    """
    done = store.loaded("lines", "file_name string, line_number bigint")
    todo = lines
    if done is not None:
        done = done.select(F.col("file_name").alias("done_file"), F.col("line_number").alias("done_line"))
        same = F.col("file_name").eqNullSafe(F.col("done_file")) & F.col("line_number").eqNullSafe(F.col("done_line"))
        todo = lines.join(done, same, "left_anti")
    if not todo.isEmpty():
        # Lines are parsed and checked once; what follows reads the staged rows.
        parsed = parse_feed(todo).withColumnRenamed("reason", "malformed")
        checked = validate_feed_rows(parsed, ledger).withColumn("reason", F.coalesce("malformed", "reason"))
        staged = f"{store.root}/_staging/{uuid.uuid4().hex}"
        checked.select(*FEED_ROW_COLUMNS, "reason").write.parquet(staged)
        rows = store.spark.read.parquet(staged)
        accepted_rows = rows.where("reason IS NULL").select(*FEED_ROW_COLUMNS)
        rejects = rows.where("reason IS NOT NULL").select("file_name", "line_number", "reason")
        top = store.max_id("postings", "transaction_id")
        postings = surrogate_keys(accepted_rows, top, "transaction_id").withColumn(
            "created_at", local_time(load_time)
        )
        store.commit(
            {
                "feed_rows": accepted_rows,
                "postings": postings.select(*POSTING_COLUMNS),
                "quarantine": rejects,
                "lines": todo.select("file_name", "line_number"),
            }
        )
    schema = ", ".join(
        f"{c} {t}"
        for c, t in zip(
            FEED_ROW_COLUMNS,
            ["string", "bigint", "date", "bigint", "bigint", "string", "decimal(15,2)", "string", "string"],
        )
    )
    rows = store.loaded("feed_rows", schema)
    return rows if rows is not None else store.spark.createDataFrame([], schema)


# --- Sample ledger seeding -----------------------------------------------------------


def seed_sample_ledger(store: LedgerStore, ledger: Ledger, n: int, year: int = 2024, seed: int = 42,
                       load_time: dt.datetime | None = None) -> DataFrame:
    """Generate ``n`` postings and one year of budgets, validate, and load both together.

    Postings get ids above the current maximum and ``created_at`` = load time; only
    budget keys absent from the budgets table are inserted (existing amounts win).
    Nothing is written when validation finds a violation, and both tables are
    published by one commit. Returns ``table_name, rows_added``.
    """
    load_time = load_time or dt.datetime(2025, 1, 1)
    stamp = local_time(load_time)
    first_id = store.max_id("postings", "transaction_id") + 1
    new_postings = synth_postings(ledger, n, seed=seed, first_id=first_id).withColumn("created_at", stamp)
    budgets_now = store.table("budgets")
    new_keys = synth_budgets(ledger, year, seed).join(budgets_now.select(*BUDGET_KEY), BUDGET_KEY, "left_anti")
    new_budgets = surrogate_keys(new_keys, store.max_id("budgets", "budget_id"), "budget_id").withColumn(
        "created_at", stamp
    )
    staged = f"{store.root}/_staging/{uuid.uuid4().hex}"
    new_postings.select(*POSTING_COLUMNS).write.parquet(f"{staged}/postings")
    new_budgets.select(*BUDGET_COLUMNS).write.parquet(f"{staged}/budgets")
    p = store.spark.read.parquet(f"{staged}/postings")
    b = store.spark.read.parquet(f"{staged}/budgets")
    checked = violations(ledger.replace(postings=p, budgets=b))
    found = checked.where(F.col("table_name").isin("postings", "budgets")).limit(1).collect()
    if found:
        raise ValueError(f"generated rows break a ledger rule: {found[0].asDict()}")
    store.commit({"postings": p, "budgets": b})
    def added(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows_added")).select(F.lit(name).alias("table_name"), "rows_added")

    return added(p, "postings").unionByName(added(b, "budgets"))


BUDGET_INSERT_IGNORE_SQL = """
WITH v AS (
  SELECT s.* FROM budget_submissions s
  WHERE s.department_id IN (SELECT department_id FROM departments)
    AND s.account_id IN (SELECT account_id FROM accounts)
    AND s.fiscal_month BETWEEN 1 AND 12 AND s.budget_amount IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY department_id, account_id, fiscal_year, fiscal_month
                                   ORDER BY submitted_at, submission_id) AS rn FROM v)
SELECT department_id, account_id, fiscal_year, fiscal_month, budget_amount, submission_id FROM f
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM budgets b WHERE b.department_id = f.department_id AND b.account_id = f.account_id
    AND b.fiscal_year = f.fiscal_year AND b.fiscal_month = f.fiscal_month)
"""
