"""Ledger data model: declared schemas of the ledger tables and a typed loader.

A single-entry general ledger: postings (the fact) and budgets against departments,
accounts and a category tree, plus two raw inputs (budget submissions and CSV export
lines). Money is ``decimal(15,2)``, ids are ``bigint`` and audit times are
``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "postings": _schema(
        ("transaction_id", T.LongType()),
        ("transaction_date", T.DateType()),
        ("department_id", T.LongType()),
        ("account_id", T.LongType()),
        ("description", T.StringType()),
        ("amount", MONEY),
        ("transaction_type", T.StringType()),
        ("reference_number", T.StringType()),
        ("created_at", T.TimestampNTZType()),
    ),
    "accounts": _schema(
        ("account_id", T.LongType()),
        ("account_code", T.StringType()),
        ("account_name", T.StringType()),
        ("category_id", T.LongType()),
        ("is_active", T.BooleanType()),
    ),
    "transaction_categories": _schema(
        ("category_id", T.LongType()),
        ("category_name", T.StringType()),
        ("category_type", T.StringType()),
        ("parent_id", T.LongType()),
    ),
    "departments": _schema(
        ("department_id", T.LongType()),
        ("department_name", T.StringType()),
        ("manager_name", T.StringType()),
        ("cost_center", T.StringType()),
        ("created_at", T.TimestampNTZType()),
    ),
    "budgets": _schema(
        ("budget_id", T.LongType()),
        ("department_id", T.LongType()),
        ("account_id", T.LongType()),
        ("fiscal_year", T.IntegerType()),
        ("fiscal_month", T.IntegerType()),
        ("budget_amount", MONEY),
        ("created_at", T.TimestampNTZType()),
    ),
    "budget_submissions": _schema(
        ("submission_id", T.LongType()),
        ("batch_id", T.LongType()),
        ("submitted_at", T.TimestampNTZType()),
        ("department_id", T.LongType()),
        ("account_id", T.LongType()),
        ("fiscal_year", T.IntegerType()),
        ("fiscal_month", T.IntegerType()),
        ("budget_amount", MONEY),
    ),
    "feed_lines": _schema(
        ("file_name", T.StringType()),
        ("line_number", T.LongType()),
        ("line", T.StringType()),
    ),
}

# The five tables of the ledger proper (the raw inputs are loaded on demand).
LEDGER_TABLES = ("postings", "accounts", "transaction_categories", "departments", "budgets")

POSTING_COLUMNS = [f.name for f in SCHEMAS["postings"].fields]

# Allowed values and length limits declared by the ledger schema.
SIDES = ("DEBIT", "CREDIT")
CATEGORY_TYPES = ("REVENUE", "EXPENSE", "COGS", "ASSET", "LIABILITY")
MAX_LENGTHS = {
    "departments": {"department_name": 100, "manager_name": 100, "cost_center": 20},
    "transaction_categories": {"category_name": 100},
    "accounts": {"account_code": 20, "account_name": 150},
    "postings": {"description": 255, "reference_number": 50},
}
# decimal(15,2) holds absolute values below 10^13.
MONEY_LIMIT = 10**13


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and project to it.

    Only the schema is inspected, so this costs no job. Values are never changed.
    """
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"table {name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"table {name}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(*declared.fieldNames())


def read_table(spark: SparkSession, location: str, name: str, check: bool = True) -> DataFrame:
    """Read one ledger table from ``<location>/<name>.parquet`` with its declared schema.

    With ``check`` the stored schema is compared first (a footer read) and a missing
    or mistyped column is reported by name. Without it the declared schema is imposed
    directly; a stored column of another type then fails when the scan runs.
    """
    path = table_path(location, name)
    if check:
        return conform(spark.read.parquet(path), name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Ledger:
    """The five ledger tables as lazy DataFrames.

    Tables may be given as DataFrames or as zero-argument loaders; a loader runs on
    first use, so a query touching two tables never inspects the other three.
    Dimension tables are joined with a broadcast only after :meth:`bounded` has
    checked, in one small job, that they hold at most ``BROADCAST_MAX_ROWS`` rows;
    beyond that the planner's own size estimate and sort-merge joins take over.
    """

    _NAMES = ("postings", "accounts", "categories", "departments", "budgets")

    def __init__(self, postings, accounts, categories, departments, budgets):
        self._tables = dict(zip(self._NAMES, (postings, accounts, categories, departments, budgets)))
        self._small: dict[str, bool] = {}

    def _get(self, name: str) -> DataFrame:
        value = self._tables[name]
        if not isinstance(value, DataFrame):
            value = self._tables[name] = value()
        return value

    postings = property(lambda self: self._get("postings"))
    accounts = property(lambda self: self._get("accounts"))
    categories = property(lambda self: self._get("categories"))
    departments = property(lambda self: self._get("departments"))
    budgets = property(lambda self: self._get("budgets"))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Ledger":
        def loader(name: str):
            return lambda: read_table(spark, location, name, check=False)

        return cls(
            postings=loader("postings"),
            accounts=loader("accounts"),
            categories=loader("transaction_categories"),
            departments=loader("departments"),
            budgets=loader("budgets"),
        )

    def replace(self, **tables: DataFrame) -> "Ledger":
        values = dict(self._tables)
        values.update(tables)
        return Ledger(**values)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "postings": self.postings,
            "accounts": self.accounts,
            "transaction_categories": self.categories,
            "departments": self.departments,
            "budgets": self.budgets,
        }

    def bounded(self, *names: str) -> dict[str, bool]:
        """Whether each named dimension (``accounts``, ``categories``, ``departments``)
        is small enough to broadcast.

        Unchecked names are counted together in one job, each scan stopping after
        ``BROADCAST_MAX_ROWS + 1`` rows. The answer is remembered for the session per
        set of input files, so repeated queries over the same stored tables pay once.
        """
        todo = [n for n in names if n not in self._small]
        if todo:
            keys = {n: _files_key(getattr(self, n)) for n in todo}
            unknown = [n for n in todo if keys[n] is None or keys[n] not in _CHECKED]
            if unknown:
                counts = bounded_counts({n: getattr(self, n) for n in unknown}, BROADCAST_MAX_ROWS)
                for n in unknown:
                    small = counts.get(n, 0) <= BROADCAST_MAX_ROWS
                    if keys[n] is not None:
                        _CHECKED[keys[n]] = small
                    self._small[n] = small
            for n in todo:
                if n not in self._small:
                    self._small[n] = _CHECKED[keys[n]]
        return {n: self._small[n] for n in names}

    def dim(self, name: str) -> DataFrame:
        """A dimension table, marked for broadcast when its size check passed."""
        df = getattr(self, name)
        small = self.bounded(*DIMENSIONS)
        return F.broadcast(df) if small[name] else df


# Size checks already made in this process, by the files a dimension was read from.
_CHECKED: dict[tuple, bool] = {}


def _files_key(df: DataFrame) -> tuple | None:
    """The files behind a plain file scan (no job runs); None for other plans."""
    try:
        files = df.inputFiles()
    except Exception:
        return None
    if not files or df.isStreaming:
        return None
    return (tuple(sorted(files)), df.schema.simpleString(), df.semanticHash())


DIMENSIONS = ("accounts", "categories", "departments")

# Largest dimension, in rows, that joins are allowed to broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_counts(frames: dict[str, DataFrame], cap: int) -> dict[str, int]:
    """Row counts of several DataFrames, each capped at ``cap + 1``, in one job."""
    parts = [df.limit(cap + 1).select(F.lit(name).alias("t")) for name, df in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` holds at most ``BROADCAST_MAX_ROWS`` rows (a capped count)."""
    return df.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when :func:`fits_broadcast`; otherwise unchanged
    (joined by shuffle).

    Meant for small written tables (one row per group or per stratum): the count
    reads them, not the data they were derived from.
    """
    return F.broadcast(df) if fits_broadcast(df) else df
