"""Ledger constraint checks, run as table-wide jobs that return violations.

Parquet tables accept declared constraints without enforcing them, so each rule
becomes a scan that reports the rows breaking it. Each check reads a table once: the
rules of a row are gathered into an array and exploded, so a row with two broken
rules yields two violations from one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import CATEGORY_TYPES, MAX_LENGTHS, MONEY_LIMIT, SIDES, Ledger

# Columns each table declares NOT NULL (the ids are keys and checked by uniqueness).
REQUIRED = {
    "departments": ("department_name", "cost_center"),
    "transaction_categories": ("category_name", "category_type"),
    "accounts": ("account_code", "account_name", "category_id"),
    "budgets": ("department_id", "account_id", "fiscal_year", "fiscal_month", "budget_amount"),
    "postings": ("transaction_date", "department_id", "account_id", "amount", "transaction_type"),
}

# Declared unique keys: (table, rule suffix, columns).
UNIQUE_KEYS = (
    ("postings", "transaction_id", ("transaction_id",)),
    ("budgets", "budget_id", ("budget_id",)),
    ("departments", "department_id", ("department_id",)),
    ("transaction_categories", "category_id", ("category_id",)),
    ("accounts", "account_id", ("account_id",)),
    ("departments", "cost_center", ("cost_center",)),
    ("accounts", "account_code", ("account_code",)),
    ("budgets", "budget_key", ("department_id", "account_id", "fiscal_year", "fiscal_month")),
)

# Foreign keys: (table, column, parent table, parent column).
REFERENCES = (
    ("postings", "department_id", "departments", "department_id"),
    ("postings", "account_id", "accounts", "account_id"),
    ("budgets", "department_id", "departments", "department_id"),
    ("budgets", "account_id", "accounts", "account_id"),
    ("accounts", "category_id", "transaction_categories", "category_id"),
    ("transaction_categories", "parent_id", "transaction_categories", "category_id"),
)

# The ledger's name for each table that others refer to.
DIMENSION_OF = {"departments": "departments", "accounts": "accounts", "transaction_categories": "categories"}

ID_COLUMN = {
    "postings": "transaction_id",
    "budgets": "budget_id",
    "departments": "department_id",
    "transaction_categories": "category_id",
    "accounts": "account_id",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# A rule a row can break: the check it belongs to, its name, when it is broken, and the
# value to report with it.
Rule = tuple[str, str, Column, Column]


def _required_rules(table: str) -> list[Rule]:
    return [("required", f"not_null:{c}", F.col(c).isNull(), F.lit(None)) for c in REQUIRED[table]]


def _reference_rules(table: str) -> list[Rule]:
    """Rules over a table that went through :func:`_with_parents`."""
    columns = [c for t, c, _, _ in REFERENCES if t == table]
    return [("references", f"ref:{c}", F.col(c).isNotNull() & F.col(f"known_{c}").isNull(), F.col(c)) for c in columns]


def _with_parents(ledger: Ledger, table: str, df: DataFrame) -> DataFrame:
    """``df`` with a column ``known_<key>`` for each foreign key, null without a parent row."""
    for child, col, parent, parent_col in REFERENCES:
        if child == table:
            name = DIMENSION_OF[parent]
            keys = getattr(ledger, name).select(F.col(parent_col).alias(f"known_{col}")).distinct()
            keys = F.broadcast(keys) if ledger.bounded(name)[name] else keys
            df = df.join(keys, F.col(col) == F.col(f"known_{col}"), "left")
    return df


def _row_violations(table: str, df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per (row, broken rule), from one pass over ``df``."""
    broken = [
        F.when(is_broken, F.struct(F.lit(check).alias("check"), F.lit(rule).alias("rule"), value.cast("bigint").alias("value")))
        for check, rule, is_broken, value in rules
    ]
    return (
        df.where(reduce(lambda a, b: a | b, [is_broken for _, _, is_broken, _ in rules]))
        .select(F.col(ID_COLUMN[table]).cast("string").alias("row_key"), F.explode(F.array_compact(F.array(*broken))).alias("x"))
        .select("x.check", F.lit(table).alias("table_name"), "x.rule", "row_key", F.col("x.value").alias("missing_value"))
    )


def check_required(ledger: Ledger) -> DataFrame:
    """Every NULL in a column the ledger schema declares required."""
    frames = [_row_violations(t, df, _required_rules(t)) for t, df in ledger.tables().items()]
    return _union(frames).select("table_name", "rule", "row_key")


def check_unique(ledger: Ledger) -> DataFrame:
    """Values of declared unique keys that occur more than once (NULL never repeats)."""
    tables = ledger.tables()
    frames = []
    for table, rule, cols in UNIQUE_KEYS:
        df = tables[table].select(*cols)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols]) if len(cols) > 1 else F.col(cols[0]).cast(
            "string"
        )
        counted = df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(
            counted.where(F.col("occurrences") > 1).select(
                F.lit(table).alias("table_name"),
                F.lit(f"unique:{rule}").alias("rule"),
                value.alias("key_value"),
                "occurrences",
            )
        )
    return _union(frames)


def check_references(ledger: Ledger) -> DataFrame:
    """Rows whose non-NULL foreign key has no parent row."""
    frames = [
        _row_violations(t, _with_parents(ledger, t, df), _reference_rules(t))
        for t, df in ledger.tables().items()
        if _reference_rules(t)
    ]
    return _union(frames).select("table_name", "rule", "row_key", "missing_value")


def _domain_rules(table: str) -> list[Rule]:
    broken: dict[str, Column] = {}
    if table == "postings":
        broken["enum:transaction_type"] = ~F.col("transaction_type").isin(*SIDES)
        broken["range:amount"] = F.abs("amount") >= MONEY_LIMIT
    if table == "transaction_categories":
        broken["enum:category_type"] = ~F.col("category_type").isin(*CATEGORY_TYPES)
    if table == "budgets":
        broken["range:fiscal_month"] = ~F.col("fiscal_month").between(1, 12)
        broken["range:amount"] = F.abs("budget_amount") >= MONEY_LIMIT
    for col, limit in MAX_LENGTHS.get(table, {}).items():
        broken[f"length:{col}"] = F.length(col) > limit
    return [("domains", rule, is_broken, F.lit(None)) for rule, is_broken in broken.items()]


def check_domains(ledger: Ledger) -> DataFrame:
    """Values outside their declared domain: enums, months, string lengths, amount range."""
    frames = [_row_violations(t, df, _domain_rules(t)) for t, df in ledger.tables().items() if _domain_rules(t)]
    return _union(frames).select("table_name", "rule", "row_key")


def violations(ledger: Ledger) -> DataFrame:
    """All four checks in one table, each row tagged with its check.

    Every table is read once for all rules about single rows, and once for each
    unique key.
    """
    frames = [
        _row_violations(t, _with_parents(ledger, t, df), _required_rules(t) + _reference_rules(t) + _domain_rules(t))
        for t, df in ledger.tables().items()
    ]
    repeated = check_unique(ledger).select(
        F.lit("unique").alias("check"), "table_name", "rule", F.col("key_value").alias("row_key")
    )
    return _union(frames).drop("missing_value").unionByName(repeated)


CHECK_REQUIRED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, CAST({ID_COLUMN[t]} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t, cols in REQUIRED.items()
    for c in cols
)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'unique:{r}' AS rule, "
    + ("concat_ws('|', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + ")" if len(cols) > 1 else f"CAST({cols[0]} AS VARCHAR)")
    + f" AS key_value, count(*) AS occurrences FROM {t} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in cols)
    + f" GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, r, cols in UNIQUE_KEYS
)

CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'ref:{c}' AS rule, CAST(x.{ID_COLUMN[t]} AS VARCHAR) AS row_key, "
    f"x.{c} AS missing_value FROM {t} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {pt} y WHERE y.{pc} = x.{c})"
    for t, c, pt, pc in REFERENCES
)


def _domain_sql() -> str:
    parts = []

    def add(table: str, rule: str, cond: str) -> None:
        parts.append(
            f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST({ID_COLUMN[table]} AS VARCHAR) AS row_key "
            f"FROM {table} WHERE {cond}"
        )

    add("postings", "enum:transaction_type", "transaction_type NOT IN ('DEBIT', 'CREDIT')")
    add("postings", "range:amount", f"abs(amount) >= {MONEY_LIMIT}")
    add("transaction_categories", "enum:category_type", "category_type NOT IN ("
        + ", ".join(f"'{t}'" for t in CATEGORY_TYPES) + ")")
    add("budgets", "range:fiscal_month", "fiscal_month NOT BETWEEN 1 AND 12")
    add("budgets", "range:amount", f"abs(budget_amount) >= {MONEY_LIMIT}")
    for table, cols in MAX_LENGTHS.items():
        for col, limit in cols.items():
            add(table, f"length:{col}", f"length({col}) > {limit}")
    return " UNION ALL ".join(parts)


CHECK_DOMAINS_SQL = _domain_sql()
