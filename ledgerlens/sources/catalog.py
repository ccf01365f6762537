"""Catalog tables for the ledger and the starter dimension rows.

``ledger_create`` (re)creates the five ledger tables in a catalog database with
their declared schemas; ``dimension_seed`` returns the starter departments,
categories and accounts a new ledger begins with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.model import SCHEMAS

# Starter departments: (name, cost centre). Manager names are left unset.
SEED_DEPARTMENTS = [
    ("Sales", "CC-001"),
    ("Operations", "CC-002"),
    ("Marketing", "CC-003"),
    ("Finance", "CC-004"),
    ("IT", "CC-005"),
]

# Starter categories: (name, type); none has a parent.
SEED_CATEGORIES = [
    ("Product Revenue", "REVENUE"),
    ("Service Revenue", "REVENUE"),
    ("Cost of Goods Sold", "COGS"),
    ("Salaries & Wages", "EXPENSE"),
    ("Marketing Spend", "EXPENSE"),
    ("Office & Admin", "EXPENSE"),
    ("Software & Tools", "EXPENSE"),
    ("Travel & Expenses", "EXPENSE"),
]

# Starter accounts: (code, name, category id).
SEED_ACCOUNTS = [
    ("4001", "Product Sales", 1),
    ("4002", "Consulting Revenue", 2),
    ("5001", "Direct COGS", 3),
    ("6001", "Employee Salaries", 4),
    ("6002", "Marketing Campaigns", 5),
    ("6003", "Office Rent & Utilities", 6),
    ("6004", "SaaS Subscriptions", 7),
    ("6005", "Business Travel", 8),
]

# Tables in creation order; dropping runs in reverse, dependents first.
TABLE_ORDER = ("departments", "transaction_categories", "accounts", "budgets", "postings")


def dimension_seed(spark: SparkSession, table: str, load_time: dt.datetime | None = None) -> DataFrame:
    """The starter rows of ``departments``, ``transaction_categories`` or ``accounts``,
    numbered from 1, with the declared schema."""
    stamp = load_time or dt.datetime(2025, 1, 1)
    if table == "departments":
        rows = [(i, name, None, cc, stamp) for i, (name, cc) in enumerate(SEED_DEPARTMENTS, 1)]
    elif table == "transaction_categories":
        rows = [(i, name, kind, None) for i, (name, kind) in enumerate(SEED_CATEGORIES, 1)]
    elif table == "accounts":
        rows = [(i, code, name, cat, True) for i, (code, name, cat) in enumerate(SEED_ACCOUNTS, 1)]
    else:
        raise ValueError(f"no starter rows for table {table}")
    return spark.createDataFrame(rows, SCHEMAS[table])


def ledger_create(spark: SparkSession, database: str, location: str | None = None) -> list[str]:
    """Drop and recreate the five ledger tables (Parquet) in ``database``.

    Running it twice leaves the same empty tables. Postings are partitioned by year
    and month of the transaction date, as the date layout writes them.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name in reversed(TABLE_ORDER):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    created = []
    for name in TABLE_ORDER:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        if name == "postings":
            spark.sql(
                f"CREATE TABLE `{database}`.`{name}` ({cols}, txn_year INT, txn_month INT) USING parquet "
                "PARTITIONED BY (txn_year, txn_month)"
            )
        else:
            spark.sql(f"CREATE TABLE `{database}`.`{name}` ({cols}) USING parquet")
        created.append(f"{database}.{name}")
    return created
