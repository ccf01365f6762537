"""Fragments for the reference SQL kept beside the queries.

The reference SQL states what a query returns in plain SQL over the stored tables
(views named after them). It is written for an engine that divides decimals in
floating point, so percentages are computed on integer cents and rounded half away
from zero by integer division.
"""

from __future__ import annotations

SIDE = "upper(trim(p.transaction_type))"

CLASSIFIED = (
    "postings p JOIN accounts a ON p.account_id = a.account_id "
    "JOIN transaction_categories c ON a.category_id = c.category_id"
)

MONTH = "strftime(p.transaction_date, '%Y-%m')"

REVENUE = f"(c.category_type = 'REVENUE' AND {SIDE} = 'CREDIT')"
COGS = f"(c.category_type = 'COGS' AND {SIDE} = 'DEBIT')"
EXPENSE = f"(c.category_type = 'EXPENSE' AND {SIDE} = 'DEBIT')"


def sum_if(cond: str, amount: str = "p.amount") -> str:
    return f"coalesce(sum(CASE WHEN {cond} THEN {amount} END), 0)"


def pct(n: str, d: str, places: int = 2, unit: int = 100) -> str:
    """``n / d * 100`` rounded half away from zero; ``unit`` scales inputs to integers."""
    s = 10 ** (places + 2)
    big_n = f"CAST(round(({n}) * {unit}) AS HUGEINT)"
    big_d = f"CAST(round(({d}) * {unit}) AS HUGEINT)"
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(CAST(sign({big_n}) * sign({big_d}) * "
        f"((abs({big_n}) * {2 * s} + abs({big_d})) // (2 * abs({big_d}))) AS DECIMAL(38,0)) "
        f"/ {10 ** places} AS DECIMAL(38,{places})) END)"
    )
