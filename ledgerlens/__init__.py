"""ledgerlens: ledger and budget analytics as Spark DataFrame jobs.

Queries take a :class:`~ledgerlens.model.Ledger` of lazy DataFrames and return lazy
DataFrames; jobs in :mod:`ledgerlens.plans` and :mod:`ledgerlens.streaming` write
tables. See the README for the list.
"""

from ledgerlens.model import Ledger, read_table

__all__ = ["Ledger", "read_table"]
