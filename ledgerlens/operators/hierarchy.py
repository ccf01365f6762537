"""The category tree: ancestry of each category and subtree rollups of postings.

Both work by doubling over the parent links: pointer jumping for ancestry, binary
lifting for subtree totals. Each round is a join over one row per category (a
dimension) written to the work folder, and the number of rounds grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import CREDIT, DEBIT, side
from ledgerlens.functions.money import typed, zero
from ledgerlens.model import BROADCAST_MAX_ROWS, Ledger
from ledgerlens.session import materialize

class CategoryCycle(ValueError):
    """The parent links of the category tree contain a cycle."""


def _rounds(n: int) -> int:
    """Doubling rounds that cover any chain among ``n`` categories."""
    return math.ceil(math.log2(n + 1)) + 1


def ancestry_jumps(ledger: Ledger) -> tuple[DataFrame, int]:
    """Final pointer-jumping state per category: ``t`` (chain end, or a category on a
    cycle when ``done`` is false), ``d`` (links followed), ``done`` and ``broken``.

    Every category starts pointing at its parent (or at itself when its parent is
    NULL or missing, which ends its chain); each round replaces the target by the
    target's target, doubling the reach, until all chains have ended. After
    :func:`_rounds` rounds every acyclic chain has; the target of a category that is
    still unresolved lies on the cycle its chain runs into. Each round is one self-join of the category table, written to
    the work folder so the plan does not grow with the rounds.
    """
    cats = ledger.categories.select("category_id", "parent_id")
    n = cats.count()
    small = n <= BROADCAST_MAX_ROWS  # every table here holds one row per category
    parents = cats.select(F.col("category_id").alias("parent_id"), F.lit(True).alias("known"))
    parents = F.broadcast(parents) if small else parents
    ends_here = F.col("parent_id").isNull() | F.col("known").isNull()
    state = cats.join(parents, "parent_id", "left").select(
        "category_id",
        F.when(ends_here, F.col("category_id")).otherwise(F.col("parent_id")).alias("t"),
        F.when(ends_here, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("d"),
        ends_here.alias("done"),
        (F.col("parent_id").isNotNull() & F.col("known").isNull()).alias("broken"),
    )
    state = materialize(state, "category_jumps")
    for _ in range(_rounds(n)):
        a, b = state.alias("a"), (F.broadcast(state) if small else state).alias("b")
        step = a.join(b, F.col("a.t") == F.col("b.category_id"), "left").select(
            F.col("a.category_id").alias("category_id"),
            F.when(F.col("a.done"), F.col("a.t")).otherwise(F.col("b.t")).alias("t"),
            F.when(F.col("a.done"), F.col("a.d")).otherwise(F.col("a.d") + F.col("b.d")).alias("d"),
            F.when(F.col("a.done"), F.lit(True)).otherwise(F.col("b.done")).alias("done"),
            F.when(F.col("a.done"), F.col("a.broken")).otherwise(F.col("b.broken")).alias("broken"),
        )
        state = materialize(step, "category_jumps")
        if state.where(~F.col("done")).isEmpty():
            break
    return state, n


def category_ancestry(ledger: Ledger) -> DataFrame:
    """Per category: top ancestor, depth, whether the chain ends at a missing parent,
    and whether it runs into a cycle (then ancestor and depth are NULL).

    Computed by pointer jumping (:func:`ancestry_jumps`), so the number of rounds grows
    with the logarithm of the longest chain, whatever its length.
    """
    state, _ = ancestry_jumps(ledger)
    out = state.select(
        "category_id",
        F.when(F.col("done"), F.col("t")).alias("root_id"),
        F.when(F.col("done"), F.col("d")).alias("depth"),
        (F.col("done") & F.col("broken")).alias("broken_link"),
        (~F.col("done")).alias("on_cycle"),
    )
    return typed(
        out.orderBy("category_id"),
        "category_id bigint, root_id bigint, depth int, broken_link boolean, on_cycle boolean",
    )


def own_totals(ledger: Ledger) -> DataFrame:
    """Debit and credit totals of postings per category of their account (any date)."""
    per_account = (
        ledger.postings.select("account_id", "amount", side().alias("side"))
        .groupBy("account_id")
        .agg(
            F.sum(F.when(F.col("side") == DEBIT, F.col("amount"))).alias("d"),
            F.sum(F.when(F.col("side") == CREDIT, F.col("amount"))).alias("c"),
        )
    )
    accounts = ledger.dim("accounts").select("account_id", "category_id")
    return (
        per_account.join(accounts, "account_id", "inner")
        .groupBy("category_id")
        .agg(F.coalesce(F.sum("d"), zero()).alias("debit_total"), F.coalesce(F.sum("c"), zero()).alias("credit_total"))
    )


def category_tree_rollup(ledger: Ledger) -> DataFrame:
    """Debit and credit totals per category, with the totals of its whole subtree.

    Raises :class:`CategoryCycle` naming a category on the cycle when parent links
    loop, before any result is produced.

    Subtree totals by binary lifting: in round ``k`` each category holds the totals
    of its descendants less than ``2^k`` links below it and its ancestor exactly
    ``2^k`` links up. A round adds, to each category, the totals held by the
    categories whose ``2^k``-ancestor it is (those cover the descendants ``2^k`` to
    ``2^(k+1) - 1`` links below), and squares the jump, until no category has an ancestor
    that far up. Every round is a pair of joins over one row per category.
    """
    jumps, n = ancestry_jumps(ledger)
    hit = jumps.where(~F.col("done")).select("t").orderBy("t").limit(1).collect()
    if hit:
        raise CategoryCycle(f"category parent links form a cycle through category {hit[0]['t']}")
    small = n <= BROADCAST_MAX_ROWS  # every table here holds one row per category

    def per_category(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    cats = ledger.categories.select("category_id", "parent_id", "category_name")
    known = per_category(cats.select(F.col("category_id").alias("parent_id"), F.lit(True).alias("known")))
    own = materialize(own_totals(ledger), "category_totals")
    state = (
        cats.join(known, "parent_id", "left")
        .join(per_category(own), "category_id", "left")
        .select(
            "category_id",
            F.when(F.col("known"), F.col("parent_id")).alias("up"),
            F.coalesce("debit_total", zero()).cast("decimal(35,2)").alias("sd"),
            F.coalesce("credit_total", zero()).cast("decimal(35,2)").alias("sc"),
        )
    )
    state = materialize(state, "category_subtrees")
    while not state.where(F.col("up").isNotNull()).isEmpty():
        gathered = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("category_id")).agg(
            F.sum("sd").alias("add_d"), F.sum("sc").alias("add_c")
        )
        further = state.select(F.col("category_id").alias("up"), F.col("up").alias("up2"))
        step = (
            state.join(per_category(gathered), "category_id", "left")
            .join(per_category(further), "up", "left")
            .select(
                "category_id",
                F.col("up2").alias("up"),
                (F.col("sd") + F.coalesce("add_d", zero())).cast("decimal(35,2)").alias("sd"),
                (F.col("sc") + F.coalesce("add_c", zero())).cast("decimal(35,2)").alias("sc"),
            )
        )
        state = materialize(step, "category_subtrees")
    out = (
        cats.select("category_id", "category_name")
        .join(own, "category_id", "left")
        .join(state, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            F.coalesce("debit_total", zero()).alias("debit_total"),
            F.coalesce("credit_total", zero()).alias("credit_total"),
            F.coalesce("sd", zero()).alias("subtree_debit"),
            F.coalesce("sc", zero()).alias("subtree_credit"),
        )
    )
    return typed(
        out.orderBy("category_id"),
        "category_id bigint, category_name string, debit_total decimal(25,2), credit_total decimal(25,2), "
        "subtree_debit decimal(35,2), subtree_credit decimal(35,2)",
    )


CATEGORY_ANCESTRY_SQL = """
WITH RECURSIVE n AS (SELECT count(*) AS n FROM transaction_categories),
chain(category_id, cur, depth) AS (
  SELECT category_id, category_id, 0 FROM transaction_categories
  UNION ALL
  SELECT ch.category_id, c.parent_id, ch.depth + 1
  FROM chain ch JOIN transaction_categories c ON c.category_id = ch.cur CROSS JOIN n
  WHERE c.parent_id IS NOT NULL AND ch.depth <= n.n
),
e AS (SELECT ch.*, t.category_id IS NOT NULL AS ex FROM chain ch
      LEFT JOIN transaction_categories t ON t.category_id = ch.cur),
g AS (SELECT category_id, max(depth) > (SELECT n FROM n) AS cyc, max(depth) AS md,
             max(depth) FILTER (WHERE ex) AS me, arg_max(cur, depth) FILTER (WHERE ex) AS root
      FROM e GROUP BY 1)
SELECT category_id, CASE WHEN cyc THEN NULL ELSE root END AS root_id,
       CAST(CASE WHEN cyc THEN NULL ELSE me END AS INTEGER) AS depth,
       NOT cyc AND md > me AS broken_link, cyc AS on_cycle
FROM g
"""

CATEGORY_TREE_ROLLUP_SQL = """
WITH RECURSIVE chain(category_id, cur) AS (
  SELECT category_id, category_id FROM transaction_categories
  UNION
  SELECT ch.category_id, c.parent_id FROM chain ch JOIN transaction_categories c ON c.category_id = ch.cur
  WHERE c.parent_id IS NOT NULL
),
own AS (
  SELECT a.category_id,
         coalesce(sum(CASE WHEN upper(trim(p.transaction_type)) = 'DEBIT' THEN p.amount END), 0) AS d,
         coalesce(sum(CASE WHEN upper(trim(p.transaction_type)) = 'CREDIT' THEN p.amount END), 0) AS c
  FROM postings p JOIN accounts a ON p.account_id = a.account_id GROUP BY 1),
sub AS (SELECT ch.cur AS category_id, sum(o.d) AS sd, sum(o.c) AS sc
        FROM chain ch JOIN own o ON o.category_id = ch.category_id GROUP BY 1)
SELECT t.category_id, t.category_name, coalesce(o.d, 0) AS debit_total, coalesce(o.c, 0) AS credit_total,
       coalesce(s.sd, 0) AS subtree_debit, coalesce(s.sc, 0) AS subtree_credit
FROM transaction_categories t LEFT JOIN own o ON o.category_id = t.category_id
LEFT JOIN sub s ON s.category_id = t.category_id
"""
