"""Sketches, samples and robust statistics over postings.

None of these gathers a group into one task: distinct counts and quantiles use
mergeable sketches, the exact median counts the distinct values in a thin band around
the middle ranks, and the stratified sample ranks only the
rows of one hash bucket per stratum.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import month_key, typed
from ledgerlens.model import POSTING_COLUMNS, Ledger, broadcast_if_small
from ledgerlens.session import materialize
from ledgerlens.sources.synth import draw

# Relative rank accuracy of the quantile sketches (rank error <= n / SKETCH_ACCURACY).
SKETCH_ACCURACY = 10_000
# Hash buckets per stratum for exact-size sampling.
SAMPLE_BUCKETS = 1 << 20


def approx_distinct_references(ledger: Ledger, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reference numbers per month (HyperLogLog++, ~1% error)."""
    p = ledger.postings.where(F.col("transaction_date").isNotNull() & F.col("reference_number").isNotNull())
    mi = F.year("transaction_date") * 12 + F.month("transaction_date") - 1
    out = p.groupBy(mi.alias("mi")).agg(F.approx_count_distinct("reference_number", rsd).alias("n"))
    out = out.select("mi", month_key(F.col("mi")).alias("fiscal_month"), F.greatest("n", F.lit(1)).alias("distinct_references"))
    return typed(out.repartition(1).sortWithinPartitions("mi"), "fiscal_month string, distinct_references bigint")


def approx_amount_quantiles(ledger: Ledger) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per account, exact row count.

    ``percentile_approx`` keeps a mergeable sketch per account and returns amounts
    drawn from the data, with rank error at most ``count / SKETCH_ACCURACY``.
    """
    p = ledger.postings.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], SKETCH_ACCURACY)
    out = p.groupBy("account_id").agg(q.alias("q"), F.count(F.lit(1)).alias("row_count"))
    out = out.select("account_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "row_count")
    return typed(
        out.repartition(1).sortWithinPartitions("account_id"),
        "account_id bigint, p50 decimal(15,2), p90 decimal(15,2), p99 decimal(15,2), row_count bigint",
    )


def approx_top_descriptions(ledger: Ledger, k: int = 20) -> DataFrame:
    """The ``k`` most frequent descriptions with their counts.

    Counts are exact: a hash aggregation with partial aggregation before the shuffle,
    then a distributed top-k; ties at the edge are broken by description.
    """
    p = ledger.postings.where(F.col("description").isNotNull())
    counts = p.groupBy("description").agg(F.count(F.lit(1)).alias("estimated_count"))
    return typed(
        counts.orderBy(F.desc("estimated_count"), F.asc("description")).limit(k),
        "description string, estimated_count bigint",
    )


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows of every stratum of ``n`` rows, drawn
    without replacement and reproducibly from ``seed`` (NULL is a stratum).

    Each row gets a uniform hash draw ``u`` and a bucket ``floor(u * B)``. Bucket
    counts per stratum (a grouped aggregation) locate the bucket holding the
    ``k``-th smallest draw; rows of earlier buckets are taken whole, and only the rows
    of that one bucket are ranked. No stratum, however large, is ranked in one task.
    The per-stratum edges (one row per stratum) are written once and broadcast after
    a size check, so the rows are not shuffled to meet them.
    """
    cols = df.columns
    keyed = df.withColumn("_u", draw(seed, "sample", *[F.col(c) for c in cols])).withColumn(
        "_b", F.floor(F.col("_u") * SAMPLE_BUCKETS).cast("bigint")
    ).withColumn("_s", F.col(stratum))
    buckets = keyed.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("_s").orderBy("_b")
    cum = (
        buckets.withColumn("incl", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("n", F.sum("c").over(Window.partitionBy("_s")))
        .withColumn("k", F.ceil(F.col("n") * F.lit(Decimal(str(fraction)))))
        .withColumn("before", F.col("incl") - F.col("c"))
    )
    edge = cum.where((F.col("before") < F.col("k")) & (F.col("incl") >= F.col("k"))).select(
        F.col("_s").alias("_es"), F.col("_b").alias("_eb"), (F.col("k") - F.col("before")).alias("need")
    )
    edge = broadcast_if_small(materialize(edge, "sample_edges"))
    joined = keyed.join(edge, keyed["_s"].eqNullSafe(edge["_es"]), "inner")
    whole = joined.where(F.col("_b") < F.col("_eb"))
    border = joined.where(F.col("_b") == F.col("_eb"))
    rank = F.row_number().over(Window.partitionBy("_s", "_b").orderBy("_u", *[F.col(c) for c in cols]))
    picked = border.withColumn("_r", rank).where(F.col("_r") <= F.col("need"))
    return whole.select(*cols).unionByName(picked.select(*cols))


def stratified_audit_sample(ledger: Ledger, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible audit sample: ``fraction`` of the postings of every department."""
    return stratified_sample(ledger.postings.select(*POSTING_COLUMNS), "department_id", fraction, seed)


def _middle_values(values: DataFrame, brackets: DataFrame) -> DataFrame:
    """``g, median`` for the groups whose middle ranks lie within their bracket.

    Equal values are counted before they are ordered, so the ranking sees one row per
    distinct value of the bracket and one for everything below it.
    """
    within = values.join(brackets, "g").where(F.col("v") <= F.col("hi"))
    counts = within.groupBy("g", "k1", "k2", F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    # The count of the values below the bracket (null) comes first.
    running = Window.partitionBy("g").orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("upto", F.sum("c").over(running))
    middle = ranked.groupBy("g", "k1").agg(
        F.coalesce(F.max(F.when(F.col("v").isNull(), F.col("upto"))), F.lit(0)).alias("below"),
        F.min(F.when(F.col("upto") >= F.col("k1"), F.col("v"))).alias("a"),
        F.min(F.when(F.col("upto") >= F.col("k2"), F.col("v"))).alias("b"),
    )
    return middle.where("below < k1 AND b IS NOT NULL").select("g", ((F.col("a") + F.col("b")) / 2).alias("median"))


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for an
    even count), as ``group, median``, from two passes over ``df``.

    The first pass keeps a quantile sketch per group, which brackets the middle ranks.
    The second counts the distinct values within the bracket, about
    ``8 / SKETCH_ACCURACY`` of a group's ranks, and all values below it together. The
    counts show whether a bracket holds the middle ranks; a group where it does not is
    counted again over all its values.

    The brackets (one row per group) are broadcast after a size check, so the value
    rows are never shuffled for the join.
    """
    delta = 4.0 / SKETCH_ACCURACY
    v = df.select(F.col(group).alias("g"), F.col(value).alias("v"))
    sketches = v.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("lowest"),
        F.max("v").alias("highest"),
        F.percentile_approx("v", [0.5 - delta, 0.5 + delta], SKETCH_ACCURACY).alias("around"),
    )
    sketches = materialize(sketches, "median_sketch")
    ranks = [F.expr("(n + 1) DIV 2").alias("k1"), F.expr("n DIV 2 + 1").alias("k2")]
    brackets = sketches.select("g", *ranks, F.col("around")[0].alias("lo"), F.col("around")[1].alias("hi"))
    medians = materialize(_middle_values(v, broadcast_if_small(brackets)), "medians")
    missed = sketches.join(medians, "g", "left_anti")
    if not missed.isEmpty():
        whole = missed.select("g", *ranks, F.col("lowest").alias("lo"), F.col("highest").alias("hi"))
        medians = medians.unionByName(materialize(_middle_values(v, broadcast_if_small(whole)), "medians"))
    return medians.withColumnRenamed("g", group)


def amount_outliers(ledger: Ledger, threshold: float = 10.0) -> DataFrame:
    """Postings far from their account's typical amount by the robust z-score
    ``|amount - median| / MAD`` (median absolute deviation), above ``threshold``.

    The medians and deviations (one row per account) come from written tables, so the
    last pass does not recompute them.
    """
    p = ledger.postings.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull()).select(
        "transaction_id", "account_id", "amount"
    )
    med = exact_median(p, "account_id", "amount").select(
        "account_id", F.col("median").cast("decimal(16,3)").alias("median_amount")
    )
    med = broadcast_if_small(med)
    dev = p.join(med, "account_id").withColumn("dev", F.abs(F.col("amount") - F.col("median_amount")))
    mad = exact_median(dev, "account_id", "dev").select("account_id", F.col("median").cast("decimal(17,4)").alias("mad"))
    stats = broadcast_if_small(med.join(mad.where(F.col("mad") > 0), "account_id"))
    scored = p.join(stats, "account_id").withColumn(
        "robust_z", (F.abs(F.col("amount") - F.col("median_amount")) / F.col("mad")).cast("double")
    )
    out = scored.where(F.col("robust_z") > threshold)
    return typed(
        out,
        "transaction_id bigint, account_id bigint, amount decimal(15,2), median_amount decimal(16,3), "
        "mad decimal(17,4), robust_z double",
    )


APPROX_DISTINCT_REFERENCES_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS fiscal_month, count(DISTINCT reference_number) AS distinct_references
FROM postings WHERE transaction_date IS NOT NULL AND reference_number IS NOT NULL GROUP BY 1
"""

AMOUNT_OUTLIERS_SQL = """
WITH p AS (SELECT transaction_id, account_id, amount FROM postings WHERE account_id IS NOT NULL AND amount IS NOT NULL),
m AS (SELECT account_id, CAST(median(CAST(amount AS DECIMAL(16,3))) AS DECIMAL(16,3)) AS median_amount FROM p GROUP BY 1),
d AS (SELECT p.account_id, abs(p.amount - m.median_amount) AS dev FROM p JOIN m USING (account_id)),
s AS (SELECT account_id, CAST(median(CAST(dev AS DECIMAL(17,4))) AS DECIMAL(17,4)) AS mad FROM d GROUP BY 1)
SELECT p.transaction_id, p.account_id, p.amount, m.median_amount, s.mad,
       CAST(abs(p.amount - m.median_amount) AS DOUBLE) / CAST(s.mad AS DOUBLE) AS robust_z
FROM p JOIN m USING (account_id) JOIN s USING (account_id)
WHERE s.mad > 0 AND CAST(abs(p.amount - m.median_amount) AS DOUBLE) / CAST(s.mad AS DOUBLE) > 10
"""

APPROX_TOP_DESCRIPTIONS_SQL = """
SELECT description, count(*) AS estimated_count FROM postings WHERE description IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""
