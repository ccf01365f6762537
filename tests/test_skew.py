"""Hot keys: one group holding a third of all rows must still be handled exactly.

The rows are generated for the test: a hot group of 60,000 values with heavy ties,
small groups of even and odd size, and a group of one.
"""

import statistics
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlens.operators import approx


def skewed(spark):
    hot = [(1, D(i % 997) / 4) for i in range(60_000)]
    small = [(g, D(g * 3 + i) / 2) for g in range(2, 40) for i in range(g)]
    single = [(99, D("7.25"))]
    return spark.createDataFrame(hot + small + single, "g bigint, v decimal(16,3)")


def test_exact_median_on_hot_group(spark):
    df = skewed(spark)
    got = {r.g: r.median for r in approx.exact_median(df, "g", "v").collect()}
    groups = {}
    for r in df.collect():
        groups.setdefault(r.g, []).append(r.v)
    for g, values in groups.items():
        assert got[g] == statistics.median(sorted(values)), g


def test_exact_median_where_the_sketch_misses(spark, monkeypatch):
    # Brackets far above the median, as if every sketch had been wrong.
    real = F.percentile_approx
    monkeypatch.setattr(approx.F, "percentile_approx", lambda v, at, accuracy: real(v, [0.9, 0.95], accuracy))
    rows = [(g, D(i * i % 101)) for g in (1, 2) for i in range(1000 + g)]
    got = {r.g: r.median for r in approx.exact_median(spark.createDataFrame(rows, "g bigint, v decimal(16,3)"), "g", "v").collect()}
    assert got == {g: statistics.median(v for h, v in rows if h == g) for g in (1, 2)}


def test_sample_of_hot_stratum_is_exact(spark):
    df = skewed(spark).withColumn("id", F.monotonically_increasing_id())
    sample = approx.stratified_sample(df, "g", 0.01, 3)
    got = {r.g: r["count"] for r in sample.groupBy("g").count().collect()}
    want = {r.g: -(-r["count"] // 100) for r in df.groupBy("g").count().collect()}
    assert got == want
    assert sample.select("id").distinct().count() == sample.count()
