"""Learned ledger analyses: coding postings from descriptions, a revenue forecast and
department spend clusters.

Models are trained with Spark ML on DataFrames; feature extraction (tokenising,
hashing) and training run distributed, and the forecast is fitted from aggregated
monthly totals with closed-form least squares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import DEBIT, EXPENSE, classified, monthly_revenue
from ledgerlens.functions.money import month_key, typed
from ledgerlens.model import Ledger
from ledgerlens.session import materialize

TRAIN_BEFORE = dt.date(2024, 1, 1)
EVAL_FROM, EVAL_TO = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def labelled_postings(ledger: Ledger) -> DataFrame:
    """Postings with a description and a known account category, labelled by it."""
    accounts = ledger.dim("accounts").select("account_id", "category_id")
    cats = ledger.dim("categories").select("category_id")
    return (
        ledger.postings.select("transaction_id", "transaction_date", "account_id", "description")
        .where(F.col("description").isNotNull())
        .join(accounts, "account_id", "inner")
        .join(cats, "category_id", "left_semi")
        .withColumn("text", F.lower(F.trim("description")))
        .withColumn("label_id", F.col("category_id").cast("string"))
    )


def description_classifier() -> Pipeline:
    """Words and word pairs of the lower-cased description, hashed and IDF-weighted,
    into a multinomial naive Bayes model (one distributed counting pass)."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label_id", outputCol="label", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 15),
            HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 15),
            VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf"),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(modelType="multinomial", smoothing=0.1),
        ]
    )


def auto_code_postings(ledger: Ledger) -> DataFrame:
    """Train on postings dated before 2024 and predict the category of 2024 postings
    from their description alone."""
    rows = labelled_postings(ledger)
    train = rows.where(F.col("transaction_date") < F.lit(TRAIN_BEFORE))
    held = rows.where(F.col("transaction_date").between(F.lit(EVAL_FROM), F.lit(EVAL_TO)))
    model = description_classifier().fit(train)
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(held.withColumn("label_id", F.lit(labels[0])))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    out = back.transform(scored).select(
        "transaction_id",
        F.col("predicted").cast("bigint").alias("predicted_category_id"),
        F.col("category_id").alias("true_category_id"),
    )
    return typed(out, "transaction_id bigint, predicted_category_id bigint, true_category_id bigint")


def revenue_forecast(ledger: Ledger, horizon: int = 12, clip: float = 10.0) -> DataFrame:
    """Forecast monthly revenue for ``horizon`` months after the last month with revenue.

    Model: a linear trend in the month index, fitted by least squares over the
    monthly revenue series, plus an additive seasonal term per calendar month (the
    mean residual of that calendar month). Months whose revenue lies more than
    ``clip`` median absolute deviations from the median month (a stray huge posting)
    are replaced by the median before fitting. Only the aggregated series (one row
    per month) is windowed; the fit statistics are window aggregates over it.
    """
    whole = Window.partitionBy()
    raw = monthly_revenue(ledger).withColumn("y0", F.col("revenue").cast("double")).where(F.col("y0").isNotNull())
    raw = raw.withColumn("med", F.median("y0").over(whole))
    raw = raw.withColumn("mad", F.median(F.abs(F.col("y0") - F.col("med"))).over(whole))
    far = F.abs(F.col("y0") - F.col("med")) > F.lit(clip) * F.col("mad")
    m = raw.withColumn("y", F.when(far & (F.col("mad") > 0), F.col("med")).otherwise(F.col("y0")))
    x = F.col("mi").cast("double")
    fit = (
        m.withColumn("cxy", F.covar_pop(x, "y").over(whole))
        .withColumn("vx", F.var_pop(x).over(whole))
        .withColumn("mx", F.avg(x).over(whole))
        .withColumn("my", F.avg("y").over(whole))
        .withColumn("last", F.max("mi").over(whole))
        .withColumn("slope", F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0)))
        .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
        .withColumn("resid", F.col("y") - (F.col("intercept") + F.col("slope") * x))
    )
    season = fit.groupBy((F.col("mi") % 12).alias("cal")).agg(F.avg("resid").alias("seasonal"))
    future = fit.where(F.col("mi") == F.col("last")).select(
        "slope", "intercept", F.explode(F.sequence(F.col("mi") + 1, F.col("mi") + horizon)).alias("mi")
    )
    out = (
        future.withColumn("cal", F.col("mi") % 12)
        .join(season, "cal", "left")
        .withColumn("trend", F.col("intercept") + F.col("slope") * F.col("mi").cast("double"))
        .withColumn("seasonal", F.coalesce("seasonal", F.lit(0.0)))
        .select(
            "mi",
            month_key(F.col("mi")).alias("fiscal_month"),
            F.round(F.col("trend") + F.col("seasonal"), 2).alias("forecast_revenue"),
            F.round("trend", 2).alias("trend"),
            F.round("seasonal", 2).alias("seasonal"),
        )
    )
    return typed(
        out.repartition(1).sortWithinPartitions("mi"),
        "fiscal_month string, forecast_revenue decimal(25,2), trend decimal(25,2), seasonal decimal(25,2)",
    )


def expense_mix(ledger: Ledger) -> DataFrame:
    """Per department: share of its expense debits in each expense category."""
    names = ledger.dim("departments").select("department_id", "department_name")
    accounts = ledger.dim("accounts").select("account_id", "category_id")
    rows = (
        classified(ledger, None, "department_id")
        .where((F.col("category_type") == EXPENSE) & (F.col("side") == DEBIT) & F.col("amount").isNotNull())
        .join(accounts, "account_id", "inner")
    )
    per = rows.groupBy("department_id", "category_id").agg(F.sum("amount").alias("spend"))
    total = F.sum("spend").over(Window.partitionBy("department_id"))
    shares = per.withColumn("share", (F.col("spend") / total).cast("double"))
    return shares.join(names, "department_id", "inner")


def department_spend_clusters(ledger: Ledger, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster departments by the mix of their spending across expense categories.

    Each department becomes a sparse vector of its expense shares per category (one row
    per department after aggregation); k-means groups similar mixes. Output: one row
    per department with its cluster and its largest expense category.
    """
    shares = materialize(expense_mix(ledger), "expense_shares")
    places = shares.select("category_id").distinct().withColumn("at", F.row_number().over(Window.orderBy("category_id")) - 1)
    size = places.count()
    sparse = F.udf(lambda mix: Vectors.sparse(size, [(x["at"], x["share"]) for x in mix]), VectorUDT())
    mix = F.collect_list(F.struct("at", F.coalesce("share", F.lit(0.0)).alias("share")))
    vec = shares.join(places, "category_id").groupBy("department_id", "department_name").agg(mix.alias("mix"))
    vec = vec.select("department_id", "department_name", sparse("mix").alias("features"))
    n = vec.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    top = shares.withColumn(
        "r", F.row_number().over(Window.partitionBy("department_id").orderBy(F.desc("share"), "category_id"))
    ).where(F.col("r") == 1).select("department_id", F.col("category_id").alias("top_category_id"), F.col("share").alias("top_share"))
    out = model.transform(vec).select("department_id", "department_name", "cluster").join(top, "department_id", "left")
    return typed(
        out.orderBy("cluster", "department_id"),
        "department_id bigint, department_name string, cluster int, top_category_id bigint, top_share double",
    )
