"""Spend and revenue per business partner named in the posting texts.

A posting text names an activity, then a partner, then perhaps details: ``Office lease -
Acme Ltd``, ``Repairs, "Acme Ltd", batch 7``, ``Repairs for Acme Ltd: ...`` or plainly
``office lease Acme Ltd 04/23``. Nothing marks the partner in the plain form. There, the
text is split after the longest activity that marked texts name too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import classified, is_cogs, is_expense, is_revenue, sum_if
from ledgerlens.functions.money import pct, typed
from ledgerlens.model import Ledger
from ledgerlens.session import materialize

MARKED = r'^(.+?)(?: [-–—] | for |, ")(.+?)(?:", .*|: .*| ✓.*|"?)$'
MONTH_AT_END = r"\s+\d\d/\d\d$"


def spelling_key(name: Column) -> Column:
    """Equal for names that differ only in case, accents, blanks or punctuation."""
    return F.collate(F.regexp_replace(name, r"[^\p{L}\p{M}\p{N}]", ""), "UNICODE_CI_AI")


def named_partners(texts: DataFrame) -> DataFrame:
    """``texts`` (text, ...) with the ``partner`` each names, NULL if none is recognised.

    ``text`` must be unique. Activities are matched without regard to case.
    """
    bare = F.trim(F.regexp_replace("text", r"\s+", " "))
    split = texts.withColumn("bare", bare).withColumns(
        {"activity": F.regexp_extract("bare", MARKED, 1), "marked": F.regexp_extract("bare", MARKED, 2)}
    )
    activities = split.where("marked <> ''").select(F.lower("activity").alias("activity")).distinct()
    words = F.split(F.regexp_replace("bare", MONTH_AT_END, ""), " ")
    joined = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.size(words) - 1),
        lambda n: F.struct(n.alias("length"), F.lower(joined(F.lit(1), n)).alias("activity"), joined(n + 1, F.size(words) - n).alias("rest")),
    )
    plain = split.where((F.col("marked") == "") & (F.size(words) > 1)).select("text", F.inline(cuts))
    plain = plain.join(activities, "activity").groupBy("text").agg(F.max_by("rest", "length").alias("rest"))
    partner = F.when(F.col("marked") != "", F.col("marked")).otherwise(F.col("rest"))
    return split.join(plain, "text", "left").withColumn("partner", partner).drop("bare", "activity", "marked", "rest")


def partner_spend(ledger: Ledger) -> DataFrame:
    """Spend (COGS and expenses) and revenue per partner, with the partner's share of all.

    Spellings of one partner are merged under the one with the most postings. Postings
    that name no partner share a row with a NULL partner, so the shares add up to the
    whole ledger. Postings are summed by text first; names are read from distinct texts.
    """
    rows = classified(ledger, None, "description").where(is_revenue() | is_cogs() | is_expense())
    texts = rows.groupBy(F.col("description").alias("text")).agg(
        F.count(F.lit(1)).alias("postings"),
        sum_if(is_cogs() | is_expense()).alias("spend"),
        sum_if(is_revenue()).alias("revenue"),
    )
    sums = [F.sum(c).alias(c) for c in ("postings", "spend", "revenue")]
    spellings = named_partners(materialize(texts, "posting_texts")).groupBy("partner").agg(*sums)
    partners = materialize(
        spellings.groupBy(spelling_key(F.col("partner")).alias("key"))
        .agg(F.max(F.struct("postings", "partner"))["partner"].alias("partner"), F.count("partner").alias("spellings"), *sums)
        .drop("key"),
        "partners",
    )
    share = lambda c: pct(F.col(c), partners.select(F.sum(c)).scalar())
    return typed(
        partners.withColumns({"spend_pct": share("spend"), "revenue_pct": share("revenue")}),
        "partner string, spellings bigint, postings bigint, spend decimal(35,2), spend_pct decimal(38,2), "
        "revenue decimal(35,2), revenue_pct decimal(38,2)",
    )
