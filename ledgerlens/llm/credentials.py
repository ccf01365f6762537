r"""Secrets in documents, with the parts of one credential linked to each other.

Some secrets are plain from their form: a value assigned to a password-like name, an
access key, a long hexadecimal string. Others are weak candidates: a random-looking
token, the name of an account or the address of a service prove nothing alone. They are
reported only when a complementary part lies in the same scope: an identifier or an
endpoint beside a secret, a secret beside either of them. Short tokens, and tokens with
``-`` or ``_`` in them, are common in plain text, so they count as secrets only beside an
identifier.

Two parts share a scope when they start at most :data:`SCOPE_CHARS` characters apart.
They are joined by document and interval: the text is cut into bins as long as a scope,
so parts within reach lie in the same or in adjacent bins, and for each bin and role the
outermost positions are enough. Very many parts in one document never form pairs.

Positions are code points from the start of the text, ends exclusive. Null counts as
empty. Each row is a document of its own, whatever its doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import read_documents, row_number
from ledgerlens.session import materialize

SCOPE_CHARS = 300
MIN_ASSIGNED_CHARS = 8
MASK = "[secret removed]"

_IS = r"""["']?\x20*[:=]\x20*["']?"""
_IDENTIFIER = rf"(?i:access_?key_?id|client_?id|account_?id|user_?name){_IS}[A-Za-z0-9@_.-]+"
_ENDPOINT = r"(?:https?|s3|postgres|mysql|redis|mongodb)://[A-Za-z0-9.-]+(?::[0-9]+)?"
_IN_TOKEN = "[A-Za-z0-9+/_-]"
# What each kind looks like, and its role in a credential.
PATTERNS = {
    "assign": rf"((?i:password|passwd|secret|token|api_?key)){_IS}([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "weak_secret": r"[A-Za-z0-9+/]{40,}",
    "weak_identifier": _IDENTIFIER,
    "weak_endpoint": _ENDPOINT,
    # Identifiers and addresses are matched whole, so that no part of them passes for a token.
    "weak_token": rf"(?<!{_IN_TOKEN})(?:{_IN_TOKEN}*(?:{_IDENTIFIER}|{_ENDPOINT}[A-Za-z0-9+/_.-]*)|{_IN_TOKEN}{{16,}})",
}
ROLES = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "weak_secret": "secret",
    "weak_identifier": "identifier",
    "weak_endpoint": "endpoint",
    "weak_token": "secret",
}
KINDS = list(PATTERNS)
SURE_KINDS = KINDS[:3]


def _hits(kind: str) -> Column:
    """An array with every match of ``kind`` in ``text`` and the length of the gap before it."""
    pattern = PATTERNS[kind]
    found = F.col(f"found_{kind}")
    hits = F.zip_with(
        F.slice(F.split("text", pattern), F.lit(1), F.size(found)),
        F.transform(found, lambda hit, i: F.struct(i.alias("i"), hit.alias("hit"))),
        lambda gap, x: F.struct(F.lit(kind).alias("kind"), x["i"].alias("i"), F.length(gap).alias("gap"), x["hit"].alias("hit")),
    )
    return F.when(F.size(found) > 0, hits).otherwise(F.array().cast("array<struct<kind:string,i:int,gap:int,hit:string>>"))


def candidates(documents: DataFrame) -> DataFrame:
    """row, doc_id and hits (all pattern matches) of every document; the text is read once."""
    d = documents.select(row_number(documents).alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    d = d.withColumns({f"found_{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in PATTERNS.items()})
    return d.select("row", "doc_id", F.concat(*[_hits(k) for k in KINDS]).alias("hits"))


def credible(kind: Column, hit: Column) -> Column:
    """Whether a match passes the further checks of its kind."""
    assigned = F.length(F.regexp_extract(hit, PATTERNS["assign"], 2)) >= MIN_ASSIGNED_CHARS
    mixed = hit.rlike("[0-9]") & hit.rlike("[a-z]") & hit.rlike("[A-Z]")
    token = hit.rlike(f"^{_IN_TOKEN}+$") & ~hit.rlike(f"^{PATTERNS['weak_secret']}$")
    return (
        F.when(kind == "assign", assigned)
        .when(kind == "weak_secret", mixed)
        .when(kind == "weak_token", token & mixed)
        .otherwise(F.lit(True))
    )


def located_parts(found: DataFrame) -> DataFrame:
    """(row, kind, role, start, end) of every credible match.

    Gaps and matches alternate, so their running sum gives the positions. Matches that
    fail a check still take up their place.
    """
    before = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return (
        found.select("row", F.inline("hits"))
        .withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(before).cast("int"))
        .where(credible(F.col("kind"), F.col("hit")))
        .select("row", "kind", role[F.col("kind")].alias("role"), (F.col("end") - F.length("hit")).alias("start"), "end")
    )


def _beside(some: DataFrame, others: DataFrame, fits: Column, scope: int) -> DataFrame:
    """The parts ``some`` (alias w) that have one of ``others`` (alias o) in their scope, if ``fits``."""
    bin_of = F.floor(F.col("start") / scope)
    outermost = (
        others.groupBy("row", bin_of.alias("own_bin"), "role")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .select("row", "role", "first", "last", F.explode(F.array(*[F.col("own_bin") + k for k in (-1, 0, 1)])).alias("bin"))
        .alias("o")
    )
    in_scope = (F.col("o.last") >= F.col("w.start") - scope) & (F.col("o.first") <= F.col("w.start") + scope)
    same_place = (F.col("w.row") == F.col("o.row")) & (F.col("w.bin") == F.col("o.bin"))
    return some.withColumn("bin", bin_of).alias("w").join(outermost, same_place & fits & in_scope, "left_semi").drop("bin")


def without_lone_tokens(parts: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """``parts`` without the weak tokens that have no identifier in their scope."""
    is_token = F.col("kind") == "weak_token"
    identifiers = parts.where(F.col("role") == "identifier")
    return parts.where(~is_token).unionByName(_beside(parts.where(is_token), identifiers, F.lit(True), scope))


def linked_weak_parts(parts: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """The weak parts that have a complementary part in their scope."""
    one_secret = (F.col("w.role") == "secret") != (F.col("o.role") == "secret")
    return _beside(parts.where(~F.col("kind").isin(SURE_KINDS)), parts, one_secret, scope)


def secret_spans(documents: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """row, doc_id and spans for every document (doc_id, text).

    ``spans`` is an array of (start, rank, kind, end) by start and kind, null if nothing
    was found; ``rank`` is the place of the kind in :data:`KINDS`.
    """
    found = materialize(candidates(documents), "secret_candidates")
    parts = materialize(without_lone_tokens(materialize(located_parts(found), "secret_parts"), scope), "supported_parts")
    reported = parts.where(F.col("kind").isin(SURE_KINDS)).unionByName(linked_weak_parts(parts, scope))
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    spans = reported.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans")
    )
    return found.select("row", "doc_id").join(spans, "row", "left")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each stretch covered by ``spans`` (sorted by start) replaced by a mask."""

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = (span["start"] >= done["at"]) | (done["at"] == 0)
        return F.struct(
            F.when(fresh, F.concat(done["out"], gap, F.lit(MASK))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, add, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with their secrets masked (text and n_chars follow).

    The address of a service gives nothing away once its secret is masked, so it stays.
    All other columns and documents pass through untouched.
    """
    masked = F.filter("spans", lambda s: s["kind"] != "weak_endpoint").alias("spans")
    spans = materialize(secret_spans(documents).select("row", masked).where("size(spans) > 0"), "secret_spans")
    text = F.when(F.col("spans").isNull(), F.col("kept_row.text")).otherwise(redacted(F.col("kept_row.text"), F.col("spans")))
    chars = F.when(F.col("spans").isNull(), F.col("kept_row.n_chars")).otherwise(F.length(text))
    return (
        documents.select(F.struct("*").alias("kept_row"), row_number(documents).alias("row"))
        .join(spans, "row", "left")
        .select(F.col("kept_row").withField("text", text).withField("n_chars", chars.cast("bigint")).alias("kept_row"))
        .select("kept_row.*")
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """The secrets of every stored document: counts by kind, positions, and their digest."""
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,rank:bigint,kind:string,end:int>>"))
    found = secret_spans(read_documents(spark, location)).select("doc_id", spans.alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in SURE_KINDS],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(SURE_KINDS))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
