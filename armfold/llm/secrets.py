"""Secrets in text, told apart from widely copied examples by who owns them.

Patterns give candidate spans.  Whether a candidate is a live credential or a sample that
everybody pastes shows only across the corpus: each value's hash is counted by distinct
repositories and distinct owners.  A value seen under many owners is an example; one that
stays with its owner and looks random is reported as live.  Once known, a live value is also
found where it stands bare, without the words that gave it away elsewhere.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from armfold.llm.common import read_table, stored
from armfold.operators.joins import join_per_key

ASSIGNMENT = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
# Kinds in the order in which spans with equal starts are listed: the pattern, the group
# that holds the secret value and the fewest characters that value may have.
KINDS = [
    ("assign", ASSIGNMENT, 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
# A token that may repeat a known value: eight or more characters, one of them a digit.
BARE = ("bare", r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{7,}[A-Za-z0-9+/_-]=*", 0, 8)
ALL_KINDS = [*KINDS, BARE]
CANDIDATES = "array<struct<kind:int,place:int,length:int,value:string,gap:int>>"
EXAMPLE_OWNERS = 3
RANDOM_CHARACTERS = 6


def candidate_array(text: Column) -> Column:
    """All matches of all kinds, each with its length and the length of the gap before it."""

    def of_kind(order: int, pattern: str, group: int) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

        def described(match: Column, i: Column) -> Column:
            return F.struct(F.lit(order).alias("kind"), i.alias("place"), F.length(match).alias("length"),
                            F.regexp_extract(match, pattern, group).alias("value"))

        gaps = F.transform(F.split(text, pattern, -1), F.length)
        return F.when(F.size(matches) > 0, F.zip_with(
            F.transform(matches, described), F.slice(gaps, 1, F.size(matches)),
            lambda match, gap: match.withField("gap", gap))).otherwise(F.array().cast(CANDIDATES))

    return F.concat(*[of_kind(order, pattern, group) for order, (_, pattern, group, _) in enumerate(ALL_KINDS)])


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Every secret span of every document, with how far its value has spread.

    Columns: row (a number for the document's row), the repository column, kind, start, end
    (code points, end exclusive), value_sha256, n_repositories, n_owners and status:
    ``example`` if at least ``example_owners`` owners hold the value, ``placeholder`` if it has
    fewer than six different characters, else ``live``.  Spans of kind ``bare`` (3) repeat a live
    value found by a pattern, in whatever document, and overlap no other span.  A null text has
    no spans; rows without an owner count as one further owner.
    """
    return _spans_of(_candidates(docs, repository, owner), example_owners)


def _candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(repository).alias("repository"),
                              F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                              candidate_array(text).alias("found")), "secret-candidates")


def _spans_of(candidates: DataFrame, example_owners: int) -> DataFrame:
    in_order = Window.partitionBy("row", "kind").orderBy("place")
    least = F.element_at(F.array(*[F.lit(n) for *_, n in ALL_KINDS]), F.col("kind") + 1)
    is_bare = F.col("kind") == len(KINDS)
    spans = (candidates.select("row", "repository", "owner", F.explode("found").alias("found"))
             .select("row", "repository", "owner", "found.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_order))
             .where(F.length("value") >= least)
             .select("row", "repository", "owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end",
                     F.sha2("value", 256).alias("value_sha256"), F.xxhash64(F.rtrim("value", F.lit("."))).alias("secret"),
                     (F.size(F.array_distinct(F.split("value", ""))) < RANDOM_CHARACTERS).alias("plain")))
    spread = (spans.groupBy("secret", "owner", F.xxhash64("repository").alias("repository")).agg(F.min("kind").alias("kind"))
              .groupBy("secret", "owner").agg(F.count("*").alias("n"), F.min("kind").alias("kind"))
              .groupBy("secret").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"), F.min("kind").alias("first_kind"))
              .where(F.col("first_kind") < len(KINDS)).drop("first_kind"))
    status = (F.when(F.col("n_owners") >= example_owners, "example").when(F.col("plain"), "placeholder")
              .otherwise("live"))
    known = join_per_key(spans, spread, ["secret"]).withColumn("status", status).where(~is_bare | (F.col("status") == "live"))
    return _without_overlaps(known, is_bare).drop("owner", "plain", "secret")


def _without_overlaps(spans: DataFrame, is_bare: Column) -> DataFrame:
    """Leave out bare spans that share characters with a span found by a pattern."""
    forwards = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    backwards = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    reach, following = F.max(F.when(~is_bare, F.col("end"))).over(forwards), F.min(F.when(~is_bare, F.col("start"))).over(backwards)
    marked = spans.withColumn("reach", reach).withColumn("following", following)
    overlaps = F.coalesce(F.col("reach") > F.col("start"), F.lit(False)) | F.coalesce(F.col("following") < F.col("end"), F.lit(False))
    return marked.where(~is_bare | ~overlaps).drop("reach", "following")


def secrets_by_document(docs: DataFrame) -> DataFrame:
    """One row per document: counts by kind, all spans as text and which of them look live.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the pattern spans written
    ``kind:start:end``, by start and then kind, joined by commas), spans (the same text for all
    spans, bare ones included), n_live, live_spans, n_example.  Documents without a secret have zeros and empty texts.
    """
    candidates = _candidates(docs, "doc_id", "source")
    names = F.array(*[F.lit(name) for name, *_ in ALL_KINDS])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = (_spans_of(candidates, EXAMPLE_OWNERS).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "status"))).alias("all")))
    every = F.coalesce(F.col("all"), F.array().cast("array<struct<start:bigint,kind:int,end:bigint,status:string>>"))
    kinds = F.transform("all", lambda s: s["kind"])
    count = [F.size(F.array_compact(F.transform(kinds, lambda k: F.when(k == order, k)))).cast("long").alias(f"n_{name}")
             for order, (name, *_) in enumerate(KINDS)]
    base = F.filter("all", lambda s: s["kind"] < len(KINDS))
    live = F.filter("all", lambda s: s["status"] == "live")
    return (candidates.select("row", F.col("repository").alias("doc_id")).join(found, "row", "left")
            .withColumn("all", every).withColumn("spans", written(F.col("all")))
            .select("doc_id", *count, F.sha2(written(base), 256).alias("base_sha256"), "spans",
                    F.size(live).cast("long").alias("n_live"), written(live).alias("live_spans"),
                    F.size(F.filter("all", lambda s: s["status"] == "example")).cast("long").alias("n_example")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret spans of the whole documents table; a document is a repository, its source the owner."""
    return secrets_by_document(read_table(spark, tables_dir, "documents"))
