"""Token totals for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from armfold.llm.bpe import BytePairCodec, default_rank_file, read_ranks
from armfold.llm.common import read_table, stored

LENGTHS_PER_BLOCK = 4096


def length_histogram(docs: DataFrame, rank_file: str | None = None, column: str = "text") -> DataFrame:
    """How many documents have each encoded length: columns length, n_docs.

    Null and empty texts have length 0.  Counts are summed before they are shuffled, so a
    length that most documents share costs no more than others.  An empty table has no rows.
    """
    ranks = read_ranks(rank_file or default_rank_file())

    @F.pandas_udf("long")
    def length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = BytePairCodec(ranks)
        for texts in batches:
            yield pd.Series([len(ids) for ids in codec.encode_all(list(texts))], dtype="int64")

    # Stored, since every answer reads it and encoding is the costly part.
    return stored(docs.select(length(F.col(column)).alias("length")).groupBy("length").agg(F.count("*").alias("n_docs")),
                  "length-histogram")


def context_limit_totals(histogram: DataFrame) -> DataFrame:
    """Answers for every context limit at which they can change, one row per length.

    Columns: context_limit, n_docs (of just this length), docs_longer, docs_within,
    tokens_within (of documents that fit), truncated_tokens (if longer ones are cut at the
    limit), share_within (the quantile that this limit is).  Between two rows docs and
    tokens within stay as they are and truncated_tokens grows by docs_longer a token.

    Sums run from the longest length down, within blocks of lengths and then over the
    blocks' totals, so no task holds more than one block or the list of blocks.
    """
    blocks = histogram.withColumn("block", F.floor(F.col("length") / LENGTHS_PER_BLOCK))
    tokens = F.col("length") * F.col("n_docs")
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy(F.desc("block"))
    totals = (blocks.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
              .select("block", F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
                      F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
                      F.sum("docs").over(all_blocks).alias("all_docs"), F.sum("tokens").over(all_blocks).alias("all_tokens")))
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = (blocks.join(totals, "block")
              .withColumn("docs_longer", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above"))
              .withColumn("tokens_longer", F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("tokens_above")))
    within = F.col("all_tokens") - F.col("tokens_longer")
    return suffix.select(
        F.col("length").alias("context_limit"), "n_docs", "docs_longer",
        (F.col("all_docs") - F.col("docs_longer")).alias("docs_within"), within.alias("tokens_within"),
        (within + F.col("length") * F.col("docs_longer")).alias("truncated_tokens"),
        ((F.col("all_docs") - F.col("docs_longer")) / F.col("all_docs")).alias("share_within"))


def length_quantiles(totals: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each share the smallest length within which that share of documents lies, in one row."""
    return totals.agg(*[F.min(F.when(F.col("share_within") >= q, F.col("context_limit"))).alias(f"q{q:g}")
                        for q in shares])


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Tokens left when documents are cut at each of the given limits, in one row."""
    return histogram.agg(*[F.sum(F.least("length", F.lit(limit)) * F.col("n_docs")).alias(f"at_{limit}")
                           for limit in limits])


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the documents table for every context limit."""
    return context_limit_totals(length_histogram(read_table(spark, tables_dir, "documents")))
