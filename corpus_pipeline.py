"""Prepare the documents of a folder for language-model training, stage by stage.

Each stage takes a session, the documents its predecessor kept and the folder of input
tables, and returns the documents that go on.  Every result is written to the shared
folder before the next stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.llm.bpe import encode_documents
from armfold.llm.common import read_table, stored
from armfold.llm.decontamination import without_leaks
from armfold.llm.lines import without_repeated_lines
from armfold.llm.quality import good_documents
from armfold.llm.simhash import one_per_component


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut repeated passages; a document that consisted of them entirely goes.

    ``n_chars`` is counted anew where text was cut.
    """
    cut = without_repeated_lines(docs)
    changed = F.col("n_lines_removed") > 0
    return (cut.where(~changed | (F.length(F.trim("text")) > 0))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark table."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
