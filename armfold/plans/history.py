"""Folding a growing log without reading again what was folded before.

Each run stores a summary per arm and block of the log.  Summaries compose (see
:mod:`armfold.operators.fold`), so a later run reads only the log after the last summarised
block, and the arms at some past position need only the block that the position lies in.

This takes a log that grows at its end: a record that lands late at a position that is
summarised already is not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.functions.sampling import DEFAULT_SEED
from armfold.operators.blocks import RECORDS_PER_BLOCK, even_blocks
from armfold.operators.events import record_deltas
from armfold.operators.fold import fold_changelog, folded, segment_summaries, with_scores
from armfold.operators.registry import published_records
from armfold.session import new_run_dir
from armfold.sources.sinks import commit_version, committed_versions, new_attempt, stored, version_folders
from armfold.sources.tables import Tables, spread

ARM_COLS = ["issue", "label", "n", "last_seq", "alpha", "beta", "score"]


def _folders(spark: SparkSession, out: str) -> list[str]:
    versions = committed_versions(spark, out)
    return version_folders(spark, out, versions[-1]) if versions else []


def _summaries(spark: SparkSession, folders: list[str]) -> DataFrame | None:
    return spark.read.parquet(*[f"{f}/summaries" for f in folders]) if folders else None


def _in_order(summaries: DataFrame) -> DataFrame:
    """Summaries of several runs, each of which numbered its blocks from 0, in the order of the log."""
    return summaries.withColumn("block", F.col("last_seq")).drop("until")


def changelog_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None, seed: int = DEFAULT_SEED,
                       records_per_block: int = RECORDS_PER_BLOCK) -> DataFrame:
    """Bring the published changelog and the current arm table under ``out_dir`` up to date with the log.

    The first run folds the whole log, later ones only what came after it.  Every run commits its
    changelog, the arm table and the summaries together, so readers never pair a new changelog
    with an old arm table.  Returns all changelog records.
    """
    out = out_dir or new_run_dir(spark, "changelog_backfill")
    folders = _folders(spark, out)
    known = _summaries(spark, folders)
    log = Tables(spark, tables_dir).event_records
    start = None
    if known is not None:
        log = log.where(F.col("seq") >= (known.agg(F.max("until")).first()[0] or 0))
        start = folded(_in_order(known)).select("issue", "label", F.col("alpha").alias("a0"), F.col("beta").alias("b0"),
                                                F.col("n").alias("n0"))
    last = log.agg(F.max("seq")).first()[0]
    if last is not None or not folders:
        blocks = even_blocks(log, records_per_block)
        folder = new_attempt(out, len(folders))
        # Both folds need the decoded log, and decoding is the dearest part of either.
        deltas = stored(record_deltas(spread(log)), f"{folder}/deltas")
        ends = F.get(F.lit([*blocks.cuts, (last or 0) + 1]), F.col("block").cast("int"))
        segment_summaries(deltas, blocks).withColumn("until", ends.cast("long")).write.parquet(f"{folder}/summaries")
        published_records(with_scores(fold_changelog(deltas, start, blocks), seed)).write.parquet(f"{folder}/changelog")
        folders = [*folders, folder]
        arms = with_scores(folded(_in_order(_summaries(spark, folders))), seed)
        arms.select(*ARM_COLS).write.parquet(f"{folder}/arms")
        commit_version(spark, out, len(folders) - 1, folders)
    return spark.read.parquet(*[f"{f}/changelog" for f in folders])


def backfilled_arms(spark: SparkSession, out_dir: str) -> DataFrame:
    """The arm table of the newest backfill under ``out_dir``."""
    return spark.read.parquet(f"{_folders(spark, out_dir)[-1]}/arms")


def arms_as_of(spark: SparkSession, tables_dir: str, as_of_seq: int | None = None, backfill_dir: str | None = None,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """Arm weights as they stood at log position ``as_of_seq`` (inclusive).

    Without a position, the middle of the log's range is used.  With the folder of an earlier
    :func:`changelog_backfill`, the blocks that end by then come from its summaries, and only the
    records after them are read.
    """
    log = Tables(spark, tables_dir).event_records
    if as_of_seq is None:
        as_of_seq = log.agg(F.floor((F.min("seq") + F.max("seq")) / 2).cast("long")).first()[0] or 0
    log = log.where(F.col("seq") <= as_of_seq)
    known = _summaries(spark, _folders(spark, backfill_dir)) if backfill_dir else None
    if known is not None:
        known = known.where(F.col("until") <= as_of_seq + 1)
        log = log.where(F.col("seq") >= (known.agg(F.max("until")).first()[0] or 0))
    # Records that land in several copies lie at one position, hence in one block.
    present = _in_order(segment_summaries(record_deltas(spread(log)), even_blocks(log)))
    every = present if known is None else _in_order(known).unionByName(present)
    return with_scores(folded(every), seed).select(*ARM_COLS)
