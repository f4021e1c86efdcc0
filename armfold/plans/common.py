"""Building blocks shared by the jobs: the log, its deltas and the fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armfold.functions.sampling import DEFAULT_SEED
from armfold.operators.blocks import RECORDS_PER_BLOCK, Blocks, even_blocks
from armfold.operators.events import accepted_events, record_deltas
from armfold.operators.fold import fold_changelog, fold_weights, with_scores
from armfold.sources.tables import Tables, spread


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event log, in as many partitions as the session asks for (see ``spread``)."""
    return spread(Tables(spark, tables_dir).event_records)


def log_blocks(spark: SparkSession, tables_dir: str, records_per_block: int = RECORDS_PER_BLOCK) -> Blocks:
    """How the event log is cut for work in log order; reads its positions at most."""
    return even_blocks(Tables(spark, tables_dir).event_records, records_per_block)


def deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_deltas(event_log(spark, tables_dir))


def accepted(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted events, one per distinct seq: ``seq, action, issue, label`` + ``keep``."""
    return accepted_events(event_log(spark, tables_dir), keep)


def arm_table(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Current arms: ``issue, label, n, last_seq, alpha, beta, score``.

    The fold keeps only the final state per arm first and scores it second:
    the score is keyed by n, so this equals scoring the full changelog.
    """
    return with_scores(fold_weights(deltas(spark, tables_dir), blocks=log_blocks(spark, tables_dir)), seed)


def changelog(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every arm version: ``issue, label, seq, n, alpha, beta, score``."""
    return with_scores(fold_changelog(deltas(spark, tables_dir), blocks=log_blocks(spark, tables_dir)), seed)
