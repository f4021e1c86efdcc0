"""Jobs on the published arm log of an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.operators import compaction
from armfold.operators.blocks import even_blocks
from armfold.operators.ordering import with_previous
from armfold.sources import records as rec
from armfold.sources.tables import Tables, spread


def decoded_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.decode_arms(spread(Tables(spark, tables_dir).changelog_records))


def decode_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct seq of the published log, ``ok`` or ``bad``."""
    return decoded_arms(spark, tables_dir)


def latest_changelog_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arm's latest decodable version, as a restore would load it."""
    return compaction.latest_changelog_arms(decoded_arms(spark, tables_dir))


def legal_step(prev_alpha, prev_beta, alpha, beta):
    """Whether (alpha, beta) follows from the previous version by one fold step."""
    one = F.lit(1)
    after_draw = (alpha == F.greatest(one, prev_alpha)) & (beta == F.greatest(one, prev_beta + 1))
    after_reward = (alpha == F.greatest(one, prev_alpha + 1)) & (beta == F.greatest(one, prev_beta - 1))
    return after_draw | after_reward


def changelog_step_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every decodable version against the arm's previous decodable version."""
    ok = decoded_arms(spark, tables_dir).where(F.col("status") == rec.OK)
    prev = with_previous(ok.select("issue", "label", "seq", "alpha", "beta"), ["issue", "label"],
                         "seq", ["seq", "alpha", "beta"], blocks=even_blocks(Tables(spark, tables_dir).changelog_records))
    first_legal = (((F.col("alpha") == 0) & (F.col("beta") == 1))
                   | ((F.col("alpha") == 1) & (F.col("beta") == -1)))
    legal = F.when(F.col("prev_seq").isNull(), first_legal).otherwise(
        legal_step(F.col("prev_alpha"), F.col("prev_beta"), F.col("alpha"), F.col("beta")))
    return prev.select("issue", "label", "seq", "prev_seq", "alpha", "beta", legal.alias("legal"))
