"""Compaction of versioned arm logs to the latest version of each arm.

``max_by`` is an ordinary aggregate with a partial (map-side) phase, so a hot
arm with many versions is reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armfold.sources.records import OK

ARM = ["issue", "label"]


def latest_arms(changelog: DataFrame) -> DataFrame:
    """One row per arm: the changelog row with the largest ``n`` (also the largest seq)."""
    cols = ["seq", "n", "alpha", "beta", "score"]
    latest = changelog.groupBy(*ARM).agg(F.max_by(F.struct(*cols), F.col("n")).alias("v"))
    return latest.select(*ARM, *[F.col(f"v.{c}").alias(c) for c in cols])


def latest_changelog_arms(decoded_arms: DataFrame) -> DataFrame:
    """Latest decodable version per arm of a published arm log.

    ``decoded_arms``: one row per distinct seq with ``status`` (see
    ``decode_arms``).  Output: ``issue, label, seq, alpha, beta, score, versions``
    where ``versions`` counts the arm's ok versions.  Undecodable rows are skipped.
    """
    ok = decoded_arms.where(F.col("status") == OK)
    cols = ["seq", "alpha", "beta", "score"]
    latest = ok.groupBy(*ARM).agg(F.max_by(F.struct(*cols), F.col("seq")).alias("v"),
                                  F.count("*").alias("versions"))
    return latest.select(*ARM, *[F.col(f"v.{c}").alias(c) for c in cols], "versions")
