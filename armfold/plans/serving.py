"""Read-side jobs: registry resolution, snapshots, lookups and best arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.operators import registry as reg
from armfold.plans.common import arm_table
from armfold.session import new_run_dir
from armfold.sources.sinks import (commit_version, committed_versions, new_attempt, read_latest, write_for_lookup,
                                   write_json_lines)
from armfold.sources.tables import Tables
from armfold.plans.weights import FINAL_WEIGHTS_SQL


def resolve_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.resolve_registry(reg.requested_issues(t.bandit_requests), t.arm_registry)


def registered_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.registered_arms(Tables(spark, tables_dir).arm_registry, arm_table(spark, tables_dir))


def issue_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.issue_snapshots(reg.requested_issues(t.bandit_requests), t.arm_registry,
                               arm_table(spark, tables_dir))


def export_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One snapshot document per registered issue, also written as JSON lines."""
    out = out_dir or new_run_dir(spark, "export_snapshots")
    docs = reg.export_snapshots(Tables(spark, tables_dir).arm_registry, arm_table(spark, tables_dir))
    docs.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    write_json_lines(stored, f"{out}/documents")
    return stored


def best_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.best_arm(registered_arms(spark, tables_dir))


def publish_arm_table(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Write the current arm table as a new committed version, ordered for lookups, and read it back."""
    version = (committed_versions(spark, table_dir) or [-1])[-1] + 1
    folder = new_attempt(table_dir, version)
    write_for_lookup(arm_table(spark, tables_dir), reg.ARM, folder)
    commit_version(spark, table_dir, version, [folder])
    return read_latest(spark, table_dir)


def published_arm(spark: SparkSession, table_dir: str, issue: str, label: str) -> DataFrame:
    """The state of one arm in the newest published table: one row, or none if it was never seen."""
    return read_latest(spark, table_dir).where((F.col("issue") == issue) & (F.col("label") == label))


def bandit_snapshot_service(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Answer every snapshot request from one committed version of the arm table.

    The documents are also written as JSON lines under ``<out>/documents``.
    """
    out = out_dir or new_run_dir(spark, "bandit_snapshot_service")
    t = Tables(spark, tables_dir)
    arms = publish_arm_table(spark, tables_dir, f"{out}/arms")
    answers = reg.answer_snapshot_requests(t.bandit_requests, t.arm_registry, arms)
    answers.write.mode("overwrite").parquet(f"{out}/answers")
    stored = spark.read.parquet(f"{out}/answers")
    write_json_lines(stored.where(stored["document"].isNotNull()), f"{out}/documents")
    return stored


def arm_lookup_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.lookup_arms(t.arm_requests, arm_table(spark, tables_dir))


def registry_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.registry_gaps(Tables(spark, tables_dir).arm_registry, arm_table(spark, tables_dir))


# Reference SQL (DuckDB) for the read-side jobs that carry no sampled score.

RESOLVE_REGISTRY_SQL = """
SELECT q.issue, coalesce(list(g.label ORDER BY g.pos) FILTER (WHERE g.label IS NOT NULL), []) AS labels
FROM (SELECT DISTINCT issue FROM bandit_requests WHERE issue IS NOT NULL) q
LEFT JOIN arm_registry g ON g.issue = q.issue
GROUP BY q.issue
"""

REGISTRY_GAPS_SQL = f"""
WITH w AS ({FINAL_WEIGHTS_SQL}),
g AS (
  SELECT coalesce(r.issue, w.issue) AS issue, coalesce(r.label, w.label) AS label,
         r.issue IS NOT NULL AS registered, w.n
  FROM arm_registry r FULL OUTER JOIN w ON r.issue = w.issue AND r.label = w.label
  WHERE r.issue IS NULL OR w.issue IS NULL)
SELECT issue, label,
       CASE WHEN registered THEN 'registered_unseen'
            WHEN issue IN (SELECT issue FROM arm_registry) THEN 'unregistered_label'
            ELSE 'unregistered_issue' END AS gap,
       coalesce(n, 0) AS events
FROM g
"""
