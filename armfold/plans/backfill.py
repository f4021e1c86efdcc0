"""Backfill jobs: replay per-arm totals as events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.operators import expand
from armfold.session import new_run_dir
from armfold.sources.tables import Tables


def expand_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand.expand_counts(Tables(spark, tables_dir).arm_totals)


def demo_event_producer(spark: SparkSession, tables_dir: str,
                        event_log_dir: str | None = None) -> DataFrame:
    """Replay the totals as event-log records and append them to ``event_log_dir``
    in one write, with the time of writing as ``ts``.  Returns the messages."""
    target = event_log_dir or new_run_dir(spark, "demo_event_producer")
    records = expand.replay_messages(Tables(spark, tables_dir).arm_totals)
    (records.select("seq", "key", "value", F.current_timestamp().alias("ts"))
     .write.mode("append").parquet(target))
    return records


# Reference SQL (DuckDB) for the expansion.
EXPAND_COUNTS_SQL = """
SELECT totals_id, k, CASE WHEN k <= draws THEN 'draw' ELSE 'reward' END AS action, issue, label
FROM (SELECT totals_id, issue, label, draws, unnest(range(1, draws + rewards + 1)) AS k
      FROM arm_totals WHERE draws + rewards > 0)
"""
