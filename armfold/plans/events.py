"""Jobs on the raw event log: decoding, validation, ingest, export and log audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.operators import events as ev
from armfold.operators import reports
from armfold.operators.expand import event_message
from armfold.plans.common import accepted, event_log, log_blocks
from armfold.session import new_run_dir
from armfold.sources import records as rec
from armfold.sources.sinks import read_latest, write_with_parts
from armfold.sources.tables import Tables


def _statuses(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct seq with the ingest status (ok, bad_json, bad_field,
    bad_action), the decoded strings, and ``value`` for rejected rows only."""
    decoded = rec.decode_event_records(records, ("value",) + keep)
    bad_action = (F.col("status") == rec.OK) & ~ev.is_valid_action(F.col("action"))
    status = F.when(bad_action, F.lit(rec.BAD_ACTION)).otherwise(F.col("status"))
    rows = decoded.select("seq", status.alias("status"), "action", "issue", "arm_label",
                          F.when(status != rec.OK, F.col("value")).alias("value"), *keep)
    return rec.one_per_seq(rows)


def decode_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the event log strictly; rejected records go to a quarantine table.

    Writes the tables ``decoded`` (one row per distinct seq) and ``quarantine`` (``seq, value,
    reason``) as one version under ``<out>``, then returns the decoded rows.
    """
    out = out_dir or new_run_dir(spark, "decode_events")
    decoded = rec.decode_event_records(event_log(spark, tables_dir), ("value",))
    decoded = rec.one_per_seq(decoded.withColumn(
        "value", F.when(F.col("status") != rec.OK, F.col("value"))))
    rejected = {"quarantine": lambda rows: rows.where(F.col("status") != rec.OK).select(
        "seq", "value", F.col("status").alias("reason"))}
    write_with_parts(decoded, "decoded", rejected, out)
    return read_latest(spark, out, "decoded").select("seq", "status", "action", "issue", "arm_label")


def validate_event_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fail-mode validation: evaluating the result raises on the first invalid action."""
    return ev.validate_actions(rec.decode_events(event_log(spark, tables_dir)), mode="fail")


def action_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine-mode validation: every decoded event with ``accepted``.

    The rejected ones are also written as table ``quarantine`` with reason ``bad_action``.
    """
    out = out_dir or new_run_dir(spark, "validate_actions")
    checked = ev.validate_actions(rec.decode_events(event_log(spark, tables_dir)), mode="quarantine")
    rejected = {"quarantine": lambda rows: rows.where(~F.col("accepted")).select(
        "seq", "action", "issue", "arm_label", F.lit(rec.BAD_ACTION).alias("reason"))}
    write_with_parts(checked, "checked", rejected, out)
    return read_latest(spark, out, "checked")


def event_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_deltas(event_log(spark, tables_dir))


def key_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.key_by_arm(ev.event_deltas(event_log(spark, tables_dir)))


def event_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the log as a clean event table and a quarantine table.

    Table ``events`` holds the accepted events (``seq, ts, action, issue, arm_label``),
    ``quarantine`` the rejected ones with raw value and reason.  A re-run adds a new version of
    both, so readers see one complete run and no duplicates.  Returns every distinct seq with
    its status.
    """
    out = out_dir or new_run_dir(spark, "event_ingest")
    parts = {
        "events": lambda rows: rows.where(F.col("status") == rec.OK).select("seq", "ts", "action", "issue", "arm_label"),
        "quarantine": lambda rows: rows.where(F.col("status") != rec.OK).select(
            "seq", "ts", "value", F.col("status").alias("reason"), "action", "issue", "arm_label")}
    write_with_parts(_statuses(event_log(spark, tables_dir), ("ts",)), "landed", parts, out)
    return read_latest(spark, out, "landed").select("seq", "ts", "status", "action", "issue", "arm_label")


def publish_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export accepted events as message records keyed by issue.

    Written as ``seq, key, value`` range-partitioned by (key, seq) and sorted
    within files, so each key's records are in seq order and a hot key is split
    over several files instead of one.
    """
    out = out_dir or new_run_dir(spark, "publish_events")
    events = accepted(spark, tables_dir)
    records = events.select("seq", F.col("issue").alias("key"),
                            event_message(F.col("action"), F.col("issue"), F.col("label")).alias("value"))
    (records.repartitionByRange("key", "seq").sortWithinPartitions("key", "seq")
     .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reject_report(_statuses(event_log(spark, tables_dir), ("key",)))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).event_records
    # A digest stands for the text, which may be long, in the shuffles.
    decoded = rec.decode_event_records(event_log(spark, tables_dir), ("key", "value"))
    events = (decoded.where((F.col("status") == rec.OK) & ev.is_valid_action(F.col("action")))
              .select("seq", "issue", F.col("arm_label").alias("label"), "key", F.unhex(F.sha2("value", 256)).alias("value")))
    return reports.duplicate_delivery_report(raw, events, log_blocks(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_event_report(accepted(spark, tables_dir, ("ts",)), log_blocks(spark, tables_dir))


# Reference SQL (DuckDB, over the tables registered as views under their names),
# used by the tests to check the jobs above with an independent engine.

# Strict decoding: one JSON object, no repeated top-level names, string fields.
DECODED_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, key, value, ts FROM event_records),
p AS (
  SELECT seq, key, value, ts,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                   AND len(json_keys(value)) = len(list_distinct(json_keys(value)))
              THEN value END AS obj
  FROM r),
d AS (
  SELECT seq, key, value, ts,
         CASE WHEN obj IS NULL THEN 'bad_json'
              WHEN json_type(obj, '$.action') = 'VARCHAR' AND json_type(obj, '$.issue') = 'VARCHAR'
                   AND json_type(obj, '$.armLabel') = 'VARCHAR' THEN 'ok'
              ELSE 'bad_field' END AS status,
         json_extract_string(obj, '$.action') AS action,
         json_extract_string(obj, '$.issue') AS issue,
         json_extract_string(obj, '$.armLabel') AS arm_label
  FROM p)
SELECT seq, key, value, ts, status,
       CASE WHEN status = 'ok' THEN action END AS action,
       CASE WHEN status = 'ok' THEN issue END AS issue,
       CASE WHEN status = 'ok' THEN arm_label END AS arm_label
FROM d
"""

DECODE_EVENTS_SQL = f"SELECT seq, status, action, issue, arm_label FROM ({DECODED_EVENTS_SQL})"

VALIDATE_ACTIONS_SQL = f"""
SELECT seq, action, issue, arm_label, action IN ('draw', 'reward') AS accepted
FROM ({DECODED_EVENTS_SQL}) WHERE status = 'ok'
"""

ACCEPTED_EVENTS_SQL = f"""
SELECT seq, key, value, ts, action, issue, arm_label AS label
FROM ({DECODED_EVENTS_SQL}) WHERE status = 'ok' AND action IN ('draw', 'reward')
"""

EVENT_DELTAS_SQL = f"""
SELECT seq, issue, label,
       CAST(CASE WHEN action = 'reward' THEN 1 ELSE 0 END AS BIGINT) AS d_alpha,
       CAST(CASE WHEN action = 'reward' THEN -1 ELSE 1 END AS BIGINT) AS d_beta
FROM ({ACCEPTED_EVENTS_SQL})
"""

KEY_BY_ARM_SQL = f"""
SELECT seq, issue, label, issue || '_' || label AS arm_key,
       count(*) OVER (PARTITION BY issue, label) AS arm_events
FROM ({ACCEPTED_EVENTS_SQL})
"""

EVENT_INGEST_SQL = f"""
SELECT seq, ts,
       CASE WHEN status = 'ok' AND action NOT IN ('draw', 'reward') THEN 'bad_action' ELSE status END AS status,
       action, issue, arm_label
FROM ({DECODED_EVENTS_SQL})
"""

REJECT_REPORT_SQL = f"""
WITH s AS (
  SELECT seq, key,
         CASE WHEN status = 'ok' AND action NOT IN ('draw', 'reward') THEN 'bad_action' ELSE status END AS status
  FROM ({DECODED_EVENTS_SQL})),
k AS (SELECT key, count(*) AS total FROM s GROUP BY key)
SELECT s.status AS reason, s.key, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) / any_value(k.total) AS share
FROM s JOIN k ON s.key IS NOT DISTINCT FROM k.key
WHERE s.status <> 'ok'
GROUP BY s.status, s.key
"""

LATE_EVENT_REPORT_SQL = f"""
WITH e AS (
  SELECT seq, issue, ts,
         max(ts) OVER (PARTITION BY issue ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS max_prior_ts
  FROM ({ACCEPTED_EVENTS_SQL}))
SELECT seq, issue, ts, max_prior_ts, epoch_us(max_prior_ts) - epoch_us(ts) AS lag_us
FROM e WHERE ts < max_prior_ts
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH twice AS (
  SELECT seq, 'landed_twice' AS kind, count(*) AS copies, CAST(NULL AS BIGINT) AS prev_seq
  FROM event_records GROUP BY seq HAVING count(*) > 1),
e AS (
  SELECT seq, key, value,
         lag(seq) OVER w AS p_seq, lag(key) OVER w AS p_key, lag(value) OVER w AS p_value
  FROM ({ACCEPTED_EVENTS_SQL})
  WINDOW w AS (PARTITION BY issue, label ORDER BY seq))
SELECT * FROM twice
UNION ALL
SELECT seq, 'repeated_content', 1, p_seq FROM e
WHERE p_seq IS NOT NULL AND key IS NOT DISTINCT FROM p_key AND value IS NOT DISTINCT FROM p_value
"""
