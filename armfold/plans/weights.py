"""Jobs that fold the event log into arm weights, and the audits built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.functions.sampling import DEFAULT_SEED, with_thompson_score
from armfold.operators import compaction, reports
from armfold.operators.events import delta_columns
from armfold.operators.expand import arm_event_totals as count_arm_events
from armfold.operators.expand import totals_summaries
from armfold.operators.fold import fold_changelog, fold_weights, folded, segment_summaries, with_scores
from armfold.operators.variants import split_variants
from armfold.plans.common import accepted, arm_table, changelog, deltas, log_blocks
from armfold.plans.events import ACCEPTED_EVENTS_SQL
from armfold.session import new_run_dir
from armfold.sources import records as rec
from armfold.sources.sinks import read_latest, stored, write_version
from armfold.sources.tables import Tables

ARM_COLS = ["issue", "label", "n", "last_seq", "alpha", "beta", "score"]


def arm_changelog(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every arm's weights and score after each of its events."""
    return changelog(spark, tables_dir, seed)


def thompson_scores(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The changelog scored with a given seed (a different seed gives independent draws)."""
    return changelog(spark, tables_dir, seed)


def arm_weights(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Current weights of every arm."""
    return arm_table(spark, tables_dir, seed).select(*ARM_COLS)


def latest_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog compacted to the newest version of each arm.

    Only the versions that are left are scored: a score depends on the arm and n alone.
    """
    latest = compaction.latest_arms(fold_changelog(deltas(spark, tables_dir), blocks=log_blocks(spark, tables_dir)).withColumn("score", F.lit(0.0)))
    return with_scores(latest.drop("score")).select(*latest.columns)


def resume_from_saved_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Continue saved arm weights with only the events after each arm's last position.

    Saved arms continue from (alpha, beta, n); new arms fold from their first
    event; untouched arms keep their saved row.  The result is written as a new
    version of ``<out>/arm_state``; the previous version stays until it is done.
    """
    out = out_dir or new_run_dir(spark, "resume_from_saved_state")
    state = Tables(spark, tables_dir).arm_state.select(*ARM_COLS)
    # Events up to the arm's saved position were folded already.
    cuts = state.select("issue", "label", F.col("last_seq").alias("_cut"))
    fresh = (deltas(spark, tables_dir).join(cuts, ["issue", "label"], "left")
             .where(F.col("_cut").isNull() | (F.col("seq") > F.col("_cut"))).drop("_cut"))
    start = state.select("issue", "label", F.col("alpha").alias("a0"), F.col("beta").alias("b0"),
                         F.col("n").alias("n0"))
    moved = with_scores(fold_weights(fresh, start, log_blocks(spark, tables_dir)), seed)
    write_version(_moved_or_kept(moved, state, ARM_COLS), f"{out}/arm_state")
    return read_latest(spark, f"{out}/arm_state")


def _moved_or_kept(moved: DataFrame, kept: DataFrame, columns: list[str]) -> DataFrame:
    """Each arm's row in ``moved`` if it has one there, else that in ``kept``."""
    new, old = (side.select("issue", "label", F.struct(*columns).alias(name))
                for side, name in ((moved, "_new"), (kept, "_old")))
    return new.join(old, ["issue", "label"], "full_outer").select(F.coalesce("_new", "_old").alias("_arm")).select("_arm.*")


def restart_from_changelog(spark: SparkSession, tables_dir: str,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Rebuild arm state from the published changelog, then fold the newer events.

    Start weights come from each arm's latest decodable version (never from a
    refold of old events); undecodable versions are skipped.  Arms with a start
    state treat every new event as a later step.  Output: ``issue, label,
    events, alpha, beta, score``; arms without new events keep their version's
    score, others get a sample keyed by (versions + events).
    """
    start = compaction.latest_changelog_arms(rec.decode_arms(Tables(spark, tables_dir).changelog_records))
    start_state = start.select("issue", "label", F.col("alpha").alias("a0"),
                               F.col("beta").alias("b0"), F.col("versions").alias("n0"))
    moved = with_thompson_score(fold_weights(deltas(spark, tables_dir), start_state, log_blocks(spark, tables_dir), with_start=True), seed)
    columns = ["issue", "label", "events", "alpha", "beta", "score"]
    return _moved_or_kept(moved.withColumn("events", F.col("n") - F.coalesce("n0", F.lit(0))),
                          start.withColumn("events", F.lit(0).cast("long")), columns)


def warm_start_from_totals(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Arms that begin with historical totals, replayed as events, and go on with the log.

    A row of totals is summarised like a segment of the log that comes before all others, so
    past counts cost nothing however large they are.
    Output: the arm table with ``replayed``, the number of events that came from totals;
    ``last_seq`` is null for arms without events in the log.
    """
    past = totals_summaries(Tables(spark, tables_dir).arm_totals)
    present = segment_summaries(deltas(spark, tables_dir), log_blocks(spark, tables_dir))
    replayed = past.groupBy("issue", "label").agg(F.sum("c").alias("replayed"))
    arms = with_scores(folded(past.unionByName(present)), seed).join(replayed, ["issue", "label"], "left")
    return arms.select("issue", "label", "n", F.coalesce("replayed", F.lit(0)).cast("long").alias("replayed"),
                       "last_seq", "alpha", "beta", "score")


def stale_arm_report(spark: SparkSession, tables_dir: str, before_seq: int | None = None,
                     before_ts: str | None = None) -> DataFrame:
    """Registered arms last served before a log position or a time; by default a day before the newest event."""
    return reports.stale_arm_report(accepted(spark, tables_dir, ("ts",)), Tables(spark, tables_dir).arm_registry,
                                    before_seq, before_ts)


def arm_regret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each draw gave up against the best arm of its experiment, and how that adds up."""
    blocks = log_blocks(spark, tables_dir)
    folder = new_run_dir(spark, "arm_regret_report")
    events = stored(accepted(spark, tables_dir), f"{folder}/events")
    changes = events.select("seq", "issue", "label", *delta_columns(F.col("action")))
    arms = stored(fold_weights(changes, blocks=blocks), f"{folder}/arms")
    return reports.arm_regret_report(events, arms, blocks)


def arm_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws to expect of each registered arm in the next day, to size experiments."""
    return reports.arm_traffic_forecast(accepted(spark, tables_dir, ("ts",)), Tables(spark, tables_dir).arm_registry)


def split_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants logged under several spellings of one label, with the weights they have together."""
    return split_variants(deltas(spark, tables_dir), log_blocks(spark, tables_dir))


def arm_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_arm_events(accepted(spark, tables_dir))


def floor_effect_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = count_arm_events(accepted(spark, tables_dir))
    return reports.floor_effect_audit(totals, arm_table(spark, tables_dir))


def arm_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arm_key_collisions(deltas(spark, tables_dir))


def top_arms_by_traffic(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return reports.top_arms_by_traffic(accepted(spark, tables_dir), k)


def issue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.issue_summary(accepted(spark, tables_dir), Tables(spark, tables_dir).arm_registry)


# Reference SQL (DuckDB) for the jobs above that carry no sampled score.

ARM_EVENT_TOTALS_SQL = f"""
SELECT issue, label,
       count(*) FILTER (WHERE action = 'draw') AS draws,
       count(*) FILTER (WHERE action = 'reward') AS rewards,
       min(seq) AS first_seq, max(seq) AS last_seq,
       CASE WHEN count(*) FILTER (WHERE action = 'draw') > 0
            THEN count(*) FILTER (WHERE action = 'reward') / count(*) FILTER (WHERE action = 'draw') END
         AS reward_rate
FROM ({ACCEPTED_EVENTS_SQL}) GROUP BY issue, label
"""

# The fold by its closed form over running sums, written independently in SQL.
FOLDED_WEIGHTS_SQL = f"""
WITH d AS (
  SELECT issue, label, seq,
         CASE WHEN action = 'reward' THEN 1 ELSE 0 END AS da,
         CASE WHEN action = 'reward' THEN -1 ELSE 1 END AS db
  FROM ({ACCEPTED_EVENTS_SQL})),
s AS (
  SELECT *, row_number() OVER w AS n, sum(da) OVER w AS sa, sum(db) OVER w AS sb
  FROM d WINDOW w AS (PARTITION BY issue, label ORDER BY seq ROWS UNBOUNDED PRECEDING)),
m AS (
  SELECT *, min(CASE WHEN n > 1 THEN sa END) OVER w AS ma, min(CASE WHEN n > 1 THEN sb END) OVER w AS mb
  FROM s WINDOW w AS (PARTITION BY issue, label ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT issue, label, seq, n,
       CAST(sa + CASE WHEN ma IS NULL THEN 0 ELSE greatest(0, 1 - ma) END AS BIGINT) AS alpha,
       CAST(sb + CASE WHEN mb IS NULL THEN 0 ELSE greatest(0, 1 - mb) END AS BIGINT) AS beta
FROM m
"""

FINAL_WEIGHTS_SQL = f"""
SELECT issue, label, n, seq AS last_seq, alpha, beta FROM ({FOLDED_WEIGHTS_SQL})
QUALIFY row_number() OVER (PARTITION BY issue, label ORDER BY seq DESC) = 1
"""

FLOOR_EFFECT_AUDIT_SQL = f"""
SELECT t.issue, t.label, t.rewards AS plain_alpha, t.draws - t.rewards AS plain_beta, w.alpha, w.beta,
       (w.alpha <> t.rewards OR w.beta <> t.draws - t.rewards) AS differs
FROM ({ARM_EVENT_TOTALS_SQL}) t JOIN ({FINAL_WEIGHTS_SQL}) w USING (issue, label)
"""

ARM_KEY_COLLISIONS_SQL = f"""
WITH a AS (SELECT DISTINCT issue, label, issue || '_' || label AS arm_key FROM ({ACCEPTED_EVENTS_SQL})),
c AS (SELECT arm_key, count(*) AS colliding FROM a GROUP BY arm_key HAVING count(*) >= 2)
SELECT arm_key, issue, label, colliding FROM a JOIN c USING (arm_key)
"""

TOP_ARMS_BY_TRAFFIC_SQL = f"""
WITH e AS ({ACCEPTED_EVENTS_SQL}),
c AS (SELECT issue, label, count(*) AS events FROM e GROUP BY issue, label)
SELECT CAST(row_number() OVER (ORDER BY events DESC, issue, label) AS INTEGER) AS rank, issue, label, events,
       events / (SELECT count(*) FROM e) AS share
FROM c ORDER BY events DESC, issue, label LIMIT 20
"""

ISSUE_SUMMARY_SQL = f"""
WITH e AS (
  SELECT issue, count(DISTINCT label) AS arms, count(*) AS events,
         count(*) FILTER (WHERE action = 'draw') AS draws, count(*) FILTER (WHERE action = 'reward') AS rewards,
         min(seq) AS first_seq, max(seq) AS last_seq
  FROM ({ACCEPTED_EVENTS_SQL}) GROUP BY issue),
r AS (SELECT issue, count(*) AS registered_labels FROM arm_registry GROUP BY issue)
SELECT coalesce(e.issue, r.issue) AS issue, coalesce(arms, 0) AS arms, coalesce(events, 0) AS events,
       coalesce(draws, 0) AS draws, coalesce(rewards, 0) AS rewards, first_seq, last_seq,
       r.issue IS NOT NULL AS registered, coalesce(registered_labels, 0) AS registered_labels
FROM e FULL OUTER JOIN r ON e.issue = r.issue
"""

# Every hour of every arm's history, one by one.
ARM_TRAFFIC_FORECAST_SQL = f"""
WITH e AS (SELECT issue, label, action, CAST(floor(epoch(ts) / 3600) AS BIGINT) AS hour FROM ({ACCEPTED_EVENTS_SQL})),
d AS (SELECT issue, label, hour, count(*) AS draws FROM e WHERE action = 'draw' GROUP BY issue, label, hour),
h AS (SELECT issue, label, unnest(range(min(hour), (SELECT max(hour) FROM e))) AS hour FROM d GROUP BY issue, label),
t AS (
  SELECT issue, label, h.hour % 24 AS time, count(*) AS hours, sum(coalesce(draws, 0)) AS draws
  FROM h LEFT JOIN d USING (issue, label, hour) GROUP BY issue, label, time),
a AS (
  SELECT issue, label, sum(hours) AS history_hours,
         sum(draws / hours) + (24 - count(*)) * sum(draws) / sum(hours) AS expected_draws
  FROM t GROUP BY issue, label)
SELECT issue, pos, label, coalesce(history_hours, 0) AS history_hours, expected_draws
FROM arm_registry LEFT JOIN a USING (issue, label)
"""
