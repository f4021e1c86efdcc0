"""Jobs that summarise the arms' Beta posteriors for decisions and readouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.functions.sampling import DEFAULT_SEED
from armfold.operators import leaders
from armfold.operators import posterior as post
from armfold.operators import registry as reg
from armfold.operators.blocks import Blocks
from armfold.operators.expand import arm_event_totals
from armfold.operators.fold import fold_changelog, with_scores
from armfold.operators.joins import join_per_key
from armfold.operators.leaders import EVENTS_PER_BLOCK
from armfold.plans.common import accepted, arm_table, deltas, log_blocks
from armfold.session import new_run_dir
from armfold.sources.sinks import stored
from armfold.sources.tables import Tables


def credible_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post.credible_intervals(arm_table(spark, tables_dir))


def prob_best_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    registered = reg.registered_arms(Tables(spark, tables_dir).arm_registry, arm_table(spark, tables_dir))
    return post.prob_best_arm(registered)


def expected_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    registered = reg.registered_arms(Tables(spark, tables_dir).arm_registry, arm_table(spark, tables_dir))
    return post.expected_loss(registered)


def assign_requests(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    t = Tables(spark, tables_dir)
    registered = reg.registered_arms(t.arm_registry, arm_table(spark, tables_dir))
    return post.assign_requests(t.bandit_requests, registered, seed)


def experiment_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per registry row: traffic, weights, posterior interval and prob_best."""
    t = Tables(spark, tables_dir)
    arms = arm_table(spark, tables_dir)
    registry = t.arm_registry.select("issue", "pos", "label")
    totals = arm_event_totals(accepted(spark, tables_dir)).select("issue", "label", "draws", "rewards")
    intervals = post.credible_intervals(arms).select("issue", "label", "mean", "lower", "upper")
    best = post.prob_best_arm(reg.registered_arms(t.arm_registry, arms)).select(
        "issue", "label", "prob_best")
    key = ["issue", "label"]
    out = (registry.join(totals, key, "left")
           .join(arms.select("issue", "label", "n", "alpha", "beta"), key, "left")
           .join(intervals, key, "left")
           .join(best, key, "left"))
    zero = F.lit(0).cast("long")
    return out.select("issue", "pos", "label",
                      F.coalesce("draws", zero).alias("draws"), F.coalesce("rewards", zero).alias("rewards"),
                      "n", "alpha", "beta", "mean", "lower", "upper", "prob_best")


def posterior_leader_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each experiment's leader by posterior mean changes."""
    blocks = log_blocks(spark, tables_dir, EVENTS_PER_BLOCK)
    changes = fold_changelog(_registered(spark, tables_dir), blocks=blocks)
    return leaders.posterior_leader_changes(_once(changes, "posterior_leader_changes", blocks),
                                            Tables(spark, tables_dir).arm_registry, blocks)


def recommendation_audit(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whether each draw showed the arm that had the best stored score at that moment."""
    blocks = log_blocks(spark, tables_dir, EVENTS_PER_BLOCK)
    changes = with_scores(fold_changelog(_registered(spark, tables_dir), blocks=blocks, keep=("d_beta",)), seed)
    events = changes.select("issue", "seq", "label", "score", (F.col("d_beta") > 0).alias("is_draw"))
    return leaders.recommendation_audit(_once(events, "recommendation_audit", blocks), Tables(spark, tables_dir).arm_registry, blocks)


def _registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight changes of registered experiments; no other has a leader, and arms are folded one by one."""
    issues = Tables(spark, tables_dir).arm_registry.select("issue").distinct()
    return join_per_key(deltas(spark, tables_dir), issues, ["issue"], "left_semi")


def _once(events: DataFrame, job: str, blocks: Blocks) -> DataFrame:
    """The events, stored first if the scan of several blocks will read them more than once."""
    return stored(events, new_run_dir(events.sparkSession, job)) if blocks.cuts else events
