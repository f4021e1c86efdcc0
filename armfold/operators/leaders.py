"""Which registered arm of an experiment was best at each moment of the log.

Every event gives its arm a new value, such as a score, which holds until the arm's next event.
The leader is the registered arm with the highest value, ties to the smaller ``pos``.  Events
are scanned per (issue, block), so a busy experiment is worked on by many tasks.  What its arms
were worth when a block began is carried over from earlier blocks as one row per arm and block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armfold.operators.blocks import Blocks
from armfold.operators.joins import join_per_key

ARM = ["issue", "label"]
EVENTS_PER_BLOCK = 500_000
LEADERS = ("candidates long, leader_before string, value_before double, leader_after string, value_after double")


def _carried(events: DataFrame, registry: DataFrame) -> DataFrame:
    """The value of each registered arm as every (issue, block) with events begins, where it has one."""
    last = events.where(F.col("pos").isNotNull()).groupBy(*ARM, "block").agg(F.max_by("value", "seq").alias("value"))
    places = events.select("issue", "block").distinct().join(registry, "issue")
    before = Window.partitionBy(*ARM).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    known = places.join(last, [*ARM, "block"], "left").withColumn("value", F.last("value", ignorenulls=True).over(before))
    return known.where(F.col("value").isNotNull())


def leaders_in_order(events: pd.DataFrame) -> pd.DataFrame:
    """The leader before and after each event of one experiment, which come in order.

    An arm's latest event so far is found for all events at once, one arm after the other.
    """
    n = len(events)
    pos, value, label = events["pos"].to_numpy(float), events["value"].to_numpy(float), events["label"].to_numpy(object)
    arms, best, leader = np.zeros(n, dtype=np.int64), np.full(n, -np.inf), np.full(n, None, dtype=object)
    for arm in np.unique(pos[~np.isnan(pos)]):
        latest = np.maximum.accumulate(np.where(pos == arm, np.arange(n), -1))
        arms += latest >= 0
        held = np.where(latest >= 0, value[latest], -np.inf)
        ahead = held > best
        best, leader = np.where(ahead, held, best), np.where(ahead, label[latest], leader)
    best = np.where(arms > 0, best, np.nan)
    return events.assign(candidates=np.r_[0, arms[:-1]], leader_before=np.r_[[None], leader[:-1]],
                         value_before=np.r_[np.nan, best[:-1]], leader_after=leader, value_after=best)


def with_leaders(events: DataFrame, registry: DataFrame, blocks: Blocks) -> DataFrame:
    """Events of registered experiments with the leader just before and just after them.

    ``events``: ``issue, seq, label, value`` and other columns, which stay; events of unregistered
    labels get their leaders but change none.  Adds ``candidates`` (registered arms with an
    earlier event), ``leader_before, value_before, leader_after, value_after``; null without a
    candidate.  With several blocks ``events`` is read three times, so it should be stored.
    """
    registry = registry.select(*ARM, "pos")
    known = join_per_key(events, registry.select("issue").distinct(), ["issue"], "left_semi")
    known = known.join(registry, ARM, "left").withColumn("block", blocks.of("seq"))
    columns = [c for c in known.columns if c not in ("pos", "block")]
    both = known.withColumn("is_event", F.lit(True))
    if blocks.cuts:
        carried = _carried(known, registry).withColumn("is_event", F.lit(False))
        both = both.unionByName(carried, allowMissingColumns=True)

    def scan(group: pd.DataFrame) -> pd.DataFrame:
        ordered = leaders_in_order(group.sort_values(["is_event", "seq"]))
        return ordered.loc[ordered["is_event"], [*columns, *wanted]]

    wanted = [field.split()[0] for field in LEADERS.split(", ")]
    types = ", ".join(f"`{c}` {known.schema[c].dataType.simpleString()}" for c in columns)
    return both.groupBy("issue", "block").applyInPandas(scan, f"{types}, {LEADERS}")


def recommendation_audit(draws_and_rewards: DataFrame, registry: DataFrame, blocks: Blocks) -> DataFrame:
    """For each draw of a registered experiment, whether it showed the arm with the best stored score.

    Takes ``issue, seq, label, score, is_draw`` of every event.  Output: ``seq, issue, label,
    candidates, best_label, best_score, followed``, judged by what was stored before the draw.
    """
    seen = with_leaders(draws_and_rewards.withColumnRenamed("score", "value"), registry, blocks).where("is_draw")
    return seen.select("seq", "issue", "label", "candidates", F.col("leader_before").alias("best_label"),
                       F.col("value_before").alias("best_score"), (F.col("label") == F.col("leader_before")).alias("followed"))


def posterior_leader_changes(changelog: DataFrame, registry: DataFrame, blocks: Blocks) -> DataFrame:
    """Where the registered arm with the highest posterior mean changes: ``issue, seq, leader, mean``.

    Takes the changelog's ``issue, seq, label, n, alpha, beta``.  The mean is alpha / (alpha + beta),
    and 0 after an arm's first event.  An experiment's first event always gives a row.
    """
    mean = F.when(F.col("n") == 1, 0.0).otherwise(F.col("alpha") / (F.col("alpha") + F.col("beta")))
    seen = with_leaders(changelog.select(*ARM, "seq", mean.alias("value")), registry, blocks)
    changed = F.col("leader_after").isNotNull() & ~F.col("leader_after").eqNullSafe(F.col("leader_before"))
    return seen.where(changed).select("issue", "seq", F.col("leader_after").alias("leader"), F.col("value_after").alias("mean"))
