"""From decoded events to per-arm weight changes.

A ``draw`` books a failure (alpha 0, beta +1); a ``reward`` books a success and
undoes the failure its showing booked (alpha +1, beta -1).  Only the exact
strings ``draw`` and ``reward`` are valid actions: case, spaces and Unicode form
count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armfold.operators.joins import join_per_key
from armfold.sources.records import OK, decode_event_records, one_per_seq

DRAW = "draw"
REWARD = "reward"
ACTIONS = (DRAW, REWARD)


def is_valid_action(action: Column) -> Column:
    return F.coalesce(action.isin(*ACTIONS), F.lit(False))


def validate_actions(decoded: DataFrame, mode: str = "fail") -> DataFrame:
    """Decoded rows with status ok, flagged ``accepted`` when the action is valid.

    ``mode="fail"`` (the job default) raises an error naming the seq of an
    invalid action as soon as one is evaluated; ``mode="quarantine"`` returns
    the rejected rows with ``accepted = false``.
    """
    if mode not in ("fail", "quarantine"):
        raise ValueError(f"unknown mode {mode!r}")
    ok = decoded.where(F.col("status") == OK)
    accepted = is_valid_action(F.col("action"))
    if mode == "fail":
        # In a filter the check runs whichever columns are read later.
        ok = ok.where(F.when(accepted, F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("invalid action at seq "), F.col("seq").cast("string"))).cast("boolean")))
    return ok.select("seq", "action", "issue", "arm_label", accepted.alias("accepted"))


def delta_columns(action: Column) -> list[Column]:
    is_reward = action == REWARD
    return [F.when(is_reward, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("d_alpha"),
            F.when(is_reward, F.lit(-1)).otherwise(F.lit(1)).cast("long").alias("d_beta")]


def record_deltas(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Weight changes of every accepted record row, copies not yet collapsed.

    Output: ``seq, issue, label, d_alpha, d_beta`` plus ``keep``.  The fold
    collapses copies itself (they sort next to each other within an arm), which
    saves a shuffle over the whole log.
    """
    decoded = decode_event_records(records, keep)
    accepted = decoded.where((F.col("status") == OK) & is_valid_action(F.col("action")))
    return accepted.select("seq", "issue", F.col("arm_label").alias("label"),
                           *delta_columns(F.col("action")), *keep)


def accepted_events(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted events, one per distinct seq: ``seq, action, issue, label`` plus ``keep``."""
    decoded = decode_event_records(records, keep)
    accepted = decoded.where((F.col("status") == OK) & is_valid_action(F.col("action")))
    return one_per_seq(accepted.select("seq", "action", "issue",
                                       F.col("arm_label").alias("label"), *keep))


def event_deltas(records: DataFrame) -> DataFrame:
    """One row per accepted event: ``seq, issue, label, d_alpha, d_beta``."""
    return one_per_seq(record_deltas(records))


def arm_key(issue: Column, label: Column) -> Column:
    """The published arm key, ``issue + '_' + label``.  Only an output key: arms
    are grouped by the pair, since different pairs can share a key."""
    return F.concat(issue, F.lit("_"), label)


def key_by_arm(deltas: DataFrame) -> DataFrame:
    """Each delta with its ``arm_key`` and the event count of its (issue, label).

    The count is a partially aggregated group-by joined back on the arm, so a
    hot arm is counted in parallel, and the join deals its rows over several tasks.
    """
    counts = deltas.groupBy("issue", "label").agg(F.count("*").alias("arm_events"))
    return (join_per_key(deltas, counts, ["issue", "label"])
            .select("seq", "issue", "label", arm_key(F.col("issue"), F.col("label")).alias("arm_key"),
                    "arm_events"))
