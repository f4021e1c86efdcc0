"""Backfill: expand per-arm totals into an ordered event stream, and its inverse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armfold.operators.blocks import even_blocks
from armfold.operators.events import DRAW, REWARD
from armfold.operators.ordering import with_exclusive_prefix_sum

ARM = ["issue", "label"]
DEFAULT_CHUNK = 100_000


def expand_counts(totals: DataFrame, chunk: int = DEFAULT_CHUNK, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per event: ``totals_id, k, action, issue, label``, and the ``keep`` columns of its totals row.

    Each totals row yields ``draws`` draws and then ``rewards`` rewards, ``k``
    being the 1-based position within the row; zero totals yield nothing.  A
    row is first cut into chunks of at most ``chunk`` events, which are spread
    over the cluster before they are expanded, so a single huge row neither
    builds one huge array nor lands in one task.
    """
    rows = (totals.withColumn("_total", F.col("draws") + F.col("rewards"))
            .where(F.col("_total") > 0))
    parts = rows.select(
        "totals_id", "issue", "label", "draws", "_total", *keep,
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.ceil(F.col("_total") / F.lit(chunk)).cast("long") - 1)).alias("_part"))
    parts = parts.repartition("totals_id", "_part")
    first = F.col("_part") * F.lit(chunk) + 1
    last = F.least(F.col("_total"), (F.col("_part") + 1) * F.lit(chunk))
    events = parts.select("totals_id", "issue", "label", "draws", *keep,
                          F.explode(F.sequence(first, last)).alias("k"))
    return events.select(
        "totals_id", "k",
        F.when(F.col("k") <= F.col("draws"), F.lit(DRAW)).otherwise(F.lit(REWARD)).alias("action"),
        "issue", "label", *keep)


def event_message(action, issue, label):
    """Compact JSON event ``{"action":A,"issue":I,"armLabel":L}`` in that field order."""
    return F.to_json(F.struct(action.alias("action"), issue.alias("issue"),
                              label.alias("armLabel")))


def replay_messages(totals: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The expanded events as messages: ``seq, key, value, totals_id``.

    ``seq`` is the 1-based position in the global (totals_id, k) order: the
    totals of earlier rows (a distributed prefix sum) plus ``k``.  Rows get their
    offset before they are expanded: a join with the events would hold them all,
    and a planner that sees only the few rows they come from might broadcast them.
    """
    sized = totals.withColumn("_events", F.col("draws") + F.col("rewards")).where(F.col("_events") > 0)
    placed = with_exclusive_prefix_sum(sized, "totals_id", "_events", "_offset", even_blocks(totals, position="totals_id"))
    events = expand_counts(placed, chunk, ("_offset",))
    return events.select((F.col("_offset") + F.col("k")).alias("seq"), F.col("issue").alias("key"),
                         event_message(F.col("action"), F.col("issue"), F.col("label")).alias("value"),
                         "totals_id")


def totals_summaries(totals: DataFrame) -> DataFrame:
    """Each row's events, all draws and then all rewards, as one segment summary of the fold.

    They take blocks before any of a log's own, in ``totals_id`` order.  Counts below 1 give no
    events.  The running sums need no expansion: alpha's stay at 0 and then rise, beta's rise to
    the number of draws and then fall.
    """
    d, r = (F.greatest(F.col(c), F.lit(0)) for c in ("draws", "rewards"))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = totals.select("totals_id", *ARM, d.cast("long").alias("d"), r.cast("long").alias("r")).where("d + r > 0")
    d, r = F.col("d"), F.col("r")
    lowest_beta = F.when(r > 0, d - r)           # where the fall ends
    return rows.select(
        *ARM, (F.col("totals_id") - F.lit(1 << 62)).alias("block"), (d + r).alias("c"), F.lit(None).cast("long").alias("last_seq"),
        r.alias("ta"), (d - r).alias("tb"),
        F.when(d > 0, zero).otherwise(one).alias("mia"),
        F.least(F.when(d > 0, one), lowest_beta).alias("mib"),
        F.when(d > 1, zero).when(d + r > 1, F.when(d == 1, one).otherwise(one * 2)).alias("m1a"),
        F.when(d + r > 1, F.least(F.when(d > 1, one * 2), lowest_beta)).alias("m1b"))


def arm_event_totals(events: DataFrame) -> DataFrame:
    """Plain per-arm counts of accepted events (one per distinct seq).

    Output: ``issue, label, draws, rewards, first_seq, last_seq, reward_rate``;
    ``reward_rate`` is rewards / draws, null when there are no draws.
    """
    counts = events.groupBy("issue", "label").agg(
        F.sum(F.when(F.col("action") == DRAW, 1).otherwise(0)).cast("long").alias("draws"),
        F.sum(F.when(F.col("action") == REWARD, 1).otherwise(0)).cast("long").alias("rewards"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    rate = F.when(F.col("draws") > 0, F.col("rewards") / F.col("draws"))
    return counts.withColumn("reward_rate", rate.cast("double"))
