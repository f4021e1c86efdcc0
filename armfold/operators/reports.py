"""Monitoring and audit reports over the event log, the registry and arm state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armfold.operators.blocks import Blocks
from armfold.operators.events import DRAW, REWARD, arm_key
from armfold.operators.ordering import with_previous, with_running_max_before, with_running_totals
from armfold.sources.records import OK

ARM = ["issue", "label"]


def issue_summary(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Per issue with events or in the registry: arms, events, draws, rewards,
    seq span, whether registered and its number of registered labels."""
    per_issue = events.groupBy("issue").agg(
        F.count_distinct("label").alias("arms"),
        F.count("*").alias("events"),
        F.sum(F.when(F.col("action") == DRAW, 1).otherwise(0)).cast("long").alias("draws"),
        F.sum(F.when(F.col("action") == REWARD, 1).otherwise(0)).cast("long").alias("rewards"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    reg = registry.groupBy("issue").agg(F.count("*").alias("registered_labels"))
    joined = per_issue.join(reg, "issue", "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        "issue",
        F.coalesce("arms", zero).alias("arms"), F.coalesce("events", zero).alias("events"),
        F.coalesce("draws", zero).alias("draws"), F.coalesce("rewards", zero).alias("rewards"),
        "first_seq", "last_seq",
        F.col("registered_labels").isNotNull().alias("registered"),
        F.coalesce("registered_labels", zero).alias("registered_labels"))


def reject_report(statuses: DataFrame) -> DataFrame:
    """Rejected records per (reason, raw key): count, seq span and share of the key's records.

    ``statuses``: one row per distinct seq with ``seq, key, status``.
    """
    per_key = statuses.groupBy("key").agg(F.count("*").alias("_all"))
    rejected = statuses.where(F.col("status") != OK).groupBy(F.col("status").alias("reason"), "key").agg(
        F.count("*").alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    joined = rejected.join(per_key.withColumnRenamed("key", "_k"),
                           rejected["key"].eqNullSafe(F.col("_k")))
    return joined.select("reason", "key", "records", "first_seq", "last_seq",
                         (F.col("records") / F.col("_all")).alias("share"))


def landed_twice(records: DataFrame) -> DataFrame:
    """Positions present in more than one row of the log: ``seq, copies``."""
    return (records.groupBy("seq").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def repeated_content(events: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Accepted events whose key and value equal those of the arm's previous event.

    ``events``: ``seq, issue, label, key, value``; rows that share ``seq`` are copies and count once.
    Output: ``seq, prev_seq``.
    """
    prev = with_previous(events, ARM, "seq", ["seq", "key", "value"], blocks=blocks, copies=True)
    same = (F.col("prev_seq").isNotNull() & F.col("key").eqNullSafe(F.col("prev_key"))
            & F.col("value").eqNullSafe(F.col("prev_value")))
    return prev.where(same).select("seq", "prev_seq")


def duplicate_delivery_report(records: DataFrame, events: DataFrame,
                              blocks: Blocks | None = None) -> DataFrame:
    """Both kinds of duplicates: ``seq, kind, copies, prev_seq``."""
    twice = landed_twice(records).select(
        "seq", F.lit("landed_twice").alias("kind"), "copies", F.lit(None).cast("long").alias("prev_seq"))
    repeated = repeated_content(events, blocks).select(
        "seq", F.lit("repeated_content").alias("kind"), F.lit(1).cast("long").alias("copies"), "prev_seq")
    return twice.unionByName(repeated)


def late_event_report(events: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Events whose ts is older than the latest ts of earlier-logged events of their issue."""
    marked = with_running_max_before(events.select("seq", "issue", "ts"), ["issue"], "seq", "ts",
                                     "max_prior_ts", blocks)
    late = marked.where(F.col("ts") < F.col("max_prior_ts"))
    return late.select("seq", "issue", "ts", "max_prior_ts",
                       (F.unix_micros("max_prior_ts") - F.unix_micros("ts")).alias("lag_us"))


def arm_key_collisions(arms: DataFrame) -> DataFrame:
    """Distinct arms whose published key ``issue_label`` is shared with another arm."""
    keyed = arms.select("issue", "label").distinct().withColumn("arm_key", arm_key(F.col("issue"), F.col("label")))
    counts = keyed.groupBy("arm_key").agg(F.count("*").alias("colliding")).where(F.col("colliding") >= 2)
    return keyed.join(counts, "arm_key").select("arm_key", "issue", "label", "colliding")


def floor_effect_audit(totals: DataFrame, arms: DataFrame) -> DataFrame:
    """Per arm: plain sums of its changes against the folded weights."""
    joined = totals.select("issue", "label", "draws", "rewards").join(
        arms.select("issue", "label", "alpha", "beta"), ARM)
    plain_alpha = F.col("rewards")
    plain_beta = F.col("draws") - F.col("rewards")
    return joined.select(
        "issue", "label", plain_alpha.alias("plain_alpha"), plain_beta.alias("plain_beta"),
        "alpha", "beta",
        ((F.col("alpha") != plain_alpha) | (F.col("beta") != plain_beta)).alias("differs"))


def top_arms_by_traffic(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` arms with the most events and their share of all events.

    Ties rank by issue, then label, in code-point order (Spark compares strings
    by UTF-8 bytes, which orders code points the same way).
    """
    counts = events.groupBy("issue", "label").agg(F.count("*").alias("events"))
    # The total reuses the per-arm counts (and their shuffle) instead of a second pass over the log.
    total = counts.agg(F.sum("events")).scalar()
    top = counts.orderBy(F.col("events").desc(), "issue", "label").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), "issue", "label"))
    return top.select(rank.cast("int").alias("rank"), "issue", "label", "events",
                      (F.col("events") / total).alias("share"))


def stale_arm_report(events: DataFrame, registry: DataFrame, before_seq: int | None = None,
                     before_ts: str | None = None) -> DataFrame:
    """Registered arms whose last event lies before a position or a time: ``issue, label, pos,
    last_seq, last_ts``.  Without either the limit is 24 hours before the newest event."""
    if before_seq is not None and before_ts is not None:
        raise ValueError("give before_seq or before_ts, not both")
    last = events.groupBy(*ARM).agg(F.max("seq").alias("last_seq"), F.max("ts").alias("last_ts"))
    if before_seq is not None:
        stale = F.col("last_seq") < before_seq
    elif before_ts is not None:
        stale = F.col("last_ts") < F.lit(before_ts).cast("timestamp")
    else:
        stale = F.col("last_ts") < last.agg(F.max("last_ts") - F.expr("INTERVAL 24 HOURS")).scalar()
    return last.where(stale).join(registry.select(*ARM, "pos"), ARM).select(*ARM, "pos", "last_seq", "last_ts")


def arm_regret_report(events: DataFrame, arms: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Expected regret of every draw: ``issue, seq, label, draw_no, regret, cum_regret, mean_regret``.

    Regret is the best mean among the issue's arms minus the mean of the arm drawn, a mean being
    alpha / (alpha + beta) of the final weights and 0 for an arm with one event.  Sums run per
    issue in log order.
    """
    mean = F.when(F.col("n") == 1, 0.0).otherwise(F.col("alpha") / (F.col("alpha") + F.col("beta")))
    means = arms.select(*ARM, mean.alias("_mean"))
    best = means.groupBy("issue").agg(F.max("_mean").alias("_best"))
    given_up = means.join(best, "issue").select(*ARM, (F.col("_best") - F.col("_mean")).alias("regret"))
    draws = (events.where(F.col("action") == DRAW).select("issue", "seq", "label").join(given_up, ARM)
             .withColumn("_one", F.lit(1).cast("long")))
    summed = with_running_totals(draws, ["issue"], "seq", {"_one": "draw_no", "regret": "cum_regret"}, blocks)
    return summed.select("issue", "seq", "label", "draw_no", "regret", "cum_regret",
                         (F.col("cum_regret") / F.col("draw_no")).alias("mean_regret"))


def arm_traffic_forecast(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Draws to expect of each registered arm in the next day: ``issue, pos, label, history_hours, expected_draws``.

    The day starts with the UTC hour of the newest event.  Each of its hours gets the arm's mean
    draws at that hour of day since its first draw, or over all hours if its history has none there.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600)
    hourly = events.groupBy(*ARM, hour.alias("hour")).agg(F.count_if(F.col("action") == DRAW).alias("draws"))
    end = hourly.agg(F.max("hour")).scalar()
    by_time_of_day = hourly.where("draws > 0").groupBy(*ARM, F.pmod("hour", F.lit(24)).alias("time")).agg(
        F.min("hour").alias("first"), F.sum(F.when(F.col("hour") < end, F.col("draws")).otherwise(0)).alias("draws"))
    arms = by_time_of_day.groupBy(*ARM).agg(
        F.min("first").alias("first"), F.sum("draws").alias("draws"), F.collect_list(F.struct("time", "draws")).alias("times"))

    # A history of 24 * days + rest hours holds its first `rest` times of day once more than the others.
    hours, days, rest = F.col("history_hours"), F.floor(F.col("history_hours") / 24), F.col("history_hours") % 24
    extra = F.aggregate(
        "times", F.lit(0).cast("long"),
        lambda total, t: total + F.when(F.pmod(t["time"] - F.col("first"), F.lit(24)) < rest, t["draws"]).otherwise(0))
    others = F.when(days > 0, (F.col("draws") - extra) / days).otherwise((24 - hours) * F.col("draws") / hours)
    forecast = arms.withColumn("history_hours", end - F.col("first")).where("history_hours > 0").select(
        *ARM, "history_hours", (extra / (days + 1) + others).alias("expected_draws"))
    return registry.join(forecast, ARM, "left").select(
        "issue", "pos", "label", F.coalesce("history_hours", F.lit(0)).cast("long").alias("history_hours"), "expected_draws")
