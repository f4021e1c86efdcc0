"""How reward rates are spread over the arms, and when an arm's own rate changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armfold.functions.betaprior import fit_beta_prior
from armfold.operators.blocks import Blocks, even_blocks
from armfold.operators.events import REWARD
from armfold.operators.fold import SEGMENT

ARM = ["issue", "label"]
SAME_GAIN = 1e-6


def pooled_rates(arms: DataFrame) -> DataFrame:
    """Each arm's reward rate, drawn towards what is common among all arms.

    The common prior is the Beta(a, b) under which the weights of all arms with two events or more
    are likeliest.  Output: ``issue, label, alpha, beta, prior_alpha, prior_beta, pooled_rate``.

    Its likelihood depends only on how many arms have each alpha, each beta and each sum of both.
    These three tables go to the driver.  Their size is bounded: different weights add up to no
    more than the events behind them, so a log of N events has about sqrt(2 N) of them at most,
    1.4 million for 10^12 events.  ``arms`` is read twice and should be stored.
    """
    arms = arms.where(F.col("n") >= 2).select(*ARM, "alpha", "beta")
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), weight.alias("weight")) for kind, weight in (
        ("alpha", F.col("alpha")), ("beta", F.col("beta")), ("both", F.col("alpha") + F.col("beta")))]))
    counts = arms.select(kinds.alias("_")).groupBy("_.kind", "_.weight").agg(F.count("*").alias("arms")).toPandas()
    if counts.empty:
        a = b = 1.0
    else:
        tables = [counts[counts["kind"] == kind] for kind in ("alpha", "beta", "both")]
        a, b = fit_beta_prior(*[(t["weight"].to_numpy(float), t["arms"].to_numpy(float)) for t in tables])
    return arms.select("*", F.lit(a).alias("prior_alpha"), F.lit(b).alias("prior_beta"),
                       ((F.col("alpha") + a) / (F.col("alpha") + F.col("beta") + a + b)).alias("pooled_rate"))


def _evidence(part: Column, size: Column, whole: Column, whole_size: Column) -> Column:
    """``part * ln(share in the part / share in the whole)``, 0 for an empty part."""
    ratio = (part.cast("double") * whole_size) / (size.cast("double") * whole)
    return F.when(part == 0, 0.0).otherwise(part * F.log(ratio))


def reward_change_points(events: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Where each arm's share of rewards most likely changed: ``issue, label, events, change_seq,
    share_before, share_after, gain``, for arms with two events or more.

    ``gain`` is how much likelier (in natural logarithms) the arm's events are with one share up to
    the change and another from ``change_seq`` on than with one share throughout.  Of splits whose
    gains differ by no more than a millionth the earliest counts.

    A busy arm is split over tasks by the blocks of the log.  The split sought beats all earlier
    ones and is within a millionth of the highest, so each block hands on only its own such splits.
    """
    counted = events.select(*ARM, "seq", (F.col("action") == REWARD).cast("long").alias("reward"),
                            (blocks or even_blocks(events)).of("seq").alias("block"))
    whole, before = Window.partitionBy(*ARM), Window.partitionBy(*ARM).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = counted.groupBy(*SEGMENT).agg(F.count("*").alias("n"), F.sum("reward").alias("r")).select(
        *SEGMENT, F.sum("n").over(whole).alias("events"), F.sum("r").over(whole).alias("rewards"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"), F.coalesce(F.sum("r").over(before), F.lit(0)).alias("r0"))
    earlier = Window.partitionBy(*SEGMENT).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    splits = counted.select("*", F.count("*").over(earlier).alias("n1"), F.coalesce(F.sum("reward").over(earlier), F.lit(0)).alias("r1"))
    splits = splits.join(sums, SEGMENT).withColumns({"n1": F.col("n0") + F.col("n1"), "r1": F.col("r0") + F.col("r1")}).where("n1 > 0")

    n, r, n1, r1 = (F.col(c) for c in ("events", "rewards", "n1", "r1"))
    n2, r2 = n - n1, r - r1
    gain = (_evidence(r1, n1, r, n) + _evidence(n1 - r1, n1, n - r, n)
            + _evidence(r2, n2, r, n) + _evidence(n2 - r2, n2, n - r, n))
    splits = splits.select(*SEGMENT, "seq", "events", (r1 / n1).alias("share_before"), (r2 / n2).alias("share_after"),
                           F.greatest(gain, F.lit(0.0)).alias("gain"))
    beaten = F.coalesce(F.max("gain").over(earlier), F.lit(-1.0))
    tops = (splits.select("*", beaten.alias("_beaten"), F.max("gain").over(Window.partitionBy(*SEGMENT)).alias("_highest"))
            .where((F.col("gain") > F.col("_beaten")) & (F.col("gain") >= F.col("_highest") - SAME_GAIN)))
    first = (tops.withColumn("_highest", F.max("gain").over(whole)).where(F.col("gain") >= F.col("_highest") - SAME_GAIN)
             .groupBy(*ARM).agg(F.min_by(F.struct("events", "seq", "share_before", "share_after", "gain"), "seq").alias("_")))
    return first.select(*ARM, "_.events", F.col("_.seq").alias("change_seq"), "_.share_before", "_.share_after",
                        F.round("_.gain", 6).alias("gain"))
