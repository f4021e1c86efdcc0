"""The ordered fold of weight changes into arm weights.

For one arm with changes ``d[1..n]`` taken in ``seq`` order (either weight):

    x[1] = d[1]                         (the first event is stored as it is)
    x[k] = max(1, x[k-1] + d[k])        for k >= 2

so order matters and a plain ``groupBy().sum()`` is wrong.  With ``S`` the
running sum of the changes the recurrence has the closed form

    x[k] = S[k] + max(0, 1 - min(S[2..k]))

and an arm that continues from a start weight ``x0`` (every event a later step)
ends at ``T[k] + max(x0, 1 - min(T[1..k]))`` with ``T`` the running sum of the
new changes.  Both need only running sums and running minima, which windows give.

Skew: one arm may hold a third of the log, and a window puts a partition in one
task.  The log is therefore cut into *blocks* of consecutive positions with about
equally many records, and every (issue, label, block) segment is scanned in parallel.  A segment is summarised
by its row count, sum and minimum running sum; per arm, a window over those
small summary rows (at most one per block) gives each segment's offset and the
minimum of everything before it, which is all a row needs to finish its value.
Only the summaries move again: the per-row frame stays partitioned by segment.

Copies of a record share ``seq`` and arm, so they sort next to each other inside
a segment and are dropped there, saving a separate shuffle on ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armfold.functions.sampling import DEFAULT_SEED, with_thompson_score
from armfold.operators.blocks import Blocks, even_blocks

ARM = ["issue", "label"]
SEGMENT = ["issue", "label", "block"]


def _segment_scan(deltas: DataFrame, blocks: Blocks | None) -> DataFrame:
    """Per-row running sums and minima inside each (issue, label, block) segment."""
    in_seq = Window.partitionBy(*SEGMENT).orderBy("seq")
    running = in_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = deltas.withColumn("block", (blocks or even_blocks(deltas)).of("seq"))
    prev = F.lag("seq").over(in_seq)
    x = x.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("seq"))).drop("_prev")
    x = x.select("*",
                 F.row_number().over(in_seq).alias("r"),
                 F.sum("d_alpha").over(running).alias("sa"),
                 F.sum("d_beta").over(running).alias("sb"))
    later = F.col("r") > 1
    return x.select("*",
                    F.min("sa").over(running).alias("mia"),
                    F.min("sb").over(running).alias("mib"),
                    F.min(F.when(later, F.col("sa"))).over(running).alias("m1a"),
                    F.min(F.when(later, F.col("sb"))).over(running).alias("m1b"))


def _summarised(scan: DataFrame) -> DataFrame:
    later = F.col("r") > 1
    return scan.groupBy(*SEGMENT).agg(
        F.count("*").alias("c"), F.max("seq").alias("last_seq"),
        F.sum("d_alpha").alias("ta"), F.sum("d_beta").alias("tb"),
        F.min("sa").alias("mia"), F.min("sb").alias("mib"),
        F.min(F.when(later, F.col("sa"))).alias("m1a"), F.min(F.when(later, F.col("sb"))).alias("m1b"))


def segment_summaries(deltas: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """What each segment adds to its arm, whatever came before: ``issue, label, block`` and

    ``c`` events up to position ``last_seq``, the sums ``ta, tb`` of their changes, the least
    running sums ``mia, mib``, and ``m1a, m1b``, the same without the segment's first event.
    Summaries of blocks in order can be stored, put together and folded later.
    """
    return _summarised(_segment_scan(deltas, blocks))


def _placed(seg: DataFrame, start: DataFrame | None) -> DataFrame:
    """Segment summaries with their offsets and the minimum of everything before them.

    ``start`` (optional) holds ``issue, label, a0, b0, n0``: arms that continue
    from saved weights.  It joins the small segment table, never the rows.
    """
    if start is not None:
        seg = seg.join(start.select(*ARM, "a0", "b0", "n0"), ARM, "left")
    else:
        seg = seg.select("*", F.lit(None).cast("long").alias("a0"),
                         F.lit(None).cast("long").alias("b0"), F.lit(None).cast("long").alias("n0"))
    per_arm = Window.partitionBy(*ARM).orderBy("block")
    before = per_arm.rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select("*",
                     F.row_number().over(per_arm).alias("segno"),
                     F.coalesce(F.sum("ta").over(before), F.lit(0)).alias("off_a"),
                     F.coalesce(F.sum("tb").over(before), F.lit(0)).alias("off_b"),
                     F.coalesce(F.sum("c").over(before), F.lit(0)).alias("off_n"))
    # The arm's very first event is excluded from the minimum unless the arm
    # continues from saved weights.
    whole = F.col("a0").isNotNull() | (F.col("segno") > 1)
    seg = seg.select("*",
                     (F.col("off_a") + F.when(whole, F.col("mia")).otherwise(F.col("m1a"))).alias("ga"),
                     (F.col("off_b") + F.when(whole, F.col("mib")).otherwise(F.col("m1b"))).alias("gb"))
    return seg.select("*",
                      F.min("ga").over(before).alias("pma"),
                      F.min("gb").over(before).alias("pmb"))


def _weight(total: Column, minimum: Column, base: Column) -> Column:
    """``total + max(base, 1 - minimum)``; a null minimum (no later step) adds ``base``."""
    return total + F.greatest(F.coalesce(base, F.lit(0)), F.lit(1) - minimum)


def folded(summaries: DataFrame, start: DataFrame | None = None, with_start: bool = False) -> DataFrame:
    """Final weights per arm from segment summaries; see :func:`fold_weights`."""
    arms = _placed(summaries, start).groupBy(*ARM).agg(
        F.sum("c").alias("c"), F.max("last_seq").alias("last_seq"),
        F.sum("ta").alias("ta"), F.sum("tb").alias("tb"),
        F.min("ga").alias("ga"), F.min("gb").alias("gb"),
        F.max("a0").alias("a0"), F.max("b0").alias("b0"), F.max("n0").alias("n0"))
    return arms.select(
        *ARM,
        (F.coalesce(F.col("n0"), F.lit(0)) + F.col("c")).alias("n"),
        "last_seq",
        _weight(F.col("ta"), F.col("ga"), F.col("a0")).alias("alpha"),
        _weight(F.col("tb"), F.col("gb"), F.col("b0")).alias("beta"),
        *(["n0"] if with_start else []))


def fold_weights(deltas: DataFrame, start: DataFrame | None = None,
                 blocks: Blocks | None = None, with_start: bool = False) -> DataFrame:
    """Final weights per arm: ``issue, label, n, last_seq, alpha, beta``, and ``n0`` if asked for.

    ``deltas``: ``seq, issue, label, d_alpha, d_beta`` (copies allowed).
    ``start``: optional ``issue, label, a0, b0, n0`` to continue from; arms in
    ``start`` without new changes are not returned.
    ``blocks``: how the log is cut; worked out from ``deltas`` if not given, which reads them
    once more.
    """
    return folded(segment_summaries(deltas, blocks), start, with_start)


def fold_changelog(deltas: DataFrame, start: DataFrame | None = None,
                   blocks: Blocks | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The arm's weights after each of its events: ``issue, label, seq, n, alpha, beta``.

    Same inputs as :func:`fold_weights`; ``keep`` names extra delta columns to
    carry through.
    """
    scan = _segment_scan(deltas, blocks)
    seg = _placed(_summarised(scan), start).select(*SEGMENT, "segno", "off_a", "off_b", "off_n",
                                                       "pma", "pmb", "a0", "b0", "n0")
    rows = scan.join(seg, SEGMENT)
    whole = F.col("a0").isNotNull() | (F.col("segno") > 1)
    min_a = F.least(F.col("pma"), F.col("off_a") + F.when(whole, F.col("mia")).otherwise(F.col("m1a")))
    min_b = F.least(F.col("pmb"), F.col("off_b") + F.when(whole, F.col("mib")).otherwise(F.col("m1b")))
    return rows.select(
        *ARM, "seq",
        (F.coalesce(F.col("n0"), F.lit(0)) + F.col("off_n") + F.col("r")).alias("n"),
        _weight(F.col("off_a") + F.col("sa"), min_a, F.col("a0")).alias("alpha"),
        _weight(F.col("off_b") + F.col("sb"), min_b, F.col("b0")).alias("beta"),
        *keep)


def with_scores(arms: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``score``: 0.0 at n = 1, else the seeded Beta(alpha, beta) sample."""
    return with_thompson_score(arms, seed)
