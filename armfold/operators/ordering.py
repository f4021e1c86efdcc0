"""Positions in a global order without funnelling rows through one task.

A global running sum (``Window.orderBy`` without a partition) moves every row to
one partition.  Here the ordering column is cut into blocks (as in the fold):
each block is summed in parallel, a window over the few block totals gives
each block's starting offset, and rows finish their position inside their own
block.  Where no ``blocks`` are given they are worked out from the frame itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armfold.operators.blocks import Blocks, even_blocks


def with_exclusive_prefix_sum(df: DataFrame, order_col: str, weight_col: str, out: str,
                              blocks: Blocks | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight_col`` over all rows before this one in
    ``order_col`` order (``order_col`` must be unique, bigint)."""
    blocked = _blocked(df, order_col, blocks)
    totals = blocked.groupBy("_blk").agg(F.sum(weight_col).alias("_bt"))
    offsets = totals.select(
        "_blk",
        F.coalesce(F.sum("_bt").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_boff"))
    local = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_loff", F.coalesce(F.sum(weight_col).over(local), F.lit(0)))
    return (blocked.join(offsets, "_blk")
            .withColumn(out, (F.col("_boff") + F.col("_loff")).cast("long"))
            .drop("_blk", "_boff", "_loff"))


def _blocked(df: DataFrame, order_col: str, blocks: Blocks | None) -> DataFrame:
    return df.withColumn("_blk", (blocks or even_blocks(df, position=order_col)).of(order_col))


def _one_per_position(blocked: DataFrame, seg: list[str], order_col: str) -> DataFrame:
    """Leave out copies, which lie side by side in their group: this takes no shuffle of its own."""
    before = F.lag(order_col).over(Window.partitionBy(*seg).orderBy(order_col))
    return blocked.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col(order_col))).drop("_before")


def with_previous(df: DataFrame, partition: list[str], order_col: str, cols: list[str],
                  prefix: str = "prev_", blocks: Blocks | None = None, copies: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the values of the previous row of
    the same ``partition`` group in ``order_col`` order (null for the first).

    Skew-safe ``lag``: rows are windowed per (group, block); the first row of a
    block takes the last row of the group's previous non-empty block, found with
    a window over one summary row per block.  With ``copies``, rows of a group at
    one position are copies, of which one stays.
    """
    b = _blocked(df, order_col, blocks)
    seg = partition + ["_blk"]
    b = _one_per_position(b, seg, order_col) if copies else b
    within = Window.partitionBy(*seg).orderBy(order_col)
    tracked = [order_col] + [c for c in cols if c != order_col]
    b = b.select("*", *[F.lag(c).over(within).alias(f"_lag_{c}") for c in tracked],
                 F.row_number().over(within).alias("_r"))
    last = b.groupBy(*seg).agg(F.max_by(F.struct(*tracked), F.col(order_col)).alias("_last"))
    per_group = Window.partitionBy(*partition).orderBy("_blk")
    last = last.select(*seg, F.lag("_last").over(per_group).alias("_prev_last"))
    b = b.join(last, seg)
    first = F.col("_r") == 1
    out = b.select("*", *[F.when(first, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}"))
                          .alias(prefix + c) for c in tracked if c in cols or c == order_col])
    drop = ["_blk", "_r", "_prev_last"] + [f"_lag_{c}" for c in tracked]
    if order_col not in cols:
        drop.append(prefix + order_col)
    return out.drop(*drop)


def with_running_max_before(df: DataFrame, partition: list[str], order_col: str,
                            value_col: str, out: str, blocks: Blocks | None = None) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among earlier rows of the same group
    in ``order_col`` order (null for the first row), computed per block."""
    b = _blocked(df, order_col, blocks)
    seg = partition + ["_blk"]
    before = Window.partitionBy(*seg).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_lmax", F.max(value_col).over(before))
    seg_max = b.groupBy(*seg).agg(F.max(value_col).alias("_smax"))
    earlier = Window.partitionBy(*partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    seg_max = seg_max.select(*seg, F.max("_smax").over(earlier).alias("_pmax"))
    b = b.join(seg_max, seg)
    return b.withColumn(out, F.greatest(F.col("_pmax"), F.col("_lmax"))).drop("_blk", "_lmax", "_pmax")


def with_running_last(df: DataFrame, partition: list[str], order_col: str, value_col: str,
                      out: str, blocks: Blocks | None = None) -> DataFrame:
    """Add ``out``: the latest non-null ``value_col`` of the group up to and
    including this row in ``order_col`` order, computed per block."""
    b = _blocked(df, order_col, blocks)
    seg = partition + ["_blk"]
    upto = Window.partitionBy(*seg).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_llast", F.last(value_col, ignorenulls=True).over(upto))
    present = F.when(F.col(value_col).isNotNull(), F.col(order_col))
    seg_last = b.groupBy(*seg).agg(F.max_by(F.col(value_col), present).alias("_slast"))
    earlier = Window.partitionBy(*partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    seg_last = seg_last.select(*seg, F.last("_slast", ignorenulls=True).over(earlier).alias("_plast"))
    return (b.join(seg_last, seg)
            .withColumn(out, F.coalesce(F.col("_llast"), F.col("_plast")))
            .drop("_blk", "_llast", "_plast"))


def with_running_totals(df: DataFrame, partition: list[str], order_col: str, totals: dict[str, str],
                        blocks: Blocks | None = None, copies: bool = False) -> DataFrame:
    """Add for each ``value -> out`` of ``totals`` the group's sum of the value column up to and
    including this row in ``order_col`` order, computed per block.  ``copies`` as in :func:`with_previous`."""
    b = _blocked(df, order_col, blocks)
    seg = partition + ["_blk"]
    b = _one_per_position(b, seg, order_col) if copies else b
    upto = Window.partitionBy(*seg).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    sums = b.groupBy(*seg).agg(*[F.sum(v).alias(f"_sum_{out}") for v, out in totals.items()])
    sums = sums.select(*seg, *[F.coalesce(F.sum(f"_sum_{out}").over(earlier), F.lit(0)).alias(f"_before_{out}")
                               for out in totals.values()])
    b = b.select("*", *[F.sum(v).over(upto).alias(f"_own_{out}") for v, out in totals.items()]).join(sums, seg)
    return b.select(*df.columns, *[(F.col(f"_own_{out}") + F.col(f"_before_{out}")).alias(out) for out in totals.values()])
