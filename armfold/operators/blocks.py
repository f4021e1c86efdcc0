"""Cutting a log into runs of positions that hold about equally many records.

Work on the whole log in order (running sums, the fold, carried values) is done block by
block, so that no arm or experiment, however busy, is left to one task.  Positions may jump
ahead or lie dense, hence the cuts come from the positions themselves: approximate quantiles,
read from that column alone.  A log of one block is only counted, which for Parquet takes no
more than its footers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORDS_PER_BLOCK = 2_000_000
MOST_BLOCKS = 4096


@dataclass(frozen=True)
class Blocks:
    """The first position of each block but the first, in order."""

    cuts: tuple[int, ...] = ()

    def of(self, position: str) -> Column:
        """The number of the block that a position lies in: how many cuts are not above it."""
        if not self.cuts:
            return F.lit(0).cast("long")
        cuts = F.lit(list(self.cuts))
        halves = [1 << k for k in reversed(range(len(self.cuts).bit_length()))]

        def step(at: Column, half: Column) -> Column:
            further = (at + half <= len(self.cuts)) & (F.get(cuts, at + half - 1) <= F.col(position))
            return F.when(further, at + half).otherwise(at)

        # Never null, and said so: joins on the block then need no filter, which would set apart scans that are alike.
        return F.coalesce(F.aggregate(F.lit(halves), F.lit(0), step), F.lit(0)).cast("long")


def even_blocks(records: DataFrame, records_per_block: int = RECORDS_PER_BLOCK, position: str = "seq") -> Blocks:
    """Blocks of about ``records_per_block`` records; beyond 4096 blocks they grow instead.

    ``records`` should be cheap to read, such as the stored log: it is counted here and, if it
    takes more than one block, its positions are read.
    """
    n_blocks = min(MOST_BLOCKS, -(-records.count() // records_per_block))
    if n_blocks < 2:
        return Blocks()
    shares = [i / n_blocks for i in range(1, n_blocks)]
    cuts = records.agg(F.percentile_approx(position, shares, 10 * n_blocks)).first()[0]
    return Blocks(tuple(sorted(set(cuts or ()))))
