"""Which log positions a stream has taken in already.

The index is only ever added to: a micro-batch writes its own positions and nothing else, however
long the log is and whatever gaps it has.  Positions lie in one folder per block of the log, in
order within each file, so looking up a batch reads its own blocks and, by the files' value
ranges, little more than the neighbourhood of its positions there.  A source whose positions lie
far apart, as those of a topic do, needs wider blocks, or each would hold next to nothing.

Every position carries the version that wrote it.  A batch that is tried again has the same
positions as before, so it looks at earlier versions only and needs no clean-up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.sources.sinks import file_system

POSITIONS_PER_BLOCK = 1 << 30


@dataclass(frozen=True)
class PositionIndex:
    spark: SparkSession
    folder: str
    positions_per_block: int = POSITIONS_PER_BLOCK

    def _block(self):
        return F.floor(F.col("seq") / F.lit(self.positions_per_block)).cast("long").alias("block")

    def _near(self, records: DataFrame) -> list[DataFrame]:
        """What the index holds between the first and last of the records' positions in each block."""
        fs, root = file_system(self.spark, self.folder)
        if not fs.exists(root):
            return []
        near = []
        for span in records.groupBy(self._block()).agg(F.min("seq").alias("first"), F.max("seq").alias("last")).collect():
            path = f"{self.folder}/block={span.block}"
            if fs.exists(file_system(self.spark, path)[1]):
                held = self.spark.read.schema("seq long, version long").parquet(path)
                near.append(held.where(F.col("seq").between(span.first, span.last)))
        return near

    def unseen(self, records: DataFrame, positions: DataFrame, version: int) -> DataFrame:
        """The records whose position no earlier version took in.

        ``positions`` is a cheap way to read the records' own ``seq``, such as the batch they were
        decoded from.
        """
        near = self._near(positions)
        if not near:
            return records
        earlier = reduce(DataFrame.unionByName, near).where(F.col("version") < version)
        return records.join(earlier.select("seq"), "seq", "left_anti")

    def add(self, records: DataFrame, version: int) -> None:
        (records.select("seq").repartitionByRange("seq").distinct()
         .select("seq", F.lit(version).cast("long").alias("version"), self._block()).sortWithinPartitions("seq").write.partitionBy("block").mode("append").parquet(self.folder))
