"""Hourly draws and rewards per experiment, maintained from the event stream.

Counts are keyed by the producer time's UTC hour, so an event counts in its own hour however
late it arrives.  A micro-batch stores only the counts it adds; readers sum them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armfold.operators.events import DRAW, REWARD
from armfold.sources.records import OK
from armfold.streaming.log_stream import LogStream

MICROS_PER_HOUR = 3_600_000_000


def hourly_counts(events: DataFrame) -> DataFrame:
    """``issue, hour, draws, rewards`` of events with ``issue, action, ts``, one row per record."""
    hour = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(MICROS_PER_HOUR)))
    return events.groupBy("issue", hour.alias("hour")).agg(
        F.count(F.when(F.col("action") == DRAW, 1)).alias("draws"),
        F.count(F.when(F.col("action") == REWARD, 1)).alias("rewards"))


class TrafficStream(LogStream):
    def changed_tables(self, log: str, earlier: list[str]) -> dict[str, DataFrame]:
        return {"hourly": hourly_counts(self.read("landed", [log]).where(F.col("status") == OK))}

    def full_tables(self, folders: list[str]) -> dict[str, DataFrame]:
        return {"hourly": self._summed(folders)}

    def hourly(self) -> DataFrame:
        """Counts of the newest version."""
        return self._summed(self.folders())

    def _summed(self, folders: list[str]) -> DataFrame:
        return self.read("hourly", folders).groupBy("issue", "hour").agg(
            F.sum("draws").alias("draws"), F.sum("rewards").alias("rewards"))
