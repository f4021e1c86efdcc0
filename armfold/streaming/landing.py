"""Landing the messages of a topic in an event log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from armfold.sources.bus import message_place
from armfold.sources.sinks import stored
from armfold.streaming.log_stream import LogStream


class TopicLanding(LogStream):
    """Keeps every message as it came, null and malformed ones too, under a log position of its own.

    The source is a stream of records as :func:`armfold.sources.bus.records_from_messages` makes them.
    """

    def landed(self, batch: DataFrame) -> DataFrame:
        return batch

    def without_copies(self, records: DataFrame, folder: str) -> DataFrame:
        """Only positions are compared for all messages; whole ones are for those that came more than once."""
        repeated = stored(records.groupBy("seq").count().where("count > 1").select("seq"), f"{folder}/repeated")
        if repeated.isEmpty():
            return records
        copies = records.join(repeated, "seq", "left_semi")
        return records.join(repeated, "seq", "left_anti").unionByName(copies.distinct())

    def event_log(self) -> DataFrame:
        """Everything landed so far: ``partition, offset, log_seq, key, value, ts``."""
        log = self.read_log("landed")
        return log.select(*message_place(log["seq"]), log["seq"].alias("log_seq"), "key", "value", "ts")
