"""Reading the event log as a stream, with results in versions.

A micro-batch is taken in two steps, each of which appears all at once.  First comes its *log*:
the records it brought, decoded, and what the job publishes for them.  It stays for good.  Then
comes a version of the job's *state*, the tables that readers and the next batch start from.  A
version holds only what changed; every so often one holds all of it, and the versions before the
last such one are removed by the run that wrote them.

A record that lands again is left out, see :mod:`armfold.streaming.positions`.  A batch that is
tried again takes up what its earlier attempt finished and changes nothing that was committed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold import schemas
from armfold.operators.events import is_valid_action
from armfold.sources import records as rec
from armfold.sources.sinks import (MARKERS, commit_version, committed_versions, file_system, is_committed, new_attempt,
                                   version_folders, write_for_lookup)
from armfold.streaming.positions import POSITIONS_PER_BLOCK, PositionIndex

VERSIONS_TO_FULL = 20


def read_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """The event log as a stream, read with its declared schema (never inferred)."""
    reader = spark.readStream.schema(schemas.EVENT_RECORDS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, path = file_system(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        # A table stored as one file: watch its folder for that name only.
        return reader.option("pathGlobFilter", path.getName()).load(path.getParent().toString())
    return reader.load(source)


@dataclass
class LogStream:
    """A stream over the event log that keeps its results under ``out_dir``.

    ``source`` is the log's location, or a streaming frame of records with its columns.
    ``positions_per_block`` must stay the same for as long as ``out_dir`` is used.
    """

    spark: SparkSession
    source: str | DataFrame
    out_dir: str
    max_files_per_trigger: int | None = None
    positions_per_block: int = field(default=POSITIONS_PER_BLOCK, kw_only=True)
    # State folders and markers written by this run, by version, and its last two full versions.
    written: dict[int, list[str]] = field(default_factory=dict, init=False, repr=False)
    full: list[int] = field(default_factory=list, init=False, repr=False)

    @property
    def log_dir(self) -> str:
        return f"{self.out_dir}/log"

    @property
    def versions_dir(self) -> str:
        return f"{self.out_dir}/versions"

    @property
    def positions(self) -> PositionIndex:
        return PositionIndex(self.spark, f"{self.out_dir}/positions", self.positions_per_block)

    def landed(self, batch: DataFrame) -> DataFrame:
        """The batch's records as they are logged: decoded, and with their text only where rejected."""
        decoded = rec.decode_event_records(batch, ("value", "ts"))
        bad_action = (F.col("status") == rec.OK) & ~is_valid_action(F.col("action"))
        decoded = decoded.withColumn("status", F.when(bad_action, F.lit(rec.BAD_ACTION)).otherwise(F.col("status")))
        return decoded.withColumn("value", F.when(F.col("status") != rec.OK, F.col("value")))

    def without_copies(self, records: DataFrame, folder: str) -> DataFrame:
        """Leave out records that came more than once in this batch; ``folder`` takes what that needs to store."""
        return records.distinct()

    def write_log(self, fresh: DataFrame, folder: str) -> None:
        """Write what the job publishes for new records (as :meth:`landed` gives them) under ``folder``."""

    def changed_tables(self, log: str, earlier: list[str]) -> dict[str, DataFrame]:
        """What the batch logged in folder ``log`` changes in the state that ``earlier`` folders hold."""
        return {}

    def full_tables(self, folders: list[str]) -> dict[str, DataFrame]:
        """The whole state, put together from several versions; a table's first two columns are its keys."""
        return {}

    def folders(self) -> list[str]:
        """The state folders of the newest version, oldest first; none before the first commit."""
        versions = committed_versions(self.spark, self.versions_dir)
        return version_folders(self.spark, self.versions_dir, versions[-1]) if versions else []

    def read(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{folder}/{name}" for folder in folders])

    def read_log(self, name: str) -> DataFrame:
        """A table that only grows, from all batches committed so far."""
        last = committed_versions(self.spark, self.versions_dir)[-1]
        batches = [v for v in committed_versions(self.spark, self.log_dir) if v <= last]
        return self.read(name, [version_folders(self.spark, self.log_dir, v)[0] for v in batches])

    def take_batch(self, batch: DataFrame, version: int) -> None:
        """Turn one micro-batch into a committed version."""
        spark = batch.sparkSession
        versions = committed_versions(spark, self.versions_dir)
        if versions and version <= versions[-1]:
            return
        if not is_committed(spark, self.log_dir, version):
            self._log_batch(batch, version)
        log = version_folders(spark, self.log_dir, version)[0]
        earlier = self.folders()
        folder = new_attempt(self.versions_dir, version)
        self.written[version] = [folder, f"{self.versions_dir}/{MARKERS}/version-{version:012d}"]
        for name, table in self.changed_tables(log, earlier).items():
            table.write.parquet(f"{folder}/{name}")
        if len(earlier) < VERSIONS_TO_FULL:
            commit_version(spark, self.versions_dir, version, [*earlier, folder])
            return
        whole = f"{folder}-full"
        self.written[version].append(whole)
        for name, table in self.full_tables([*earlier, folder]).items():
            write_for_lookup(table, table.columns[:2], f"{whole}/{name}")
        commit_version(spark, self.versions_dir, version, [whole])
        self._retire(version)

    def _log_batch(self, batch: DataFrame, version: int) -> None:
        folder = new_attempt(self.log_dir, version)
        records = self.without_copies(self.landed(batch), folder)
        self.positions.unseen(records, batch, version).write.parquet(f"{folder}/landed")
        fresh = self.read("landed", [folder])
        self.positions.add(fresh, version)
        self.write_log(fresh, folder)
        commit_version(batch.sparkSession, self.log_dir, version, [folder])

    def _retire(self, version: int) -> None:
        """Remove this run's versions from before the last full one but one; readers may still use the rest."""
        self.full = [*self.full, version][-2:]
        for old in [v for v in self.written if v < self.full[0]]:
            for path in self.written.pop(old):
                fs, made = file_system(self.spark, path)
                fs.delete(made, True)

    def start(self, available_now: bool = True, processing_time: str | None = None):
        """Start the query, which resumes from its checkpoint, and return its handle."""
        records = self.source if isinstance(self.source, DataFrame) else read_event_stream(
            self.spark, self.source, self.max_files_per_trigger)
        writer = (records.writeStream.option("checkpointLocation", f"{self.out_dir}/_checkpoint")
                  .foreachBatch(self.take_batch))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self) -> None:
        """Consume everything available now, then stop."""
        self.start().awaitTermination()

    def quarantine(self) -> DataFrame:
        """Rejected records so far: ``seq, value, reason``."""
        return (self.read_log("landed").where(F.col("status") != rec.OK)
                .select("seq", "value", F.col("status").alias("reason")).distinct())
