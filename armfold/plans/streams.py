"""Streaming jobs over a folder of tables: the event log is read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.operators import registry as reg
from armfold.plans.common import changelog
from armfold.session import new_run_dir
from armfold.sources import bus
from armfold.sources.sinks import stored
from armfold.sources.tables import Tables, table_path
from armfold.streaming.bandit import BanditStream
from armfold.streaming.landing import TopicLanding
from armfold.streaming.traffic import TrafficStream


def _run(spark: SparkSession, tables_dir: str, job: str, with_registry: bool = False) -> BanditStream:
    stream = BanditStream(spark, table_path(tables_dir, "event_records"), new_run_dir(spark, job),
                          registry=Tables(spark, tables_dir).arm_registry if with_registry else None)
    stream.run_available()
    return stream


def bandit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the event log; return the published arm records."""
    return _run(spark, tables_dir, "bandit_stream").changelog()


def stream_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream; return the newest committed version of the arm table."""
    arms = _run(spark, tables_dir, "stream_snapshots").current_arms()
    return arms.select("issue", "label", "n", "alpha", "beta", "score")


def stream_best_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream with the registry; return the newest best-arm version."""
    return _run(spark, tables_dir, "stream_best_arm", with_registry=True).best_arms()


def shutdown_state_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream, stop it, and export every arm it has stored."""
    return _run(spark, tables_dir, "shutdown_state_dump").state_dump()


def live_request_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream; answer all lookups and snapshot requests from one version of its arm table."""
    t = Tables(spark, tables_dir)
    arms = _run(spark, tables_dir, "live_request_service").current_arms()
    weights = "array<struct<label:string,alpha:bigint,beta:bigint>>"
    lookups = reg.lookup_arms(t.arm_requests, arms)
    one = F.when(F.col("status") == "found", F.array(F.struct(F.col("arm_label").alias("label"), "alpha", "beta")))
    snapshots = reg.issue_snapshots(reg.requested_issues(t.bandit_requests), t.arm_registry, arms)
    asked = t.bandit_requests.select("request_id", "issue").join(snapshots, "issue", "left")
    known = F.col("issue").isNotNull()
    every = F.transform("arms", lambda a: F.struct(a["label"].alias("label"), a["alpha"].alias("alpha"), a["beta"].alias("beta")))
    return lookups.select(F.lit("arm").alias("kind"), "request_id", "issue", "status", one.cast(weights).alias("arms"),
                          "document").unionByName(asked.select(
        F.lit("bandit").alias("kind"), "request_id", "issue",
        F.when(known, "ok").otherwise("bad_request").alias("status"), F.when(known, every).cast(weights).alias("arms"),
        F.when(known, reg.snapshot_json(F.col("issue"), F.col("arms"))).alias("document")))


def message_bus_stream(messages: DataFrame, out_dir: str, topic: str = "bandit-arms",
                       bootstrap_servers: str | None = None) -> DataFrame:
    """Fold a stream of event messages and publish every arm update to ``topic``.

    ``messages`` has the columns of Spark's Kafka source, as :func:`armfold.sources.bus.read_topic`
    gives them.  Updates go to the given brokers, or only to the stream's own tables.  Consumes what
    is available, then returns all updates published so far, with the place of the event message
    behind each and the fields of their values.
    """
    send = (lambda records: bus.write_to_kafka(records, bootstrap_servers, topic)) if bootstrap_servers else None
    stream = BanditStream(messages.sparkSession, bus.records_from_messages(messages), out_dir, publish=send,
                          positions_per_block=bus.OFFSETS_PER_BLOCK * bus.MOST_PARTITIONS)
    stream.run_available()
    return stream.changelog().select(*bus.message_place(F.col("seq")), F.lit(topic).alias("topic"), "key", "value", "issue",
                                     "label", "alpha", "beta", "score")


def topic_landing(messages: DataFrame, out_dir: str) -> DataFrame:
    """Land a stream of event messages in an event log under ``out_dir``, and return that log.

    Run again with the same folder it goes on where it stopped.
    """
    landing = TopicLanding(messages.sparkSession, bus.records_from_messages(messages), out_dir,
                           positions_per_block=bus.OFFSETS_PER_BLOCK * bus.MOST_PARTITIONS)
    landing.run_available()
    return landing.event_log()


def hourly_issue_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the traffic stream over the event log; return its newest counts."""
    stream = TrafficStream(spark, table_path(tables_dir, "event_records"), new_run_dir(spark, "hourly_issue_traffic"))
    stream.run_available()
    return stream.hourly()


def publish_to_message_bus(spark: SparkSession, tables_dir: str,
                           bootstrap_servers: str | None = None,
                           topic: str = "bandit-arms") -> DataFrame:
    """Publish the arm changelog keyed by arm key, each key in seq order.

    The records are written as files under a run folder named after the topic and, with
    ``bootstrap_servers``, sent to that Kafka cluster from there.
    Returns the published records.
    """
    path = f"{new_run_dir(spark, 'publish_to_message_bus')}/{topic}"
    updates = reg.published_records(changelog(spark, tables_dir)).select("key", "value", "seq")
    bus.write_topic_files(stored(updates, new_run_dir(spark, "publish_to_message_bus")), path)
    records = spark.read.parquet(path)
    if bootstrap_servers:
        bus.write_to_kafka(records, bootstrap_servers, topic)
    return records
