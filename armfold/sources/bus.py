"""Event messages from, and arm records to, a message bus topic.

A topic numbers its messages per partition, so partitions share offsets.  A message's position
in the event log is made of both: ``offset * 65536 + partition``.  No two messages of a topic
share it, it rises with the offset, and it never changes when partitions are added.

Kafka keeps order within a partition and picks partitions by key, so the records of a key
must leave Spark in ``seq`` order.  They are sent in successive ranges of ``seq``; within a
range each key is sorted in one task, so the order holds and no task gets more than a range.
The producer is idempotent with ``acks=all``; a job that runs again may publish a version
again, and readers compact by arm and ``seq``.

Without a broker the same records are written as files, one folder per topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.operators.blocks import even_blocks

KAFKA_PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.max.in.flight.requests.per.connection": "5",
}
MOST_PARTITIONS = 1 << 16
OFFSETS_PER_BLOCK = 1 << 30
RECORDS_PER_SEND = 5_000_000


def topic_options(bootstrap_servers: str, topic: str, max_messages: int | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic, read from its first message on.

    Partitions that are added while a stream runs are read from their first message too.  The
    stream fails rather than skip messages that the topic has dropped before they were read.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": "earliest",
               "failOnDataLoss": "true"}
    return options | ({"maxOffsetsPerTrigger": str(max_messages)} if max_messages else {})


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, max_messages: int | None = None) -> DataFrame:
    """Subscribe to a topic: a stream of its messages in the source's own columns."""
    return spark.readStream.format("kafka").options(**topic_options(bootstrap_servers, topic, max_messages)).load()


def log_position(partition: Column, offset: Column) -> Column:
    """A message's position in the event log; an error where a partition or offset can't be coded."""
    fits = partition.between(0, MOST_PARTITIONS - 1) & offset.between(0, (1 << 63) // MOST_PARTITIONS - 1)
    return F.when(fits, offset * MOST_PARTITIONS + partition).otherwise(
        F.raise_error(F.concat(F.lit("no log position for partition "), partition, F.lit(", offset "), offset)).cast("long"))


def message_place(position: Column) -> list[Column]:
    """The ``partition`` and ``offset`` that a log position stands for."""
    return [F.pmod(position, F.lit(MOST_PARTITIONS)).cast("int").alias("partition"),
            F.shiftright(position, MOST_PARTITIONS.bit_length() - 1).alias("offset")]


def records_from_messages(messages: DataFrame) -> DataFrame:
    """Event-log records ``seq, key, value, ts`` from a topic's own columns, in batch or as a stream."""
    return messages.select(log_position(F.col("partition"), F.col("offset")).cast("long").alias("seq"),
                           F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                           F.col("timestamp").alias("ts"))


def send_ranges(records: DataFrame, records_per_send: int = RECORDS_PER_SEND) -> list[DataFrame]:
    """The records in successive ranges of ``seq``, each with its keys whole and in order."""
    cuts = [None, *even_blocks(records, records_per_send).cuts, None]
    parts = []
    for first, stop in zip(cuts, cuts[1:]):
        part = records if first is None else records.where(F.col("seq") >= first)
        part = part if stop is None else part.where(F.col("seq") < stop)
        parts.append(part.repartition("key").sortWithinPartitions("key", "seq"))
    return parts


def write_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send stored records; each range is read on its own."""
    for part in send_ranges(records):
        writer = (part.selectExpr("key", "value").write.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
        for key, value in KAFKA_PRODUCER_OPTIONS.items():
            writer = writer.option(key, value)
        writer.save()


def write_topic_files(records: DataFrame, path: str) -> None:
    """Write records as files in which each key's records follow one another in order.

    The records are read twice, first to find even ranges, so they should be stored.
    """
    (records.select("key", "value", "seq").repartitionByRange("key", "seq").sortWithinPartitions("key", "seq")
     .write.parquet(path))
