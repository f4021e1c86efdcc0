"""Declared schemas of every input and output frame.  Nothing is inferred."""

from pyspark.sql import types as T

# Raw event log as landed from the message bus.
EVENT_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

# Raw log of published arm versions (same record shape as the event log).
CHANGELOG_RECORDS = EVENT_RECORDS

ARM_REGISTRY = T.StructType([
    T.StructField("issue", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

ARM_STATE = T.StructType([
    T.StructField("issue", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("alpha", T.LongType()),
    T.StructField("beta", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("saved_at", T.TimestampType()),
])

ARM_TOTALS = T.StructType([
    T.StructField("totals_id", T.LongType()),
    T.StructField("issue", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("draws", T.LongType()),
    T.StructField("rewards", T.LongType()),
])

ARM_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("issue", T.StringType()),
    T.StructField("arm_label", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

BANDIT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("issue", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

TABLES = {
    "event_records": EVENT_RECORDS,
    "changelog_records": CHANGELOG_RECORDS,
    "arm_registry": ARM_REGISTRY,
    "arm_state": ARM_STATE,
    "arm_totals": ARM_TOTALS,
    "arm_requests": ARM_REQUESTS,
    "bandit_requests": BANDIT_REQUESTS,
}

# One published arm: the JSON document and the snapshot element.
ARM_DOC = T.StructType([
    T.StructField("issue", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("alpha", T.LongType()),
    T.StructField("beta", T.LongType()),
    T.StructField("score", T.DoubleType()),
])
