from pyspark.sql import functions as F

from armfold.operators.events import key_by_arm

# Small enough for the test's own rows to count as a busy partition.
SPLIT_EARLY = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


def test_a_busy_arm_is_dealt_over_several_tasks(spark):
    before = {key: spark.conf.get(key, None) for key in SPLIT_EARLY}
    for key, value in SPLIT_EARLY.items():
        spark.conf.set(key, value)
    try:
        label = F.when(F.col("id") % 3 < 2, "hot").otherwise((F.col("id") % 500).cast("string"))
        deltas = spark.range(300_000).repartition(8).select(F.col("id").alias("seq"), F.lit("i").alias("issue"), label.alias("label"))
        keyed = key_by_arm(deltas)
        rows = keyed.collect()
        assert "skew=true" in keyed._jdf.queryExecution().executedPlan().toString()
        assert len(rows) == 300_000
        assert {r.arm_events for r in rows if r.label == "hot"} == {200_000}
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
