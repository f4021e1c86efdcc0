from pyspark.sql import functions as F

from armfold.operators.events import record_deltas
from armfold.operators.expand import expand_counts, replay_messages
from armfold.operators.fold import fold_weights
from armfold.plans.events import event_ingest
from armfold.sources.records import decode_events
from armfold.sources.tables import Tables

TOTALS = "totals_id long, issue string, label string, draws long, rewards long"


def test_replay_round_trips_through_decode_and_fold(spark):
    # made-up totals: a zero row, rewards above draws, a repeated arm and odd labels
    rows = [(1, "colors", "red", 30, 5), (2, "colors", "green", 100, 60), (3, "colors", "blue", 10, 10),
            (4, "colors", "grey", 0, 0), (5, "x", 'quo"te\\', 2, 7), (6, "x", "café ☕", 3, 1),
            (7, "colors", "red", 1, 0)]
    totals = spark.createDataFrame(rows, TOTALS)
    records = replay_messages(totals, chunk=7).withColumn("ts", F.current_timestamp())
    seqs = sorted(r.seq for r in records.collect())
    assert seqs == list(range(1, 30 + 5 + 100 + 60 + 10 + 10 + 2 + 7 + 3 + 1 + 1 + 1))
    decoded = decode_events(records).where("status = 'ok'").count()
    assert decoded == len(seqs)
    weights = {(r.issue, r.label): (r.alpha, r.beta) for r in fold_weights(record_deltas(records)).collect()}
    assert weights[("colors", "green")] == (61, 40)
    assert weights[("colors", "blue")] == (11, 1)
    assert weights[("colors", "red")] == (6, 26)
    assert ("colors", "grey") not in weights
    assert weights[("x", 'quo"te\\')] == (8, 1)


def test_expand_splits_large_rows(spark):
    totals = spark.createDataFrame([(1, "i", "l", 25, 4)], TOTALS)
    ks = sorted((r.k, r.action) for r in expand_counts(totals, chunk=4).collect())
    assert [k for k, _ in ks] == list(range(1, 30))
    assert all(a == ("draw" if k <= 25 else "reward") for k, a in ks)


def test_replay_never_joins_expanded_events(spark):
    totals = spark.createDataFrame([(1, "i", "l", 25, 4), (2, "i", "m", 0, 0), (3, "i", "m", 3, 2)], TOTALS)
    plan = replay_messages(totals)._jdf.queryExecution().optimizedPlan().toString()
    # The plan is printed from its last step down: joins may only feed the expansion.
    assert plan.index("Generate explode") < plan.index("Join ")


def test_ingest_rerun_adds_no_duplicates(spark, sf001, scratch):
    first = event_ingest(spark, sf001, scratch).count()
    second = event_ingest(spark, sf001, scratch).count()
    distinct = Tables(spark, sf001).event_records.select("seq").distinct().count()
    assert first == second == distinct
