"""Jobs over small hand-written tables, checked against a step-by-step fold."""

import os

import pytest
from helpers import fold_sequence, log, write_tables
from pyspark.sql import functions as F

from armfold import schemas
from armfold.functions.sampling import with_beta_sample
from armfold.functions import betadist
from armfold.operators.blocks import even_blocks
from armfold.operators.events import validate_actions
from armfold.operators.reports import arm_regret_report, stale_arm_report
from armfold.plans import weights
from armfold.sources.bus import records_from_messages, send_ranges
from armfold.sources.records import decode_events
from armfold.sources.sinks import committed_versions, new_attempt, read_latest, write_together, write_version

HOUR = 3_600_000_000


def test_resume_keeps_early_events_of_arms_without_saved_state(spark, scratch):
    events = log(spark, (1, "D", "i", "new"), (2, "D", "i", "new"), (12, "D", "i", "new"), (9, "R", "i", "saved"), (11, "R", "i", "saved"))
    state = [("i", "saved", 3, 4, 6, 10, 0.5, None), ("i", "idle", 2, 2, 3, 4, 0.25, None)]
    tables = write_tables(spark, f"{scratch}/t", event_records=events, arm_state=state)
    got = {r.label: (r.n, r.last_seq, r.alpha, r.beta) for r in weights.resume_from_saved_state(spark, tables, f"{scratch}/o").collect()}
    assert got == {"new": (3, 12, *fold_sequence("DDD")[-1]), "saved": (7, 11, *fold_sequence("R", (3, 4))[-1]), "idle": (3, 4, 2, 2)}


def test_restart_continues_published_versions(spark, scratch):
    published = [(1, None, '{"issue":"i","label":"a","alpha":0,"beta":1,"score":0.0}', None),
                 (2, None, '{"issue":"i","label":"a","alpha":1,"beta":2,"score":0.5}', None),
                 (3, None, '{"issue":"i","label":"b","alpha":0,"beta":1,"score":0.0}', None)]
    tables = write_tables(spark, f"{scratch}/t", event_records=log(spark, (5, "R", "i", "a"), (6, "D", "i", "c")), changelog_records=published)
    got = {r.label: (r.events, r.alpha, r.beta) for r in weights.restart_from_changelog(spark, tables).collect()}
    assert got == {"a": (1, *fold_sequence("R", (1, 2))[-1]), "b": (0, 0, 1), "c": (1, 0, 1)}


def test_warm_start_replays_totals_before_the_log(spark, scratch):
    totals = [(1, "i", "a", 30, 5), (2, "i", "b", 100, 60), (3, "i", "a", 1, 0), (4, "i", "c", 0, 0)]
    tables = write_tables(spark, f"{scratch}/t", arm_totals=totals, event_records=log(spark, (7, "R", "i", "a"), (8, "D", "i", "d")))
    got = {r.label: (r.n, r.replayed, r.last_seq, r.alpha, r.beta) for r in weights.warm_start_from_totals(spark, tables).collect()}
    assert got == {"a": (37, 36, 7, *fold_sequence("D" * 30 + "R" * 5 + "DR")[-1]),
                   "b": (160, 160, None, 61, 40), "d": (1, 0, 8, 0, 1)}


def test_compacted_changelog_equals_the_arm_table(spark, sf001):
    columns = ["issue", "label", "n", "alpha", "beta", "score"]
    latest = {tuple(r) for r in weights.latest_arms(spark, sf001).select(*columns).collect()}
    assert latest == {tuple(r) for r in weights.arm_weights(spark, sf001).select(*columns).collect()}


def test_fail_mode_raises_whatever_is_read(spark):
    records = spark.createDataFrame([(4, "k", '{"action":"click","issue":"i","armLabel":"a"}', None)], schemas.EVENT_RECORDS)
    checked = validate_actions(decode_events(records))
    for result in (checked.count, checked.select("seq", "issue").collect):
        with pytest.raises(Exception, match="invalid action at seq 4"):
            result()


def test_sampler_is_exact_with_a_single_attempt(spark):
    rows = spark.range(6000).select(F.lit(2).alias("a"), F.lit(3).alias("b"), F.col("id").cast("string").alias("key"))
    drawn = sorted(r.x for r in with_beta_sample(rows, "a", "b", "key", "x", attempts=1).collect())
    cdf = betadist.beta_cdf(drawn, 2, 3)
    assert max(abs(c - (i + 0.5) / len(drawn)) for i, c in enumerate(cdf)) < 1.63 / len(drawn) ** 0.5


def test_committed_versions_never_change(spark, scratch):
    table = f"{scratch}/table"
    write_version(spark.range(3), table, 7)
    write_version(spark.range(9), table, 7)
    os.makedirs(new_attempt(table, 8))            # an attempt that was interrupted
    assert committed_versions(spark, table) == [7]
    assert read_latest(spark, table).count() == 3
    write_together({"x": spark.range(1), "y": spark.range(2)}, f"{scratch}/pair")
    assert [read_latest(spark, f"{scratch}/pair", n).count() for n in "xy"] == [1, 2]


def test_stale_arms_and_regret(spark):
    events = spark.createDataFrame(
        [(1, "draw", "i", "a", 0), (2, "draw", "i", "b", 30 * HOUR), (3, "reward", "i", "b", 30 * HOUR), (4, "draw", "i", "a", 5 * HOUR), (5, "draw", "i", "b", 31 * HOUR)],
        "seq long, action string, issue string, label string, at long").withColumn("ts", F.timestamp_micros("at"))
    registry = spark.createDataFrame([("i", "a", 1), ("i", "b", 2), ("i", "z", 3)], "issue string, label string, pos int")
    assert [(r.label, r.last_seq) for r in stale_arm_report(events, registry).collect()] == [("a", 4)]
    assert {r.label for r in stale_arm_report(events, registry, before_seq=6).collect()} == {"a", "b"}
    arms = spark.createDataFrame([("i", "a", 2, 1, 2), ("i", "b", 3, 1, 1)], "issue string, label string, n long, alpha long, beta long")
    for rows_per_block in (2, 100):
        rows = sorted((r.seq, r.draw_no, round(r.regret, 9), round(r.cum_regret, 9)) for r in arm_regret_report(events, arms, even_blocks(events, rows_per_block)).collect())
        gap = round(1 / 2 - 1 / 3, 9)
        assert rows == [(1, 1, gap, gap), (2, 2, 0, gap), (4, 3, gap, round(2 * (1 / 2 - 1 / 3), 9)), (5, 4, 0, round(2 * (1 / 2 - 1 / 3), 9))]


def test_bus_messages_become_log_records_and_are_sent_in_order(spark):
    messages = spark.sql("SELECT 'events' AS topic, 1 AS partition, 3L AS offset, timestamp_micros(5) AS timestamp, "
                         "binary('k') AS key, binary('{\"action\":\"draw\",\"issue\":\"i\",\"armLabel\":\"é\"}') AS value")
    records = records_from_messages(messages)
    assert records.columns == ["seq", "key", "value", "ts"]
    decoded = decode_events(records).first()
    assert (decoded.seq, decoded.status, decoded.arm_label) == (3 * 65536 + 1, "ok", "é")
    parts = [[r.seq for r in part.collect()] for part in send_ranges(spark.range(10).selectExpr("id AS seq", "'k' AS key"), 4)]
    assert len(parts) == 3 and max(map(len, parts)) <= 4 and sum(parts, []) == list(range(10))


def test_regret_is_worked_out_from_events_decoded_once(spark, sf001):
    files = weights.arm_regret_report(spark, sf001).inputFiles()
    assert files and not [name for name in files if "event_records" in name]


def test_changelog_decodes_the_log_once(spark, sf001):
    changes = weights.arm_changelog(spark, sf001)
    changes.collect()
    plan = changes._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Scan parquet") == 1
