"""Backfills of a growing log and the arms at past positions, against a fold of the whole log."""

import pytest
from pyspark.sql import functions as F

from armfold.plans import history
from armfold.plans.common import arm_table, changelog
from armfold.sources.tables import Tables

STATE = ["issue", "label", "n", "alpha", "beta", "score"]


def rows(df, columns=STATE):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture()
def growing_log(spark, sf001, scratch):
    """A copy of the log that ends early, and a function that lets it grow to a share of its records."""
    records = Tables(spark, sf001).event_records
    positions = sorted(r.seq for r in records.select("seq").distinct().collect())

    def grow(share, after=0.0):
        first, stop = positions[int(after * len(positions))], positions[int(share * len(positions)) - 1]
        part = records.where(F.col("seq").between(first, stop))
        part.write.mode("append").parquet(f"{scratch}/tables/event_records.parquet")

    return f"{scratch}/tables", grow, positions


def test_a_repeated_backfill_folds_only_what_is_new(spark, sf001, scratch, growing_log):
    tables, grow, _ = growing_log
    grow(0.5)
    first = history.changelog_backfill(spark, tables, f"{scratch}/out", records_per_block=100).count()
    assert history.changelog_backfill(spark, tables, f"{scratch}/out").count() == first
    grow(1.0, after=0.5)
    both = history.changelog_backfill(spark, tables, f"{scratch}/out", records_per_block=100)
    assert rows(both, ["seq", *STATE]) == rows(changelog(spark, sf001), ["seq", *STATE])
    assert rows(history.backfilled_arms(spark, f"{scratch}/out")) == rows(arm_table(spark, sf001))
    parts = [spark.read.parquet(f"{f}/changelog") for f in history._folders(spark, f"{scratch}/out")]
    assert [p.count() for p in parts] == [first, both.count() - first]
    assert parts[0].agg(F.max("seq")).first()[0] < parts[1].agg(F.min("seq")).first()[0]


def test_past_arms_come_from_summaries_and_one_block(spark, sf001, scratch, growing_log, monkeypatch):
    tables, grow, positions = growing_log
    grow(1.0)
    history.changelog_backfill(spark, tables, f"{scratch}/out", records_per_block=60)
    read, plain = [], history.record_deltas
    monkeypatch.setattr(history, "record_deltas", lambda log: read.append(log.count()) or plain(log))
    for share in (0.0, 0.13, 0.5, 0.999):
        at = positions[int(share * len(positions))]
        expected = rows(history.arms_as_of(spark, tables, at), ["last_seq", *STATE])
        assert rows(history.arms_as_of(spark, tables, at, f"{scratch}/out"), ["last_seq", *STATE]) == expected
        whole, after_summaries = read[-2:]
        assert after_summaries <= 130 and (share < 0.5 or after_summaries < whole / 2)
    assert rows(history.arms_as_of(spark, tables, positions[-1])) == rows(arm_table(spark, sf001))


def test_an_empty_log_and_a_position_before_the_log(spark, sf001, scratch):
    Tables(spark, sf001).event_records.where("false").write.parquet(f"{scratch}/tables/event_records.parquet")
    assert history.changelog_backfill(spark, f"{scratch}/tables", f"{scratch}/out").count() == 0
    assert history.arms_as_of(spark, f"{scratch}/tables").count() == 0
    assert history.arms_as_of(spark, sf001, 5).count() == 0


def test_the_position_filter_reaches_the_scan(spark, sf001):
    plan = history.arms_as_of(spark, sf001, 1_000_000_100_000)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(seq,1000000100000)" in plan.split("PushedFilters:")[1].split("\n")[0]


def test_a_backfill_decodes_each_record_once(spark, sf001, scratch, monkeypatch):
    decoded = spark.sparkContext.accumulator(0)
    decode = history.record_deltas

    def counted(records):
        def seen(seq):
            decoded.add(1)
            return seq

        return decode(records).withColumn("seq", F.udf(seen, "long")("seq"))

    events = decode(Tables(spark, sf001).event_records).count()
    monkeypatch.setattr(history, "record_deltas", counted)
    history.changelog_backfill(spark, sf001, f"{scratch}/out")
    assert decoded.value == events
