import os

import pytest
from pyspark.sql import functions as F

from armfold.plans.common import arm_table, changelog
from armfold.plans.streams import topic_landing
from armfold.sources.bus import log_position, topic_options
from armfold.streaming.bandit import BanditStream, newest_arms
from armfold.operators.events import accepted_events
from armfold.streaming import log_stream
from armfold.streaming.landing import TopicLanding
from armfold.streaming.traffic import TrafficStream, hourly_counts
from armfold.sources.tables import Tables


def _split_log(spark, tables_dir, target, parts=3):
    """Write the log as ``parts`` files by seq range, rows shuffled inside each."""
    records = Tables(spark, tables_dir).event_records
    bounds = records.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo, hi = bounds[0] + i * step, bounds[0] + (i + 1) * step
        path = f"{target}/part-{i}"
        (records.where((F.col("seq") >= lo) & (F.col("seq") < hi)).orderBy(F.rand(i))
         .coalesce(1).write.parquet(path))
        paths.append(path)
    return paths


def _add_file(staged, source):
    """Move the data file of one staged folder into the watched folder."""
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.rename(f"{staged}/{name}", f"{source}/{os.path.basename(staged)}-{name}")


@pytest.mark.parametrize("versions_to_full", [1, 20])
def test_stream_with_restart_equals_batch(spark, sf001, scratch, monkeypatch, versions_to_full):
    monkeypatch.setattr(log_stream, "VERSIONS_TO_FULL", versions_to_full)
    source = f"{scratch}/source"
    os.makedirs(source)
    staged = _split_log(spark, sf001, f"{scratch}/staged")
    for path in staged:
        # each run adds one file and restarts from the same checkpoint
        _add_file(path, source)
        stream = BanditStream(spark, source, f"{scratch}/out", registry=Tables(spark, sf001).arm_registry)
        stream.run_available()
    cols = ["seq", "issue", "label", "n", "alpha", "beta", "score"]
    got = sorted(tuple(r) for r in stream.changelog().select(*cols).collect())
    expected = sorted(tuple(r) for r in changelog(spark, sf001).select(*cols).collect())
    assert got == expected
    arms = sorted(tuple(r) for r in arm_table(spark, sf001).select("issue", "label", "n", "alpha", "beta", "score").collect())
    current = sorted(tuple(r) for r in stream.current_arms().select("issue", "label", "n", "alpha", "beta", "score").collect())
    dump = sorted(tuple(r) for r in stream.state_dump().select("issue", "label", "n", "alpha", "beta", "score").collect())
    assert current == arms == dump
    rejected = stream.quarantine()
    assert rejected.count() == rejected.select("seq").distinct().count() > 0


def test_hourly_traffic_stream_equals_batch(spark, sf001, scratch):
    source = f"{scratch}/source"
    os.makedirs(source)
    for path in _split_log(spark, sf001, f"{scratch}/staged", parts=2):
        _add_file(path, source)
        stream = TrafficStream(spark, source, f"{scratch}/out")
        stream.run_available()
    got = sorted(tuple(r) for r in stream.hourly().collect())
    expected = hourly_counts(accepted_events(Tables(spark, sf001).event_records, ("ts",)))
    assert got == sorted(tuple(r) for r in expected.collect())


def test_hours_are_utc_in_a_half_hour_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        events = spark.sql("SELECT 'i' AS issue, 'draw' AS action, timestamp_micros(7200000000 + 5) AS ts")
        assert hourly_counts(events).select(F.unix_micros("hour")).first()[0] == 7_200_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_records_that_land_again_and_late_ones(spark, scratch):
    # made-up events: the second file repeats position 5 and brings a late one
    def event(seq, action):
        return seq, "k", f'{{"action":"{action}","issue":"i","armLabel":"a"}}', None

    stream = None
    for i, rows in enumerate([[event(5, "draw"), event(9, "draw")], [event(5, "draw"), event(7, "reward")]]):
        staged = f"{scratch}/staged-{i}"
        spark.createDataFrame(rows, "seq long, key string, value string, ts timestamp").coalesce(1).write.parquet(staged)
        os.makedirs(f"{scratch}/source", exist_ok=True)
        _add_file(staged, f"{scratch}/source")
        stream = BanditStream(spark, f"{scratch}/source", f"{scratch}/out")
        stream.run_available()
    assert [tuple(r)[:6] for r in stream.current_arms().select("issue", "label", "n", "last_seq", "alpha", "beta").collect()] == [
        ("i", "a", 3, 9, 2, 1)]
    before = sorted(map(tuple, stream.changelog().collect()))
    stream.take_batch(spark.createDataFrame([event(99, "draw")], "seq long, key string, value string, ts timestamp"), 1)
    assert sorted(map(tuple, stream.changelog().collect())) == before


def _event(seq, action="draw", label="a"):
    """A made-up event record."""
    return seq, "k", f'{{"action":"{action}","issue":"i","armLabel":"{label}"}}', None


def _batch(spark, *rows):
    return spark.createDataFrame(list(rows), "seq long, key string, value string, ts timestamp")


def _files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_a_batch_writes_only_its_own_positions(spark, scratch):
    stream, written = BanditStream(spark, "unused", f"{scratch}/out"), set()
    index = f"{scratch}/out/positions"
    for version in range(4):
        gaps = [_event(10 ** 12 + (version * 50 + i) * 200) for i in range(50)]
        again = [_event(10 ** 12), _event(10 ** 12 + 200 * 50 * version)]
        stream.take_batch(_batch(spark, *gaps, *again, _event(version)), version)
        new = _files(index) - written
        assert written < _files(index) and spark.read.parquet(*new).count() == 51
        written |= new
    assert stream.current_arms().first().n == 204
    near = stream.positions._near(_batch(spark, _event(2), _event(10 ** 12 + 400)))
    assert sorted(df.count() for df in near) == [1, 1]        # nothing is read but what lies near


def test_old_versions_are_removed_and_others_left(spark, scratch, monkeypatch):
    monkeypatch.setattr(log_stream, "VERSIONS_TO_FULL", 1)
    os.makedirs(f"{scratch}/out/versions/not-ours")
    stream, sizes = BanditStream(spark, "unused", f"{scratch}/out"), []
    for version in range(9):
        stream.take_batch(_batch(spark, _event(version, label=f"a{version % 3}")), version)
        sizes.append((len(os.listdir(f"{scratch}/out/versions")), len(os.listdir(f"{scratch}/out/versions/_committed"))))
    assert max(sizes[5:]) <= max(sizes[:5]) and os.path.exists(f"{scratch}/out/versions/not-ours")
    assert sorted((r.label, r.n) for r in stream.current_arms().collect()) == [("a0", 3), ("a1", 3), ("a2", 3)]
    assert stream.changelog().count() == 9


def test_a_batch_that_failed_halfway_is_taken_up(spark, scratch, monkeypatch):
    stream = BanditStream(spark, "unused", f"{scratch}/out")
    stream.take_batch(_batch(spark, _event(1)), 0)
    for step in ("write_log", "changed_tables"):
        with monkeypatch.context() as broken:
            broken.setattr(BanditStream, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                stream.take_batch(_batch(spark, _event(1), _event(2), _event(3, "reward")), 1)
        assert stream.current_arms().first().n == 1 and stream.changelog().count() == 1
    again = BanditStream(spark, "unused", f"{scratch}/out")
    again.take_batch(_batch(spark, _event(1), _event(2), _event(3, "reward")), 1)
    assert again.current_arms().first().n == 3 and again.changelog().count() == 3


def test_partitions_that_share_offsets_lose_nothing(spark, scratch):
    columns = "partition int, offset long, key string, value string, timestamp timestamp"

    def land(*messages):
        made = spark.createDataFrame([(p, o, None if o == 1 else "k", v, None) for p, o, v in messages], columns)
        made.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        return topic_landing(spark.readStream.schema(columns).parquet(f"{scratch}/topic"), f"{scratch}/out").collect()

    first = land(*[(p, o, f"{p}:{o}") for p in range(3) for o in range(4)])
    assert {(r.partition, r.offset, r.value) for r in first} == {(p, o, f"{p}:{o}") for p in range(3) for o in range(4)}
    # a new partition comes, one message has no value, and two are delivered again
    later = land((3, 0, "new"), (3, 1, None), (0, 4, ""), (0, 3, "0:3"), (2, 0, "2:0"))
    given = {(r.partition, r.offset): r.log_seq for r in later}
    assert len(later) == len(given) == len(set(given.values())) == 15
    assert all(given[r.partition, r.offset] == r.log_seq for r in first)
    for p in range(4):
        own = [given[key] for key in sorted(given) if key[0] == p]
        assert own == sorted(own)


def test_offsets_far_apart_share_a_folder_of_positions(spark, scratch):
    columns = "partition int, offset long, key string, value string, timestamp timestamp"
    spark.createDataFrame([(i % 3, 10 ** 12 + 20_000 * i, "k", "v", None) for i in range(30)], columns).write.parquet(f"{scratch}/topic")
    assert topic_landing(spark.readStream.schema(columns).parquet(f"{scratch}/topic"), f"{scratch}/out").count() == 30
    assert len([name for name in os.listdir(f"{scratch}/out/positions") if name.startswith("block=")]) == 1


def test_subscribing_to_a_topic_names_it_and_starts_at_its_first_message():
    options = topic_options("broker:9092", "events", max_messages=5)
    assert options["subscribe"] == "events" and options["startingOffsets"] == "earliest"
    assert options["kafka.bootstrap.servers"] == "broker:9092" and options["maxOffsetsPerTrigger"] == "5"


def test_places_that_have_no_position_are_an_error(spark):
    for partition, offset in ((1 << 16, 0), (0, 1 << 47), (-1, 0)):
        with pytest.raises(Exception, match="no log position"):
            spark.range(1).select(log_position(F.lit(partition), F.lit(offset).cast("long"))).collect()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_in_one_batch_count_once_and_are_not_shuffled_whole(spark, scratch):
    stream = BanditStream(spark, "unused", f"{scratch}/out")
    batch = _batch(spark, *[_event(1)] * 3, _event(2, "reward"), *[_event(3, "made-up action")] * 2)
    assert "Exchange" not in _plan(stream.without_copies(stream.landed(batch), scratch))
    stream.take_batch(batch, 0)
    assert stream.changelog().count() == stream.current_arms().first().n == 2
    assert [r.seq for r in stream.quarantine().collect()] == [3]
    assert "SortAggregate" not in _plan(newest_arms(stream.read("arms", stream.folders())))


def test_only_messages_that_came_twice_are_compared_whole(spark, scratch):
    landing = TopicLanding(spark, "unused", f"{scratch}/out")
    assert "Exchange" not in _plan(landing.without_copies(_batch(spark, _event(1), _event(2)), f"{scratch}/a"))
    landing.take_batch(_batch(spark, *[_event(1)] * 3, _event(2), (3, None, None, None), (3, None, None, None)), 0)
    assert sorted(r.log_seq for r in landing.event_log().collect()) == [1, 2, 3]
