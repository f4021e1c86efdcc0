import random

import pytest
from pyspark.sql import functions as F

from armfold.operators.blocks import Blocks, even_blocks
from armfold.operators.events import record_deltas
from armfold.operators.fold import fold_changelog, fold_weights, segment_summaries
from armfold.sources.tables import Tables
from helpers import fold_rows, fold_sequence

CASES = {
    "D": [(0, 1)],
    "R": [(1, -1)],
    "DD": [(0, 1), (1, 2)],
    "DR": [(0, 1), (1, 1)],
    "RD": [(1, -1), (1, 1)],
    "RR": [(1, -1), (2, 1)],
    "DDDRRR": [(0, 1), (1, 2), (1, 3), (2, 2), (3, 1), (4, 1)],
    "DRDRDR": [(0, 1), (1, 1), (1, 2), (2, 1), (2, 2), (3, 1)],
    "RRRDDD": [(1, -1), (2, 1), (3, 1), (3, 2), (3, 3), (3, 4)],
    "DDRRRD": [(0, 1), (1, 2), (2, 1), (3, 1), (4, 1), (4, 2)],
}


def _deltas(spark, arms):
    rows = []
    seq = 1000
    for (issue, label), actions in arms.items():
        for a in actions:
            seq += 7
            rows.append((seq, issue, label, 0 if a == "D" else 1, 1 if a == "D" else -1))
    return spark.createDataFrame(rows, "seq long, issue string, label string, d_alpha long, d_beta long")


def test_brute_force_matches_published_cases():
    for actions, expected in CASES.items():
        assert fold_sequence(actions) == expected


@pytest.mark.parametrize("rows_per_block", [1, 2, 3, 1000])
def test_changelog_edge_sequences(spark, rows_per_block):
    arms = {("colors", name): name for name in CASES}
    deltas = _deltas(spark, arms)
    out = fold_changelog(deltas, blocks=even_blocks(deltas, rows_per_block)).collect()
    got = {}
    for r in sorted(out, key=lambda r: r.seq):
        got.setdefault(r.label, []).append((r.alpha, r.beta))
        assert r.n == len(got[r.label])
    assert got == CASES


@pytest.mark.parametrize("rows_per_block", [1, 5, 1000])
def test_weights_equal_last_changelog_row(spark, rows_per_block):
    rng = random.Random(7)
    arms = {("x", f"a{i}"): "".join(rng.choice("DR") for _ in range(rng.randint(1, 40)))
            for i in range(30)}
    deltas = _deltas(spark, arms)
    weights = {(r.issue, r.label): (r.n, r.alpha, r.beta)
               for r in fold_weights(deltas, blocks=even_blocks(deltas, rows_per_block)).collect()}
    for (issue, label), actions in arms.items():
        a, b = fold_sequence(actions)[-1]
        assert weights[(issue, label)] == (len(actions), a, b)


def test_key_collision_keeps_two_arms(spark):
    arms = {("a_b", "c"): "D", ("a", "b_c"): "D"}
    got = {(r.issue, r.label): (r.alpha, r.beta) for r in fold_weights(_deltas(spark, arms)).collect()}
    assert got == {("a_b", "c"): (0, 1), ("a", "b_c"): (0, 1)}


def test_start_state_treats_every_event_as_later_step(spark):
    arms = {("x", "saved"): "RRD", ("x", "new"): "RD"}
    deltas = _deltas(spark, arms)
    start = spark.createDataFrame([("x", "saved", 0, 1, 1)], "issue string, label string, a0 long, b0 long, n0 long")
    got = {r.label: (r.n, r.alpha, r.beta) for r in fold_weights(deltas, start, even_blocks(deltas, 2)).collect()}
    assert got["saved"] == (4,) + fold_sequence("RRD", start=(0, 1))[-1]
    assert got["new"] == (2,) + fold_sequence("RD")[-1]


def test_copies_count_once_and_order_is_by_seq(spark):
    rows = [(30, "i", "l", 1, -1), (10, "i", "l", 0, 1), (20, "i", "l", 0, 1), (20, "i", "l", 0, 1)]
    df = spark.createDataFrame(rows, "seq long, issue string, label string, d_alpha long, d_beta long")
    got = sorted((r.seq, r.n, r.alpha, r.beta) for r in fold_changelog(df.repartition(3)).collect())
    assert got == [(10, 1, 0, 1), (20, 2, 1, 2), (30, 3, 2, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_log_matches_step_by_step_fold(spark, data_dir, folder):
    records = Tables(spark, f"{data_dir}/{folder}").event_records
    deltas = record_deltas(records)
    expected = fold_rows((r.seq, r.issue, r.label, r.d_alpha, r.d_beta) for r in deltas.collect())
    got = {r.seq: (r.issue, r.label, r.n, r.alpha, r.beta)
           for r in fold_changelog(deltas, blocks=even_blocks(records, 500)).collect()}
    assert got == expected
    weights = fold_weights(deltas, blocks=even_blocks(records, 300))
    last = {}
    for seq, (issue, label, n, a, b) in expected.items():
        if (issue, label) not in last or last[(issue, label)][0] < n:
            last[(issue, label)] = (n, seq, a, b)
    assert {(r.issue, r.label): (r.n, r.last_seq, r.alpha, r.beta) for r in weights.collect()} == last


def test_blocks_hold_equally_many_records_where_positions_jump(spark):
    positions = [*range(1000), *(10 ** 12 + 1_000_000 * i for i in range(1000)), None]
    df = spark.createDataFrame([(p,) for p in positions], "seq long")
    blocks = even_blocks(df, 200)
    sizes = df.groupBy(blocks.of("seq").alias("block")).count().collect()
    assert len(sizes) >= 10 and max(r["count"] for r in sizes) <= 250
    numbered = df.where("seq is not null").select("seq", blocks.of("seq").alias("block")).collect()
    assert all(r.block == sum(cut <= r.seq for cut in blocks.cuts) for r in numbered)
    assert even_blocks(df, 5000) == even_blocks(df.where("false")) == Blocks()


def test_a_small_log_has_one_segment_per_arm_and_a_hot_arm_splits(spark, sf01):
    records = Tables(spark, sf01).event_records
    deltas = record_deltas(records).cache()
    arms = deltas.select("issue", "label").distinct().count()
    assert segment_summaries(deltas, even_blocks(records)).count() == arms
    hot = segment_summaries(deltas, even_blocks(records, 5000)).where("issue = 'signup-banner-tone' AND label = 'teal'")
    assert hot.count() > 3
    deltas.unpersist()


def test_changelog_decodes_a_log_of_several_blocks_once(spark):
    rows = [(k, "i", f"l{k % 3}", 0, 1) for k in range(40)]
    deltas = spark.createDataFrame(rows, "seq long, issue string, label string, d_alpha long, d_beta long")
    changes = fold_changelog(deltas, blocks=even_blocks(deltas, 10))
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    # A filter on the block would set one scan of the log apart from the other, and both would be shuffled.
    assert "isnotnull(aggregate" not in plan and "isnotnull(cast(aggregate" not in plan
