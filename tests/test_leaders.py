"""The best arm at each moment, against a replay of the log one event at a time."""

from collections import defaultdict

import pytest

from armfold.operators import leaders
from armfold.operators.blocks import even_blocks
from armfold.plans import posterior
from armfold.plans.common import accepted, changelog
from armfold.sources.tables import Tables


def replay(events, registry, value_of):
    """For every event in order: its row, what each registered arm held before it, and after it."""
    pos = {(r.issue, r.label): r.pos for r in registry.collect()}
    issues = {issue for issue, _ in pos}
    held = defaultdict(dict)
    for r in sorted(events, key=lambda r: r.seq):
        if r.issue in issues:
            before = dict(held[r.issue])
            if (r.issue, r.label) in pos:
                held[r.issue][r.label] = (value_of(r), -pos[r.issue, r.label])
            yield r, before, held[r.issue]


def first(arms):
    return max(arms, key=arms.get) if arms else None


@pytest.mark.parametrize("events_per_block", [100, 10 ** 6])
def test_leader_changes_match_replay(spark, sf001, events_per_block):
    registry, changes = Tables(spark, sf001).arm_registry, changelog(spark, sf001).cache()
    blocks = even_blocks(changes, events_per_block)
    got = [(r.issue, r.seq, r.leader, r.mean) for r in leaders.posterior_leader_changes(changes, registry, blocks).collect()]
    expected = [(r.issue, r.seq, first(after), after[first(after)][0])
                for r, before, after in replay(changes.collect(), registry, lambda r: 0.0 if r.n == 1 else r.alpha / (r.alpha + r.beta))
                if after and first(before) != first(after)]
    assert sorted(got) == sorted(expected) and len({issue for issue, *_ in got}) > 3
    changes.unpersist()


@pytest.mark.parametrize("folder,events_per_block", [("sf0.001", 100), ("odd", 10 ** 6), ("odd", 700)])
def test_recommendations_match_replay(spark, data_dir, monkeypatch, folder, events_per_block):
    monkeypatch.setattr(posterior, "EVENTS_PER_BLOCK", events_per_block)
    tables = f"{data_dir}/{folder}"
    got = {tuple(r) for r in posterior.recommendation_audit(spark, tables).collect()}
    drawn = {r.seq for r in accepted(spark, tables).where("action = 'draw'").collect()}
    expected = set()
    for r, before, _ in replay(changelog(spark, tables).collect(), Tables(spark, tables).arm_registry, lambda r: r.score):
        if r.seq in drawn:
            best = first(before)
            expected.add((r.seq, r.issue, r.label, len(before), best, before[best][0] if best is not None else None,
                          r.label == best if best is not None else None))
    assert got == expected


def test_draws_are_judged_by_what_was_stored_before(spark):
    # made-up events; only a and b are registered, and z's score counts for nothing
    rows = [("i", 1, "a", 0.0, True), ("i", 2, "b", 0.0, True), ("i", 3, "b", 0.7, True), ("i", 4, "z", 0.9, True),
            ("i", 5, "a", 0.7, False), ("i", 6, "b", 0.1, True), ("x", 7, "a", 0.5, True)]
    events = spark.createDataFrame(rows, "issue string, seq long, label string, score double, is_draw boolean")
    registry = spark.createDataFrame([("i", "a", 1), ("i", "b", 2), ("i", "c", 3)], "issue string, label string, pos int")
    for size in (1, 2, 100):
        got = sorted(tuple(r) for r in leaders.recommendation_audit(events, registry, even_blocks(events, size)).collect())
        assert got == [(1, "i", "a", 0, None, None, None), (2, "i", "b", 1, "a", 0.0, False), (3, "i", "b", 2, "a", 0.0, False),
                       (4, "i", "z", 2, "b", 0.7, False), (6, "i", "b", 2, "a", 0.7, False)]
