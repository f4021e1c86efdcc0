"""What the jobs hand to others, on a log small enough to work out by hand."""

import json
import math
import os

import pytest
from helpers import log, write_tables
from pyspark.sql import functions as F

from armfold.plans import changelog, events, posterior, serving, streams
from armfold.sources.sinks import write_for_lookup

EVENTS = [(1, "D", "i", "a"), (2, "R", "i", "a"), (3, "D", "i", "b"), (4, "D", "i", "b"), (5, "D", "i", "x"), (6, "D", "é_\\", 'q"')]
REGISTRY = [("i", 1, "a", None), ("i", 2, "b", None), ("i", 3, "unseen", None), ("none", 1, "a", None)]
LOOKUPS = [(1, "i", "a", None), (2, "i", "A", None), (3, None, "a", None), (4, "i", "x", None)]
REQUESTS = [(i, "i", None) for i in range(2000)] + [(2001, None, None), (2002, "none", None), (2003, "unknown", None)]
# Weights after the log; a's chance is uniform, b's has density 2(1 - x).
WEIGHTS = {("i", "a"): (1, 1), ("i", "b"): (1, 2), ("i", "x"): (0, 1), ("é_\\", 'q"'): (0, 1)}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("published")), event_records=log(spark, *EVENTS[:5]) + [
        (6, None, json.dumps({"action": "draw", "issue": "é_\\", "armLabel": 'q"'}), None)],
        arm_registry=REGISTRY, arm_requests=LOOKUPS, bandit_requests=REQUESTS)


def arm_text(row):
    quoted = [json.dumps(v, ensure_ascii=False) for v in (row.issue, row.label)]
    return f'{{"issue":{quoted[0]},"label":{quoted[1]},"alpha":{row.alpha},"beta":{row.beta},"score":{row.score}}}'


def test_events_are_published_under_their_experiment(spark, tables):
    got = {r.seq: (r.key, r.value) for r in events.publish_events(spark, tables).collect()}
    words = {"D": "draw", "R": "reward"}
    assert got == {seq: (issue, json.dumps({"action": words[a], "issue": issue, "armLabel": label}, ensure_ascii=False, separators=(",", ":")))
                   for seq, a, issue, label in EVENTS}


def test_arm_updates_are_published_under_their_arm(spark, tables):
    for published in (streams.publish_to_message_bus(spark, tables), streams.bandit_stream(spark, tables)):
        rows = published.collect()
        assert sorted((r.seq, r.key) for r in rows) == [(seq, f"{issue}_{label}") for seq, _, issue, label in EVENTS]
        for r in rows:
            value = json.loads(r.value)
            assert list(value) == ["issue", "label", "alpha", "beta", "score"] and r.value.startswith('{"issue":"')
            assert (value["score"] == 0.0) == (r.seq in (1, 3, 5, 6))
        last = {(v["issue"], v["label"]): (v["alpha"], v["beta"]) for v in (json.loads(r.value) for r in sorted(rows, key=lambda r: r.seq))}
        assert last == WEIGHTS


def test_the_changelog_is_computed_once_for_its_topic(spark, tables, monkeypatch):
    computed, changelog_of = spark.sparkContext.accumulator(0), streams.changelog

    def counted(*args):
        def seen(seq):
            computed.add(1)
            return seq

        return changelog_of(*args).withColumn("seq", F.udf(seen, "long")("seq"))

    monkeypatch.setattr(streams, "changelog", counted)
    assert streams.publish_to_message_bus(spark, tables).count() == computed.value == len(EVENTS)


def test_snapshots_are_exported_in_registry_order(spark, tables, scratch):
    got = {r.issue: (r.arm_count, r.document) for r in serving.export_snapshots(spark, tables, scratch).collect()}
    arms = {r.label: arm_text(r) for r in serving.registered_arms(spark, tables).collect()}
    assert got == {"i": (2, f'{{"issue":"i","arms":[{arms["a"]},{arms["b"]}]}}'), "none": (0, '{"issue":"none","arms":[]}')}
    written = [line for name in os.listdir(f"{scratch}/documents") if name.endswith(".txt")
               for line in open(f"{scratch}/documents/{name}", encoding="utf-8").read().splitlines()]
    assert sorted(written) == sorted(document for _, document in got.values())


def test_live_answers_come_from_the_stream(spark, tables):
    got = {(r.kind, r.request_id): r for r in streams.live_request_service(spark, tables).collect()}
    assert [got["arm", i].status for i in (1, 2, 3, 4)] == ["found", "not_found", "bad_request", "found"]
    assert tuple(got["arm", 1].arms[0]) == ("a", 1, 1) and got["arm", 2].arms is None and got["arm", 3].document is None
    assert [tuple(a) for a in got["bandit", 7].arms] == [("a", 1, 1), ("b", 1, 2)]
    assert got["bandit", 2001].status == "bad_request" and got["bandit", 2001].arms is None
    assert got["bandit", 2002].arms == got["bandit", 2003].arms == []
    assert got["bandit", 2003].document == '{"issue":"unknown","arms":[]}'
    assert len(got) == len(LOOKUPS) + len(REQUESTS)


def test_the_stream_keeps_the_best_arm(spark, tables):
    scores = {r.label: r.score for r in serving.registered_arms(spark, tables).collect()}
    best = streams.stream_best_arm(spark, tables).collect()
    assert [(r.issue, r.label, r.score) for r in best] == [("i", max(scores, key=scores.get), max(scores.values()))]


def test_posterior_figures_of_two_known_arms(spark, tables):
    chance = {r.label: r.prob_best for r in posterior.prob_best_arm(spark, tables).collect()}
    assert chance == pytest.approx({"a": 2 / 3, "b": 1 / 3}, abs=1e-6)
    loss = {r.label: r.loss for r in posterior.expected_loss(spark, tables).collect()}
    assert loss == pytest.approx({"a": 1 / 12, "b": 1 / 4}, abs=1e-6)
    bounds = {r.label: (r.mean, r.lower, r.upper) for r in posterior.credible_intervals(spark, tables).collect()}
    assert bounds["a"] == pytest.approx((0.5, 0.025, 0.975), abs=1e-9)
    assert bounds["b"] == pytest.approx((1 / 3, 1 - math.sqrt(0.975), 1 - math.sqrt(0.025)), abs=1e-9)
    readout = {(r.issue, r.label): r for r in posterior.experiment_readout(spark, tables).collect()}
    assert set(readout) == {(issue, label) for issue, _, label, _ in REGISTRY}
    a, unseen = readout["i", "a"], readout["i", "unseen"]
    assert (a.draws, a.rewards, a.n, a.alpha, a.beta) == (1, 1, 2, 1, 1) and a.prob_best == pytest.approx(2 / 3, abs=1e-6)
    assert (unseen.draws, unseen.rewards, unseen.n, unseen.mean, unseen.prob_best) == (0, 0, None, None, None)


def test_leader_reports_fold_registered_experiments_only(spark, scratch, monkeypatch):
    folded, fold = [], posterior.fold_changelog
    monkeypatch.setattr(posterior, "fold_changelog", lambda changes, **more: folded.append(changes) or fold(changes, **more))
    made = write_tables(spark, f"{scratch}/t", event_records=log(spark, (1, "D", "known", "a"), (2, "D", "other", "a"), (3, "D", "known", "b")),
                        arm_registry=[("known", 0, "a", None)])
    audit = posterior.recommendation_audit(spark, made).collect()
    assert sorted((r.seq, r.candidates, r.best_label, r.followed) for r in audit) == [(1, 0, None, None), (3, 1, "a", False)]
    assert [(r.seq, r.leader) for r in posterior.posterior_leader_changes(spark, made).collect()] == [(1, "a")]
    assert [sorted(r.seq for r in changes.collect()) for changes in folded] == [[1, 3], [1, 3]]


def test_requests_are_assigned_as_often_as_arms_are_best(spark, tables):
    labels = [r.label for r in posterior.assign_requests(spark, tables).collect()]
    assert len(labels) == 2000 and set(labels) == {"a", "b"}
    assert abs(labels.count("a") / 2000 - 2 / 3) < 0.05


def test_steps_that_no_event_explains_are_found(spark, scratch):
    versions = [(0, 1), (1, 2), (2, 1), (5, 1), (5, 2), (1, 1)]
    published = [(seq, None, json.dumps({"issue": "i", "label": "a", "alpha": a, "beta": b, "score": 0.5}), None)
                 for seq, (a, b) in enumerate(versions)]
    published += [(10, None, "{", None), (11, None, '{"issue":"i","label":"b","alpha":2,"beta":1,"score":0}', None)]
    tables = write_tables(spark, f"{scratch}/t", changelog_records=published)
    got = {r.seq: (r.prev_seq, r.legal) for r in changelog.changelog_step_audit(spark, tables).collect()}
    assert got == {0: (None, True), 1: (0, True), 2: (1, True), 3: (2, False), 4: (3, True), 5: (4, False), 11: (None, False)}


def test_one_arm_is_looked_up_without_reading_the_others(spark, scratch):
    arms = spark.range(200_000).selectExpr("concat('issue-', id % 5000) AS issue", "concat('label-', id) AS label", "id AS n")
    write_for_lookup(arms, ["issue", "label"], f"{scratch}/arms")
    found = spark.read.parquet(f"{scratch}/arms").where("issue = 'issue-77' AND label = 'label-15077'")
    assert [r.n for r in found.collect()] == [15077]
    plan = found._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    assert plan.metrics().apply("numOutputRows").value() <= 20_000


def test_a_published_table_answers_for_one_arm(spark, tables, scratch):
    serving.publish_arm_table(spark, tables, scratch)
    assert [(r.alpha, r.beta) for r in serving.published_arm(spark, scratch, "i", "b").collect()] == [(1, 2)]
    assert serving.published_arm(spark, scratch, "i", "B").count() == 0
