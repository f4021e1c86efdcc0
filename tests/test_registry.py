import json

from armfold.operators import registry as reg

ARM_SCHEMA = "issue string, label string, n long, last_seq long, alpha long, beta long, score double"


def _arms(spark):
    rows = [("colors", "red", 35, 1, 6, 25, 0.1), ("colors", "green", 160, 2, 61, 40, 0.6),
            ("colors", "blue", 20, 3, 11, 1, 0.9), ("colors", "purple", 5, 4, 2, 3, 0.99),
            ("buttons", "small", 9, 5, 3, 4, 0.4), ("exp-2", "v1", 3, 6, 1, 2, 0.3)]
    return spark.createDataFrame(rows, ARM_SCHEMA)


def _registry(spark):
    rows = [("colors", 1, "red"), ("colors", 2, "green"), ("colors", 3, "blue"),
            ("buttons", 1, "small"), ("buttons", 2, "middle"), ("buttons", 3, "big")]
    return spark.createDataFrame(rows, "issue string, pos int, label string")


def test_snapshots_keep_registry_order_and_drop_unseen(spark):
    issues = spark.createDataFrame([("colors",), ("buttons",), ("exp-2",), ("Colors",)], "issue string")
    snaps = {r.issue: r.arms for r in reg.issue_snapshots(issues, _registry(spark), _arms(spark)).collect()}
    assert [a.label for a in snaps["colors"]] == ["red", "green", "blue"]
    assert [a.label for a in snaps["buttons"]] == ["small"]
    assert snaps["exp-2"] == [] and snaps["Colors"] == []


def test_snapshot_documents(spark):
    requests = spark.createDataFrame([(1, "colors"), (2, None), (3, "exp-2")], "request_id long, issue string")
    got = {r.request_id: r for r in reg.answer_snapshot_requests(requests, _registry(spark), _arms(spark)).collect()}
    assert got[2].status == "bad_request" and got[2].document is None
    assert json.loads(got[3].document) == {"issue": "exp-2", "arms": []}
    doc = json.loads(got[1].document)
    assert [a["label"] for a in doc["arms"]] == got[1].arm_labels == ["red", "green", "blue"]
    assert list(doc["arms"][0]) == ["issue", "label", "alpha", "beta", "score"]


def test_lookups(spark):
    requests = spark.createDataFrame([(1, "colors", "purple"), (2, "buttons", "big"), (3, "colors", None),
                                      (4, "colors", "Red")], "request_id long, issue string, arm_label string")
    got = {r.request_id: r for r in reg.lookup_arms(requests, _arms(spark)).collect()}
    assert [got[i].status for i in (1, 2, 3, 4)] == ["found", "not_found", "bad_request", "not_found"]
    assert (got[1].alpha, got[1].beta) == (2, 3)
    assert json.loads(got[1].document)["label"] == "purple"


def test_best_arm_ignores_unregistered(spark):
    best = {r.issue: r.label for r in reg.best_arm(reg.registered_arms(_registry(spark), _arms(spark))).collect()}
    assert best == {"colors": "blue", "buttons": "small"}


def test_registry_gaps(spark):
    gaps = {(r.issue, r.label): (r.gap, r.events) for r in reg.registry_gaps(_registry(spark), _arms(spark)).collect()}
    assert gaps == {("colors", "purple"): ("unregistered_label", 5), ("buttons", "middle"): ("registered_unseen", 0),
                    ("buttons", "big"): ("registered_unseen", 0), ("exp-2", "v1"): ("unregistered_issue", 3)}
