from pyspark.sql import functions as F

from armfold.functions.jsonfields import ends_with_object
from armfold.operators.events import validate_actions
from armfold.sources.records import decode_arms, decode_events

# Made-up record values covering the strict decoding rules.
EVENT_CASES = [
    ('{"action":"draw","issue":"colors","armLabel":"red"}', "ok", ("draw", "colors", "red")),
    ('{"action":"draw","issue":"colors","armLabel":"red","x":1}', "ok", ("draw", "colors", "red")),
    ('{"action":"draw","issue":"colors","armLabel":""}', "ok", ("draw", "colors", "")),
    ('{"action":"Draw","issue":"colors","armLabel":"red"}', "ok", ("Draw", "colors", "red")),
    (' \n{ "armLabel": "caf\\u00e9", "issue": "c", "action": "reward", "ctx": {"a": [1, 2]} } \t',
     "ok", ("reward", "c", "café")),
    ('{"action":"draw","issue":"c","armLabel":"\\ud83d\\ude80"}', "ok", ("draw", "c", "🚀")),
    ('{"action":"draw","issue":"colors"}', "bad_field", None),
    ('{"action":"draw","issue":"colors","armlabel":"red"}', "bad_field", None),
    ('{"action":"draw","issue":"colors","armLabel":null}', "bad_field", None),
    ('{"action":"draw","issue":"colors","armLabel":7}', "bad_field", None),
    ('{"action":"draw","issue":"colors","armLabel":{"x":1}}', "bad_field", None),
    ("{'action':'draw','issue':'colors','armLabel':'red'}", "bad_json", None),
    ('[{"action":"draw","issue":"colors","armLabel":"red"}]', "bad_json", None),
    ('{"action":"draw","issue":"colors","armLabel":"red"} junk', "bad_json", None),
    ('{"action":"draw","issue":"colors","armLabel":"red"}]', "bad_json", None),
    ('{"action":"draw","issue":"colors","armLabel":"red"}, 0]', "bad_json", None),
    ('{"action":"draw","issue":"colors","armLabel":"red"},{"a":1}', "bad_json", None),
    ('{"action":"draw","is', "bad_json", None),
    ('{"action":"draw","issue":"colors","armLabel":"red","armLabel":"blue"}', "bad_json", None),
    ('"just a string"', "bad_json", None),
    ("", "bad_json", None),
    (None, "bad_json", None),
]


def _records(spark, values):
    rows = [(i + 1, "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, key string, value string").selectExpr(
        "seq", "key", "value", "timestamp'2026-10-01 00:00:00' AS ts")


def test_event_decoding_rules(spark):
    records = _records(spark, [v for v, _, _ in EVENT_CASES])
    got = {r.seq: r for r in decode_events(records).collect()}
    for i, (value, status, fields) in enumerate(EVENT_CASES, start=1):
        row = got[i]
        assert row.status == status, value
        if fields:
            assert (row.action, row.issue, row.arm_label) == fields
        else:
            assert (row.action, row.issue, row.arm_label) == (None, None, None)


def test_what_follows_an_object_is_found(spark):
    alone = ['{"a":1}', '{"a":1} \n', '{"a":{"b":1}}', '{"a":"}"}', '{"a":[{"b":1}]}', '{"a":[1]}', '{"é🚀":1}\t']
    followed = ['{"a":1}}', '{"a":1} x', '{"a":1}{"b":1}', '{"a":1},{"b":1}', '{"a":1},5],{}', '{"a":1}]', '{"a":1}\u00a0', '{"a":{}},']
    checked = _records(spark, alone + followed).withColumn("ends", ends_with_object(F.col("value"))).orderBy("seq").collect()
    assert [r.value for r in checked if r.ends] == alone


def test_copies_collapse_to_one_row(spark):
    records = _records(spark, [EVENT_CASES[0][0]]).unionByName(_records(spark, [EVENT_CASES[0][0]]))
    assert decode_events(records).count() == 1


def test_validation_is_exact(spark):
    values = ['{"action":"%s","issue":"i","armLabel":"l"}' % a
              for a in ["draw", "reward", "Draw", "REWARD", "draw ", "", "click"]]
    checked = validate_actions(decode_events(_records(spark, values)), mode="quarantine").collect()
    assert sorted((r.action, r.accepted) for r in checked) == sorted(
        [("draw", True), ("reward", True), ("Draw", False), ("REWARD", False), ("draw ", False),
         ("", False), ("click", False)])


def test_fail_mode_names_the_seq(spark):
    values = ['{"action":"click","issue":"i","armLabel":"l"}']
    df = validate_actions(decode_events(_records(spark, values)), mode="fail")
    try:
        df.collect()
    except Exception as exc:  # the engine wraps the raised error
        assert "invalid action at seq 1" in str(exc)
    else:
        raise AssertionError("fail mode accepted an invalid action")


def test_arm_decoding_rules(spark):
    values = [
        '{"issue":"i","label":"l","alpha":3,"beta":-1,"score":0.25}',
        '{"issue":"i","label":"l","alpha":3,"beta":2,"score":1,"n":5}',
        '{"issue":"i","label":"l","alpha":"3","beta":2,"score":0.5}',
        '{"issue":"i","label":"l","alpha":3,"beta":2.5,"score":0.5}',
        '{"issue":"i","label":"l","alpha":3,"beta":2}',
        '{"issue":"i","label":"l","alpha":3e2,"beta":2,"score":0.5}',
        '{"issue":"i","label":"l","alpha":99999999999999999999,"beta":2,"score":0.5}',
        '{"issue":"i","label":"l","alpha":3,"beta":2,"score":1.0E-5}',
        None,
        '{"issue":"i","label":"l","alpha":3,',
    ]
    got = {r.seq: r for r in decode_arms(_records(spark, values)).collect()}
    assert [got[i + 1].status for i in range(len(values))] == [
        "ok", "ok", "bad", "bad", "bad", "bad", "bad", "ok", "bad", "bad"]
    assert (got[1].alpha, got[1].beta, got[1].score) == (3, -1, 0.25)
    assert got[8].score == 1.0e-5
