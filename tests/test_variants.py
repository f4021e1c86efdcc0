import random

from armfold.plans import weights
from helpers import fold_sequence, log, write_tables


def test_spellings_are_folded_together_in_log_order(spark, tmp_path):
    # Made-up events: one variant in four spellings, one in composed and decomposed form, others in one spelling.
    rng = random.Random(4)
    spellings = {"teal": ["Teal", " teal", "TEAL", "teal "], "caf\u00e9": ["caf\u00e9", "cafe\u0301"],
                 "strasse": ["Stra\u00dfe", "STRASSE"], "red": ["red"]}
    events = [(seq, rng.choice("DR"), rng.choice(["a", "A"]), rng.choice(spellings[rng.choice(list(spellings))]))
              for seq in range(400)]
    tables = write_tables(spark, str(tmp_path / "tables"), event_records=log(spark, *events, (400, "D", "b", "Teal")))
    got = {(r.issue, r.variant): (r.labels, r.events, r.alpha, r.beta)
           for r in weights.split_variant_report(spark, tables).collect()}
    want = {}
    for issue in "aA":
        for variant in ("teal", "caf\u00e9", "strasse"):
            own = [(action, label) for _, action, i, label in events if i == issue and label in spellings[variant]]
            want[issue, variant] = (sorted({label for _, label in own}), len(own),
                                    *fold_sequence("".join(action for action, _ in own))[-1])
    assert got == want


def test_no_events(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "tables"))
    assert weights.split_variant_report(spark, tables).count() == 0
    assert weights.arm_traffic_forecast(spark, tables).count() == 0
