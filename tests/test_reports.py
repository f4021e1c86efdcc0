from collections import defaultdict
from datetime import timedelta

from armfold.operators.blocks import even_blocks
from armfold.operators.ordering import with_previous, with_running_last, with_running_max_before, with_running_totals
from armfold.plans.common import accepted


def _rows(spark):
    # made-up rows: two groups, gaps and nulls, out of order
    rows = [("g", 5, 1.0), ("g", 1, None), ("g", 9, None), ("g", 3, 4.0), ("g", 12, 2.0),
            ("h", 2, None), ("h", 4, 7.0), ("h", 8, None), ("g", 7, None), ("g", 11, None)]
    return spark.createDataFrame(rows, "grp string, seq long, v double")


def test_block_scans_match_plain_scans(spark):
    df = _rows(spark)
    data = sorted(df.collect(), key=lambda r: (r.grp, r.seq))
    for rows_per_block in (1, 2, 100):
        blocks = even_blocks(df, rows_per_block)
        prev = {r.seq: r.prev_v for r in with_previous(df, ["grp"], "seq", ["v"], blocks=blocks).collect()}
        last = {r.seq: r.last_v for r in with_running_last(df, ["grp"], "seq", "v", "last_v", blocks).collect()}
        top = {r.seq: r.top for r in with_running_max_before(df, ["grp"], "seq", "v", "top", blocks).collect()}
        seen = defaultdict(list)
        for r in data:
            history = seen[r.grp]
            assert prev[r.seq] == (history[-1] if history else None)
            values = [v for v in history + [r.v] if v is not None]
            assert last[r.seq] == (values[-1] if values else None)
            earlier = [v for v in history if v is not None]
            assert top[r.seq] == (max(earlier) if earlier else None)
            history.append(r.v)


def test_late_events_match_replay(spark, sf001):
    from armfold.operators.reports import late_event_report

    events = accepted(spark, sf001, ("ts",))
    got = {r.seq: r.lag_us for r in late_event_report(events, even_blocks(events, 100)).collect()}
    latest = {}
    expected = {}
    for r in sorted(events.collect(), key=lambda r: r.seq):
        if r.issue in latest and r.ts < latest[r.issue]:
            expected[r.seq] = (latest[r.issue] - r.ts) // timedelta(microseconds=1)
        latest[r.issue] = max(latest.get(r.issue, r.ts), r.ts)
    assert got == expected


def test_copies_count_once_in_block_scans(spark):
    # made-up log in which positions 3 and 9 landed several times
    rows = [("g", s, 1) for s in (1, 3, 3, 3, 5, 9, 9, 12)] + [("h", 4, 1), ("h", 4, 1)]
    df = spark.createDataFrame(rows, "grp string, seq long, one long")
    for rows_per_block in (2, 100):
        blocks = even_blocks(df, rows_per_block)
        prev = sorted((r.grp, r.seq, r.prev_seq) for r in with_previous(df, ["grp"], "seq", ["seq"], blocks=blocks, copies=True).collect())
        assert prev == [("g", 1, None), ("g", 3, 1), ("g", 5, 3), ("g", 9, 5), ("g", 12, 9), ("h", 4, None)]
        places = with_running_totals(df, ["grp"], "seq", {"one": "place"}, blocks, copies=True).collect()
        assert sorted((r.grp, r.seq, r.place) for r in places) == [("g", 1, 1), ("g", 3, 2), ("g", 5, 3), ("g", 9, 4), ("g", 12, 5), ("h", 4, 1)]
