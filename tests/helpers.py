"""Brute-force references and made-up tables used by the tests."""

from __future__ import annotations

from collections import defaultdict

from armfold import schemas


def fold_sequence(actions: str, start: tuple[int, int] | None = None) -> list[tuple[int, int]]:
    """Step-by-step fold of a string of D (draw) and R (reward)."""
    out = []
    state = start
    for i, a in enumerate(actions):
        d = (0, 1) if a == "D" else (1, -1)
        if state is None:
            state = d
        else:
            state = (max(1, state[0] + d[0]), max(1, state[1] + d[1]))
        out.append(state)
    return out


def fold_rows(rows):
    """rows: iterable of (seq, issue, label, d_alpha, d_beta) -> {seq: (issue, label, n, a, b)}."""
    by_arm = defaultdict(dict)
    for seq, issue, label, da, db in rows:
        by_arm[(issue, label)][seq] = (da, db)
    result = {}
    for (issue, label), events in by_arm.items():
        a = b = None
        for n, seq in enumerate(sorted(events), start=1):
            da, db = events[seq]
            if n == 1:
                a, b = da, db
            else:
                a, b = max(1, a + da), max(1, b + db)
            result[seq] = (issue, label, n, a, b)
    return result


def write_tables(spark, folder, **tables):
    """Write made-up rows under the declared schemas; tables not given are empty."""
    for name, schema in schemas.TABLES.items():
        rows = spark.createDataFrame(tables.get(name, []), schema)
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def log(spark, *events):
    """Made-up log rows from (seq, D or R, issue, label)."""
    words = {"D": "draw", "R": "reward"}
    return [(seq, issue, f'{{"action":"{words[a]}","issue":"{issue}","armLabel":"{label}"}}', None) for seq, a, issue, label in events]
