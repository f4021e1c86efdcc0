import random

import numpy as np
import pandas as pd
import pytest

from armfold.llm import substrings
from armfold.llm.bwt import Transform, byte_codes, repeated_intervals


def slow_dedup(rows):
    """Remove covered bytes with a dictionary of all windows."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                gone[i:i + 100] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0, kept)
    return out


def made_up_texts(rng):
    words = ["the", "of", "été", "🙂", "thing", "a", "one\n", "longerword"]
    shared = [" ".join(rng.choice(words) for _ in range(rng.randint(15, 120))) for _ in range(8)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 400, "\0" * 300, "y" * 5000]
    for _ in range(120):
        parts = [rng.choice([*shared, " ".join(rng.choice(words) for _ in range(rng.randint(0, 60)))])
                 for _ in range(rng.randint(1, 4))]
        texts.append(" ".join(parts))
        if rng.random() < 0.2:
            texts.append(texts[-1])
    return texts


@pytest.mark.parametrize("hot", [substrings.HOT_STRINGS, 1])
def test_bytes_left_match_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(substrings, "HOT_STRINGS", hot)
    texts = made_up_texts(random.Random(hot))
    rows = [(3 * i - 20, t) for i, t in enumerate(texts)]
    got = substrings.without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == slow_dedup(rows)
    assert len(got) == len(rows)


def test_strings_around_one_common_passage_are_dealt_out(spark, monkeypatch):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(300))
    rows = [(i, f"{rng.random()} {passage}{rng.choice('xyz')}{rng.random()}" + "end" * 40) for i in range(400)]
    most, search = [], substrings.edge_windows

    def watched(strings):
        most.append(max(r["count"] for r in strings.groupBy("key").count().collect()))
        return search(strings)

    monkeypatch.setattr(substrings, "HOT_STRINGS", 40)
    monkeypatch.setattr(substrings, "edge_windows", watched)
    got = substrings.without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == slow_dedup(rows)
    assert max(most) < 100


def test_merged_intervals_match_plain_comparison():
    rng = random.Random(3)
    for depth in (2, 4, 6) * 30:
        shards = [[bytes(rng.choice(b"ab\0") for _ in range(rng.randint(0, 14))) for _ in range(rng.randint(1, 6))]
                  for _ in range(rng.randint(1, 5))]
        codes = byte_codes([s for shard in shards for s in shard])
        interval, part, position = repeated_intervals([Transform(s, codes) for s in shards], depth)
        groups = {}
        for i, k, p in zip(interval, part, position):
            groups.setdefault(i, set()).add((int(k), int(p)))
        want = {}
        for k, strings in enumerate(shards):
            base = 0
            for s in strings:
                for i in range(len(s) - depth + 1):
                    want.setdefault(s[i:i + depth], set()).add((k, base + i))
                base += len(s) + 1
        assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_missing_and_repeated_ids(spark):
    rng = random.Random(0)
    text = "".join(rng.choice("abcdefgh") for _ in range(150))
    rows = [(1, text), (1, text), (None, text), (2, "short")]
    got = substrings.without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("1", 150), ("1", 150), ("2", 0), ("None", 0)]
    assert substrings.without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_windows_that_follow_one_another_are_one_run():
    windows = pd.DataFrame({"doc": [2, 1, 1, 1, 1, 1], "start": [8, 7, 5, 6, 6, 9]})
    assert substrings.in_runs(windows).values.tolist() == [[1, 5, 3], [1, 9, 1], [2, 8, 1]]
    assert not len(substrings.in_runs(windows[:0]))


def test_a_long_repeat_with_new_edges_takes_few_rows():
    rng = random.Random(1)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(400))
    strings = pd.DataFrame([(0, doc, 0, 1, False, f"{doc}{passage}{doc}".encode()) for doc in range(3)],
                           columns=["key", "doc", "start", "behind", "is_part", "string"])
    assert [list(r) for r in substrings.in_runs(substrings.later_windows(strings)).values] == [[1, 1, 301], [2, 1, 301]]
