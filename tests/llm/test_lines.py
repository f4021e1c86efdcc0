import random

import pytest
from pyspark.sql import functions as F

from armfold.llm import lines


def slow_dedup(rows):
    """Drop both lines of each pair that a dictionary of all earlier pairs holds."""
    first, out = {}, {}
    for doc_id, text in sorted(rows):
        own = text.split("\n")
        solid = [line for line in own if line.strip()]
        gone = set()
        for i, pair in enumerate(zip(solid, solid[1:])):
            owner, at = first.setdefault(pair, (doc_id, i))
            if (owner, at) != (doc_id, i):
                gone |= {i, i + 1} - ({at, at + 1} if owner == doc_id else set())
        kept, passed = [], 0
        for line in own:
            passed += bool(line.strip())
            if max(passed - 1, 0) not in gone:
                kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


@pytest.mark.parametrize("digest_bytes", [lines.DIGEST_BYTES, 1])
def test_repeats_are_removed_but_for_the_first(spark, monkeypatch, digest_bytes):
    monkeypatch.setattr(lines, "DIGEST_BYTES", digest_bytes)
    rng = random.Random(8)
    pool = ["", " "] + [f"line {i} é" for i in range(25)]
    passage = "\n".join(f"shared passage line {i}" for i in range(12))
    rows = []
    for i in range(80):
        own = [rng.choice(pool) for _ in range(rng.randint(0, 12))]
        own[len(own) // 2:len(own) // 2] = [passage] * (i % 3 == 0)
        rows.append((i, "\n".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    result = lines.without_repeated_lines(docs)
    assert result.columns == ["doc_id", "text", "digest", "n_lines_removed"]
    got = {r.doc_id: r for r in result.collect()}
    want = slow_dedup(rows)
    assert {i: r.text for i, r in got.items()} == want
    assert all(r.n_lines_removed == rows[i][1].count("\n") - r.text.count("\n") for i, r in got.items() if r.text)
    assert sum("shared passage line 5" in r.text for r in got.values()) == 1


def test_boundaries_move_along_with_the_text():
    own = [f"line {i}" for i in range(400)]
    bounds = lines.chunk_bounds(own)
    assert [start for start, _ in bounds] == [0] + [end for _, end in bounds[:-1]] and bounds[-1][1] == 399
    assert 40 < len(bounds) < 160
    shifted = lines.chunk_bounds(own[:200] + ["inserted"] + own[200:])
    ends, shifted_ends = {end for _, end in bounds}, {end for _, end in shifted}
    assert {end for end in ends if end < 200} == {end for end in shifted_ends if end < 200}
    settled = 200 + lines.WINDOW_LINES
    assert {end + 1 for end in ends if end >= settled} == {end for end in shifted_ends if end > settled}
    assert lines.chunk_bounds([]) == lines.chunk_bounds(["one"]) == []
    assert max(end - start for start, end in lines.chunk_bounds(["same"] * 2000)) <= lines.MOST_PAIRS


def test_long_copies_are_found_as_chunks(spark):
    passage = [f"passage line {i}" for i in range(60)]
    rows = [(i, "\n".join([f"before {i}", *passage, f"after {i}"])) for i in range(20)]
    marks = lines.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), lines.digest).collect()
    found = {r.doc_id: [m for m in r.marks if not m.is_first] for r in marks}
    assert found[0] == []
    for i in range(1, 20):
        assert sum(m.n_pairs for m in found[i]) == 59
        assert sum(m.n_pairs for m in found[i] if m.n_pairs > 1) > 30


@pytest.mark.parametrize("n_lines", [2, 3, 5])
def test_short_passages_go_whatever_surrounds_them(spark, n_lines):
    passage = [f"passage line {i}" for i in range(n_lines)]
    rows = [(i, "\n".join([f"before {i}", *passage, f"after {i}"])) for i in range(30)]
    got = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {0: rows[0][1]} | {i: f"before {i}\nafter {i}" for i in range(1, 30)}


def test_copies_with_blank_lines_between_paragraphs_go_entirely(spark):
    copied = "\n\n".join(f"paragraph {i}" for i in range(20)) + "\n"
    rows = [(1, copied), (2, "\n" + copied), (3, f"own start\n\n{copied}\nown end")]
    got = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines_removed) for r in got} == {
        1: (copied, 0), 2: ("", 41), 3: ("own start\n\nown end", 40)}


def test_odd_rows(spark):
    text = "one\ntwo\nthree"
    rows = [(3, text), (3, text), (4, text), (None, None), (5, ""), (6, "single")]
    got = sorted((str(r.doc_id), r.text, r.n_lines_removed) for r in
                 lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [("3", text, 0), ("3", text, 0), ("4", "", 3), ("5", "", 0), ("6", "single", 0), ("None", None, 0)]
    assert lines.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
