import hashlib
import random

import pytest

from armfold.llm import phrases


@pytest.mark.parametrize("n", [1, 2, 90])
def test_edits_follow_document_order(spark, n):
    rng = random.Random(n)
    texts = ["".join(rng.choice("abcd é🙂") for _ in range(rng.choice([0, 1, 3, 400]))) for _ in range(n)]
    texts[n // 2] = None
    ids = rng.sample(range(-50, 1000), n)
    got = phrases.compare_with_edits(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()
    order = sorted(zip(ids, texts))
    assert len(got) == n
    rows = {r.doc_id: r for r in got}
    for k, (doc_id, text) in enumerate(order):
        text, after = text or "", order[(k + 1) % n][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        own, next_own = phrases.text_signature(text), phrases.text_signature(after)
        row = rows[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == phrases.written(own)
        assert row.edited_fingerprint == phrases.written(phrases.text_signature(edited))
        assert row.near_edited == phrases.likeness(own, phrases.text_signature(edited))
        assert row.near_next == phrases.likeness(own, next_own)


def test_likeness_is_close_to_that_of_the_phrase_sets():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    first = " ".join(rng.choice(words) for _ in range(1500))
    second = first[:5000] + " ".join(rng.choice(words) for _ in range(700))
    sets = []
    for text in (first, second):
        found = set()
        phrases.parse(text, found)
        sets.append(found)
    true = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert abs(phrases.likeness(*map(phrases.signature, sets)) - true) < 0.2


def test_missing_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "x y"), (None, "zz"), (3, "same"), (3, "same"), (5, "")]
    assert phrases.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).count() == 5
    assert phrases.compare_with_edits(spark.createDataFrame([(None, "ab")], "doc_id long, text string")).count() == 1
    assert phrases.compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    prints = phrases.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert prints[2].fingerprint == prints[3].fingerprint
