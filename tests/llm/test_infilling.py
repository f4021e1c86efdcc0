import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from armfold.llm import infilling

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def slow_example(doc_id, text):
    """The same choices with strings joined anew instead of blocks turned in place."""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return text, "plain", len(tokens), None, None
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    p, m, s = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if h[3] % 100 < 80:
        return f"<S>{s}<P>{p}<M>{m}", "spm", len(tokens), len(p), len(m)
    return f"<P>{p}<S>{s}<M>{m}", "psm", len(tokens), len(p), len(m)


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10_000), st.text(st.sampled_from(" \t\nab<>PSMé☕  "), max_size=40))
def test_examples_match_joined_strings_and_are_undone(doc_id, text):
    made = infilling.infilling_example(text, str(doc_id), infilling.Recipe())
    assert made == slow_example(doc_id, text)
    assert infilling.restored(made[0].encode(), made[1]).decode() == text


def test_markers_next_to_look_alikes():
    for text in ("a <", "P> b", "<P >", "S><", "M>M>", "<<<"):
        data = text.encode()
        for form in (infilling.PSM, infilling.SPM):
            for cut in range(len(data) + 1):
                for second in range(cut, len(data) + 1):
                    assert infilling.restored(infilling.rearranged(data, cut, second, form), form) == data


def test_odd_rows(spark):
    texts = [None, "", "  ", "one", "has <M> inside", "word é " * 200_000, "a b c", "a b c"]
    ids = [1, 2, 3, 4, 5, 6, None, None]
    docs = spark.createDataFrame(list(zip(ids, texts, ["x"] * 8)), "doc_id long, text string, restored string")
    rows = infilling.with_restored(infilling.with_infilling(docs)).collect()
    assert len(rows) == 8
    for r in rows:
        assert r.restored == (r.text or "")
        assert tuple(r.infilling) == slow_example("" if r.doc_id is None else r.doc_id, r.text or "")
    assert infilling.with_infilling(docs.where("false")).count() == 0


def test_settings_change_the_shares(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'some words to cut in three' AS text")
    forms = [r.infilling.form for r in infilling.with_infilling(docs, infilling.Recipe(7, 100, 0)).collect()]
    assert set(forms) == {"psm"}
    forms = [r.infilling.form for r in infilling.with_infilling(docs).collect()]
    assert 120 < sum(f != "plain" for f in forms) < 280
