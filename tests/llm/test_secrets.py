import hashlib
import random
import re

from pyspark.sql import functions as F

from armfold.llm import secrets

ASSIGN = re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def slow_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(found)]


def test_spans_match_a_plain_scan(spark):
    # All credentials here are made up for the test.
    rng = random.Random(2)
    parts = ["password=", "Token : '", "secret", "api_key\": \"", "APIKEY=", "AKIA", "ABCDEFGH1234", "deadbeef" * 4, "abc12345xyz",
             "=", " ", "\n", "é", "🙂", ": ", "x", "0123456789abcdef0123456789abcdef0", "secret: token: abcdefghij"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(300)] + [None, "", "password=hunter2hunter2"]
    docs = spark.createDataFrame([(i, t, f"s{i % 5}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in secrets.secrets_by_document(docs.withColumn("row", F.lit("clash"))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        spans = slow_spans(text or "")
        assert [s for s in rows[i].spans.split(",") if s and not s.startswith("bare")] == spans, text
        assert rows[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [
            sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]


def test_copied_values_are_examples_and_owned_ones_live(spark):
    # The credentials are made up for the test.
    shared, own, filler = "password=Exampl3Value9", "token=Zk93jdLq02mN", "secret=xxxxxxxxxx"
    rows = [(i, shared, f"s{i % 4}") for i in range(8)] + [(20 + i, own, "s1") for i in range(6)] + [(30, filler, None)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    status = {(r.repository, r.status, r.n_owners, r.n_repositories) for r in found}
    assert status == ({(i, "example", 4, 8) for i in range(8)} | {(20 + i, "live", 1, 6) for i in range(6)}
                      | {(30, "placeholder", 1, 1)})


def test_live_values_are_found_without_their_keyword(spark):
    # The credentials are made up for the test.
    own, shared = "Zk93jdLq02mN", "Exampl3Value9"
    rows = [(1, f"token={own}", "s1"), (2, f"see {own}. Or ({own}), not x{own} é", "s1"), (3, f'"token": "{own}" {own}', "s1"),
            (4, shared, "s2"), (5, "build 12345678 of 2024-01-01", "s1")] + [(10 + i, f"password={shared}", f"s{i}") for i in range(4)]
    got = {r.doc_id: r for r in secrets.secrets_by_document(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[2].spans == "bare:4:16,bare:22:34" and (got[2].n_assign, got[2].n_live) == (0, 2)
    assert got[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[3].spans == "assign:1:22,bare:24:36"
    assert got[4].spans == got[5].spans == ""


def test_empty_table(spark):
    assert secrets.secrets_by_document(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
