import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from armfold.llm import simhash
from armfold.llm.components import connected_components


def slow_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c
                                for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab cd EF gé hi jk lm".split()) for _ in range(rng.randint(0, 5))) for _ in range(60)]
    base = " ".join(f"w{i}" for i in range(300))
    texts += [base, base.replace("w7 ", "x "), base + " end", base.upper(), None, "", " ", "a\tb\nc"]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_components(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in rows}
    roots = slow_roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}


def test_index_finds_every_close_pair(spark):
    rng = random.Random(9)
    codes = set()
    for _ in range(40):
        code = rng.getrandbits(64)
        for _ in range(12):
            codes.add(code)
            code ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
    codes |= {(1 << a) | (1 << b) for a in range(12) for b in range(12)} | {0, (1 << 64) - 1}
    signed = np.array(sorted(codes), dtype=np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(c,) for c in signed], "fingerprint long")
    got = {r.node: r.root for r in connected_components(simhash.close_links(frame)).collect()}
    roots = slow_roots(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {c: r for c, r in roots.items() if sizes[r] > 1}


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (2, "A b c d"), (7, "other words here"), (None, "other words here"),
            (9, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("extra", F.lit(1))
    kept = simhash.one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_components(docs).count() == 0
    assert simhash.one_per_component(docs).count() == 0
