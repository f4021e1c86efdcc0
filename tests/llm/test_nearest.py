import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from armfold.llm import nearest


def slow_search(rows, is_query, k=10):
    """Every query against every vector, with Python's integers."""
    whole = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q in {i for i, _ in whole if is_query(i)}:
        own = min(v for i, v in whole if i == q)
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in whole if i != q and len(v) == len(own))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("leaf_rows", [2, 256])
def test_search_matches_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(nearest, "LEAF_ROWS", leaf_rows)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(700)]
    rows += [(i, [0.5, -0.25, 0.0, 1.0, 0.0, 0.0]) for i in range(700, 1000)]      # a large group of ties
    rows += [(1000, None), (1100, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1200, [math.nan] * 6), (1300, [math.inf] * 6),
             (1400, [0.25]), (1401, [0.5]), (1500, []), (None, [1.0] * 6), (3, rows[3][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    got = nearest.highest_inner_products(vectors.repartition(5), F.col("vec_id") % 50 == 0).collect()
    assert {tuple(r) for r in got} == slow_search(rows, lambda i: i % 50 == 0)
    assert nearest.highest_inner_products(vectors.where("false"), F.lit(True)).count() == 0


def test_groups_and_chains_give_the_same(spark, monkeypatch, sf01):
    vectors = spark.read.parquet(os.path.join(sf01, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    expected = slow_search(rows, lambda i: i % 20 == 0)
    monkeypatch.setattr(nearest, "QUERIES_PER_GROUP", 7)
    monkeypatch.setattr(nearest, "VECTORS_PER_CHAIN", 20)
    assert {tuple(r) for r in nearest.highest_inner_products(vectors, F.col("vec_id") % 20 == 0).collect()} == expected


def test_large_components_are_exact():
    rng = random.Random(1)
    vectors = np.array([[float(rng.randrange(1 << 40)) for _ in range(3)] for _ in range(50)])
    best = nearest.Best(-1, 5)
    nearest.search_shard(np.arange(50), vectors, vectors[:1], [best])
    exact = sorted((-sum(int(a) * int(b) for a, b in zip(vectors[0], v)), i) for i, v in enumerate(vectors))[:5]
    assert [(-s, i) for s, i in zip(best.scores, best.ids)] == exact


def test_bounds_hold_and_spare_visits():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 16)) * 1000
    vectors = np.floor(centres[rng.integers(0, 8, 4000)] + rng.normal(size=(4000, 16)) * 50)
    tree = nearest.KdTree(np.arange(4000), vectors)
    bounds = tree.bounds(vectors[:20])
    for node, (start, stop) in enumerate(tree.rows):
        assert (vectors[:20] @ tree.vectors[start:stop].T).max(axis=1).__le__(bounds[:, node]).all()
    visited = []
    best = nearest.Best(0, 10)
    take = best.take
    best.take = lambda ids, scores: (visited.append(len(ids)), take(ids, scores))
    best.search(tree, vectors[0], bounds[0])
    assert sum(visited) < 2000
