"""Exact search for the vectors with the highest inner products, by KD-trees over shards.

Vectors are dealt over *chains*.  The task of a chain holds a group of queries and reads its
vectors shard by shard.  Each shard becomes a KD-tree: median splits along the widest side,
with a tight box around every node.  No vector in a box scores higher than the corner that
suits the query best, so a query visits nodes from the best bound down and stops at the first
below its kth score.  That score is carried on to the chain's next shards, which therefore
need ever fewer visits.  The best of all chains are merged at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armfold.llm.common import read_table, stored

LEAF_ROWS = 256
QUERIES_AT_ONCE = 1024
QUERIES_PER_GROUP = 1 << 16
VECTORS_PER_CHAIN = 1 << 20
LEAST_CHAINS = 16
SCALE = 1024
LONG_LIMITS = (-(1 << 63), (1 << 63) - 1)


class KdTree:
    """A tree over the rows of a matrix: ``low`` and ``high`` corners, row range and children by node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.rows: list[tuple[int, int]] = []
        self.children: dict[int, tuple[int, int]] = {}
        low, high = [], []
        waiting = [(0, len(ids), None)]
        while waiting:
            start, stop, parent = waiting.pop()
            node = len(self.rows)
            if parent is not None:
                self.children[parent] = (*self.children.get(parent, ()), node)
            own = vectors[order[start:stop]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            self.rows.append((start, stop))
            sides = high[-1] - low[-1]
            if stop - start > LEAF_ROWS and (sides > 0).any():
                half = (stop - start) // 2
                halves = np.argpartition(own[:, np.argmax(sides)], half)
                order[start:stop] = order[start:stop][halves]
                waiting += [(start + half, stop, node), (start, start + half, node)]
        self.low, self.high = np.array(low), np.array(high)
        self.ids, self.vectors = ids[order], vectors[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each node could hold for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


class Best:
    """The k highest scores met so far by one query, ties to the smaller id."""

    def __init__(self, query_id: int, k: int):
        self.query_id, self.k = query_id, k
        self.ids, self.scores = np.zeros(0, dtype=np.int64), np.zeros(0)

    @property
    def limit(self) -> float:
        """The kth score: what lies below it can't be among the results."""
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def take(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= self.limit) & (ids != self.query_id)
        if good.any():
            ids, scores = np.r_[self.ids, ids[good]], np.r_[self.scores, scores[good]]
            first = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[first], scores[first]

    def search(self, tree: KdTree, query: np.ndarray, bounds: np.ndarray) -> None:
        """Visit the tree's nodes from the best bound down, as far as the kth score allows."""
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < self.limit:
                return
            if node in tree.children:
                for child in tree.children[node]:
                    if bounds[child] >= self.limit:
                        heapq.heappush(waiting, (-bounds[child], child))
            else:
                start, stop = tree.rows[node]
                self.take(tree.ids[start:stop], tree.vectors[start:stop] @ query)


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """floor(1024 * component) of vectors of one length, as doubles that hold whole numbers."""
    return np.floor(SCALE * np.array(vectors.tolist(), dtype=np.float64).reshape(len(vectors), -1))


def search_shard(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, best: list[Best]) -> None:
    """Improve the results of all queries by one shard's vectors."""
    if vectors.shape[1] and np.abs(vectors).max() * np.abs(queries).max() * vectors.shape[1] >= 2 ** 53:
        # Doubles would round such products; Python's integers don't.
        vectors, queries = (np.frompyfunc(int, 1, 1)(m) for m in (vectors, queries))
    tree = KdTree(ids, vectors)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = queries[start:start + QUERIES_AT_ONCE]
        for results, query, bounds in zip(best[start:start + QUERIES_AT_ONCE], part, tree.bounds(part)):
            results.search(tree, query, bounds)


def complete(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x * SCALE) < float("inf"), F.lit(False))), F.lit(False))


def highest_inner_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k best partners of each query among all other vectors: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among its rows.
    Components count as floor(1024 * x), scores are integers (held within 64 bits), and ties go to
    the smaller vec_id.  Left out are vectors that are null or hold a null or non-finite
    component, and rows without a vec_id.  Vectors meet only those of their own length.  Repeated
    rows are results of their own, but a query's own copies are not among its partners; a vec_id
    with several query rows asks once, with the smallest of its vectors.  A query without
    partners gives no row.
    """
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & complete(F.col("embedding")))
                  .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks")), "vectors")
    asked = rows.where("asks").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_vectors, n_queries = rows.count(), asked.count()
    chains = max(LEAST_CHAINS, -(-n_vectors // VECTORS_PER_CHAIN))
    groups = max(1, -(-n_queries // QUERIES_PER_GROUP))
    every_chain, every_group = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (chains, groups))
    held = asked.select(every_chain.alias("chain"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"),
                        F.lit(0).alias("turn"), "vec_id", "embedding")
    read = rows.select(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(chains)).cast("int").alias("chain"), every_group.alias("group"),
                       F.lit(1).alias("turn"), "vec_id", "embedding")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, queries = None, {}
        for batch in batches:
            for own, part in batch.groupby(["chain", "group"], sort=False):
                if own != key:
                    yield results_of(queries)
                    key, queries = own, {}
                lengths = part["embedding"].map(len)
                for (turn, length), same in part.groupby(["turn", lengths]):
                    ids, numbers = same["vec_id"].to_numpy(dtype=np.int64), whole_numbers(same["embedding"])
                    if turn == 0:
                        matrix, best = queries.get(length, (np.zeros((0, length)), []))
                        queries[length] = np.r_[matrix, numbers], best + [Best(i, k) for i in ids]
                    elif length in queries:
                        search_shard(ids, numbers, *queries[length])
        yield results_of(queries)

    def results_of(queries: dict[int, tuple[np.ndarray, list[Best]]]) -> pd.DataFrame:
        found = [b for _, best in queries.values() for b in best if len(b.ids)]
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        scores = [min(max(int(s), LONG_LIMITS[0]), LONG_LIMITS[1]) for b in found for s in b.scores]
        return pd.DataFrame({"query_id": np.repeat([b.query_id for b in found], [len(b.ids) for b in found]),
                             "vec_id": np.concatenate([b.ids for b in found]), "score": np.array(scores, dtype=np.int64)})

    found = (held.unionByName(read).repartition(chains * groups, "chain", "group")
             .sortWithinPartitions("chain", "group", "turn").mapInPandas(search, "query_id long, vec_id long, score long"))
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def document_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector of the embeddings table."""
    return highest_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
