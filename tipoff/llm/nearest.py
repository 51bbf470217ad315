"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one of its leaves. A query walks the tree
best bin first: a priority queue always opens the nearest node met so far, whatever its level. How many leaves a
query visits is calibrated: visits widen until sample queries find the wanted share of their true neighbours.

Vectors get one more coordinate that makes all lengths equal, so that the largest inner product is the smallest
distance and k-means groups what a query looks for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.llm.storage import kept, table

# Most vectors that the tree is fitted on and most queries that calibrate it.
SAMPLE_VECTORS, SAMPLE_QUERIES = 20_000, 200
BRANCHES, LEAF_ROWS = 8, 4000
TARGET_RECALL = 0.96
# Most rows of a leaf, and about as many queries, that one task compares at a time.
BLOCK_ROWS = 4096


def _k_means(x: np.ndarray, k: int, random: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    centres = x[random.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * x @ centres.T, 1)
        for j in range(k):
            if (nearest == j).any():
                centres[j] = x[nearest == j].mean(0)
    return centres, np.argmin((centres**2).sum(1) - 2 * x @ centres.T, 1)


@dataclass
class Tree:
    """Nodes as centres with child numbers; a negative child ``-n - 1`` is leaf ``n``."""

    length: float
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    visits: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, seed: int = 3) -> Tree:
        tree = cls(float(np.sqrt((sample**2).sum(1).max())) if len(sample) else 1.0)
        tree._split(tree.lifted(sample), depth, np.random.default_rng(seed))
        return tree

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Add the coordinate that fills every vector up to the greatest length."""
        rest = np.sqrt(np.maximum(self.length**2 - (x**2).sum(1), 0))
        return np.column_stack([x, rest])

    def _split(self, x: np.ndarray, depth: int, random: np.random.Generator) -> int:
        if depth == 0 or len(x) < 4 * BRANCHES:
            self.leaves += 1
            return -self.leaves
        centres, nearest = _k_means(x, BRANCHES, random)
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        self.children[node] = [self._split(x[nearest == j], depth - 1, random) for j in range(BRANCHES)]
        return node

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each vector is filed under."""
        at = np.zeros(len(x), np.int64) if self.centres else np.full(len(x), -1)
        x = self.lifted(x)
        while (at >= 0).any():
            for node in np.unique(at[at >= 0]):
                rows = np.flatnonzero(at == node)
                centres = self.centres[node]
                nearest = np.argmin((centres**2).sum(1) - 2 * x[rows] @ centres.T, 1)
                at[rows] = np.array(self.children[node])[nearest]
        return -at - 1

    def best_leaves(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves met when always opening the nearest node."""
        if not self.centres:
            return [0]
        found, queue = [], [(0.0, 0)]
        query = np.append(query, 0.0)
        while queue and len(found) < visits:
            node = heapq.heappop(queue)[1]
            if node < 0:
                found.append(-node - 1)
                continue
            apart = ((self.centres[node] - query) ** 2).sum(1).tolist()
            for distance, child in zip(apart, self.children[node]):
                heapq.heappush(queue, (distance, child))
        return found

    def calibrate(self, sample: np.ndarray, k: int, recall: float) -> None:
        """Widen the visits until sample queries find ``recall`` of their ``k`` nearest sample vectors."""
        leaf = self.leaf_of(sample)
        needed = []
        for i in range(min(SAMPLE_QUERIES, len(sample))):
            scores = sample @ sample[i]
            scores[i] = -np.inf
            place = {n: p for p, n in enumerate(self.best_leaves(sample[i], self.leaves))}
            needed += [place[int(leaf[j])] + 1 for j in np.argsort(-scores)[: min(k, len(sample) - 1)]]
        self.visits = int(np.quantile(needed, recall, method="higher")) if needed else self.leaves


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``(id, vector)`` with finite, not all zero vectors."""
    finite = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return (vectors.filter(F.col(id_col).isNotNull() & finite & F.exists(vector_col, lambda v: v != 0))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _filed(tree: Tree):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("leaf", pa.array(tree.leaf_of(_matrix(batch.column("vector"))), pa.int64()))
    return file


def _routed(tree: Tree):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = [tree.best_leaves(q, tree.visits) for q in _matrix(batch.column("vector"))]
                yield batch.append_column("leaf", pa.array(leaves, pa.list_(pa.int64())))
    return route


def _compare(k: int):
    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` best rows of one block for each query of one block."""
        found = []
        if len(rows) and len(queries):
            ids, x = rows["id"].to_numpy(), np.stack(rows["vector"])
            for at in range(0, len(queries), 256):
                part = queries.iloc[at : at + 256]
                q = np.stack(part["vector"])
                rough = q @ x.T
                rough[ids[None] == part["id"].to_numpy()[:, None]] = -np.inf
                least = np.partition(rough, -min(k, len(ids)), 1)[:, -min(k, len(ids))]
                slack = 1e-9 * (1 + np.abs(least))
                for i, query_id in enumerate(part["id"]):
                    near = np.flatnonzero((rough[i] >= least[i] - slack[i]) & (rough[i] > -np.inf))
                    # Sums of products in one fixed order, so that equal vectors have equal scores.
                    score = np.einsum("ij,j->i", x[near], q[i])
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return compare


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", recall: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, but for the query's own row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go by the smaller id. Scores are exact,
    in double precision; which vectors are compared depends on the leaves visited. All vectors are indexed; the tree
    is fitted on at most 20,000. A leaf with many rows, such as copies of one vector, is dealt to several tasks.

    Null, zero and non-finite vectors take no part, nor do vectors of another length than most of the sample.
    Rows repeated under one id are candidates of their own. Other columns are ignored.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    sample = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).collect()]
    sizes = [len(v) for v in sample]
    size = max(set(sizes), key=sizes.count) if sizes else 1
    rows, asked = (t.filter(F.size("vector") == size) for t in (rows, asked))
    sample = np.array([v for v in sample if len(v) == size]).reshape(-1, size)
    n_rows, n_queries = rows.count(), asked.count()
    depth = 2
    while BRANCHES**depth * LEAF_ROWS < n_rows:
        depth += 1
    tree = Tree.fit(sample, depth)
    tree.calibrate(sample, k, recall)

    filed = kept(rows.mapInArrow(_filed(tree), "id long, vector array<double>, leaf long"), "filed")
    blocks = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    shares = max(1, -(-n_queries // (4 * BLOCK_ROWS)))
    # Every block of a leaf meets every share of the queries that visit the leaf exactly once.
    left = (filed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
            .select("leaf", "block", "share", "id", "vector"))
    right = (asked.mapInArrow(_routed(tree), "id long, vector array<double>, leaf array<long>")
             .withColumn("leaf", F.explode("leaf")).join(blocks, "leaf")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int"))
             .select("leaf", "block", "share", "id", "vector"))
    keys = ("leaf", "block", "share")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda a, b: _compare(k)(a, b), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among the whole ``embeddings`` table."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
