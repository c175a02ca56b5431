"""Approximate nearest neighbour search using a forest of random-projection trees.

The trees are built on a bounded sample, and every row is then assigned to one leaf per tree. A
query searches all trees best-first through one priority queue, which always expands the branch
with the smallest accumulated squared margin. Candidates from the visited leaves are reranked by
exact distance.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, row_number, xxhash64

from viewledger.llm.storage import broadcast_if_small, materialise
from viewledger.llm.vectors import (
    Space,
    to_cell_lists,
    iter_chunks,
    join_by_cell,
    to_matrix,
    sample,
    iter_tiles,
)

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PILOT_QUERIES = 128
_TRAVERSALS_PER_TASK = 8192
_SPLIT_ATTEMPTS = 3
_SPLIT_SAMPLE_SIZE = 256
_SPLIT_STEPS = 3
_EXACT_PAIRS = 2048
# Well above the relative rounding error of a distance computed from a matrix product.
_DOT_PRODUCT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Forest:
    """A forest of random-projection trees.

    Split i routes x to ``children[i][x @ normals[i] > offsets[i]]``. Node ``~j`` is leaf j.
    """

    roots: list[int]
    normals: np.ndarray
    offsets: np.ndarray
    children: list[list[int]]
    n_leaves: int

    @classmethod
    def grow(cls, points: np.ndarray, trees: int, min_leaf: int, seed: int) -> "Forest":
        """Recursively split ``points`` on random directions, with at least ``min_leaf`` per side."""
        rng = np.random.default_rng(seed)
        normals, offsets, children, n_leaves = [], [], [], 0

        def build_subtree(subset: np.ndarray) -> int:
            nonlocal n_leaves
            split = _find_split_hyperplane(subset, min_leaf, rng)
            if split is None:
                n_leaves += 1
                return -n_leaves
            normal, offset = split
            node, is_above = len(children), subset @ normal > offset
            normals.append(normal)
            offsets.append(offset)
            children.append([])
            children[node] += build_subtree(subset[~is_above]), build_subtree(
                subset[is_above]
            )
            return node

        roots = [build_subtree(points) for _ in range(trees)]
        normal_matrix = np.reshape(normals, (-1, points.shape[1]))
        return cls(roots, normal_matrix, np.array(offsets), children, n_leaves)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf in each tree."""
        children = np.array(self.children, np.int64)
        nodes = np.repeat(np.array(self.roots)[:, None], len(points), axis=1)
        for tree_nodes in nodes:
            while len(rows := np.flatnonzero(tree_nodes >= 0)):
                split = tree_nodes[rows]
                projection = np.einsum("ij,ij->i", points[rows], self.normals[split])
                tree_nodes[rows] = children[
                    split, (projection > self.offsets[split]).astype(int)
                ]
        return ~nodes.T

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees, ordered by total squared margin of the splits crossed."""
        margins = (self.normals @ query - self.offsets).tolist()
        queue = sorted((0.0, root) for root in self.roots)
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = margins[node]
                children = self.children[node]
                heapq.heappush(queue, (cost + margin * margin, children[margin <= 0]))
                node = children[margin > 0]
            yield ~node

    def turns(self, queries: np.ndarray) -> np.ndarray:
        """Return the zero-based rank of every leaf in each query's search order."""
        return np.argsort([list(self.search(query)) for query in queries]).astype(
            np.int32
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.98,
    trees: int = 4,
    sample_rows: int = 16_384,
    block_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row matching ``is_query``.

    Returns ``query_id``, ``rank`` (from 1, ties broken by the smaller id), ``vec_id`` and
    ``score``, the exact Euclidean distance in double precision. If there are fewer than ``k`` other
    rows, all of them are returned.

    The forest is built on at most ``sample_rows`` rows. Up to 128 pilot queries are also run by
    brute force over all rows to calibrate how many leaves a query must search to reach ``recall``.

    Rows are excluded if their id is null, or if their vector is null, zero, contains a null or
    non-finite component or does not have the most common dimension. Rows that share an id are
    treated as one item, using their minimum distance. Other columns are ignored. Empty input gives
    an empty result.
    """
    vectors = vectors.filter(col("vec_id").isNotNull())
    space = Space.of(vectors)
    valid_vectors = vectors.filter(space.takes_part())
    columns = col("vec_id").cast("long").alias("vec_id"), "embedding"
    queries = materialise(
        valid_vectors.filter(is_query).select(*columns).distinct(), "queries"
    )
    if not (n_queries := queries.count()):
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    # Among duplicates of a vector, only the k + 1 smallest ids can appear in any query's top k.
    candidates = _limit_duplicates(valid_vectors.select(*columns), k + 1)
    sampled = sample(candidates, candidates.count(), sample_rows)
    unique_idx = np.sort(np.unique(sampled["vec_id"].to_numpy(), return_index=True)[1])
    forest = Forest.grow(
        to_matrix(sampled["embedding"])[unique_idx], trees, k + 1, seed
    )

    @arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return to_cell_lists(forest.leaves_of(to_matrix(embeddings)))

    row_hash = xxhash64("vec_id", "embedding")
    indexed = candidates.withColumns(
        {"spread": row_hash, "cell": assign_leaves("embedding")}
    )
    indexed = materialise(indexed, "forest")
    leaf_budget = _calibrate_leaf_count(
        forest, indexed, sample(queries, n_queries, _PILOT_QUERIES), k, recall
    )

    @arrow_udf("array<int>")
    def search_leaves(embeddings: pa.Array) -> pa.Array:
        traversals = (
            islice(forest.search(query), leaf_budget) for query in to_matrix(embeddings)
        )
        return to_cell_lists(
            np.stack([np.fromiter(leaves, np.int32) for leaves in traversals])
        )

    # Traversal is expensive relative to row size, so size partitions by query count, not bytes.
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    repartitioned = queries.repartition(
        max(parallelism, n_queries // _TRAVERSALS_PER_TASK)
    )
    query_leaves = repartitioned.withColumns(
        {"spread": row_hash, "cells": search_leaves("embedding")}
    )
    scored = join_by_cell(
        indexed.withColumn("cell", explode("cell")),
        materialise(query_leaves, "walks"),
        forest.n_leaves,
        block_rows or space.block_rows(),
        lambda index_block, query_block: _rerank_block(index_block, query_block, k),
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        scored.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _limit_duplicates(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per vector. Only vectors over the limit are shuffled."""
    df = df.withColumn("digest", xxhash64("embedding"))
    hot_keys = materialise(
        df.groupBy("digest").count().filter(col("count") > max_copies), "copied"
    )
    hot_keys = broadcast_if_small(hot_keys, lit(32))
    copy_rank = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ranked = (
        df.join(hot_keys, "digest", "left_semi")
        .distinct()
        .withColumn("copy", copy_rank)
    )
    capped = materialise(
        ranked.filter(col("copy") <= max_copies).drop("copy"), "first-copies"
    )
    return df.join(hot_keys, "digest", "left_anti").unionByName(capped).drop("digest")


def _calibrate_leaf_count(
    forest: Forest, indexed: DataFrame, pilots: pa.Table, k: int, recall: float
) -> int:
    """Return how many leaves the pilots must search to reach ``recall`` on their true top ``k``."""
    queries = to_matrix(pilots["embedding"])
    query_ids = pilots["vec_id"].to_numpy()
    leaf_ranks = forest.turns(queries)

    def find_batch_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["embedding"])
            leaves = to_matrix(batch["cell"], np.int32)
            # Squared distance minus the query's squared norm, which does not affect the ranking.
            costs = np.square(points).sum(axis=1) - 2 * queries @ points.T
            costs[query_ids[:, None] == batch["vec_id"].to_numpy()] = np.inf
            top_idx = np.argpartition(costs, min(k, len(points)) - 1)[:, :k]
            pilot = np.repeat(np.arange(len(queries)), top_idx.shape[1])
            row = top_idx.ravel()
            leaf_rank = leaf_ranks[pilot[:, None], leaves[row]].min(axis=1)
            yield pa.record_batch(
                {"pilot": pilot, "cost": costs[pilot, row], "turn": leaf_rank}
            )

    rank = row_number().over(Window.partitionBy("pilot").orderBy("cost", "turn"))
    top_k = indexed.mapInArrow(find_batch_top_k, "pilot long, cost double, turn int")
    top_k = (
        top_k.filter(col("cost") < np.inf)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    hit_ranks = top_k.toArrow()["turn"].to_numpy()
    leaf_count = (
        np.quantile(hit_ranks, recall, method="higher") + 1 if len(hit_ranks) else 0
    )
    return max(int(leaf_count), len(forest.roots))


def _find_split_hyperplane(
    points: np.ndarray, min_leaf: int, rng: np.random.Generator
) -> tuple[np.ndarray, float] | None:
    """Return a unit normal and the separating offset nearest the median, or None if none is found.

    The normal starts as the difference of two random points and is iteratively refined towards the
    difference between the means of the two halves.
    """
    n = len(points)
    for _ in range(_SPLIT_ATTEMPTS if n >= 2 * min_leaf else 0):
        sampled = points[rng.choice(n, min(n, _SPLIT_SAMPLE_SIZE), replace=False)]
        sampled = sampled - sampled.mean(axis=0)
        normal = sampled[0] - sampled[1]
        for _ in range(_SPLIT_STEPS):
            normal = np.sign(sampled @ normal) @ sampled
        if not normal.any():
            normal = rng.standard_normal(len(normal))
        normal /= np.linalg.norm(normal)
        projections = np.sort(points @ normal)[min_leaf - 1 : n - min_leaf + 1]
        gaps = np.flatnonzero(np.diff(projections) > 1e-9 * np.abs(projections).max())
        if len(gaps):
            gap = gaps[np.abs(gaps + 1 - len(projections) / 2).argmin()]
            return normal, projections[gap : gap + 2].mean()
    return None


def _euclidean_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    diffs = points - query
    return np.sqrt(np.square(diffs, out=diffs).sum(axis=1))


def _rerank_block(index_block: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest ids among the rows of its leaves in one block.

    A matrix product gives a lower bound on the distances within a leaf. Exact distances are
    computed only for pairs that could improve on the query's current k-th best.
    """
    points = to_matrix(index_block["embedding"])
    queries = to_matrix(query_block["embedding"])
    ids = index_block["vec_id"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    sq_norms, query_sq_norms = (
        np.square(matrix).sum(axis=1) for matrix in (points, queries)
    )
    top_scores = np.full((len(queries), k), np.inf)
    top_ids = np.zeros((len(queries), k), np.int64)
    for q, m in iter_tiles(index_block["cell"].to_numpy(), query_block["cells"]):
        sq_norm_sums = (query_sq_norms[q, None] + sq_norms[m]) * (
            1 - _DOT_PRODUCT_TOLERANCE
        )
        is_candidate = sq_norm_sums - 2 * queries[q] @ points[m].T <= np.square(
            top_scores[q, -1:]
        )
        is_candidate &= query_ids[q, None] != ids[m]
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        q, m, is_candidate = (
            q[row_mask],
            m[column_mask],
            is_candidate[np.ix_(row_mask, column_mask)],
        )
        scores = np.full(is_candidate.shape, np.inf)
        for row, column in (
            pairs.T for pairs in iter_chunks(np.argwhere(is_candidate), _EXACT_PAIRS)
        ):
            scores[row, column] = _euclidean_distances(
                points[m[column]], queries[q[row]]
            )
        merged_ids = np.hstack([top_ids[q], np.broadcast_to(ids[m], scores.shape)])
        top_scores[q], top_ids[q] = _select_top_k(
            np.hstack([top_scores[q], scores]), merged_ids, k
        )
    row, rank = np.nonzero(np.isfinite(top_scores))
    return pa.table(
        {
            "query_id": query_ids[row],
            "vec_id": top_ids[row, rank],
            "score": top_scores[row, rank],
        }
    )


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` best scores and ids, deduplicating ids found by several trees."""
    row_idx = np.arange(len(scores))[:, None]
    id_order = np.lexsort((scores, ids))
    scores = scores[row_idx, id_order]
    ids = ids[row_idx, id_order]
    scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
    top_idx = np.argsort(scores, kind="stable")[:, :k]
    return scores[row_idx, top_idx], ids[row_idx, top_idx]
