"""Tests that compare the two vector indexes with brute-force search."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_rows_equal
from tests.llm.samples import reference_component_labels, make_vectors_df
from viewledger.llm import queries
from viewledger.llm.multi_index import MultiIndex, find_embedding_duplicates
from viewledger.llm.neighbours import Forest, find_nearest_neighbours
from viewledger.llm.vectors import iter_chunks

NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [NAN, 1.0],
    [1.0, -INFINITY],
    [1.0, 0.0, 0.0],
]


def make_clustered_points(
    n_points: int, n_clusters: int, noise_std: float
) -> np.ndarray:
    """Generate points around random centres. A third are exact or near duplicates of one point."""
    rng = np.random.default_rng(n_points)
    centres = rng.standard_normal((n_clusters, 16))
    points = centres[rng.integers(n_clusters, size=n_points)]
    points += noise_std * rng.standard_normal(points.shape)
    points[::6] = centres[0]
    points[3::6] = centres[0] + 0.01 * rng.standard_normal(points[3::6].shape)
    return points.astype(np.float32).astype(np.float64)


def validate_and_compute_recall(rows, points: np.ndarray, query_ids: range) -> float:
    """Validate ranks and scores, and return recall@10 against the exact nearest neighbours."""
    hits = 0
    assert len(rows) == 10 * len(query_ids)
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = sorted(
            (row.rank, row.score, row.vec_id)
            for row in rows
            if row.query_id == query_id
        )
        ranks, scores, ids = map(list, zip(*neighbours))
        assert ranks == list(range(1, 11)) and neighbours == sorted(
            neighbours, key=lambda row: row[1:]
        )
        assert scores == pytest.approx(distances[ids], rel=1e-14)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / len(rows)


def test_forest_search_visits_query_leaves_first_and_prunes_clustered_data():
    points = make_clustered_points(3000, 60, 0.2)[1::3]
    forest = Forest.grow(points, trees=4, min_leaf=11, seed=0)
    visit_order = list(forest.search(points[5]))
    assert sorted(visit_order) == list(range(forest.n_leaves))
    assert set(visit_order[:4]) == set(forest.leaves_of(points)[5])
    leaves = forest.leaves_of(points)
    probes_needed = []
    for query, leaf_ranks in zip(points, forest.turns(points[:128])):
        nearest = np.argsort(np.linalg.norm(points - query, axis=1))[1:11]
        probes_needed.extend(leaf_ranks[leaves[nearest]].min(axis=1) + 1)
    assert np.quantile(probes_needed, 0.95, method="higher") < forest.n_leaves / 10


def test_finds_neighbours_across_blocks_and_among_duplicates(spark):
    points = make_clustered_points(1500, 20, 0.5)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    is_query = col("vec_id") % 5 == 0
    neighbours = find_nearest_neighbours(
        vectors_df, is_query, sample_rows=500, block_rows=100
    ).collect()
    assert validate_and_compute_recall(neighbours, points, range(0, 1500, 5)) >= 0.95


def test_out_of_distribution_queries_meet_recall_target(spark):
    points = make_clustered_points(3000, 40, 0.1)
    points[::50] = 3 * np.random.default_rng(0).standard_normal((60, 16), np.float32)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    is_query = col("vec_id") % 50 == 0
    neighbours = find_nearest_neighbours(vectors_df, is_query, recall=0.95).collect()
    assert validate_and_compute_recall(neighbours, points, range(0, 3000, 50)) >= 0.95


def test_neighbour_search_handles_edge_case_rows(spark):
    valid_rows = [(0, [1.0, 0.0])] * 2 + [
        (5, [1.0, 0.0]),
        (3, [1.0, 4.0]),
        (2, [1.0, -4.0]),
    ]
    rows = [
        *valid_rows,
        (3, [9.0, 9.0]),
        (None, [1.0, 0.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    neighbours_df = find_nearest_neighbours(
        make_vectors_df(spark, rows), (col("vec_id") == 0) | (col("vec_id") > 9)
    )
    assert_rows_equal(neighbours_df, [(0, 1, 5, 0.0), (0, 2, 2, 4.0), (0, 3, 3, 4.0)])


def test_nearest_neighbours_query_meets_recall_target(spark, large_data_dir):
    embeddings_df = queries.read_table(spark, large_data_dir, "embeddings").orderBy(
        "vec_id"
    )
    points = np.array([row.embedding for row in embeddings_df.collect()])
    neighbours = queries.nearest_neighbours(spark, large_data_dir).collect()
    assert (
        validate_and_compute_recall(neighbours, points, range(0, len(points), 100))
        >= 0.9
    )


def test_cells_are_probed_nearest_first():
    points = make_clustered_points(300, 20, 0.5)[1::3]
    index = MultiIndex.fit(points, 5)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    for point, cells in zip(points, index.nearest_cells(points, 25)):
        distances = np.linalg.norm(centroids - point / np.linalg.norm(point), axis=1)
        assert cells.tolist() == np.argsort(distances).tolist()


@pytest.mark.parametrize("count", [1, 7, 36])
def test_last_cell_determines_probed_cells_even_with_tied_costs(count):
    points = np.vstack(
        [
            np.eye(16)[::3],
            np.sign(make_clustered_points(300, 20, 0.5)),
            make_clustered_points(99, 9, 0.5),
        ]
    )
    for index in (MultiIndex.fit(points, 6), MultiIndex.fit(points[:6], 6)):
        cells = index.nearest_cells(points, count)
        is_probed = index.visits(points, cells[:, -1], np.arange(36))
        assert np.nonzero(is_probed)[1].tolist() == np.sort(cells).ravel().tolist()


@pytest.fixture(scope="module")
def near_threshold():
    """Return rows with many cosine similarities on both sides of 0.9, and their exact adjacency matrix."""
    points = make_clustered_points(1500, 150, 0.3)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return list(enumerate(points.tolist())), (
        unit_vectors @ unit_vectors.T >= 0.9
    ) & ~np.eye(len(unit_vectors), dtype=bool)


def test_probing_every_cell_counts_each_link_exactly_once(
    spark, near_threshold, monkeypatch
):
    rows, adjacency = near_threshold
    monkeypatch.setattr(MultiIndex, "cells_needed", lambda index, *_: index.size**2)
    roots = reference_component_labels(len(rows), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    assert_rows_equal(
        find_embedding_duplicates(make_vectors_df(spark, rows), block_rows=200),
        expected,
    )


def test_links_meet_recall_target_without_false_positives(spark, near_threshold):
    rows, adjacency = near_threshold
    result_rows = sorted(
        find_embedding_duplicates(
            make_vectors_df(spark, rows), sample_rows=400
        ).collect()
    )
    actual = np.array([row.n_links for row in result_rows])
    expected = adjacency.sum(axis=1)
    assert (actual <= expected).all() and actual.sum() % 2 == 0
    assert actual[expected < 100].sum() >= 0.95 * expected[expected < 100].sum()


def make_skewed_points(n_points: int) -> np.ndarray:
    """Generate random points. A third are distinct near duplicates with cosine similarity around 0.95."""
    rng = np.random.default_rng(n_points)
    points = rng.standard_normal((n_points, 64))
    points[::3] = np.sign(points[0]) + 0.23 * points[::3]
    return points.astype(np.float32).astype(np.float64)


def make_low_rank_points(n_points: int, rank: int) -> np.ndarray:
    """Generate 64-dimensional points that lie in a ``rank``-dimensional subspace."""
    rng = np.random.default_rng(n_points)
    points = rng.standard_normal((n_points, rank)) @ rng.standard_normal((rank, 64))
    return points.astype(np.float32).astype(np.float64)


def get_actual_and_expected_links(
    spark, points: np.ndarray, **options
) -> tuple[np.ndarray, np.ndarray]:
    result_rows = find_embedding_duplicates(
        make_vectors_df(spark, enumerate(points.tolist())), **options
    ).collect()
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = np.concatenate(
        [
            (chunk @ unit_vectors.T >= 0.9).sum(axis=1) - 1
            for chunk in iter_chunks(unit_vectors, 500)
        ]
    )
    actual = np.array([row.n_links for row in sorted(result_rows)])
    assert (actual <= expected).all() and actual.sum() % 2 == 0
    return actual, expected


def test_every_row_of_large_cluster_spanning_many_cells_meets_recall_target(
    spark, monkeypatch
):
    # Give this small table the cell grid of a table 32 times its size.
    monkeypatch.setattr("viewledger.llm.multi_index._CELL_ROWS", 1)
    actual, expected = get_actual_and_expected_links(
        spark, make_skewed_points(4500), sample_rows=1500
    )
    assert (actual[::3] / expected[::3]).min() >= 0.99


@pytest.mark.parametrize("rank", [6, 12])
def test_correlated_vectors_meet_recall_target(spark, rank):
    actual, expected = get_actual_and_expected_links(
        spark, make_low_rank_points(6000, rank), sample_rows=1000
    )
    assert actual.sum() / expected.sum() >= 0.99
    assert (actual[expected > 0] > 0).mean() >= 0.99


def test_steps_to_counts_probes_up_to_the_farthest_target_cell():
    points = make_clustered_points(300, 20, 0.5)[1::3]
    index = MultiIndex.fit(points, 5)
    row_indices = np.array([0, 1, 1, 3])
    cell_ranks = np.array([0, 17, 4, 24])
    cells = index.nearest_cells(points, 25)[row_indices, cell_ranks]
    assert index.steps_to(points[:4], row_indices, cells).tolist() == [1, 18, 0, 25]


def test_duplicate_detection_handles_edge_case_rows(spark):
    chain_rows = [
        (4, [1.0, 0.0]),
        (2, [3e30, 1e30]),
        (7, [4e-30, 3e-30]),
        (8, [-1.0, 0.0]),
    ]
    rows = [
        *chain_rows,
        *[(9, [0.0, -2.0])] * 2,
        (None, [0.0, -1.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    expected = [(4, 1, 2, False), (2, 2, 2, True), (7, 1, 2, False), (8, 0, 8, True)]
    expected += [(9, 2, 9, True)] * 2 + [(None, 2, 9, False)]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(INVALID_VECTORS))
    ]
    assert_rows_equal(find_embedding_duplicates(make_vectors_df(spark, rows)), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_tables_without_valid_vectors(spark, rows):
    assert_rows_equal(
        find_nearest_neighbours(make_vectors_df(spark, rows), lit(True)), []
    )
    assert_rows_equal(
        find_embedding_duplicates(make_vectors_df(spark, rows)),
        [(1, 0, 1, True)] * len(rows),
    )
