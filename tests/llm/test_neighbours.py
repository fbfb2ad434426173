import math

import numpy as np
import pytest

from postlens.llm import plans
from postlens.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from postlens.llm.neighbours import exact_neighbours, nearest_neighbours, compute_recall
from tests.support import make_df, rows_of

VECTOR_SCHEMA = {
    "vec_id": "BIGINT",
    "embedding": "ARRAY<DOUBLE>",
    "cell": "STRING",
    "rank": "STRING",
}


def brute_force_neighbours(rows, query_stride, k=10):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    distance_by_pair = {}
    for query_index in np.flatnonzero(ids % query_stride == 0):
        distances = np.linalg.norm(matrix - matrix[query_index], axis=1)
        nearest = [i for i in np.lexsort((ids, distances)) if i != query_index][:k]
        distance_by_pair |= {(ids[query_index], ids[i]): distances[i] for i in nearest}
    return distance_by_pair


def assert_min_recall(result_df, ground_truth):
    actual = rows_of(result_df)
    assert len(actual) == len(ground_truth)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    hits = [
        (distance, ground_truth[query_id, vec_id])
        for query_id, _, vec_id, distance in actual
        if (query_id, vec_id) in ground_truth
    ]
    assert all(math.isclose(*pair, rel_tol=1e-12) for pair in hits)
    assert len(hits) >= 0.9 * len(ground_truth)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_multiprobe_starts_at_assigned_cell_and_covers_all_cells():
    vectors = np.random.default_rng(0).normal(size=(50, 3))
    lsh = CrossPolytopeHash.draw(np.zeros(3), tables=1, cells=100, seed=0)
    probed_cells = lsh.cells(vectors, lsh.cells_per_table)
    assert len(lsh.axes) == 3
    assert (probed_cells[:, :1] == lsh.cells(7 * vectors)).all()
    assert (probed_cells[:, :9] == lsh.cells(vectors, 9)).all()
    assert (np.sort(probed_cells) == np.arange(lsh.cells_per_table)).all()


@pytest.mark.parametrize("size", ["sample", "large"])
def test_recall_on_dataset_embeddings(spark, request, size):
    data_dir = request.getfixturevalue(f"{size}_dir")
    rows = rows_of(
        plans.read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    assert_min_recall(
        plans.nearest_neighbours(spark, data_dir), brute_force_neighbours(rows, 100)
    )


def test_recall_with_varying_norms_duplicates_and_skewed_cells(spark):
    rng = np.random.default_rng(1)
    matrix = 50 + rng.normal(size=(1_500, 12)) * rng.lognormal(size=(1_500, 1))
    matrix[::3] = matrix[0]
    matrix[1::6] = matrix[1] + 1e-9 * rng.normal(size=(250, 12))
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    approx_df = nearest_neighbours(
        vectors_df, queries_df, max_probes=2, rows_per_block=32
    )
    exact_df = exact_neighbours(vectors_df, queries_df)
    assert_min_recall(approx_df, brute_force_neighbours(rows, 25))
    assert set(rows_of(exact_df, "query_id", "vec_id")) == set(
        brute_force_neighbours(rows, 25)
    )
    assert 0.9 <= compute_recall(approx_df, exact_df) <= 1


def test_skips_invalid_vectors_and_returns_all_valid_neighbours(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (2, [0.0, -1.0]),
        (1, [-4.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_df(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert rows_of(result_df) == [
        (0, 1, 2, math.sqrt(2)),
        (0, 2, 3, math.sqrt(2)),
        (0, 3, 1, 5.0),
    ]


def test_single_vector_or_empty_input_returns_no_neighbours(spark):
    single_df = make_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    for vectors_df, queries_df in [
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ]:
        assert nearest_neighbours(vectors_df, queries_df).count() == 0
