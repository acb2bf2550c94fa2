"""Tests for approximate and exact vector search against brute force."""

import math

import numpy as np
from pytest import approx

from candlemill.llm.norm_buckets import top_inner_products
from candlemill.llm.projection_forest import build_forest, nearest_neighbours
from tests.building import values
from tests.llm.corpus import make_embeddings

COLUMNS = "query_id", "rank", "vec_id", "score"
INVALID_VECTORS = [
    (9001, None),
    (9002, []),
    (9003, [1.0, None]),
    (9004, [math.nan, 1.0]),
    (9005, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def reference_top_k(scores: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    """Return the expected top-k rows per query, using matrix indices as vector IDs."""
    rows = []
    for query in query_ids:
        top_ids = [
            n for n in np.argsort(-scores[query], kind="stable")[: k + 1] if n != query
        ][:k]
        rows += [
            (query, rank, n, scores[query, n]) for rank, n in enumerate(top_ids, 1)
        ]
    return rows


def test_forest_has_high_recall_when_probing_subset_of_leaves():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(4000, 24)) * rng.uniform(0.1, 9, (4000, 1))
    vectors_df = make_embeddings(enumerate(points.tolist()))
    forest = build_forest(vectors_df, n_trees=16, leaf_size=8, shard_rows=2000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = values(
        nearest_neighbours(forest, queries_df, 5, n_leaves=100, block_rows=80), *COLUMNS
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    expected = {
        (query, n) for query, _, n, _ in reference_top_k(cosines, range(0, 4000, 20), 5)
    }
    assert len(actual) == len(expected)
    assert (
        0.9
        <= len(expected & {(query, n) for query, _, n, _ in actual}) / len(expected)
        < 1
    )
    assert [row[3] for row in actual] == approx(
        [cosines[row[0], row[2]] for row in actual]
    )


def test_forest_breaks_ties_by_id_and_skips_invalid_vectors():
    duplicates = [(n, [3.0, 4.0]) for n in range(100, 400)]
    edge_cases = [
        (1, [1e300, 0.0]),
        (2, [1e-300]),
        (2, [1e-300]),
        (2, [-1.0]),
        (3, [0.0, 0.0]),
    ]
    vectors_df = make_embeddings(duplicates + edge_cases + INVALID_VECTORS)
    queries_df = vectors_df.filter("vec_id is null or vec_id not between 101 and 398")
    assert values(
        nearest_neighbours(build_forest(vectors_df), queries_df, k=2), *COLUMNS
    ) == [
        (1, 1, 2, 1.0),
        (1, 2, 100, approx(0.6)),
        (2, 1, 1, 1.0),
        (2, 2, 100, approx(0.6)),
        (100, 1, 101, 1.0),
        (100, 2, 102, 1.0),
        (399, 1, 100, 1.0),
        (399, 2, 101, 1.0),
    ]


def test_norm_and_coordinate_pruning_preserve_exact_results():
    rng = np.random.default_rng(8)
    scattered = rng.normal(size=(500, 6)) * rng.lognormal(-2, 1, (500, 1))
    clustered = rng.normal(np.repeat(rng.normal(size=(10, 6)), 40, axis=0), 0.02)
    clustered *= 3 / np.linalg.norm(clustered, axis=1, keepdims=True)
    points = rng.permutation(
        np.vstack([scattered, clustered, np.ones((60, 6)), np.zeros((40, 6))])
    )
    vectors_df = make_embeddings([*enumerate(points.tolist()), *INVALID_VECTORS])
    sizes = {"shard_rows": 300, "bucket_rows": 25, "block_rows": 400}
    quantized = np.floor(64 * points).astype(np.int64)
    actual = values(top_inner_products(vectors_df, vectors_df, k=7, **sizes), *COLUMNS)
    assert actual == reference_top_k(quantized @ quantized.T, range(1000), 7)


def test_inner_products_are_exact_beyond_double_precision_with_fewer_than_k_candidates():
    big = 2**31 + 1
    rows = [
        (1, [big, 1]),
        (2, [big]),
        (2, [big]),
        (3, [-0.5, -7]),
        (4, [1e300]),
        (5, [big] * 2),
    ]
    vectors_df = make_embeddings(rows)
    assert values(
        top_inner_products(vectors_df, vectors_df, scale=1, shard_rows=1), *COLUMNS
    ) == [
        (1, 1, 2, big * big),
        (1, 2, 3, -big - 7),
        (2, 1, 1, big * big),
        (2, 2, 3, -big),
        (3, 1, 2, -big),
        (3, 2, 1, -big - 7),
    ]


def test_empty_input_returns_no_neighbours():
    empty_df = make_embeddings([])
    single_row_df = make_embeddings([(1, [1.0])])
    assert nearest_neighbours(build_forest(empty_df), single_row_df).isEmpty()
    assert nearest_neighbours(build_forest(single_row_df), single_row_df).isEmpty()
    assert top_inner_products(empty_df, single_row_df).isEmpty()
    assert top_inner_products(single_row_df, empty_df).isEmpty()
