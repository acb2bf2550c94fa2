"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause
skew, and each shard builds its own forest. A tree recursively splits its vectors at the median of
their projections onto a random direction. A query traverses all trees of a shard with a single
priority queue, always expanding the closest branch, and the vectors in the visited leaves are
ranked by exact cosine similarity.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.tables import materialize
from candlemill.llm.vectors import (
    as_matrices,
    as_matrix,
    top_k_per_query,
    explode_range,
    search_in_blocks,
    filter_valid_vectors,
)
from candlemill.llm.words import concat_ranges

# Each index row holds a vector or a tree. `position` numbers each kind separately within a shard.
_INDEX_SCHEMA = """shard int, position long, vec_id long, vector array<double>,
    directions array<double>, medians array<double>, members array<int>"""
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class _ProjectionTree(NamedTuple):
    """A complete binary tree: node 1 is the root, and node n has the children 2n and 2n + 1.

    Nodes on the same level share a direction. `members` lists the vector indices in leaf order.
    """

    directions: np.ndarray
    medians: np.ndarray
    members: np.ndarray


def build_forest(
    vectors: DataFrame,
    *,
    n_trees: int = 64,
    leaf_size: int = 32,
    shard_rows: int = 1 << 14,
    seed: int = 0,
) -> DataFrame:
    """Build the vector index as a plain DataFrame that can be saved and searched later.

    Zero vectors and those rejected by `filter_valid_vectors` are excluded. Vectors with fewer
    dimensions are zero-padded.
    """
    nonzero_vectors = materialize(_filter_nonzero_vectors(vectors))
    n_shards = max(1, math.ceil(nonzero_vectors.count() / shard_rows))
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def build_shard_index(rows: pa.Table) -> pa.Table:
        rows, shard = rows.sort_by("vec_id"), rows["shard"][0].as_py()
        points = _normalize_rows(as_matrix(rows["vector"]))
        rng = np.random.default_rng([seed, shard])
        trees = [
            {
                "shard": shard,
                "position": tree_idx,
                **_build_tree(points, leaf_size, rng)._asdict(),
            }
            for tree_idx in range(n_trees)
        ]
        vector_rows = rows.append_column("position", pa.array(np.arange(len(rows))))
        tables = [pa.Table.from_pylist(trees, schema), vector_rows]
        return pa.concat_tables(tables, promote_options="default").cast(schema)

    sharded = nonzero_vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    )
    by_shard = sharded.repartition(2 * n_shards, "shard").groupBy("shard")
    return materialize(by_shard.applyInArrow(build_shard_index, _INDEX_SCHEMA))


def nearest_neighbours(
    forest: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    n_leaves: int = 320,
    block_rows: int = 1 << 12,
) -> DataFrame:
    """Return `k` approximate neighbours per query: `query_id`, `rank`, `vec_id` and exact `score`.

    A query probes `n_leaves` leaves per shard; higher values improve recall. It never matches the
    vector with its own id, ties go to the smaller id, and invalid or zero queries return no rows.
    """
    nonzero_queries = materialize(_filter_nonzero_vectors(queries))
    n_shards = (forest.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = max(1, math.ceil(nonzero_queries.count() / block_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            _search_shard(block, shard, k, n_leaves)
            if block and shard
            else _RESULT_SCHEMA.empty_table()
        )

    routed_queries = nonzero_queries.withColumn("shard", explode_range(n_shards))
    return top_k_per_query(
        search_in_blocks(routed_queries, forest, search, "double", n_shards, n_blocks),
        k,
    )


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(df).where(F.exists("vector", lambda x: x != 0))


def _rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and their norms, scaled by powers of two to avoid overflow and stay exact."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled, norms = _rescale_rows(matrix)
    return scaled / norms[:, None]


def _node_bounds(n_points: int, level: int) -> np.ndarray:
    """Return the offsets into a tree's `members` that delimit the nodes of a level."""
    return np.arange((1 << level) + 1) * n_points >> level


def _build_tree(
    points: np.ndarray, leaf_size: int, rng: np.random.Generator
) -> _ProjectionTree:
    depth = max(0, math.ceil(math.log2(len(points) / leaf_size)))
    directions = rng.standard_normal((depth, points.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    medians = np.zeros(1 << depth)
    members = np.arange(len(points), dtype=np.int32)
    for level, projections in enumerate(directions @ points.T):
        nodes = np.repeat(
            np.arange(1 << level), np.diff(_node_bounds(len(points), level))
        )
        # Projections lie in [-1, 1], so this sorts within each node.
        members = members[np.argsort(4 * nodes + projections[members])]
        midpoints = _node_bounds(len(points), level + 1)[1::2]
        midpoint_sums = (
            projections[members[midpoints - 1]] + projections[members[midpoints]]
        )
        medians[1 << level : 2 << level] = midpoint_sums / 2
    return _ProjectionTree(directions.ravel(), medians, members)


def _search_shard(block: pa.Table, shard: pa.Table, k: int, n_leaves: int) -> pa.Table:
    shard = shard.sort_by("position")
    vector_rows, tree_rows = (
        shard.filter(shard[name].is_valid()) for name in ("vec_id", "members")
    )
    trees = _ProjectionTree(
        *(as_matrix(tree_rows[name]) for name in _ProjectionTree._fields)
    )
    (queries, query_norms), (points, norms) = map(
        _rescale_rows, as_matrices(block, vector_rows)
    )
    vec_ids = vector_rows["vec_id"].to_numpy()
    medians = trees.medians.tolist()
    depth = trees.medians.shape[1].bit_length() - 1
    n_dims = trees.directions.shape[1] // max(depth, 1)
    directions = trees.directions.reshape(len(medians), depth, n_dims)
    bounds = _node_bounds(len(points), depth)

    batches = []
    for query_id, query, query_norm in zip(
        block["vec_id"].to_numpy(), queries, query_norms, strict=True
    ):
        tree_idx, leaf_idx = _find_closest_leaves(
            (directions @ query[:n_dims]).tolist(), medians, n_leaves
        ).T
        member_idx = concat_ranges(
            tree_idx * len(points) + bounds[leaf_idx],
            bounds[leaf_idx + 1] - bounds[leaf_idx],
        )
        visited = np.zeros(len(points), bool)
        visited[trees.members.ravel()[member_idx]] = True
        candidates = np.flatnonzero(visited & (vec_ids != query_id))
        scores = np.einsum("ij,j->i", points.take(candidates, axis=0), query) / (
            norms[candidates] * query_norm
        )
        top_k = _top_k_indices(scores, k)
        columns = [
            np.full(len(top_k), query_id),
            vec_ids[candidates[top_k]],
            scores[top_k],
        ]
        batches.append(pa.record_batch(columns, schema=_RESULT_SCHEMA))
    return pa.Table.from_batches(batches).combine_chunks()


def _find_closest_leaves(
    projections: list[list[float]], medians: list[list[float]], n_leaves: int
) -> np.ndarray:
    """Run a best-first search across all trees and return (tree, leaf) rows.

    A branch's priority is the sum of squared distances to the planes separating it from the query.
    """
    first_leaf, leaves = len(medians[0]), []
    queue = [(0.0, tree, 1) for tree in range(len(medians))]
    while queue and len(leaves) < n_leaves:
        distance, tree, node = heapq.heappop(queue)
        for projection in projections[tree][node.bit_length() - 1 :]:
            margin = projection - medians[tree][node]
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
        leaves.append((tree, node - first_leaf))
    return np.array(leaves)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -math.inf
    candidates = np.flatnonzero(scores >= cutoff)
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
