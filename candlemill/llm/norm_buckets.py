"""Exact top-k inner product search over vectors bucketed by norm (Teflioudi et al., 2015).

Vectors are sorted by descending norm and split into shards, and each shard into small buckets. A
query whose current k-th best score is t needs a cosine of at least `t / (|query| * max norm)` from
a bucket. If this local threshold exceeds 1, the bucket is skipped. If it is high, candidates are
pruned by coordinate bounds around the query; otherwise they are pruned by norm. The remaining
candidates are scored exactly.

The shard with the largest norms is searched first. Its scores determine which other shards a query
is routed to, and serve as the initial thresholds there.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.tables import materialize
from candlemill.llm.vectors import (
    as_matrices,
    top_k_per_query,
    explode_range,
    search_in_blocks,
    filter_valid_vectors,
)
from candlemill.llm.words import concat_ranges
from candlemill.operators.ordering import running_totals

# At or above this local threshold, coordinate intervals are narrow enough to beat a linear scan.
COORDINATE_PRUNING_MIN_COSINE = 0.9
NUM_PRUNING_COORDINATES = 8

# Bounds are computed in doubles and relaxed by this tolerance, so rounding never prunes a tie.
_TOLERANCE = 1e-7
_NO_SCORE = np.iinfo(np.int64).min
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

# Query indices, vector indices and their inner products.
_Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    scale: float = 64,
    shard_rows: int = 1 << 13,
    bucket_rows: int = 1 << 9,
    block_rows: int = 1 << 11,
) -> DataFrame:
    """Return the top `k` integer inner products per query: `query_id`, `rank`, `vec_id`, `score`.

    Each component x is quantized to `floor(scale * x)`. A query never matches the vector with its
    own id, and ties go to the smaller id. Zero vectors are included, and vectors with fewer
    dimensions are zero-padded. Vectors are excluded if `filter_valid_vectors` rejects them or
    their squared norm overflows 63 bits.
    """
    quantized_vectors = materialize(_quantize_vectors(vectors, scale)).withColumn(
        "n", F.lit(1)
    )
    ranked = running_totals(quantized_vectors, [], [F.desc("length"), "vec_id"], ["n"])
    shard_id = F.floor((F.col("n_so_far") - 1) / shard_rows).cast("int")
    index = materialize(
        ranked.select("vec_id", "vector", "length", shard_id.alias("shard"))
    )
    n_shards = max(1, math.ceil(quantized_vectors.count() / shard_rows))
    quantized_queries = materialize(_quantize_vectors(queries, scale))
    n_blocks = max(1, math.ceil(quantized_queries.count() / block_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block or not shard:
            return _RESULT_SCHEMA.empty_table()
        return _search_shard(block, shard, k, bucket_rows)

    initial_queries = quantized_queries.withColumns(
        {"shard": F.lit(0), "threshold": F.lit(None).cast("long")}
    )
    initial_hits = materialize(
        search_in_blocks(
            initial_queries, index.filter("shard = 0"), search, "long", 1, n_blocks
        )
    )
    thresholds = initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("threshold")
    )
    remaining_shards = index.filter("shard > 0")
    routed_queries = _route_to_candidate_shards(
        quantized_queries.join(thresholds, "vec_id", "left"), remaining_shards, n_shards
    )
    remaining_hits = search_in_blocks(
        routed_queries, remaining_shards, search, "long", n_shards, n_blocks
    )
    return top_k_per_query(initial_hits.unionByName(remaining_hits), k)


def _quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    def add_square(acc: Column, x: Column) -> Column:
        return acc + x.cast("double") * x

    quantized = F.transform("vector", lambda x: F.floor(x * scale))
    in_range = F.forall("vector", lambda x: F.abs(x * scale) < 2.0**32)
    with_norms = (
        filter_valid_vectors(df)
        .select("vec_id", F.when(in_range, quantized).alias("vector"))
        .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), add_square)))
    )
    return with_norms.filter(F.col("length") < 2**31.5 * (1 - _TOLERANCE))


def _route_to_candidate_shards(
    queries: DataFrame, index: DataFrame, n_shards: int
) -> DataFrame:
    """Return a row per (query, shard) pair whose score upper bound meets the query's threshold."""
    max_norms = materialize(
        index.groupBy("shard").agg(F.max("length").alias("longest"))
    )
    upper_bound = F.col("length") * F.col("longest") * (1 + _TOLERANCE)
    return (
        queries.withColumn("shard", explode_range(n_shards))
        .join(max_norms, "shard")
        .filter(F.col("threshold").isNull() | (upper_bound >= F.col("threshold")))
        .drop("longest")
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, bucket_rows: int
) -> pa.Table:
    shard = shard.sort_by([("length", "descending"), ("vec_id", "ascending")])
    queries, points = as_matrices(block, shard)
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    query_norms = block["length"].to_numpy()
    norms = shard["length"].to_numpy()
    thresholds = block["threshold"].fill_null(_NO_SCORE).to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)
    for start in range(0, len(points), bucket_rows):
        bucket = slice(start, start + bucket_rows)
        candidates = [top_k]
        for query_idx, point_idx, scores in _search_bucket(
            queries, query_norms, thresholds, points[bucket], norms[bucket], k
        ):
            hits = np.stack([query_idx, vec_ids[bucket][point_idx], scores])
            candidates.append(
                hits[
                    :,
                    (scores >= thresholds[query_idx])
                    & (hits[1] != query_ids[query_idx]),
                ]
            )
        top_k = _keep_top_k(np.hstack(candidates), thresholds, k)
    return pa.table([query_ids[top_k[0]], top_k[1], top_k[2]], schema=_RESULT_SCHEMA)


def _keep_top_k(hits: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top `k` (query, id, score) columns; set its threshold to the k-th score."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) + 1
    thresholds[hits[0, rank == k]] = hits[2, rank == k]
    return hits[:, rank <= k]


def _search_bucket(
    queries: np.ndarray,
    query_norms: np.ndarray,
    thresholds: np.ndarray,
    points: np.ndarray,
    norms: np.ndarray,
    k: int,
) -> Iterator[_Hits]:
    """Choose a pruning strategy per query for one bucket, and score the remaining candidates."""
    # Nonzero integer vectors have a norm of at least 1, so clamping to 1 only loosens the bound.
    query_norms = np.maximum(query_norms, 1)
    min_cosines = thresholds / (query_norms * max(norms[0], 1)) - _TOLERANCE
    scan_queries = np.flatnonzero(min_cosines < COORDINATE_PRUNING_MIN_COSINE)
    coord_queries = np.flatnonzero(
        (min_cosines >= COORDINATE_PRUNING_MIN_COSINE) & (min_cosines <= 1)
    )
    if len(scan_queries):
        min_norm = (thresholds[scan_queries] / query_norms[scan_queries]).min()
        candidates = points[: np.count_nonzero(norms * (1 + _TOLERANCE) >= min_norm)]
        exact_dtype = float if query_norms.max() * norms[0] < 2**52 else np.int64
        scores = (
            queries[scan_queries].astype(exact_dtype) @ candidates.astype(exact_dtype).T
        )
        query_idx, point_idx = _select_top_k_candidates(
            scores, thresholds[scan_queries], k
        )
        yield scan_queries[query_idx], point_idx, scores[query_idx, point_idx].astype(
            np.int64
        )
    if len(coord_queries):
        query_idx, point_idx = _within_coordinate_bounds(
            queries[coord_queries] / query_norms[coord_queries, None],
            points / np.maximum(norms, 1)[:, None],
            min_cosines[coord_queries],
        )
        query_idx = coord_queries[query_idx]
        products = (
            queries[query_idx, axis] * points[point_idx, axis]
            for axis in range(points.shape[1])
        )
        yield query_idx, point_idx, sum(products)


def _select_top_k_candidates(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of scores that meet the threshold and are in their row's top k + 1.

    The extra candidate allows for a query matching itself.
    """
    is_candidate = scores >= thresholds[:, None]
    rows_over_limit = np.flatnonzero(is_candidate.sum(axis=1) > k + 1)
    if len(rows_over_limit):
        is_candidate[rows_over_limit] = (
            scores[rows_over_limit]
            >= np.partition(scores[rows_over_limit], -k - 1)[:, [-k - 1]]
        )
    return np.nonzero(is_candidate)


def _within_coordinate_bounds(
    queries: np.ndarray, points: np.ndarray, min_cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, point) index pairs within bounds on the query's largest coordinates.

    Inputs are unit vectors. If a point is within angle a of the query, their angles to any axis
    differ by at most a. The first axis is binary-searched, and the other axes filter the results.
    """
    top_axes = np.argsort(-np.abs(queries), axis=1)[:, :NUM_PRUNING_COORDINATES]
    axis_angles = np.arccos(
        np.clip(np.take_along_axis(queries, top_axes, axis=1), -1, 1)
    )
    max_angles = np.arccos(min_cosines)[:, None]
    lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
    upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE

    pairs = []
    for axis in np.unique(top_axes[:, 0]):
        axis_queries = np.flatnonzero(top_axes[:, 0] == axis)
        order = np.argsort(points[:, axis])
        start, end = np.searchsorted(
            points[order, axis], [lower[axis_queries, 0], upper[axis_queries, 0]]
        )
        pairs.append(
            [
                np.repeat(axis_queries, end - start),
                order[concat_ranges(start, end - start)],
            ]
        )
    query_idx, point_idx = np.hstack(pairs)
    for axis_rank in range(1, top_axes.shape[1]):
        values = points[point_idx, top_axes[query_idx, axis_rank]]
        in_bounds = (lower[query_idx, axis_rank] <= values) & (
            values <= upper[query_idx, axis_rank]
        )
        query_idx = query_idx[in_bounds]
        point_idx = point_idx[in_bounds]
    return query_idx, point_idx
