"""Shared vector search helpers: validation, query blocking and merging of partial results."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` (cast to doubles) for the rows that are valid for search.

    A valid row has a non-null id and a non-empty vector with only finite components. Duplicate ids
    are resolved by keeping the lexicographically greatest vector.
    """
    typed_df = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & is_finite
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def as_matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector and to at least `width`."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def as_matrices(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert the `vector` columns of two non-empty tables to matrices of equal width."""
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() for table in (left, right)
    )
    return as_matrix(left["vector"], width), as_matrix(right["vector"], width)


def explode_range(count: int | Column) -> Column:
    """Generate one row per integer in `[0, count)`. `count` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(count).cast("int") - 1))


def search_in_blocks(
    queries: DataFrame,
    index: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    n_shards: int,
    n_blocks: int,
) -> DataFrame:
    """Cogroup each block of queries with its assigned index `shard` and apply `search`.

    A task holds one block and one shard at a time, regardless of the query and vector counts.
    """
    blocked_queries = queries.withColumn(
        "block", F.pmod(F.hash("vec_id"), F.lit(n_blocks))
    )
    replicated_index = index.withColumn("block", explode_range(n_blocks))
    # These partitions are compute-heavy for their size, so AQE must not coalesce them.
    max_partitions = 4 * int(
        index.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left, right = (
        df.toDF(*df.columns)
        .repartition(min(2 * n_shards * n_blocks, max_partitions), "shard", "block")
        .groupBy("shard", "block")
        for df in (blocked_queries, replicated_index)
    )
    schema = f"query_id long, vec_id long, score {score_type}"
    return left.cogroup(right).applyInArrow(search, schema)


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` scores with a 1-based `rank`, breaking ties by smaller id."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
