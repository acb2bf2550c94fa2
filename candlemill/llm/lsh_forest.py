"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with a different rotation of its MinHash signature and is represented by
those labels in sorted order. Labels that share their first `ROOT_DEPTH` values form a region (an
LSH bucket). In a sparse region, all pairs are candidates. In a dense (`crowded`) region, the depth
is adaptive: each set is paired with the few neighbours that share its longest prefix.

Sets with similarity 0.8 share a region in at least one tree, with a miss rate of about 3e-6.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.shingles import JaccardCriterion
from candlemill.llm.tables import materialize
from candlemill.llm.words import sizes_to_offsets, mix64

NUM_TREES = 24
ROOT_DEPTH = 4
MIN_NEIGHBOURS = 3

# A label's tail packs four bits from each signature value after the region prefix into one long.
_TAIL_DEPTH = 16
# Multiplying by an odd number permutes the 32-bit values.
_HASH_MULTIPLIERS = (
    mix64(np.arange(1, NUM_TREES * ROOT_DEPTH + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)


class Candidates(NamedTuple):
    """Candidate `pairs` (`a`, `b`) to verify, and members (`region`, `node`) of `crowded` regions."""

    pairs: DataFrame
    crowded: DataFrame


def compute_tree_labels(
    shingle_sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the region and tail of each shingle set in each tree."""
    signatures = _compute_minhash_signatures(shingle_sets)
    regions = np.tile(
        mix64(np.arange(1, NUM_TREES + 1, dtype=np.uint64)), (len(shingle_sets), 1)
    )
    tails = np.zeros_like(regions)
    for depth in range(ROOT_DEPTH + _TAIL_DEPTH):
        values = np.roll(signatures, -depth, axis=1)[:, ::ROOT_DEPTH]
        if depth < ROOT_DEPTH:
            regions = mix64(regions + values)
        else:
            tails = tails << 4 | mix64(values) & 15
    return regions.view(np.int64), tails.view(np.int64)


def find_candidates(nodes: DataFrame, criterion: JaccardCriterion) -> Candidates:
    """Find candidate pairs among `nodes`, given each shingle set's `size`, `regions` and `tails`.

    The number of pairs is linear in the number of nodes, regardless of region density.
    """
    labels = nodes.select(
        "node", "size", F.inline(F.arrays_zip("regions", "tails"))
    ).toDF("node", "size", "region", "tail")
    region_counts = labels.groupBy("region").count().filter("count > 1")
    shared_regions = materialize(
        region_counts.select(
            "region", (F.col("count") > MIN_NEIGHBOURS + 1).alias("crowded")
        )
    )
    leaves = materialize(
        _with_neighbours(materialize(labels.join(shared_regions, "region")))
    )
    dense_leaves = leaves.filter("crowded")

    neighbours = leaves.select("node", "size", "crowded", F.inline("neighbours"))
    neighbours = neighbours.filter(
        criterion.possible(F.col("size"), F.col("other_size"))
    )
    hub_pairs = _pair_with_hub(dense_leaves).filter(
        criterion.possible(F.col("size"), F.col("other_size"))
    )
    directed_pairs = (
        neighbours.filter("not crowded")
        .select("node", "other")
        .union(_select_deepest_neighbours(neighbours.filter("crowded")))
        .union(hub_pairs.select("node", "other"))
        .filter("node != other")
    )
    pairs = directed_pairs.select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
    )
    return Candidates(
        materialize(pairs.distinct()), dense_leaves.select("region", "node")
    )


def _compute_minhash_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's minimum hash under each permutation, or zeros for an empty set."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
    start_offsets = sizes_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(shingle_sets), len(_HASH_MULTIPLIERS)), np.uint64)
    signatures[sizes > 0] = np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, start_offsets)
            for multiplier in _HASH_MULTIPLIERS
        ]
    )
    return signatures


def _with_neighbours(labels: DataFrame) -> DataFrame:
    """Sort the trees and add each label's `depth` and its nearest `neighbours` from either side.

    `depth` is the greatest depth at which the label still has `MIN_NEIGHBOURS` neighbours. A sparse
    region stays in one range partition, while a dense one spans as many as its size requires.
    """
    dense_sort_keys = [
        F.when(F.col("crowded"), F.col(name)) for name in ("tail", "node")
    ]
    partitioned = labels.repartitionByRange("region", *dense_sort_keys)
    window = Window.partitionBy("region", "slice").orderBy("tail", "node")
    label = F.struct("node", "size", "tail")
    offsets = [
        offset for offset in range(-MIN_NEIGHBOURS, MIN_NEIGHBOURS + 1) if offset
    ]

    def score_neighbour(other: Column) -> Column:
        return F.struct(
            _common_prefix_length(F.col("tail"), other["tail"]).alias("prefix"),
            other["node"].alias("other"),
            other["size"].alias("other_size"),
        )

    sorted_neighbours = F.sort_array(
        F.transform(F.array_compact("around"), score_neighbour), asc=False
    )
    last_prefix = F.get("neighbours.prefix", MIN_NEIGHBOURS - 1)
    return (
        materialize(partitioned.withColumn("slice", F.spark_partition_id()))
        .withColumn(
            "around",
            F.array(*(F.lag(label, offset).over(window) for offset in offsets)),
        )
        .withColumn("neighbours", F.slice(sorted_neighbours, 1, MIN_NEIGHBOURS))
        .withColumn("depth", F.coalesce(last_prefix, F.lit(ROOT_DEPTH)))
        .drop("around", "tail", "slice")
    )


def _common_prefix_length(tail: Column, other: Column) -> Column:
    suffix_length = F.when(tail == other, 0).otherwise(
        F.length(F.hex(tail.bitwiseXOR(other)))
    )
    return ROOT_DEPTH + _TAIL_DEPTH - suffix_length


def _select_deepest_neighbours(neighbours: DataFrame) -> DataFrame:
    """Select each node's top `MIN_NEIGHBOURS` neighbours by common prefix length across all trees."""
    window = Window.partitionBy("node").orderBy(F.desc("prefix"), "other")
    ranked = neighbours.withColumn("turn", F.dense_rank().over(window))
    return ranked.filter(F.col("turn") <= MIN_NEIGHBOURS).select("node", "other")


def _pair_with_hub(dense_leaves: DataFrame) -> DataFrame:
    """Pair each member of a region with its hub, the member with the greatest total depth.

    Edited copies are more similar to the original text than to each other, so the original has the
    longest common prefixes across trees.
    """
    depths = dense_leaves.groupBy("node").agg(F.sum("depth").alias("total_depth"))
    hub = F.max(F.struct("total_depth", "node", "size"))
    hubs = (
        dense_leaves.join(depths, "node")
        .groupBy("region")
        .agg(hub["node"].alias("other"), hub["size"].alias("other_size"))
    )
    return dense_leaves.join(materialize(hubs), "region")
