"""Exact similarity search for edges that the forest's limited neighbour search left unresolved.

A dense region may contain a third of the corpus, so enumerating its pairs is infeasible. Nearly all
its members either share a component already or have too many rare shingles to match anything.
Prefix filtering (Xiao et al., 2008) prunes the latter in linear time. The remaining candidates are
compared in tiles of bounded size, which emit only the edges needed to merge their components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.components import (
    assign_components,
    connected_components,
    find_local_components,
)
from candlemill.llm.shingles import JaccardCriterion
from candlemill.llm.tables import materialize
from candlemill.llm.words import iter_text_chunks

BLOCK_ROWS = 256

_SHINGLES_PER_PRODUCT = 4096


def find_unresolved_members(
    dense_regions_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return `node` and `component` for members of regions that span multiple components."""
    members_df = materialize(assign_components(dense_regions_df, components_df))
    mixed_df = (
        members_df.groupBy("region")
        .agg(_has_multiple_values("component").alias("mixed"))
        .filter("mixed")
    )
    return (
        members_df.join(materialize(mixed_df), "region")
        .select("node", "component")
        .distinct()
    )


def find_remaining_edges(
    members_df: DataFrame, criterion: JaccardCriterion, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all components whose members have similar `text`."""
    pools_df = connected_components(_find_candidate_edges(members_df, criterion)).toDF(
        "node", "pool"
    )
    tiles_df = _assign_tiles(
        materialize(members_df.select("node", "component").join(pools_df, "node")),
        block_rows,
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            s
            for _, texts in iter_text_chunks(tile.to_batches())
            for s in criterion.sets(texts)
        ]
        sizes = np.array([len(s) for s in shingle_sets])
        components = tile["component"].to_numpy()
        a, b = np.nonzero(
            criterion.reached(
                _count_shared_shingles(shingle_sets), sizes[:, None], sizes
            )
        )
        nodes, roots = find_local_components(components[a], components[b])
        return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)

    tile_texts_df = tiles_df.join(members_df.select("node", "text"), "node")
    return tile_texts_df.groupBy("pool", "low", "high").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _has_multiple_values(col_name: str) -> Column:
    return F.min(col_name) != F.max(col_name)


def _find_candidate_edges(
    members_df: DataFrame, criterion: JaccardCriterion
) -> DataFrame:
    """Return edges that connect all potentially similar members of different components.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by each set's
    suffix length from their first shared shingle. A shingle is kept in a set's prefix only if that
    suffix is long enough to meet the threshold against the smallest set that also keeps it.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            shingle_sets = criterion.sets(texts)
            sizes = np.array([len(s) for s in shingle_sets])
            ids = {name: chunk[name].to_numpy() for name in ("node", "component")}
            repeated = {
                name: np.repeat(x, sizes) for name, x in (ids | {"size": sizes}).items()
            }
            yield pa.record_batch(
                repeated | {"shingle": np.concatenate(shingle_sets).view(np.int64)}
            )

    shingles_df = materialize(
        members_df.mapInArrow(
            explode_shingles, "node long, component long, size long, shingle long"
        )
    )
    frequencies_df = materialize(
        shingles_df.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    suffix_length, size = F.col("left"), F.col("size")
    prefixes_df = materialize(
        shingles_df.join(frequencies_df, "shingle")
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .filter(criterion.reached(suffix_length, size, suffix_length))
    )
    min_sizes_df = materialize(
        prefixes_df.groupBy("shingle").agg(F.min("size").alias("smallest"))
    )
    candidates_df = prefixes_df.join(min_sizes_df, "shingle")
    candidates_df = materialize(
        candidates_df.filter(criterion.reached(suffix_length, size, F.col("smallest")))
    )
    shingle_groups_df = candidates_df.groupBy("shingle").agg(
        F.min("node").alias("b"), _has_multiple_values("component").alias("mixed")
    )
    edges_df = candidates_df.join(
        materialize(shingle_groups_df.filter("mixed")), "shingle"
    )
    return edges_df.select(F.col("node").alias("a"), "b").distinct()


def _assign_tiles(members_df: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each pool into blocks and replicate members to their tiles (`low`, `high`).

    The blocks of a pool's largest component are numbered last and are not paired with each other.
    """
    sizes_df = members_df.groupBy("pool", "component").count()
    largest = F.max(F.struct("count", "component"))
    layout_df = sizes_df.groupBy("pool").agg(
        largest["component"].alias("main"),
        F.ceil(largest["count"] / block_rows).alias("main_blocks"),
        F.ceil((F.sum("count") - largest["count"]) / block_rows).alias("stray_blocks"),
    )
    in_main = F.col("component") == F.col("main")
    n_main = F.col("main_blocks")
    n_other = F.col("stray_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(in_main, n_other + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_other)
    )
    n_paired_blocks = F.when(in_main, n_other).otherwise(n_other + n_main)
    replicated_df = members_df.join(materialize(layout_df), "pool").withColumn(
        "met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    return replicated_df.select(
        *members_df.columns,
        F.least(block, "met").alias("low"),
        F.greatest(block, "met").alias("high")
    )


def _count_shared_shingles(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are exact."""
    set_ids = np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    _, doc_freqs = np.unique(shingles[order], return_counts=True)
    set_ids = set_ids[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    shingle_ids = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, len(doc_freqs) - start)
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + width]))
        incidence = np.zeros((len(shingle_sets), width), np.float32)
        incidence[set_ids[chunk], shingle_ids[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
