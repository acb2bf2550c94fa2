"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.tables import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with a `component`, the ID of one of its members.

    Each iteration relabels every node with its minimum neighbour in a random ordering. This shrinks
    the graph by a constant factor, even for long chains. A node costs one partial minimum per task
    regardless of degree. Once at most `edges_per_task` edges remain, a single task resolves them.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    label_mappings = []
    while edges_df.count() > edges_per_task:
        labels_df = materialize(
            _label_by_min_neighbour(edges_df, seed=len(label_mappings))
        )
        label_mappings.append(labels_df)
        contracted_df = assign_components(
            assign_components(edges_df, labels_df, "a", "a"), labels_df, "b", "b"
        )
        edges_df = materialize(contracted_df.filter("a != b").distinct())
    components_df = materialize(
        edges_df.coalesce(1).mapInArrow(
            _find_partition_components, "node long, component long"
        )
    )
    for mapping_df in reversed(label_mappings):
        components_df = materialize(
            assign_components(mapping_df, components_df, "component")
        )
    return components_df.select("node", "component")


def assign_components(
    df: DataFrame,
    components_df: DataFrame,
    node_col: str = "node",
    output_col: str = "component",
) -> DataFrame:
    """Set `output_col` to the component of `node_col`. Isolated nodes default to their own ID."""
    lookup_df = components_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_found")
    )
    joined_df = df.join(lookup_df, node_col, "left")
    return joined_df.withColumn(output_col, F.coalesce("_found", node_col)).drop(
        "_found"
    )


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of in-memory edges and the smallest node reachable from each."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return nodes, nodes[roots]


def _label_by_min_neighbour(edges_df: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.expr(f"struct(xxhash64({seed}, {col}) as lot, {col} as id)") for col in "ab"
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        components = find_local_components(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch(list(components), ["node", "component"])
