"""Near-duplicate document detection using MinHash and an LSH forest.

Documents with identical shingle sets are collapsed into one node, so exact copies cost no more than
a single text. The forest generates candidate pairs, which are verified on their full shingle sets
and grouped into connected components. Dense regions of the forest that still contain several
components are resolved exactly.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.components import assign_components, connected_components
from candlemill.llm.crowds import find_remaining_edges, find_unresolved_members
from candlemill.llm.lsh_forest import find_candidates, compute_tree_labels
from candlemill.llm.shingles import JaccardCriterion, verify_candidate_pairs
from candlemill.llm.tables import row_key, materialize, unique_column_name
from candlemill.llm.words import map_texts

_SKETCH_SCHEMA = "digest binary, size long, regions array<long>, tails array<long>"


def near_duplicate_groups(
    docs: DataFrame, criterion: JaccardCriterion = JaccardCriterion()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component of similar documents, and
    `kept` marks the document with that id. Null texts and texts without words have no shingles or
    edges. Duplicate rows get identical results. A row with a null id is assigned to its group, but
    is kept only if every id in that group is null.
    """
    return _assign_duplicate_groups(docs, criterion).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, criterion: JaccardCriterion = JaccardCriterion()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from `near_duplicate_groups`."""
    key_col = unique_column_name(docs, "row_key")
    canonical_keys = (
        _assign_duplicate_groups(docs, criterion)
        .filter("leads")
        .select(F.col("row_key").alias(key_col))
    )
    canonical_docs = docs.withColumn(key_col, row_key()).join(
        materialize(canonical_keys), key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


def _assign_duplicate_groups(docs: DataFrame, criterion: JaccardCriterion) -> DataFrame:
    keyed_docs = docs.select(row_key().alias("row_key"), "doc_id", "text")
    sketch = map_texts(
        lambda texts: _compute_sketches(criterion.sets(texts)), _SKETCH_SCHEMA
    ).alias("sketch")
    sketches = materialize(
        keyed_docs.select("row_key", "doc_id", sketch).select(
            "row_key", "doc_id", "sketch.*"
        )
    )

    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    sketch_aggs = (F.first(name).alias(name) for name in ("size", "regions", "tails"))
    by_digest = sketches.filter("size > 0").groupBy("digest")
    distinct_sketches = by_digest.agg(F.min(sort_key).alias("first"), *sketch_aggs)
    nodes = materialize(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    components = materialize(
        _with_components(nodes, keyed_docs, criterion).select(
            "digest", "first", "component"
        )
    )
    leaders = materialize(
        components.groupBy("component").agg(F.min("first").alias("leader"))
    )
    leader_by_digest = components.join(leaders, "component").select("digest", "leader")
    leader = F.coalesce("leader", sort_key)
    return sketches.join(leader_by_digest, "digest", "left").select(
        "row_key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        leader["doc_id"].eqNullSafe(F.col("doc_id")).alias("kept"),
        (leader["row_key"] == F.col("row_key")).alias("leads"),
    )


def _compute_sketches(shingle_sets: list) -> pa.Array:
    fields = [
        pa.array([xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]),
        pa.array([len(shingles) for shingles in shingle_sets]),
        *(pa.array(list(labels)) for labels in compute_tree_labels(shingle_sets)),
    ]
    return pa.StructArray.from_arrays(fields, ["digest", "size", "regions", "tails"])


def _with_components(
    nodes: DataFrame, docs: DataFrame, criterion: JaccardCriterion
) -> DataFrame:
    pairs, dense_members = find_candidates(nodes, criterion)
    candidate_nodes = dense_members.select("node").union(
        pairs.select(F.explode(F.array("a", "b")))
    )
    candidate_keys = nodes.join(candidate_nodes.distinct(), "node").select(
        "node", "first.row_key"
    )
    texts = materialize(
        docs.join(candidate_keys, "row_key")
        .dropDuplicates(["row_key"])
        .select("node", "text")
    )

    components = connected_components(verify_candidate_pairs(pairs, texts, criterion))
    if (
        dense_members.isEmpty()
        or (
            unresolved := materialize(
                find_unresolved_members(dense_members, components)
            )
        ).isEmpty()
    ):
        return assign_components(nodes, components)
    merged_components = connected_components(
        find_remaining_edges(texts.join(unresolved, "node"), criterion)
    )
    return assign_components(
        assign_components(nodes, components), merged_components, "component"
    )
