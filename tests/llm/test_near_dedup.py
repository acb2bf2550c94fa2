"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from pytest import approx

from candlemill.llm.components import connected_components
from candlemill.llm.crowds import find_remaining_edges
from candlemill.llm.lsh_forest import ROOT_DEPTH, compute_tree_labels
from candlemill.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from candlemill.llm.shingles import JaccardCriterion
from tests.building import frame
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    random_text,
    count_rows_by,
)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choice(
            [[], ["w1"], [f"e{rng.random()}"]]
        )
    return " ".join(words)


def corpus() -> list[tuple]:
    """Build a large near-threshold cluster, a chain, small groups and texts sharing one passage."""
    rng = random.Random(7)
    chain_words = random_text(2, 500).split()
    texts = [
        *(apply_random_edits(random_text(1, 150), n % 9, rng) for n in range(300)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)),
        *(
            apply_random_edits(random_text(10 + n // 3, 120), n % 4, rng)
            for n in range(120)
        ),
        *(
            f"{random_text(3, 70)} {random_text(100 + n, 4 + n % 30)}"
            for n in range(100)
        ),
        *["Two words", "two\tWORDS ", "words two", "É", "é"],
        *(" ".join(map(str, range(n))) for n in (24, 20)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *edge_case_documents()]


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def reference_edges(rows: list[tuple]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingles(text) for _, text in rows), 2)
    overlaps = ((m, n, len(a & b), len(a) + len(b)) for (m, a), (n, b) in pairs)
    return [
        (m, n)
        for m, n, shared, total in overlaps
        if shared and 100 * shared >= 80 * (total - shared)
    ]


def reference_components(n_nodes: int, edges: list[tuple]) -> set[frozenset]:
    groups = {node: frozenset([node]) for node in range(n_nodes)}
    for a, b in edges:
        if b not in groups[a]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return set(groups.values())


def test_groups_match_brute_force(like_a_cluster):
    rows, expected = corpus(), Counter()
    for group in reference_components(len(rows), reference_edges(rows)):
        min_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        members = (rows[n] for n in group)
        expected.update(
            (n, len(shingles(text)), min_id, n == min_id) for n, text in members
        )
    groups_df = near_duplicate_groups(make_documents(rows))
    assert (
        count_rows_by(groups_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_exact_edge_search_alone_recovers_all_components():
    rows = [row for row in corpus() if 0 < len(shingles(row[1])) < 1000]
    edges = reference_edges(rows)
    initial_components = reference_components(len(rows), edges[::40])
    member_rows = (
        (n, min(group), rows[n][1]) for group in initial_components for n in group
    )
    members_df = frame(member_rows, "node long, component long, text string")
    new_edges_df = find_remaining_edges(members_df, JaccardCriterion(), block_rows=40)
    merged_components = reference_components(
        len(rows), edges[::40] + new_edges_df.collect()
    )
    assert (
        merged_components
        == reference_components(len(rows), edges)
        != initial_components
    )


def test_lsh_collision_rate_follows_jaccard_similarity():
    hashes = np.random.default_rng(1).integers(0, 2**64, (2000, 100), np.uint64)
    (a, _), (b, _) = compute_tree_labels(list(hashes[:, :90])), compute_tree_labels(
        list(hashes[:, 10:])
    )
    assert (a == b).mean() == approx(0.8**ROOT_DEPTH, abs=0.01)
    assert (a == b).any(axis=1).all()


def test_contracts_graph_too_large_for_one_task():
    nodes = random.Random(1).sample(range(400), 400)
    edges = [*zip(nodes[:99], nodes[1:100]), *((nodes[100], n) for n in nodes[101:300])]
    edges += [*zip(nodes[300::2], nodes[301::2]), (nodes[0], nodes[0]), edges[0]]
    actual = connected_components(
        frame(edges, "a long, b long"), edges_per_task=20
    ).collect()
    assert len(actual) == 400
    assert reference_components(400, actual) == reference_components(400, edges)
    assert len({component for _, component in actual}) == 52


def test_keeps_one_row_per_group():
    text = random_text(1, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, ""),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(rows))
    assert count_rows_by(deduplicated_df, "doc_id", keeps_others=True) == {
        (3,): 1,
        (7,): 1,
        (8,): 1,
    }


def test_empty_input_returns_no_groups():
    assert near_duplicate_groups(make_documents([])).isEmpty()
