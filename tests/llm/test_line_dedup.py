"""Tests for cuckoo filters and line deduplication under document inserts and deletes."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlemill.llm.cuckoo import CuckooFilter
from candlemill.llm.line_dedup import LineIndex, drop_common_lines
from tests.building import frame
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    random_text,
    count_rows_by,
)


def corpus() -> list[tuple]:
    rng = random.Random(2)
    lines = [random_text(n, 12) for n in range(60)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "short",
        "",
    ] * 2
    variants = [
        str,
        str,
        lambda line: line.replace("w", "W"),
        lambda line: f" \t{line}\r",
    ]
    texts = (
        "\n".join(rng.choice(variants)(line) for line in rng.choices(lines, k=n % 9))
        for n in range(90)
    )
    rows = list(enumerate(texts))
    return [*rows, rows[8], rows[-1], (None, rows[17][1]), *edge_case_documents()]


def reference_line_dedup(rows: list[tuple], indexed_rows: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line: str, doc_id: int | None) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 40 or len(doc_ids) < 5 or max(doc_ids) == doc_id

    cleaned = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        cleaned_text = "\n".join(line for line in lines if should_keep(line, doc_id))
        cleaned[doc_id, text and cleaned_text, len(lines)] += 1
    return cleaned


def run_line_dedup(index: LineIndex, rows: list[tuple], **options: int) -> Counter:
    cleaned_df = index.clean(make_documents(rows), **options)
    return count_rows_by(cleaned_df, "doc_id", "text", "n_lines", keeps_others=True)


@pytest.fixture(scope="module")
def index(spark) -> LineIndex:
    """Build an index from two overlapping batches so that lines become common incrementally."""
    partial_index = LineIndex.empty(spark, n_shards=3).insert(
        make_documents(corpus()[:50])
    )
    return partial_index.insert(make_documents(corpus()[30:]))


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 60_000)
    initial_keys = keys[:5000]
    added_keys = keys[5000:14_000]
    absent_keys = keys[14_000:]
    cuckoo = CuckooFilter(CuckooFilter.holding(initial_keys.tolist()).to_bytes())
    assert cuckoo.add_all(added_keys.tolist())
    cuckoo.remove_all(initial_keys.tolist())
    assert cuckoo.contains(added_keys).all()
    assert cuckoo.contains(np.concatenate([initial_keys, absent_keys])).mean() < 0.001
    assert not cuckoo.add_all(absent_keys.tolist())


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_keeps_common_lines_only_in_document_with_highest_id(
    index, max_broadcast_bytes
):
    expected = reference_line_dedup(corpus(), corpus())
    assert expected != reference_line_dedup(corpus(), [])
    assert (
        run_line_dedup(index, corpus(), max_broadcast_bytes=max_broadcast_bytes)
        == expected
    )


def test_deleting_documents_from_saved_index_restores_lines(spark, index, tmp_path):
    index.save(str(tmp_path / "lines"))
    deleted_ids_df = frame(
        [(n,) for n in [*range(60, 90), 60, 12345, None]], "doc_id long"
    )
    updated_index = LineIndex.load(spark, str(tmp_path / "lines")).delete(
        deleted_ids_df
    )
    remaining = [row for row in corpus() if row[0] not in range(60, 90)]
    assert reference_line_dedup(remaining, remaining) != reference_line_dedup(
        remaining, corpus()
    )
    assert run_line_dedup(updated_index, remaining) == reference_line_dedup(
        remaining, remaining
    )
    filter_bytes = b"".join(content for _, content in updated_index.filters.collect())
    n_common = updated_index.counts.filter("n_docs >= 5").count()
    assert np.count_nonzero(np.frombuffer(filter_bytes, np.uint16)) == n_common


def test_empty_input_returns_no_rows():
    assert drop_common_lines(make_documents([])).isEmpty()
