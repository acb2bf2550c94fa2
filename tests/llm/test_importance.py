"""Tests for importance resampling. The low-quality texts are deliberately corrupted."""

import math

import numpy as np
from pytest import approx

from candlemill.llm.importance import compute_log_ratios, resample, select_quality
from tests.building import frame
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    random_text,
    count_rows_by,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed: int) -> str:
    words = random_text(seed, 150).split()
    return "!! ".join(words) if seed % 2 else " ".join(sorted(words[:5] * 30))


def test_quality_selection_generalizes_to_unlabelled_documents():
    rows = [(n, random_text(n, 150)) for n in range(200)] + [
        (n, make_low_quality_text(n)) for n in range(200, 260)
    ]
    labels = [(n, int(n < 200)) for n in range(0, 260, 2)] + [
        (1, None),
        (None, 0),
        (0, 1),
    ]
    resampled_df = select_quality(make_documents(rows), frame(labels, LABELS_SCHEMA))
    assert set(count_rows_by(resampled_df, "doc_id", "selected")) == {
        (n, n < 200) for n in range(260)
    }


def test_selects_top_k_draws_with_edge_case_rows():
    rows = [(n, random_text(n, 30)) for n in range(40)] + edge_case_documents()
    docs = make_documents(rows)
    log_ratios = compute_log_ratios(docs.filter("doc_id < 20"), docs)
    columns = "draw", "selected", "doc_id", "log_weight"
    counts = count_rows_by(
        resample(docs, log_ratios, k=25), *columns, keeps_others=True
    )
    threshold = sorted((draw for draw, *_ in counts.elements()), reverse=True)[24]
    assert counts.total() == len(rows)
    assert all(selected == (draw >= threshold) for draw, selected, *_ in counts)
    assert {weight for *_, doc_id, weight in counts if doc_id in (901, 902, 903)} == {0}
    assert [n for (*_, doc_id, _), n in counts.items() if doc_id == 907] == [2]
    assert (
        count_rows_by(resample(docs.coalesce(1), log_ratios, k=25), *columns) == counts
    )


def test_samples_documents_in_proportion_to_their_weights():
    # A one-word document has one unigram and no bigrams, so it has 3x the weight of an empty one.
    docs = make_documents((n, "word" if n % 2 else "") for n in range(20_000))
    selected_df = resample(docs, np.full(8, math.log(3)), k=1000).filter("selected")
    counts = count_rows_by(selected_df, "text")
    assert (counts.total(), counts["word",]) == (1000, approx(745, abs=45))


def test_selects_all_without_labels_and_handles_empty_input():
    empty_labels_df = frame([], LABELS_SCHEMA)
    assert count_rows_by(
        select_quality(make_documents([(1, "a"), (2, None)]), empty_labels_df),
        "selected",
    ) == {(True,): 2}
    assert select_quality(make_documents([]), empty_labels_df).isEmpty()
