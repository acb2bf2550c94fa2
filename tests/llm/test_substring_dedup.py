"""Tests for the FM-index and substring deduplication against brute-force counts."""

import random
from collections import Counter

import numpy as np
import pytest

from candlemill.llm import substring_dedup
from candlemill.llm.fm_index import FMIndex, WaveletTree
from candlemill.llm.substring_dedup import remove_duplicate_substrings
from candlemill.llm.words import RaggedArray, sizes_to_offsets
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    random_text,
    split_words,
    count_rows_by,
)


def corpus(window: int) -> list[tuple]:
    """Build texts with roughly window-sized passages in varied contexts, and repetitive texts."""
    rng = random.Random(10)
    passages = [random_text(n, window + n - 3) for n in range(8)] + [
        random_text(8, 5 * window)
    ]
    contexts = [
        (random_text(n, n % 50), random_text(7000 + n, n % 7)) for n in range(20, 200)
    ]
    texts = [
        *(f"{prefix}\n{rng.choice(passages)}  {suffix}" for prefix, suffix in contexts),
        *(random_text(n, 300, vocabulary=3) for n in range(200, 210)),
        *(f"only{n} " * (window + n) for n in (-1, 0, 1, 200)),
        "tick tock " * window,
        f"{random_text(300, window)} between {random_text(300, window)}",
        random_text(301, window),
        random_text(301, window).upper(),
    ]
    return [*enumerate(texts), *edge_case_documents()]


def reference_substring_dedup(rows: list[tuple], window: int) -> Counter:
    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in extract_ngrams(split_words(text))
    )
    cleaned = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            n for n, ngram in enumerate(extract_ngrams(words)) if counts[ngram] > 1
        ]
        removed_positions = {start + n for start in starts for n in range(window)}
        cleaned_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        cleaned[doc_id, text and cleaned_text, len(words), len(removed_positions)] += 1
    return cleaned


@pytest.mark.parametrize(
    "symbols",
    [
        np.random.default_rng(1).integers(0, 37, 256),
        np.random.default_rng(1).geometric(0.4, 256),
        np.full(256, 5),
        np.zeros(256, int),
    ],
    ids=["even", "skewed", "unused symbols", "one symbol"],
)
def test_wavelet_tree_rank_matches_prefix_counts(symbols):
    query_symbols, positions = (
        np.mgrid[: symbols.max() + 1, :257].reshape(2, -1).astype(np.uint32)
    )
    expected = [
        np.count_nonzero(symbols[:end] == x) for x, end in zip(query_symbols, positions)
    ]
    assert WaveletTree(symbols).rank(query_symbols, positions).tolist() == expected


def test_wavelet_tree_size_depends_on_entropy_not_alphabet_size():
    symbols = np.random.default_rng(1).zipf(2, 50_000) % 4096
    probs = np.unique(symbols, return_counts=True)[1] / len(symbols)
    # Half of each block stores the rank count, so count only 4 data bits per byte.
    bits_per_symbol = 4 * WaveletTree(symbols).nbytes / len(symbols)
    assert bits_per_symbol < 1 - probs @ np.log2(probs) < 4


@pytest.mark.parametrize("min_count", [1, 2])
def test_matching_statistics_of_an_unseen_text(min_count):
    rng = random.Random(2)
    texts = [bytes(rng.choices([1, 2, 3], k=rng.randrange(40))) for _ in range(30)]
    query = bytes([*rng.choices([1, 2, 3], k=150), 9]) + texts[0] + texts[1]
    is_duplicated = np.arange(len(texts)) % 3 == 0
    concatenated, symbols = (np.array(list(text)) for text in (b"".join(texts), query))
    index = FMIndex(
        RaggedArray(concatenated, sizes_to_offsets([len(text) for text in texts])),
        is_duplicated,
    )

    def count_occurrences(pattern: bytes) -> int:
        indexed_texts = texts + texts[::3]
        return sum(
            text.startswith(pattern, n)
            for text in indexed_texts
            for n in range(len(text))
        )

    ends = np.arange(1, len(query) + 1)
    for end, length in zip(
        ends, index.matching_statistics(symbols, ends, ends, min_count)
    ):
        assert count_occurrences(query[end - length : end]) >= min_count
        assert (
            length == end
            or count_occurrences(query[end - length - 1 : end]) < min_count
        )


@pytest.mark.parametrize(("window", "max_passages"), [(35, 1000), (12, 3)])
def test_removes_exactly_the_repeated_windows(window, max_passages, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", 50)
    rows = corpus(window)
    cleaned_df = remove_duplicate_substrings(make_documents(rows), window, max_passages)
    actual = count_rows_by(
        cleaned_df, "doc_id", "text", "n_words", "n_removed", keeps_others=True
    )
    assert actual == reference_substring_dedup(rows, window)


def test_removed_spans_are_merged():
    rows = [(1, "a b c d x a b c y z d e f"), (2, "b c d e f")]
    cleaned = (
        remove_duplicate_substrings(make_documents(rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_spans) for row in cleaned] == [
        ("x y z", [(0, 4), (5, 8), (10, 13)]),
        ("", [(0, 5)]),
    ]


def test_empty_input_returns_no_rows():
    assert remove_duplicate_substrings(make_documents([])).isEmpty()
