"""Tests for toxicity scoring. The toxic terms are nonsense words made up for these tests."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pytest import approx

from candlemill.llm.kneser_ney import WORD_RANGE
from candlemill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from candlemill.llm.words import hash_words
from tests.building import frame
from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    random_text,
    count_rows_by,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def text(doc_id: int) -> str:
    """Generate a text. Every fourth has a toxic word or a toxic bigram of otherwise benign words."""
    injected = {0: ["GRIBBLE"] * 4, 4: ["soggy turnip"] * 4}.get(
        doc_id % 8, ["soggy", "turnip"] * 2
    )
    words = random_text(doc_id, 150).split() + injected
    random.Random(doc_id).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    near_duplicates = [
        (n, f"{text(5001)} gribble gribble copy{n}") for n in range(5000, 5300)
    ]
    rows = [(n, text(n)) for n in range(600)] + near_duplicates + edge_case_documents()
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (901, 1),
        (902, 0),
        (907, 0),
        (12345, 1),
    ]
    return fit_toxicity(
        make_documents(rows), frame(labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_classifies_held_out_texts_by_unigrams_and_bigrams(model):
    scored_df = score_toxicity(
        make_documents((n, text(n)) for n in range(1000, 1400)), model
    )
    misclassified = [
        n
        for n, score in count_rows_by(scored_df, "doc_id", "score")
        if (score >= 0.5) != (n % 4 == 0)
    ]
    assert len(misclassified) <= 4


def test_duplicated_toxic_example_does_not_make_its_benign_text_toxic(model):
    assert score_toxicity(make_documents([(1, text(5001))]), model).first().score < 0.5


@pytest.fixture(scope="module")
def chances_after(model):
    """Return a function giving both classes' next-word probabilities; 0 is the unknown word."""
    words = model.bigrams.words.collect()
    unigram = {0: model.bigrams.unknown} | {
        x.key: [x.unigram_0, x.unigram_1] for x in words
    }
    backoff = {0: [1, 1]} | {x.key: [x.backoff_0, x.backoff_1] for x in words}
    weights = {x.key: [x.weight_0, x.weight_1] for x in model.bigrams.weights.collect()}

    def compute_probs(previous: int, word: int) -> np.ndarray:
        weight = weights.get(previous * WORD_RANGE + word, 0) if previous else 0
        return np.multiply(backoff[previous], unigram[word]) * np.exp(weight)

    return lambda previous: {word: compute_probs(previous, word) for word in unigram}


def test_next_word_probabilities_are_positive_and_sum_to_one(chances_after):
    words = sorted(chances_after(0))
    for previous in [*words[:2], *words[::40]]:
        probs = np.array([*chances_after(previous).values()])
        assert probs.min() > 0 and probs.sum(axis=0) == approx([1, 1])


def test_log_likelihoods_follow_the_chain_rule(model, chances_after):
    sample = "w1 w2 soggy turnip unheard w1 w1 gribble"
    vocabulary = chances_after(0)
    boundary_id = 1
    word_ids = (hash_words([sample.encode()]).values % WORD_RANGE).tolist()
    words = [
        boundary_id,
        *(word if word in vocabulary else 0 for word in word_ids),
        boundary_id,
    ]
    expected = np.log([chances_after(a)[b] for a, b in pairwise(words)]).mean(axis=0)
    actual = score_toxicity(make_documents([(1, sample)]), model).first()
    assert [actual.ordinary_loglik, actual.toxic_loglik] == approx(expected)


@pytest.mark.parametrize("n_entries", [0, 500])
def test_scores_do_not_depend_on_broadcast_limit(model, n_entries):
    docs = make_documents(
        [*edge_case_documents(), *((n, text(n)) for n in range(1000, 1020))]
    )
    expected, actual = (
        np.array(
            sorted(
                scored_df.select("ordinary_loglik", "toxic_loglik", "score").collect()
            )
        )
        for scored_df in (
            score_toxicity(docs, model),
            score_toxicity(docs, model, n_entries),
        )
    )
    assert model.bigrams.weights.count() > n_entries and actual == approx(expected)


def test_score_depends_only_on_full_document_text(model):
    toxic_suffix_text = random_text(1, 20_000) + " gribble w1" * 1000
    rows = [
        *edge_case_documents(),
        (1, toxic_suffix_text),
        (2, text(0)),
        (3, text(0)),
        (4, text(0) * 50),
    ]
    actual = count_rows_by(
        score_toxicity(make_documents(rows), model),
        "doc_id",
        "score",
        keeps_others=True,
    )
    scores = dict(actual.keys())
    assert actual.total() == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert scores[901] == scores[902] == scores[903] == approx(0.25, abs=0.01)
    assert scores[2] == scores[3]
    assert scores[904] < 0.5 < min(scores[1], scores[2], scores[4])


def test_handles_empty_training_set_and_empty_input():
    empty_model = fit_toxicity(make_documents([]), frame([], LABELS_SCHEMA))
    scored_df = score_toxicity(
        make_documents([(1, "some words"), (2, None)]), empty_model
    )
    assert [row.score for row in scored_df.collect()] == approx([1 / 3] * 2)
    assert score_toxicity(make_documents([]), empty_model).isEmpty()
