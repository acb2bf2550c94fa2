"""Tests comparing classification metrics and calibration with their reference formulas."""

import numpy as np
import pytest
from pytest import approx

from candlemill.ml import metrics
from candlemill.ml.calibration import isotonic_calibration
from tests.building import frame, values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_scores(**models: tuple):
    rows = (
        (name, float(p), int(t))
        for name, columns in models.items()
        for p, t in zip(*columns)
    )
    return frame(rows, "model string, p_up double, target int")


def _pairwise_roc_auc(scores: np.ndarray, targets: np.ndarray) -> float:
    return (np.sign(scores[targets][:, None] - scores[~targets]).mean() + 1) / 2


@pytest.fixture(scope="module")
def awkward_models() -> dict[str, tuple]:
    rng = np.random.default_rng(2)
    probabilities = rng.random(4000)
    targets = rng.random(4000) < probabilities
    scores = {
        "spread": probabilities,
        "tied": probabilities.round(1),
        "crowded": 0.5 + probabilities * 1e-12,
        "mostly_one_score": np.where(probabilities < 0.9, 0.25, probabilities),
    }
    return {name: (column, targets) for name, column in scores.items()}


def test_metrics_for_known_example_and_degenerate_group():
    scores_df = make_scores(
        mixed=([0.9, 0.6, 0.6, 0.2], [1, 0, 1, 0]), timid=([0.5, 0.1], [1, 1])
    )
    metrics_df = metrics.classification_metrics(scores_df, ["model"])
    assert values(metrics_df, "model", "accuracy", "precision", "roc_auc") == [
        ("mixed", 0.75, 2 / 3, 0.875),
        ("timid", 0, 0, None),
    ]


def test_exact_roc_auc_matches_pairwise_reference(awkward_models):
    metrics_df = metrics.classification_metrics(
        make_scores(**awkward_models), ["model"]
    )
    expected = {
        name: _pairwise_roc_auc(*columns) for name, columns in awkward_models.items()
    }
    assert dict(values(metrics_df, "model", "roc_auc")) == approx(expected, abs=1e-12)


def test_sketched_roc_auc_is_within_error_bound(awkward_models):
    auc_df = metrics.sketched_roc_auc(
        make_scores(**awkward_models, single=([0.3], [1])), ["model"]
    )
    auc_by_model = dict(values(auc_df, "model", "roc_auc"))
    assert auc_by_model.pop("single") is None
    expected = {
        name: _pairwise_roc_auc(*columns) for name, columns in awkward_models.items()
    }
    assert auc_by_model == approx(expected, abs=0.002)


@pytest.mark.parametrize("fan_in", [2, 64])
def test_isotonic_calibration_matches_max_min_formula(fan_in):
    rng = np.random.default_rng(3)
    scores = rng.random(300).round(2)
    models = {
        "rising": (scores, rng.random(300) < scores),
        "falling": (scores, scores < 0.5),
        "single": (scores[:1], np.array([True])),
    }
    calibrated_df = isotonic_calibration(make_scores(**models), ["model"], fan_in)
    actual = values(calibrated_df, "model", "p_up", "n_rows", "p_calibrated")
    expected = []
    for name, (p_up, targets) in sorted(models.items()):
        unique_scores, counts = np.unique(p_up, return_counts=True)
        cum_positives = np.r_[
            0, [targets[p_up <= score].sum() for score in unique_scores]
        ]
        cum_counts = np.r_[0, counts.cumsum()]
        for n, score in enumerate(unique_scores):
            rates = (
                (cum_positives[n + 1 :] - cum_positives[i])
                / (cum_counts[n + 1 :] - cum_counts[i])
                for i in range(n + 1)
            )
            expected.append((name, score, counts[n], approx(max(map(min, rates)))))
    assert actual == expected
