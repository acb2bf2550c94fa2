"""Tests for model training, data leakage and persistence."""

from dataclasses import replace

import numpy as np
import pytest

from candlemill.ml import logistic
from candlemill.ml.dataset import build_training_frame
from candlemill.ml.folds import Folds
from candlemill.ml.metrics import classification_metrics
from candlemill.schemas import FEATURE_COLUMNS
from tests.building import make_training_frame, values


@pytest.fixture(scope="module")
def folds() -> Folds:
    """Build folds with a predictive first feature, a constant last feature and one outlier row."""
    rng = np.random.default_rng(5)
    features = rng.normal(size=(1500, len(FEATURE_COLUMNS)))
    features[:, -1], features[0, 1] = 0.1, 1e6
    targets = rng.random(1500) < np.where(features[:, 0] > 0, 0.85, 0.15)
    return Folds(
        make_training_frame(
            features, targets, [2023] * 1000 + [2024] * 500, "AAAAAAAAAB"
        )
    )


def test_logistic_model_trained_on_single_class_predicts_that_class():
    features = np.random.default_rng(6).normal(size=(4, len(FEATURE_COLUMNS)))
    single_class_folds = Folds(
        make_training_frame(features, [1, 1, 1, 0], [2023, 2023, 2023, 2024])
    )
    assert values(logistic.score_with_pooled_model(single_class_folds), "p_up") == [1]
    assert values(
        logistic.compare_with_ticker_models(single_class_folds, 3), "own_brier"
    ) == [1]
