"""Tests for labels, yearly folds and train/test feature drift."""

import random
from datetime import date

import numpy as np
import pytest
from pytest import approx

from candlemill.ml import dataset, drift
from candlemill.ml.drift import feature_drift
from candlemill.ml.folds import ORDER_BY_DATE, ORDER_BY_TICKER, FoldPlan, Folds
from candlemill.operators.features import compute_gold_features
from candlemill.schemas import FEATURE_COLUMNS
from tests.building import frame, make_training_frame, loads, make_series, values

KEYED_LABELS_SCHEMA = "ticker string, bar_date date, year int, target int"


def make_labels(**targets_by_year: list[int]):
    years = {int(name[1:]): targets for name, targets in targets_by_year.items()}
    rows = (
        ("A", date(y, 1, 1 + n), y, t)
        for y, ts in years.items()
        for n, t in enumerate(ts)
    )
    return frame(rows, KEYED_LABELS_SCHEMA)


def test_labels_are_computed_before_dropping_incomplete_rows():
    gold_df = compute_gold_features(
        loads(*make_series("A", [1] * 20 + [2, 2, 0, 3, 1, 4]))
    )
    training_df = (
        dataset.build_training_frame(gold_df)
        .orderBy("bar_date")
        .select("close", "next_close", "target")
    )
    assert training_df.collect() == [
        (2, 2, 0),
        (2, 0, 0),
        (0, 3, 1),
        (1, 4, 1),
        (4, None, 0),
    ]
    assert dataset.build_training_frame(gold_df, drop_unlabelled=True).count() == 4


def test_fold_requires_train_and_test_rows():
    assert Folds(make_labels(y2022=[0], y2023=[0], y2025=[0])).test_years == [2025]
    assert Folds(make_labels(y2009=[0], y2024=[0], y2025=[0])).test_years == [2025]
    assert Folds(make_labels(y2024=[0])).members().isEmpty()


def test_validation_set_has_at_least_one_row():
    members_df = Folds(make_labels(y2023=[0], y2024=[0, 0, 0], y2025=[0])).members()
    assert [
        role for *_, role in values(members_df, "test_year", "bar_date", "role")
    ] == [
        *["validation", "test", "test", "test"],
        *["fit", "fit", "fit", "validation", "test"],
    ]


def test_majority_baseline_predicts_negative_class_on_tie():
    fold = Folds(make_labels(y2022=[0, 1], y2025=[0, 0, 1])).majority_baseline().first()
    assert fold == (2025, 2024, 2, 3, 0, 1 / 3, 2 / 3)


@pytest.mark.parametrize("order", [ORDER_BY_TICKER, ORDER_BY_DATE])
def test_validation_set_is_last_fifth_of_sorted_training_rows(order, like_a_cluster):
    rng = random.Random(4)
    rows = [
        (ticker, date(year, 1, day), year, 0)
        for ticker in ["", "B", "a", "Ａ", "𝔸"]
        for year in (2009, 2020, 2023, 2024, 2025)
        for day in rng.sample(range(1, 30), rng.randrange(12))
    ]
    expected = []
    for test_year in (2024, 2025):
        train_keys = [row[:2] for row in rows if 2010 <= row[2] < test_year]
        train_keys.sort(key=lambda key: key if order == ORDER_BY_TICKER else key[::-1])
        n_fit = len(train_keys) - len(train_keys) // 5
        expected += [(test_year, *key, "fit") for key in train_keys[:n_fit]]
        expected += [(test_year, *key, "validation") for key in train_keys[n_fit:]]
        expected += [
            (test_year, *row[:2], "test") for row in rows if row[2] == test_year
        ]
    members_df = Folds(
        frame(rows, KEYED_LABELS_SCHEMA), FoldPlan(order=order)
    ).members()
    assert values(members_df, "test_year", "ticker", "bar_date", "role") == sorted(
        expected
    )


def test_drift_is_exact_for_clustered_tied_and_wide_range_values(like_a_cluster):
    x = np.random.default_rng(1).normal(size=900)
    x[600:] += 0.2
    clustered = [100 + x * 1e-4, x * 1e-9, x * 1e-13]
    tied = [x * 0, np.rint(x), np.sign(x)]
    wide_range = [x, np.exp(8 * x), -np.exp(x)]
    features = np.column_stack([*clustered, *tied, *wide_range])
    training_df = make_training_frame(features, [0] * 900, [2023] * 600 + [2024] * 300)
    ks_distances = dict(
        values(feature_drift(Folds(training_df)), "feature", "ks_distance")
    )
    for name, column in zip(FEATURE_COLUMNS, features.round(9).T):
        cdf_diffs = [
            abs(np.mean(column[:600] <= x) - np.mean(column[600:] <= x)) for x in column
        ]
        assert ks_distances[name] == approx(max(cdf_diffs)), name


def test_drift_sorts_few_values_even_for_similar_distributions(monkeypatch):
    features = (
        100 + np.random.default_rng(2).normal(size=(2000, len(FEATURE_COLUMNS))) / 10
    )
    sorted_counts = []
    original_running_totals = drift.running_totals

    def spy_running_totals(steps_df, *args):
        sorted_counts.append(steps_df.filter("point is not null").count())
        return original_running_totals(steps_df, *args)

    monkeypatch.setattr(drift, "running_totals", spy_running_totals)
    training_df = make_training_frame(
        features, [0] * 2000, [2023] * 1000 + [2024] * 1000
    )
    ks_distances = dict(
        values(feature_drift(Folds(training_df)), "feature", "ks_distance")
    )
    assert sorted_counts[0] < features.size / 50
    for name, column in zip(FEATURE_COLUMNS, features.round(9).T):
        cdf_diffs = [
            abs(np.mean(column[:1000] <= x) - np.mean(column[1000:] <= x))
            for x in column
        ]
        assert ks_distances[name] == approx(max(cdf_diffs)), name
