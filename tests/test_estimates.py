"""Tests that compare approximate results with exact ones."""

import math
from itertools import combinations

import numpy as np
from pytest import approx

from candlemill.operators.twins import find_correlated_pairs
from candlemill.queries import bars, market
from candlemill.queries.features_sql import GOLD_FEATURES
from tests.building import make_date, frame, values
from tests.comparing import run_sql


def test_quantile_rank_error_is_within_one_thousandth(spark, sample_dir):
    gold = run_sql(sample_dir, GOLD_FEATURES)
    estimates = market.approx_feature_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 63
    for feature, percent, n_values, estimate in estimates:
        feature_values = gold[feature].drop_null().to_numpy()
        matches = np.isclose(feature_values, estimate, rtol=1e-12, atol=1e-15)
        min_rank = np.sum((feature_values < estimate) & ~matches) + 1
        tolerance = 0.001 * n_values + 1
        assert n_values == len(feature_values) and matches.any()
        assert (
            min_rank - tolerance
            <= n_values * percent / 100
            <= min_rank + matches.sum() - 1 + tolerance
        )


def test_distinct_counts_are_within_five_percent(spark, sample_dir):
    exact_sql = """
        select coalesce(month, 'all'), count(*), count(distinct ticker),
            count(distinct (ticker, bar_date))
        from (select *, strftime(loaded_at, '%Y-%m') as month from bronze_bars)
        group by rollup (month)
        order by 1
    """
    columns = run_sql(sample_dir, exact_sql).to_pydict().values()
    expected = [
        (
            scope,
            n_rows,
            approx(n_tickers, rel=0.05, abs=2),
            approx(n_bars, rel=0.05, abs=2),
        )
        for scope, n_rows, n_tickers, n_bars in zip(*columns)
    ]
    assert sorted(bars.approx_load_cardinality(spark, sample_dir).collect()) == expected


def test_correlated_pairs_have_high_recall_and_no_false_positives(like_a_cluster):
    rng = np.random.default_rng(8)
    returns = {f"T{n}": rng.normal(size=60) for n in range(150)}
    for n in range(100):
        returns[f"T{n}.B"] = returns[f"T{n}"] + rng.normal(scale=0.45, size=60)
    returns |= {f"COPY{n}": returns["T0"] for n in range(5)}
    returns |= {"MIRROR": -returns["T1"], "LEVERED": 3 * returns["T2"]}
    tickers = sorted(returns)
    matrix = np.corrcoef([returns[ticker] for ticker in tickers])
    expected = {
        (tickers[a], tickers[b]): matrix[a, b]
        for a, b in np.argwhere(np.triu(matrix, 1) >= 0.9)
    }

    returns |= {
        "FLAT": [0.1] * 60,
        "FLAT2": [0.1] * 60,
        "HOLE": [None, *returns["T3"][1:]],
    }
    rows = [
        (ticker, make_date(n), value)
        for ticker in returns
        for n, value in enumerate(returns[ticker])
    ]
    short_quarter = [
        (ticker, make_date(100 + n), math.sin(n))
        for ticker in ("T1", "T2")
        for n in range(39)
    ]
    schema = "ticker string, bar_date date, return_1d double"
    pairs_df = find_correlated_pairs(frame(rows + short_quarter, schema))
    pairs = values(pairs_df, "ticker_a", "ticker_b", "correlation")
    actual = {(a, b): correlation for a, b, correlation in pairs}
    assert len(pairs) == len(actual) >= 0.95 * len(expected) > 60
    assert actual == approx({pair: expected[pair] for pair in actual})


def test_finds_all_pairs_in_large_groups_of_exact_and_near_duplicates(monkeypatch):
    monkeypatch.setattr("candlemill.operators.twins.SERIES_PER_TASK", 4)
    rng = np.random.default_rng(9)
    base = rng.normal(size=45)
    returns = [base] * 12 + [base + rng.normal(scale=0.01, size=45) for _ in range(8)]
    rows = [
        (f"T{t}", make_date(n), r)
        for t, series in enumerate(returns)
        for n, r in enumerate(series)
    ]
    pairs_df = find_correlated_pairs(
        frame(rows, "ticker string, bar_date date, return_1d double")
    )
    tickers = sorted(f"T{t}" for t in range(20))
    assert values(pairs_df, "ticker_a", "ticker_b") == list(combinations(tickers, 2))
