"""Tests for detecting stock splits and back-adjusting earlier bars."""

from pytest import approx

from candlemill.operators.splits import adjust_for_splits
from tests.building import make_bar, make_date, loads, random_walk, make_series, values


def test_synthetic_splits_are_detected_and_adjusted():
    closes = random_walk(5, 140)
    split_ratios = {20: 2, 45: 1.5, 70: 0.1, 95: 2.5, 120: 1.25}
    unadjusted_bars, split_factor = [], 1
    for n in reversed(range(len(closes))):
        unadjusted_bars.append(
            make_bar(
                "A", n, round(closes[n] * split_factor, 6), round(60_000 / split_factor)
            )
        )
        split_factor *= split_ratios.get(n, 1)
    rows = adjust_for_splits(loads(*unadjusted_bars)).orderBy("bar_date").collect()
    assert {row.bar_date: row.split_ratio for row in rows if row.split_ratio} == {
        make_date(n): ratio for n, ratio in split_ratios.items()
    }
    assert [float(row.close) for row in rows] == approx(closes)
    assert {row.volume for row in rows} == {60_000}


def test_non_split_price_jumps_are_not_adjusted():
    bars_df = loads(
        *make_series("GLITCH", [10, 10, 10, 100, 10, 10, 10]),
        *make_series("ZERO", [10, 10, 0, -5, 10, 10]),
        *make_series("ODD", [10, 10, 5.8, 5.8, 5.8]),
        *make_series("NEWEST", [10, 10, 10, 10, 100]),
        *make_series("COLLAPSE", [100, 100, 5.7, 5.7, 5.7]),
        *make_series("WARNING", [10, 10, 8, 8, 8]),
        *make_series("CRASH", [10, 10]),
        make_bar("CRASH", 2, 5, open=10, high=10),
        make_bar("CRASH", 3, 5),
    )
    adjusted_df = adjust_for_splits(bars_df)
    assert values(adjusted_df.select("split_factor").distinct(), "split_factor") == [1]
    assert values(adjusted_df, *bars_df.columns) == values(bars_df, *bars_df.columns)
