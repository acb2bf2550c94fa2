"""Tests that skew-handling code paths match their single-task equivalents."""

import random

import pytest
from pyspark.sql import functions as F
from candlemill.operators.keys import find_hot_keys, salted_join
from candlemill.operators.ordering import running_totals, short_running_totals
from candlemill.operators.revisions import build_revision_history
from tests.building import make_bar, frame, loads, make_messy_loads, values
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed():
    rng = random.Random(1)
    keys = rng.choices(["hot", "a", "b", "z", None], [60, 5, 1, 3, 2], k=600)
    rows = [(key, n, rng.randrange(9)) for n, key in enumerate(keys)]
    return frame(rows, "k string, n int, x bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = frame(
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4)], "k string, found int"
    )
    joined_df = salted_join(
        skewed, lookup_df, ["k"], how, spread_by="n", rows_per_task=50
    )
    assert_same_rows(joined_df, skewed.join(lookup_df, "k", how))


def test_hot_key_is_distributed_across_partitions(skewed):
    assert values(find_hot_keys(skewed, ["k"], rows_per_task=100), "k") == ["hot"]
    lookup_df = frame([("hot",)], "k string")
    joined_df = salted_join(
        skewed, lookup_df, ["k"], "inner", spread_by="n", rows_per_task=10
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("group", [["k"], []])
def test_running_totals_match_single_window(skewed, group):
    args = skewed, group, [F.desc("n")], ["x"]
    assert_same_rows(running_totals(*args), short_running_totals(*args))


def test_hot_key_versions_are_consecutive_across_slices():
    closes = [1] * 150 + [2, 1, 1, 3] + [2] * 90
    reloads = [make_bar("HOT", 0, close, loaded=n) for n, close in enumerate(closes)]
    loads_df = loads(
        *reloads, make_bar("HOT", 1, 5), *make_messy_loads(2, ["A"], range(10))
    )
    sliced_history_df = build_revision_history(loads_df, rows_per_task=100)
    hot_bar_df = sliced_history_df.filter("ticker = 'HOT' and close < 5")
    expected = [(1, 1, 150), (2, 2, 1), (3, 1, 2), (4, 3, 1), (5, 2, 90)]
    assert values(hot_bar_df, "version", "close", "n_loads") == expected
    assert_same_rows(sliced_history_df, build_revision_history(loads_df))
