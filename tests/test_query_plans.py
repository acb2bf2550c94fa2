"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql import DataFrame

from candlemill.queries import bars, loading, market, training
from candlemill.queries.inputs import read_gold


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [read_gold, training.training_frame, bars.bars_resample],
)
def test_reloads_are_deduplicated_before_single_shuffle_by_ticker(
    spark, sample_dir, plan_of, query
):
    plan = re.sub(r"#\d+", "", plan_of(query(spark, sample_dir)))
    assert re.findall(r"Exchange \w+\((.*?), \d+\)", plan) == [
        "ticker",
        "ticker, bar_date",
    ]
    assert re.search("WindowGroupLimit.*Partial", plan.rpartition("Exchange")[2])


def test_ticker_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(ticker,A)" in plan_of(
        read_gold(spark, sample_dir).where("ticker = 'A'")
    )


def test_payloads_are_parsed_once_without_python_udfs(spark, sample_dir, plan_of):
    plan = plan_of(loading.parse_keyed_payload(spark, sample_dir))
    assert plan.count('{"items":[') == 1
    assert not re.search("Python|Pandas|InArrow", plan)


def test_top_movers_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(market.daily_top_movers(spark, sample_dir))
    assert re.search("WindowGroupLimit.* 10, Partial", plan)


def test_gap_detection_reads_only_key_columns(spark, sample_dir, plan_of):
    assert "close" not in plan_of(bars.missing_bar_runs(spark, sample_dir))
