"""Tests comparing each query with its DuckDB equivalent on sample, edge-case and empty data."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark import inheritable_thread_target as in_session
from pyspark.sql import SparkSession

from candlemill.queries import (
    bars,
    forecasts,
    loading,
    loading_sql,
    market,
)
from candlemill.schemas import INPUT_SCHEMAS
from candlemill.sources.inputs import input_path
from tests.building import frame
from tests.comparing import assert_same_rows, run_sql
from tests.odd_market import make_edge_case_market


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory) -> dict[str, str]:
    dataset_dirs = {"sample": sample_dir}
    for dataset, tables in {"odd": make_edge_case_market(), "empty": {}}.items():
        dataset_dirs[dataset] = str(tmp_path_factory.mktemp(dataset))
        for name in INPUT_SCHEMAS:
            arrow_table = frame(tables.get(name, []), name).toArrow()
            parquet.write_table(arrow_table, input_path(dataset_dirs[dataset], name))
    return dataset_dirs


@pytest.fixture(scope="module")
def results(request, spark: SparkSession, folders) -> Iterator[dict[tuple, Future]]:
    """Run the selected queries concurrently, since small jobs mostly wait for the scheduler."""

    def run_query(query: Callable, dataset: str) -> pa.Table:
        return query(spark, folders[dataset]).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(in_session(spark)(run_query), *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("query", [loading.load_replay])
def test_replay_assigns_same_load_timestamp_to_all_bars(results, folders, query, data):
    replayed = results[query, data].result()
    expected = run_sql(folders[data], loading_sql.REPLAYED_BARS).drop_columns(
        "blob_path"
    )
    assert_same_rows(replayed.drop_columns("loaded_at"), expected)
    assert (len(replayed["loaded_at"].unique()), replayed["loaded_at"].null_count) == (
        1,
        0,
    )
