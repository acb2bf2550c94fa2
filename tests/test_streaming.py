"""Tests that streaming matches batch results despite out-of-order data, duplicates and restarts."""

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from candlemill.ml import forecasts
from candlemill.operators.bars import deduplicate
from candlemill.operators.features import latest_features
from candlemill.sources.inputs import read_parquet, stream_parquet
from candlemill.streaming import ingest
from candlemill.streaming.forecasts import accuracy
from tests.building import (
    make_bar,
    make_date,
    frame,
    make_timestamp,
    make_keyed_payload,
    make_array_payload,
    loads,
    make_response,
    values,
)
from tests.comparing import assert_same_rows
from tests.stopping import stopping_before


class Inbox:
    """A landing directory where tests write Parquet files for one input table."""

    def __init__(self, parent: Path, name: str) -> None:
        self.path, self.name = str(parent / name), name
        (parent / name).mkdir()

    def deliver(self, *records: tuple) -> None:
        frame(records, self.name).coalesce(1).write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        return stream_parquet(
            SparkSession.active(), self.path, self.name, files_per_batch=1
        )

    def so_far(self) -> DataFrame:
        return read_parquet(SparkSession.active(), self.path, self.name)


def test_late_file_upserts_only_keys_not_loaded_from_greater_path(warehouse, tmp_path):
    root = tmp_path / "raw files"

    def write_raw_file(path: str, content: bytes) -> None:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)

    write_raw_file("historical/^A.json", make_array_payload((0, 3)))
    write_raw_file("historical/B.json", b"made-up text that is not JSON")
    write_raw_file("2025/01/02/^A.json", make_keyed_payload({0: 1, 1: 1}))
    job = ingest.load_folder(warehouse, str(root))
    job.run()
    write_raw_file("2025/01/03/^A.json", make_keyed_payload({0: 2, 1: 2, 2: 2}))
    write_raw_file("2025/01/03/B.json", b"{}")
    with stopping_before(warehouse.bars.path):
        job.run()
    job.run()
    assert values(warehouse.bars.read(), "bar_date", "close", "blob_path") == [
        (make_date(0), 3, "historical/^A.json"),
        (make_date(1), 2, "2025/01/03/^A.json"),
        (make_date(2), 2, "2025/01/03/^A.json"),
    ]
    assert values(warehouse.quarantine.read(), "reason") == [
        "invalid_json",
        "unknown_shape",
    ]


def test_late_response_does_not_overwrite_newer_response(warehouse, tmp_path):
    inbox = Inbox(tmp_path, "daily_responses")
    failed_response = make_response(2, "B", None, 500)
    inbox.deliver(
        make_response(5, "A", make_keyed_payload({0: 5})),
        failed_response,
        failed_response,
    )
    inbox.deliver(make_response(1, "A", make_keyed_payload({0: 1})), failed_response)
    ingest.land_responses(warehouse, inbox.stream()).run()
    raw_df = warehouse.raw_store.read()
    failures_df = warehouse.failed_responses.read()
    assert values(raw_df, "response_id", "content") == [(5, make_keyed_payload({0: 5}))]
    assert values(failures_df, "response_id", "outcome") == [(2, "server_error")]


def test_accuracy_is_updated_after_corrections_backfills_and_new_forecasts(
    warehouse, tmp_path
):
    forecast_inbox = Inbox(tmp_path, "outside_forecasts")
    bar_inbox = Inbox(tmp_path, "bronze_bars")
    job = accuracy(warehouse, forecast_inbox.stream(), bar_inbox.stream())
    forecast_inbox.deliver(
        *(("m", ticker, make_date(0), 0.9, make_timestamp(1)) for ticker in "ABCDE")
    )
    bar_inbox.deliver(
        *(make_bar(ticker, n, 1 + n) for ticker in "ABCD" for n in (0, 2)),
        make_bar("E", 0, 1)
    )
    job.run()
    assert values(warehouse.forecast_accuracy.read(), "n_rows", "n_correct") == [(4, 4)]

    forecast_inbox.deliver(
        ("m", "A", make_date(0), 0.1, make_timestamp(2)),
        ("m", "E", make_date(0), 0.1, make_timestamp(0)),
    )
    bar_inbox.deliver(
        make_bar("B", 1, 0.5), make_bar("C", 2, 1, loaded=1), make_bar("E", 9, 2)
    )
    with stopping_before(warehouse.forecast_accuracy.path):
        job.run()
    job.run()
    assert values(warehouse.forecast_accuracy.read(), "n_rows", "n_correct") == [(5, 2)]
    next_returns_df = forecasts.compute_next_returns(deduplicate(bar_inbox.so_far()))
    outcomes_df = forecasts.join_outcomes(
        forecasts.get_latest_forecasts(forecast_inbox.so_far()), next_returns_df
    )
    assert_same_rows(
        warehouse.forecast_accuracy.read(), forecasts.daily_accuracy(outcomes_df)
    )
