"""End-to-end tests that run CLI commands in the order an operator would."""

import pytest

from candlemill.cli import INPUT_OPTIONS, main
from tests.building import (
    make_bar,
    frame,
    make_history_row,
    make_timestamp,
    make_keyed_payload,
    make_response,
    make_staged_row,
    values,
)


@pytest.fixture
def run(warehouse, tmp_path_factory):
    """Return a CLI runner for the test warehouse; kwargs map options to (input name, rows)."""

    def run_command(*args: str, **inputs: tuple[str, list]) -> int:
        options = ["--warehouse", warehouse.root]
        for option, (name, records) in inputs.items():
            path = str(tmp_path_factory.mktemp(option) / "rows")
            frame(records, name).write.parquet(path)
            options += [f"--{option}", path]
        return main([*args, *options])

    return run_command


def test_exit_code_reports_whether_any_item_failed(run, warehouse):
    responses = [
        make_response(1, "A", make_keyed_payload({0: 1})),
        make_response(2, "B", None, 500),
    ]
    assert run("ingest", responses=("daily_responses", responses)) == 1
    requests = "backfill_requests", [("C", make_timestamp(0))]
    history = "history_rows", [make_history_row(1, "C", 0, 2.0)]
    assert run("backfill", requests=requests, history=history) == 0
    assert run("load") == 0
    assert run("build") == 0
    batches = [
        make_staged_row(1, 0, make_bar("D", 0, 3)),
        make_staged_row(2, 0, make_bar(None, 0, 1)),
    ]
    assert run("upsert", "--refresh-gold", staged=("staged_bars", batches)) == 1
    for table in (warehouse.silver, warehouse.gold):
        assert values(table.read(), "ticker", "close") == [("A", 1), ("C", 2), ("D", 3)]
    assert run("build", loads=("bronze_bars", [make_bar("A", 0, 1, volume=None)])) == 1


def test_daily_exits_nonzero_on_failed_ticker_or_invalid_payload(run, warehouse):
    bodies = [make_keyed_payload({0: 1}), None, make_keyed_payload({1: "1e12"})]
    batches = ([make_response(n, "A", body, run=n)] for n, body in enumerate(bodies))
    assert [
        run("daily", responses=("daily_responses", batch)) for batch in batches
    ] == [0, 1, 1]
    assert values(warehouse.gold.read(), "close") == [1]


def test_stream_update_load_and_adopt_accept_folder_input(run, warehouse, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "A.json").write_bytes(make_keyed_payload({0: 1}))
    (folder / "EMPTY.json").touch()
    assert run("stream", "load", "--folder", str(folder)) == 0
    assert values(warehouse.bars.read(), "ticker") == ["A"]
    assert values(warehouse.quarantine.read(), "ticker") == ["EMPTY"]
    assert run("update", "--folder", str(folder)) == 0
    (folder / "EMPTY.json").write_bytes(b" ")
    assert run("update", "--folder", str(folder)) == 1
    assert run("load", "--folder", str(folder)) == 1
    assert run("adopt", "--folder", str(folder), "--prefix", "A") == 0
    options = "responses", "requests", "history"
    assert (
        run("refresh", **{option: (INPUT_OPTIONS[option], []) for option in options})
        == 0
    )
    assert values(warehouse.gold.read(), "ticker") == ["A"]


def test_query_writes_result_to_parquet(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", "stale_series", "--data", sample_dir, "--output", output]) == 0
    )
    assert set(values(spark.read.parquet(output), "state")) == {
        "fresh",
        "stale",
        "missing",
    }
