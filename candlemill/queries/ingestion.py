"""Queries for ingesting vendor responses into the raw store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.paths import path_area
from candlemill.operators import history, responses
from candlemill.operators.payloads import parse_payloads, get_payload_outcomes
from candlemill.operators.raw_store import with_landing_action, size_and_checksum
from candlemill.plans import ingest
from candlemill.sources.inputs import read_input, repartition_scan, stream_input
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming import ingest as streams


def response_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome and whether it is retryable."""
    columns = ["ticker", "status", "outcome", "retryable", "n_bars", "last_refreshed"]
    return (
        _read_classified_responses(spark, data_dir)
        .select("response_id", *columns)
        .distinct()
    )


def ingest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the valid daily responses and return the ingest log for each run and ticker."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_daily(warehouse, read_input(spark, data_dir, "daily_responses"))
    return warehouse.ingest_log.read().drop("status", "fault", "bad_bar")


def raw_land_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land daily responses in the existing raw store and label each path added, replaced or kept."""
    warehouse = Warehouse.scratch(spark)
    ingest.import_payloads(warehouse, read_input(spark, data_dir, "raw_payloads"))
    before_df = warehouse.raw_store.read()
    ingest.ingest_daily(warehouse, read_input(spark, data_dir, "daily_responses"))
    after_df = warehouse.raw_store.read().select("*", *size_and_checksum())
    columns = ["blob_path", "action", "response_id", "n_bytes", "sha256"]
    return with_landing_action(after_df, before_df).select(*columns)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's successes, failures, stale series, recoveries and tickers to retry."""
    return responses.summarize_runs(
        responses.deciding_responses(_read_classified_responses(spark, data_dir))
    )


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive runs in which each ticker's fetch failed."""
    return responses.failure_streaks(
        responses.deciding_responses(_read_classified_responses(spark, data_dir))
    )


def history_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bars for each ticker history that has no invalid rows."""
    return history.normalize(
        history.usable_histories(read_input(spark, data_dir, "history_rows"))
    )


def history_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each ticker history that has no invalid rows to a JSON document."""
    return history.pack(
        history.usable_histories(read_input(spark, data_dir, "history_rows"))
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the requested histories and return the backfill log for each ticker."""
    warehouse = Warehouse.scratch(spark)
    _backfill(warehouse, data_dir)
    return warehouse.backfill_log.read()


def raw_land_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the existing raw store and report each historical payload's expected replay outcome.

    A payload can land and still be rejected at load time; this shows that before the replay runs.
    """
    warehouse = Warehouse.scratch(spark)
    ingest.import_payloads(warehouse, read_input(spark, data_dir, "raw_payloads"))
    before_df = warehouse.raw_store.read()
    _backfill(warehouse, data_dir)
    histories_df = warehouse.raw_store.read().filter(
        path_area(F.col("blob_path")) == "historical"
    )
    actions_df = with_landing_action(histories_df, before_df).select(
        "blob_path", "action"
    )
    outcomes_df = get_payload_outcomes(
        parse_payloads(repartition_scan(histories_df))
    ).drop("fault", "bad_bar")
    return actions_df.join(outcomes_df, "blob_path")


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses as a stream and return the resulting raw store entries."""
    warehouse = Warehouse.scratch(spark)
    streams.land_responses(
        warehouse, stream_input(spark, data_dir, "daily_responses")
    ).run()
    columns = ["blob_path", "ticker", "response_id", "last_refreshed", "stale"]
    return (
        warehouse.raw_store.read()
        .select(*columns, *size_and_checksum())
        .drop("n_bytes")
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vendor health metrics per 15-minute window from the response stream."""
    warehouse = Warehouse.scratch(spark)
    streams.fetch_health(
        warehouse, stream_input(spark, data_dir, "daily_responses")
    ).run()
    return warehouse.fetch_health.read()


def _read_classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.classify(
        repartition_scan(read_input(spark, data_dir, "daily_responses"))
    )


def _backfill(warehouse: Warehouse, data_dir: str) -> None:
    requests_df = read_input(warehouse.spark, data_dir, "backfill_requests")
    ingest.backfill(
        warehouse, requests_df, read_input(warehouse.spark, data_dir, "history_rows")
    )
