"""Queries that load raw payloads and staged batches into the bar table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import audits, faults, payloads, quality, raw_store, staging
from candlemill.plans import load
from candlemill.queries.inputs import read_silver
from candlemill.schemas import DAILY_SOURCE, HISTORY_SOURCE, KEY_COLUMNS, VALUE_COLUMNS
from candlemill.sources.inputs import read_input, repartition_scan, stream_input
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.ingest import load_arrivals


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's format and validation outcome, quarantining invalid payloads."""
    raw_df = read_input(spark, data_dir, "raw_payloads")
    return load.check_payloads(Warehouse.scratch(spark), raw_df).items.drop(
        "fault", "bad_bar"
    )


def payload_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every header field and bar value that fails payload validation."""
    return faults.validate_payloads(
        repartition_scan(read_input(spark, data_dir, "raw_payloads"))
    )


def parse_keyed_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the daily vendor's valid payloads into bars."""
    daily_df = _read_parsed_payloads(spark, data_dir).filter(
        F.col("source") == DAILY_SOURCE
    )
    return payloads.explode_payload_bars(daily_df).select(
        "blob_path", "bar_date", "ticker", "symbol", "last_refreshed", *VALUE_COLUMNS
    )


def parse_array_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid backfill payloads into bars, keeping duplicate dates."""
    history_df = _read_parsed_payloads(spark, data_dir).filter(
        F.col("source") == HISTORY_SOURCE
    )
    return payloads.explode_payload_bars(history_df).select(
        "blob_path", "bar_no", "ticker", "last_refreshed", "bar_date", *VALUE_COLUMNS
    )


def load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bar table by replaying all raw payloads."""
    warehouse = Warehouse.scratch(spark)
    load.load_payloads(warehouse, read_input(spark, data_dir, "raw_payloads"))
    return warehouse.bars.read().drop("blob_path")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payloads and bars a replay loads, and the failed payloads by reason."""
    return raw_store.summarize_outcomes(
        payloads.get_payload_outcomes(_read_parsed_payloads(spark, data_dir))
    )


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payloads as a stream and return the bar table with payload lineage."""
    warehouse = Warehouse.scratch(spark)
    load_arrivals(warehouse, stream_input(spark, data_dir, "raw_payloads")).run()
    return warehouse.bars.read().drop("loaded_at")


def replay_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ticker's loaded bars against a replay of the raw store."""
    replayed_df = payloads.get_latest_bars(_read_parsed_payloads(spark, data_dir))
    return audits.compare_with_replay(replayed_df, read_silver(spark, data_dir))


def superseded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars each valid payload still contributes to a replay."""
    return raw_store.count_payload_contributions(_read_parsed_payloads(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every null in the key, price and volume columns of the staged bars."""
    return quality.null_values(
        _read_staged_bars(spark, data_dir),
        [*KEY_COLUMNS, *VALUE_COLUMNS],
        staging.POSITION_COLUMNS,
    )


def bars_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged bars to the bar table's types, adding a rejection reason to invalid rows."""
    return (
        staging.validate_batches(_read_staged_bars(spark, data_dir))
        .drop("received_at")
        .distinct()
    )


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar table after upserting the staged batches."""
    warehouse = Warehouse.scratch(spark)
    warehouse.bars.replace(read_silver(spark, data_dir))
    load.apply_batches(warehouse, _read_staged_bars(spark, data_dir))
    return warehouse.bars.read().drop("blob_path")


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change record for each key upserted by the staged batches."""
    accepted_df = staging.get_accepted_bars(_read_staged_bars(spark, data_dir))
    return staging.build_change_feed(accepted_df, read_silver(spark, data_dir))


def _read_parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_payloads(
        repartition_scan(read_input(spark, data_dir, "raw_payloads"))
    )


def _read_staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staged_bars")
