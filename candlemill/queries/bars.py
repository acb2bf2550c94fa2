"""Queries for deduplicated bars, derived views and load audits."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import audits, bars, quality, revisions
from candlemill.plans.build import build_silver
from candlemill.queries.inputs import read_loads, read_silver
from candlemill.sources.inputs import read_input, stream_input
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming import bars as streams


def silver_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and return the silver table, which holds the latest load per ticker and day."""
    warehouse = Warehouse.scratch(spark)
    build_silver(warehouse, read_loads(spark, data_dir)).require_success()
    return warehouse.silver.read()


def stream_silver_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze bars as a stream and return the resulting silver table."""
    warehouse = Warehouse.scratch(spark)
    streams.silver(warehouse, stream_input(spark, data_dir, "bronze_bars")).run()
    return warehouse.silver.read()


def series_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each ticker's bars into a single record, newest first."""
    return bars.nest_series(read_silver(spark, data_dir))


def history_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist ticker's bars for the requested spans, as of the latest bar date."""
    watchlist_df = read_input(spark, data_dir, "watchlist")
    as_of = bars.max_bar_date(read_loads(spark, data_dir))
    return bars.slice_history(read_silver(spark, data_dir), watchlist_df, as_of)


def bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly and monthly bars with period returns."""
    return bars.resample(read_silver(spark, data_dir))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing harmless reloads from conflicting ones."""
    return quality.repeated_keys(read_loads(spark, data_dir))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each watchlist ticker's freshness against the latest bar date."""
    bronze_df = read_loads(spark, data_dir)
    watchlist_df = read_input(spark, data_dir, "watchlist")
    return audits.check_freshness(bronze_df, watchlist_df, bars.max_bar_date(bronze_df))


def missing_bar_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each ticker's history."""
    return audits.find_date_gaps(read_loads(spark, data_dir))


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with invalid values or anomalous price jumps."""
    return audits.find_anomalous_bars(read_silver(spark, data_dir))


def source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two vendors on every bar that both delivered."""
    return audits.compare_sources(read_loads(spark, data_dir))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's versions with their validity intervals (SCD Type 2)."""
    return revisions.build_revision_history(read_loads(spark, data_dir))


def approx_load_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers and bars in each month's loads."""
    return audits.estimate_load_cardinality(read_loads(spark, data_dir))
