"""Table definitions for one deployment, stored under a single root folder."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.paths import path_area, path_date
from candlemill.schemas import (
    BARS_SCHEMA,
    FORECASTS_SCHEMA,
    GOLD_SCHEMA,
    KEY_COLUMNS,
    PRICE_TYPE,
    BARS_WITH_LINEAGE_SCHEMA,
)
from candlemill.session import new_scratch_path
from candlemill.sources.storage import VersionLog
from candlemill.sources.tables import KeyedTable

# Logs are partitioned by ranges of increasing ids, modulo MAX_BUCKETS to cap the partition count.
IDS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 256


class Warehouse:
    """Catalog of the table names, schemas and keys shared by all jobs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @contextmanager
    def unread(self, table: KeyedTable, consumer: str) -> Iterator[DataFrame]:
        """Yield the rows written to `table` since `consumer` last committed its progress.

        Progress is committed when the block completes, so delivery is at least once: a job that
        fails inside the block receives the same rows again, along with any newer ones.
        """
        offset_log = VersionLog(self.spark, f"{table.path}/readers/{consumer}")
        n_commits = offset_log.latest()
        current_version = table.version()
        processed_version = offset_log.read(n_commits)["version"] if n_commits else 0
        yield table.written_since(processed_version)
        if current_version != processed_version:
            offset_log.publish(n_commits + 1, {"version": current_version})

    @property
    def raw_store(self) -> KeyedTable:
        """Raw payload bytes. The metadata columns after `content` are null when unknown."""
        schema = (
            "blob_path string, content binary, ticker string, last_refreshed date, "
            "stale boolean, fetched_at timestamp, response_id bigint"
        )
        return self._table("raw_store", schema, ["blob_path"], _area_date_partition())

    @property
    def file_ledger(self) -> KeyedTable:
        """Files processed by each folder scan, with their size and modification time."""
        schema = (
            "pass_no int, blob_path string, ticker string, rewritten boolean, outcome string, "
            "n_bars int, n_written bigint, n_bytes bigint, modified_ns bigint"
        )
        return self._table(
            "file_ledger", schema, ["blob_path", "pass_no"], _area_date_partition()
        )

    @property
    def ingest_log(self) -> KeyedTable:
        """The outcome for each ticker in each ingestion run."""
        schema = (
            "run_id bigint, ticker string, run_date date, attempts bigint, outcome string, "
            "last_refreshed date, blob_path string, stale boolean, status int, "
            "fault string, bad_bar string"
        )
        return self._table(
            "ingest_log", schema, ["run_id", "ticker"], _id_bucket_partition("run_id")
        )

    @property
    def backfill_log(self) -> KeyedTable:
        """The outcome of each ticker's latest backfill."""
        schema = "ticker string, outcome string, n_rows bigint, last_refreshed date, blob_path string"
        return self._table("backfill_log", schema, ["ticker"])

    @property
    def failed_responses(self) -> KeyedTable:
        """Streamed responses that failed and were not written to the raw store."""
        schema = (
            "response_id bigint, run_id bigint, ticker string, fetched_at timestamp, "
            "status int, outcome string, fault string, bad_bar string"
        )
        return self._table(
            "failed_responses",
            schema,
            ["response_id"],
            _id_bucket_partition("response_id"),
        )

    @property
    def fetch_health(self) -> KeyedTable:
        """Response counts per time window."""
        schema = (
            "window_start timestamp, n_responses bigint, n_ok bigint, n_rate_limit bigint, "
            "n_unavailable bigint, n_rejected bigint, n_bytes bigint"
        )
        return self._table("fetch_health", schema, ["window_start"])

    @property
    def quarantine(self) -> KeyedTable:
        """Payloads that failed to load, with the reason, first error and first invalid bar."""
        schema = (
            "blob_path string, ticker string, source string, reason string, "
            "fault string, bad_bar string"
        )
        return self._table("quarantine", schema, ["blob_path"])

    @property
    def refused_batches(self) -> KeyedTable:
        """Rejected staged batches, with their first invalid row."""
        schema = "batch_id bigint, bar_no int, reason string"
        return self._table("refused_batches", schema, ["batch_id"])

    @property
    def bars(self) -> KeyedTable:
        """The loaders' target table. `blob_path` is null for bars with no source payload."""
        return self._table(
            "bars", BARS_WITH_LINEAGE_SCHEMA, KEY_COLUMNS, _quarter_partition()
        )

    @property
    def silver(self) -> KeyedTable:
        """The latest load of every bar."""
        return self._table("silver", BARS_SCHEMA, KEY_COLUMNS, _quarter_partition())

    @property
    def gold(self) -> KeyedTable:
        """The features of every bar."""
        return self._table("gold", GOLD_SCHEMA, KEY_COLUMNS, _quarter_partition())

    @property
    def latest_features(self) -> KeyedTable:
        """Each ticker's latest gold row."""
        schema = f"{GOLD_SCHEMA}, n_bars bigint, scorable boolean"
        return self._table("latest_features", schema, ["ticker"])

    @property
    def signals(self) -> KeyedTable:
        """Each ticker's current prediction."""
        schema = (
            f"ticker string, bar_date date, close {PRICE_TYPE}, rsi_14 double, "
            "scorable boolean, p_up double, prediction int"
        )
        return self._table("signals", schema, ["ticker"])

    @property
    def forecasts(self) -> KeyedTable:
        """The current forecast of each model for each bar, resolved or not."""
        return self._table(
            "forecasts", FORECASTS_SCHEMA, [*KEY_COLUMNS, "model"], _quarter_partition()
        )

    @property
    def forecast_outcomes(self) -> KeyedTable:
        """Forecasts whose next bar has arrived, with their actual outcome."""
        schema = (
            "model string, ticker string, bar_date date, prediction int, target int"
        )
        return self._table(
            "forecast_outcomes", schema, [*KEY_COLUMNS, "model"], _quarter_partition()
        )

    @property
    def forecast_accuracy(self) -> KeyedTable:
        """Each model's accuracy per date."""
        schema = (
            "model string, bar_date date, n_rows bigint, n_correct bigint, n_up bigint, "
            "accuracy double"
        )
        return self._table("forecast_accuracy", schema, ["model", "bar_date"])

    @property
    def model_trials(self) -> KeyedTable:
        """The result of each challenger trial against the published model."""
        schema = (
            "trial int, n_labelled bigint, trained_before date, n_compared bigint, "
            "current_loss double, challenger_loss double, published boolean, version int, "
            "gold_version int"
        )
        return self._table("model_trials", schema, ["trial"])

    def test_failures(self, layer: str) -> KeyedTable:
        """Return the table of data test failures in a layer's latest build, with sample JSON rows."""
        schema = "ticker string, bar_date date, test string, subject string, row string"
        return self._table(
            f"test_failures/{layer}", schema, [*KEY_COLUMNS, "test", "subject"]
        )

    def _table(
        self, name: str, schema: str, key: list[str], partition: Column | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key, partition)


def _quarter_partition() -> Column:
    return F.trunc("bar_date", "quarter")


def _area_date_partition() -> Column:
    path = F.col("blob_path")
    return F.concat_ws("-", path_area(path), path_date(path).cast("string"))


def _id_bucket_partition(id_column: str) -> Column:
    return F.pmod(F.expr(f"{id_column} div {IDS_PER_BUCKET}"), F.lit(MAX_BUCKETS))
