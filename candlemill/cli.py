"""One command per job. The exit status is 1 if any ticker, payload, batch or test failed."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.ml.folds import ORDER_BY_DATE, ORDER_BY_TICKER, FoldPlan
from candlemill.ml.registry import ModelRegistry
from candlemill.plans import build, ingest, load, refresh, train
from candlemill.queries.catalog import all_queries
from candlemill.session import build_session, materialize
from candlemill.sources import raw_folder
from candlemill.sources.inputs import read_parquet, stream_parquet
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming import bars as bar_streams
from candlemill.streaming import forecasts as forecast_streams
from candlemill.streaming import ingest as ingest_streams

# The options that name a Parquet file or folder, and the input schema that each is read with.
INPUT_OPTIONS = {
    "responses": "daily_responses",
    "requests": "backfill_requests",
    "history": "history_rows",
    "payloads": "raw_payloads",
    "staged": "staged_bars",
    "loads": "bronze_bars",
    "forecasts": "outside_forecasts",
}

# Each streaming job and the inputs that it follows.
STREAMS = {
    "land": (ingest_streams.land_responses, ["responses"]),
    "health": (ingest_streams.fetch_health, ["responses"]),
    "load": (ingest_streams.load_arrivals, ["payloads"]),
    "silver": (bar_streams.silver, ["loads"]),
    "gold": (bar_streams.gold, ["loads"]),
    "signals": (bar_streams.signals, ["loads"]),
    "retrain": (bar_streams.model_refresh, ["loads"]),
    "accuracy": (forecast_streams.accuracy, ["forecasts", "loads"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    return 0 if options.run(Commands(spark, options)) else 1


class Commands:
    """Connects parsed options to the jobs. Each command returns whether all went well."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.spark = spark
        self.options = options

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def ingest(self) -> bool:
        """Land the daily vendor's valid answers in the raw store."""
        return ingest.ingest_daily(self.warehouse, self._read("responses")).success

    def backfill(self) -> bool:
        """Land one document per requested, valid history in the raw store."""
        requests = self._read("requests")
        history = self._read("history")
        return ingest.backfill(self.warehouse, requests, history).success

    def adopt(self) -> bool:
        """Copy existing payloads into the raw store as they are; quarantine unreadable ones."""
        files = materialize(self._payloads())
        ingest.import_payloads(self.warehouse, files)
        return load.check_payloads(
            self.warehouse, files.filter("content is null")
        ).success

    def load(self) -> bool:
        """Replay payloads, by default the whole raw store, into the bar table."""
        return load.load_payloads(self.warehouse, self._payloads()).success

    def update(self) -> bool:
        """Load what is new in the raw store or a folder, and refresh what that reaches."""
        warehouse = self.warehouse
        folder = self.options.folder
        report = (
            load.load_new_files(warehouse, folder)
            if folder
            else load.load_landed(warehouse)
        )
        build.catch_up(warehouse)
        return report.success

    def daily(self) -> bool:
        """Run one incremental cycle: ingest, then update."""
        reports = refresh.daily_cycle(self.warehouse, self._read("responses"))
        return all(report.success for report in reports)

    def upsert(self) -> bool:
        """Apply staged batches to the bar table, each whole or not at all."""
        applied = load.apply_batches(self.warehouse, self._read("staged"))
        if self.options.refresh_gold:
            build.catch_up(self.warehouse)
        return applied.success

    def build(self) -> bool:
        """Rebuild and test silver and gold, by default from the bar table."""
        loads = self._read("loads") if self.options.loads else None
        return build.build_warehouse(self.warehouse, loads).success

    def refresh(self) -> bool:
        """Run one whole cycle: ingest, backfill, load and build."""
        fetched = map(self._read, ("responses", "requests", "history"))
        return refresh.refresh(self.warehouse, *fetched).success

    def train(self) -> bool:
        """Evaluate the direction model year by year on the gold table and publish a new version."""
        chronological = self.options.chronological
        years = self.options.train_start_year, self.options.first_test_year
        plan = FoldPlan(
            *years, order=ORDER_BY_DATE if chronological else ORDER_BY_TICKER
        )
        registry = ModelRegistry(self.warehouse)
        gold = self.warehouse.gold.read()
        return train.train_and_register(
            registry, gold, plan, drop_unlabelled=chronological
        ).success

    def signals(self) -> bool:
        """Publish each ticker's newest features and score them with the current model."""
        build.publish_latest_features(self.warehouse, self.warehouse.silver.read())
        train.publish_signals(self.warehouse, self.warehouse.latest_features.read())
        return True

    def stream(self) -> bool:
        """Keep tables current from arriving files. Without --every, catch up and end."""
        make_job, inputs = STREAMS[self.options.job]
        if folder := getattr(self.options, "folder", None):
            job = ingest_streams.load_folder(self.warehouse, folder)
        else:
            job = make_job(self.warehouse, *map(self._follow, inputs))
        job.run(self.options.every)
        return True

    def query(self) -> bool:
        """Run a ready-made query over a folder of input tables."""
        rows = all_queries()[self.options.name](self.spark, self.options.data)
        if self.options.output:
            rows.write.parquet(self.options.output)
        else:
            rows.show()
        return True

    def _read(self, option: str) -> DataFrame:
        return read_parquet(
            self.spark, getattr(self.options, option), INPUT_OPTIONS[option]
        )

    def _follow(self, option: str) -> DataFrame:
        path = getattr(self.options, option)
        files_per_batch = self.options.files_per_batch
        return stream_parquet(self.spark, path, INPUT_OPTIONS[option], files_per_batch)

    def _payloads(self) -> DataFrame:
        folder = self.options.folder
        prefix = self.options.prefix
        if folder:
            return raw_folder.read_payload_files(self.spark, folder, prefix)
        files = (
            self._read("payloads")
            if self.options.payloads
            else self.warehouse.raw_store.read()
        )
        return files.filter(files["blob_path"].startswith(prefix))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Commands], bool]) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__, **_get_help_kwargs(run))
        added.set_defaults(run=run)
        return added

    _add_job_options(command(Commands.ingest), "responses")
    _add_job_options(command(Commands.backfill), "requests", "history")

    for run, source_required in ((Commands.adopt, True), (Commands.load, False)):
        job = _add_job_options(command(run), "payloads", required=source_required)
        job.add_argument(
            "--prefix", default="", help="only the paths that start with this text"
        )

    job = _add_job_options(command(Commands.update))
    job.add_argument("--folder", help="root of a tree of .json payload files")
    _add_job_options(command(Commands.daily), "responses")

    job = _add_job_options(command(Commands.upsert), "staged")
    job.add_argument(
        "--refresh-gold", action="store_true", help="also update silver and gold"
    )

    _add_job_options(command(Commands.build), "loads", required=False)
    _add_job_options(command(Commands.refresh), "responses", "requests", "history")

    job = _add_job_options(command(Commands.train))
    job.add_argument("--train-start-year", type=int, default=FoldPlan.train_start_year)
    job.add_argument("--first-test-year", type=int, default=FoldPlan.first_test_year)
    job.add_argument(
        "--chronological",
        action="store_true",
        help="hold out the latest dates, not the last tickers, and drop bars without a next close",
    )

    _add_job_options(command(Commands.signals))

    streams = command(Commands.stream).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, (make_job, inputs) in STREAMS.items():
        job = _add_job_options(
            streams.add_parser(name, **_get_help_kwargs(make_job)), *inputs
        )
        job.add_argument(
            "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
        )
        job.add_argument("--files-per-batch", type=int, metavar="N")

    queries = command(Commands.query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in all_queries().items():
        job = queries.add_parser(name, **_get_help_kwargs(query))
        job.add_argument("--data", required=True, help="folder holding <input>.parquet")
        job.add_argument(
            "--output", help="new folder for the result; without it, show some rows"
        )
    return parser


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    text = function.__doc__ or ""
    return {"help": text.partition("\n")[0], "description": text}


def _add_job_options(
    job: argparse.ArgumentParser, *inputs: str, required: bool = True
) -> argparse.ArgumentParser:
    job.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    for option in inputs:
        choices = job.add_mutually_exclusive_group(required=required)
        choices.add_argument(
            f"--{option}", help=f"Parquet path of {INPUT_OPTIONS[option]}"
        )
        if option == "payloads":
            choices.add_argument(
                "--folder", help="root of a tree of .json payload files"
            )
    return job
