"""Streaming ingestion of vendor responses and landed payloads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators import responses
from candlemill.plans.load import load_new_files, load_payloads
from candlemill.session import materialize
from candlemill.sources.inputs import repartition_scan
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.runner import StreamJob


def land_responses(warehouse: Warehouse, arriving: DataFrame) -> StreamJob:
    """Upsert the latest valid response per path into the raw store, and record failed responses."""

    def process_batch(batch_df: DataFrame) -> None:
        classified_df = materialize(
            responses.classify(repartition_scan(batch_df)).drop("content")
        )
        payloads_df = responses.payloads_to_land(classified_df, batch_df)
        warehouse.raw_store.upsert(payloads_df, responses.FETCH_ORDER)
        failed_df = classified_df.filter(F.col("outcome") != "ok").dropDuplicates(
            ["response_id"]
        )
        warehouse.failed_responses.upsert(failed_df)

    return StreamJob(warehouse, "land_responses", arriving, process_batch)


def fetch_health(warehouse: Warehouse, arriving: DataFrame) -> StreamJob:
    """Count responses per 15-minute window. The state store holds response ids, never bodies."""
    counts_df = responses.fetch_health(arriving)
    return StreamJob(
        warehouse, "fetch_health", counts_df, warehouse.fetch_health.upsert, "update"
    )


def load_arrivals(warehouse: Warehouse, arriving: DataFrame) -> StreamJob:
    """Load payloads in any arrival order, producing the same bars as a full replay."""
    process_batch = partial(load_payloads, warehouse, keep_greater_paths=True)
    return StreamJob(warehouse, "load_arrivals", arriving, process_batch)


def load_folder(warehouse: Warehouse, root: str) -> StreamJob:
    """Load new and modified files from a folder tree, scanning it once per micro-batch.

    Spark's file source reads each path only once, and skips empty files and names starting with
    `_` or `.`. The stream therefore acts only as a trigger, and each scan lists the files itself.
    """
    trigger_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return StreamJob(
        warehouse, "load_folder", trigger_df, lambda _: load_new_files(warehouse, root)
    )
