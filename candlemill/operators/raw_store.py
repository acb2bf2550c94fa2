"""Raw store reports: payload inventory, landing changes and payload contributions to a replay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.paths import path_area, path_date, path_ticker
from candlemill.schemas import KEY_COLUMNS
from candlemill.session import materialize


def catalog_payloads(payloads: DataFrame) -> DataFrame:
    """List each payload with its path metadata, size and checksum."""
    path = F.col("blob_path")
    return payloads.select(
        path,
        path_ticker(path).alias("ticker"),
        path_area(path).alias("area"),
        path_date(path).alias("series_date"),
        *size_and_checksum(),
    )


def size_and_checksum() -> list[Column]:
    """Return the `n_bytes` and `sha256` columns for a payload's content."""
    return [
        F.length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    ]


def with_landing_action(store: DataFrame, imported: DataFrame) -> DataFrame:
    """Add `action`: whether each path was added, replaced or kept relative to `imported`."""
    existing = imported.select("blob_path", F.lit(True).alias("existed"))
    has_landed = F.isnotnull("last_refreshed")
    action = (
        F.when(~has_landed, "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("added")
    )
    return (
        store.join(existing, "blob_path", "left")
        .withColumn("action", action)
        .drop("existed")
    )


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count payloads, tickers and bars per store area and outcome, with an example path."""
    return outcomes.groupBy(path_area(F.col("blob_path")).alias("area"), "outcome").agg(
        F.count("*").alias("n_payloads"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.zeroifnull(F.sum("n_bars")).alias("n_bars"),
        F.min("blob_path").alias("first_path"),
    )


def count_payload_contributions(payloads: DataFrame) -> DataFrame:
    """Count each accepted payload's dates not superseded by a later-sorting path of its ticker."""
    accepted = materialize(
        payloads.filter(F.col("outcome") == "ok").select(
            "blob_path",
            "ticker",
            "source",
            F.array_distinct("bars.bar_date").alias("dates"),
        )
    )
    contributions = (
        accepted.withColumn("bar_date", F.explode("dates"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.max("blob_path").alias("blob_path"))
        .groupBy("blob_path")
        .agg(F.count("*").alias("n_winning"))
    )
    return accepted.join(contributions, "blob_path", "left").select(
        "blob_path",
        "ticker",
        "source",
        F.size("dates").cast("bigint").alias("n_dates"),
        F.coalesce("n_winning", F.lit(0)).alias("n_winning"),
        F.isnull("n_winning").alias("superseded"),
    )
