"""Validate staged bar batches against the bar table's constraints and derive the rows to upsert."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.keys import deduplicate_by_key, salted_join
from candlemill.schemas import (
    KEY_COLUMNS,
    MAX_SOURCE_LENGTH,
    MAX_TICKER_LENGTH,
    PRICE_TYPE,
    PRICE_COLUMNS,
    VALUE_COLUMNS,
)

POSITION_COLUMNS = ["batch_id", "bar_no"]


def _any_null(columns: list[Column]) -> Column:
    return reduce(or_, (column.isNull() for column in columns))


def cast_to_bar_schema(staged_df: DataFrame) -> DataFrame:
    """Cast values to the bar table's types and add a rejection `reason`, null for valid rows."""
    prices = {name: F.col(name).try_cast(PRICE_TYPE) for name in PRICE_COLUMNS}
    volume = F.col("volume").try_cast("bigint")
    reason = (
        F.when(
            _any_null(
                [F.col(name) for name in [*KEY_COLUMNS, *VALUE_COLUMNS, "source"]]
            ),
            "null_value",
        )
        .when(F.length("ticker") > MAX_TICKER_LENGTH, "long_ticker")
        .when(F.length("source") > MAX_SOURCE_LENGTH, "long_source")
        .when(_any_null(list(prices.values())), "price_overflow")
        .when(volume.isNull(), "volume_overflow")
    )
    return staged_df.withColumns({**prices, "volume": volume, "reason": reason})


def find_rejected_batches(staged_df: DataFrame) -> DataFrame:
    """Return each batch that has invalid rows, with the position and reason of the first one."""
    return (
        cast_to_bar_schema(staged_df)
        .filter(F.col("reason").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.min("bar_no").alias("bar_no"),
            F.min_by("reason", "bar_no").alias("reason"),
        )
    )


def validate_batches(staged_df: DataFrame) -> DataFrame:
    """Apply `cast_to_bar_schema` and add `batch_ok`, true if every row in the batch is valid.

    Duplicate rows are preserved.
    """
    rejected_df = find_rejected_batches(staged_df).select(
        "batch_id", F.lit(False).alias("batch_ok")
    )
    flagged_df = salted_join(
        cast_to_bar_schema(staged_df),
        rejected_df,
        ["batch_id"],
        "left",
        spread_by="bar_no",
    )
    return flagged_df.fillna({"batch_ok": True})


def get_accepted_bars(
    staged_df: DataFrame, rejected_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest row per key from the accepted batches, with its `batch_id`.

    Pass `rejected_df` to reuse a precomputed result of `find_rejected_batches`.
    """
    rejected_df = (
        find_rejected_batches(staged_df) if rejected_df is None else rejected_df
    )
    accepted_df = salted_join(
        cast_to_bar_schema(staged_df),
        rejected_df,
        ["batch_id"],
        "left_anti",
        spread_by="bar_no",
    )
    accepted_df = accepted_df.select(
        *KEY_COLUMNS,
        *VALUE_COLUMNS,
        "source",
        F.col("received_at").alias("loaded_at"),
        *POSITION_COLUMNS,
    )
    return deduplicate_by_key(
        accepted_df, KEY_COLUMNS, ["loaded_at", *POSITION_COLUMNS]
    ).drop("bar_no")


def build_change_feed(accepted_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Classify each accepted bar as an insert, a correction or a restamp (values unchanged)."""
    old_df = existing_df.select(
        *KEY_COLUMNS, F.struct(*VALUE_COLUMNS, "loaded_at").alias("old")
    )
    column_diffs = (
        F.when(F.col(name) != F.col(f"old.{name}"), name) for name in VALUE_COLUMNS
    )
    changed_columns = F.when(F.col("old").isNotNull(), F.concat_ws(",", *column_diffs))
    change_kind = (
        F.when(changed_columns.isNull(), "insert")
        .when(changed_columns == "", "restamp")
        .otherwise("correction")
    )
    return accepted_df.join(old_df, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS,
        change_kind.alias("change_kind"),
        changed_columns.alias("changed_columns"),
        F.col("old.close").alias("old_close"),
        F.col("close").alias("new_close"),
        "batch_id",
        F.coalesce(F.col("loaded_at") < F.col("old.loaded_at"), F.lit(False)).alias(
            "goes_back"
        ),
    )
