"""Distributed running totals over groups of any size.

A window function processes a whole group in one task. That suits a ticker's dates, which are
bounded, but not a model's scores or a day's tickers. This module range-partitions rows into evenly
sized slices, processes each independently, and combines the results using per-slice totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.session import materialize


def assign_range_slices(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition by `order` and add the partition ID as `slice`; tied rows share a slice.

    Range boundaries are sampled, so the result is materialized to give all readers the same ones.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    )


def count_slices(sliced: DataFrame) -> int:
    """Count the slices from `assign_range_slices`, for repartitioning to one task per slice."""
    return max(1, sliced.rdd.getNumPartitions())


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    amounts: Sequence[str],
) -> DataFrame:
    """Add `<amount>_so_far` and `<amount>_total` for each non-null amount, within each group.

    The first is the cumulative sum including the current row; the second is the group total.
    `order` must uniquely identify the rows of a group.
    """
    sliced = assign_range_slices(rows, [*group, *order])
    partitioned = sliced.repartitionById(count_slices(sliced), "slice")
    local_totals = short_running_totals(partitioned, ["slice", *group], order, amounts)
    offsets = _compute_slice_offsets(sliced, group, amounts)
    joined = local_totals.withColumn("group", _group_key(group)).join(
        F.broadcast(offsets), ["slice", "group"], "left"
    )
    totals = [
        f"{amount}_{suffix}" for amount in amounts for suffix in ("so_far", "total")
    ]
    return joined.select(
        *rows.columns,
        *(
            (F.col(name) + F.coalesce(f"{name}_elsewhere", F.lit(0))).alias(name)
            for name in totals
        ),
    )


def short_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    amounts: Sequence[str],
) -> DataFrame:
    """Compute `running_totals` with a single window, for groups of bounded size."""
    window = Window.partitionBy(*group).orderBy(*order)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{amount}_{suffix}": F.sum(amount).over(frame)
            for amount in amounts
            for suffix, frame in frames.items()
        }
    )


def _group_key(group: Sequence[str]) -> Column:
    """Build a non-null struct join key from the group columns, even if there are none."""
    return F.struct(F.lit(0).alias("_"), *group)


def _compute_slice_offsets(
    sliced: DataFrame, group: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Compute the offsets that convert each slice's local totals into group-wide totals.

    Only the first and last group of a slice can cross its boundaries, so the result has at most
    two rows per shuffle partition, regardless of input size.
    """
    slice_totals = sliced.groupBy("slice", *group).agg(
        F.lit(1).alias("slices"), *(F.sum(amount).alias(amount) for amount in amounts)
    )
    offsets = {
        f"{amount}_{suffix}_elsewhere": F.col(f"{amount}_{suffix}") - F.col(amount)
        for amount in amounts
        for suffix in ("so_far", "total")
    }
    return (
        short_running_totals(slice_totals, group, ["slice"], ["slices", *amounts])
        .filter(F.col("slices_total") > 1)
        .withColumns({"group": _group_key(group), **offsets})
        .select("slice", "group", *offsets)
    )
