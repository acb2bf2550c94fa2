"""Isotonic calibration: a monotonic mapping from scores to observed frequencies.

The pool adjacent violators algorithm (PAVA) yields the same blocks in any merge order, so each
slice of the sorted scores is pooled independently and adjacent slices are merged level by level.
At most about n^(2/3) blocks remain from n rows, because their rates are distinct fractions.
"""

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.ml.metrics import score_counts
from candlemill.operators.ordering import count_slices, assign_range_slices


def isotonic_calibration(
    scored: DataFrame, group_cols: Sequence[str], fan_in: int = 64
) -> DataFrame:
    """Return `p_calibrated` and the row count `n_rows` for each distinct `p_up` in each group."""
    counts = score_counts(scored, group_cols).withColumn(
        "n_rows", F.col("ups") + F.col("downs")
    )
    scores = assign_range_slices(counts.drop("downs"), [*group_cols, "p_up"])
    blocks = scores.withColumn("last_slice", F.col("slice"))
    n_slices = count_slices(scores)
    for width in _level_widths(n_slices, fan_in):
        with_region = blocks.withColumn(
            "region", F.floor(F.col("slice") / width).cast("int")
        )
        partitioned = with_region.repartitionById(math.ceil(n_slices / width), "region")
        blocks = partitioned.groupBy(*group_cols, "region").applyInPandas(
            _pool_adjacent_violators, with_region.schema
        )
    # Replicate each block's rate to every slice it spans. Rates increase with the score, so a
    # running maximum forward-fills the applicable rate.
    rates = blocks.select(
        *group_cols,
        "p_up",
        F.explode(F.sequence("slice", "last_slice")).alias("slice"),
        (F.col("ups") / F.col("n_rows")).alias("rate"),
    )
    running_window = Window.partitionBy(*group_cols, "slice").orderBy("p_up")
    return (
        scores.unionByName(rates, allowMissingColumns=True)
        .repartitionById(n_slices, "slice")
        .select(
            *group_cols,
            "p_up",
            "n_rows",
            F.max("rate").over(running_window).alias("p_calibrated"),
        )
        .where(F.col("n_rows").isNotNull())
    )


def _level_widths(n_slices: int, fan_in: int) -> list[int]:
    """Return the number of slices pooled together at each merge level, from one to all."""
    widths = [1]
    while widths[-1] < n_slices:
        widths.append(widths[-1] * fan_in)
    return widths


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks until rates strictly increase. Each is keyed by its minimum score."""
    blocks = blocks.sort_values("p_up", ignore_index=True)
    pooled = []
    for last, (ups, n_rows) in enumerate(
        zip(blocks["ups"].tolist(), blocks["n_rows"].tolist())
    ):
        first = last
        while pooled and pooled[-1][2] * n_rows >= ups * pooled[-1][3]:
            first, _, prev_ups, prev_n_rows = pooled.pop()
            ups, n_rows = ups + prev_ups, n_rows + prev_n_rows
        pooled.append((first, last, ups, n_rows))
    first_indices, last_indices, ups, n_rows = map(list, zip(*pooled))
    last_slices = blocks["last_slice"].to_numpy()[last_indices]
    return blocks.iloc[first_indices].assign(
        ups=ups, n_rows=n_rows, last_slice=last_slices
    )
