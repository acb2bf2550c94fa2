"""Infer stock splits from unadjusted bars and back-adjust the preceding history.

The vendors deliver prices as traded, so a 2-for-1 split looks like a 50% loss and distorts every
window that includes it. Unlike a crash, a split happens between sessions, is close to a common
ratio, and neither reverses a recent move nor is reversed by the next bar. Normal price moves can
also match ratios below 2, so those require an inverse change in volume. Larger ratios skip this
check, because vendors may deliver volumes that are already split-adjusted.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.indicators import ticker_series
from candlemill.schemas import PRICE_TYPE, PRICE_COLUMNS

# New shares per old share in common splits. Reverse splits have the inverse ratios.
COMMON_SPLIT_RATIOS = [
    5 / 4,
    4 / 3,
    3 / 2,
    2,
    5 / 2,
    3,
    4,
    5,
    6,
    7,
    8,
    10,
    15,
    20,
    25,
    30,
    50,
    100,
]
# Maximum natural-log deviation from the ratio, for the overnight gap and the surrounding closes.
GAP_TOLERANCE = 0.04
LEVEL_TOLERANCE = 0.2
CONFIRMING_BARS = 2
VOLUME_BARS = 10


def with_split_ratio(bars: DataFrame) -> DataFrame:
    """Add `split_ratio`: new shares per old share on the first bar after a split, else null.

    A split must be confirmed by a later bar, so it is never detected on a ticker's latest bar.
    """
    series = ticker_series()
    # The logarithm of a non-positive price is null.
    log_close = F.log("close")
    avg_log_volume = F.avg(F.log("volume"))
    # Log ratios of the closes before and after the gap, paired at increasing distance from it.
    close_log_ratios = (
        F.lag(log_close, distance + 1).over(series)
        - F.lead(log_close, distance).over(series)
        for distance in range(CONFIRMING_BARS)
    )
    signals = {
        "gap": F.lag(log_close).over(series) - F.log("open"),
        "steps": F.array(*close_log_ratios),
        "volume_before": avg_log_volume.over(series.rowsBetween(-VOLUME_BARS, -1)),
        "volume_after": avg_log_volume.over(series.rowsBetween(0, VOLUME_BARS - 1)),
    }
    log_ratio = F.log("split_ratio")
    tolerance = F.least(F.abs(log_ratio) / 2, F.lit(LEVEL_TOLERANCE))
    price_matches = F.forall("steps", lambda step: F.abs(step - log_ratio) <= tolerance)
    volume_matches = (
        F.abs(F.col("volume_after") - F.col("volume_before") - log_ratio) <= tolerance
    )
    is_split = price_matches & ((F.abs(log_ratio) > math.log(1.9)) | volume_matches)
    return (
        bars.withColumns(signals)
        .withColumn("split_ratio", _match_split_ratio(F.col("gap")))
        .withColumn("split_ratio", F.when(is_split, F.col("split_ratio")))
        .drop(*signals)
    )


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Adjust prices and volumes to the share basis of the ticker's latest bar.

    `split_factor` is the product of all later split ratios. Bars after the last split keep their
    exact values; an adjusted value that overflows its type becomes null.
    """
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("bar_date"))
    later_frame = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    factor = F.col("split_factor")
    adjusted = {
        name: (F.col(name) / factor).try_cast(PRICE_TYPE) for name in PRICE_COLUMNS
    }
    adjusted["volume"] = F.round(F.col("volume") * factor).try_cast("bigint")
    return (
        with_split_ratio(bars)
        .withColumn(
            "split_factor",
            F.coalesce(F.product("split_ratio").over(later_frame), F.lit(1.0)),
        )
        .withColumns(
            {n: F.when(factor == 1, F.col(n)).otherwise(v) for n, v in adjusted.items()}
        )
    )


def _match_split_ratio(log_gap: Column) -> Column:
    """Return the split ratio matching `log_gap`, or null. Ratios near 1 use a tighter tolerance."""
    ratios = [*COMMON_SPLIT_RATIOS, *(1 / ratio for ratio in COMMON_SPLIT_RATIOS)]
    matches = (
        F.when(
            F.abs(log_gap - log_ratio) <= min(GAP_TOLERANCE, abs(log_ratio) / 10),
            float(ratio),
        )
        for ratio, log_ratio in zip(ratios, map(math.log, ratios), strict=True)
    )
    return F.coalesce(*matches)
