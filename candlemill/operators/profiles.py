"""Feature distribution profiles, each computed in one pass that shuffles only partial aggregates."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.doubles import varies
from candlemill.schemas import FEATURE_COLUMNS
from candlemill.session import create_small_dataframe

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 4_000


def compute_yearly_profile(gold: DataFrame) -> DataFrame:
    """Compute the null count, range, mean and standard deviation of each feature per year."""
    profiles = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_null"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("stddev_value"),
        )
        for name in FEATURE_COLUMNS
    )
    by_year = gold.groupBy(F.year("bar_date").alias("year"))
    return by_year.agg(F.array(*profiles).alias("profiles")).select(
        "year", F.inline("profiles")
    )


def estimate_quantiles(
    gold: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each feature from mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n_values"),
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in FEATURE_COLUMNS
    )
    return (
        gold.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent"))
        .select(
            "feature",
            "percent",
            "n_values",
            F.get("estimates", "index").alias("estimate"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of non-null columns; null if either is constant.

    A single aggregate over all pairs is too wide for code generation. Instead, each column forms
    its own group and is paired with the next `len(columns) // 2` columns, wrapping around.
    """
    n_cols = len(columns)
    values = F.col("values")
    index = F.col("index")
    offsets = range(1, n_cols // 2 + 1)
    stats = (
        df.select(F.array(*columns).alias("values"))
        .select(values, F.posexplode(values).alias("index", "value"))
        .groupBy(index)
        .agg(
            F.count("*"),
            F.when(varies("value"), F.stddev_pop("value")).otherwise(0),
            F.array(
                *(
                    F.covar_pop("value", values[(index + offset) % n_cols])
                    for offset in offsets
                )
            ),
        )
    )
    n_rows, stddevs, covariances = 0, np.zeros(n_cols), np.zeros((n_cols, n_cols))
    for i, count, stddev, pair_covariances in stats.collect():
        n_rows, stddevs[i] = count, stddev
        pair_indices = [(i + offset) % n_cols for offset in offsets]
        covariances[i, pair_indices] = covariances[pair_indices, i] = pair_covariances

    def correlation(left: int, right: int) -> float | None:
        scale = stddevs[left] * stddevs[right]
        return np.clip(covariances[left, right] / scale, -1, 1) if scale else None

    pairs = combinations(range(n_cols), 2)
    records = ((columns[a], columns[b], n_rows, correlation(a, b)) for a, b in pairs)
    schema = "left_name string, right_name string, n_rows bigint, correlation double"
    return create_small_dataframe(df.sparkSession, records, schema)
