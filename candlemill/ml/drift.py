"""Measure each feature's distribution drift between a fold's training years and its test year.

The exact Kolmogorov-Smirnov (KS) distance needs sorted values, but only near the point where the
two empirical CDFs differ most. Counts per coarse bin (`band`) identify the bins that can contain
that point. These are split into finer bins (`strip`), and only the values in the fine bins that
remain candidates are shuffled and sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.doubles import quantize_for_comparison, magnitude_band
from candlemill.ml.folds import Folds, explode_by_test_year
from candlemill.operators.ordering import running_totals, short_running_totals
from candlemill.schemas import FEATURE_COLUMNS
from candlemill.session import materialize

# Cap on the total number of fine bins, unless the candidate coarse bins alone exceed it.
MAX_STRIPS = 100_000
MAX_STRIPS_PER_BAND = 4096

_BANDS_PER_DOUBLING = 256
_COMPARISON_KEY = ["test_year", "feature_no"]
_SPLITS = ["train", "test"]


def feature_drift(folds: Folds) -> DataFrame:
    """Compute row counts, means and the exact Kolmogorov-Smirnov distance per fold and feature."""
    values = _unpivot_and_band_features(folds)
    # A feature's value range limits it to about 50,000 bands, regardless of row count.
    bands = _flag_candidate_bins(
        _aggregate_by_split(folds, values, ["feature_no", "band"]), ["band"]
    )
    strips_per_band = MAX_STRIPS // max(1, bands.filter("contender").count())
    strips_per_doubling = _BANDS_PER_DOUBLING * max(
        1, min(strips_per_band, MAX_STRIPS_PER_BAND)
    )
    values = values.withColumn(
        "strip", magnitude_band(F.col("point"), strips_per_doubling)
    )
    bin_cols = ["band", "strip", "point"]
    strips = _flag_candidate_bins(
        _refine_candidate_bins(folds, values, bands, bin_cols[:2]), bin_cols[:2]
    )
    ecdf_steps = _refine_candidate_bins(folds, values, strips, bin_cols)
    distances = (
        running_totals(ecdf_steps, _COMPARISON_KEY, bin_cols, _SPLITS)
        .groupBy(*_COMPARISON_KEY)
        .agg(F.max(_ecdf_distance()).alias("ks_distance"))
    )
    summary = bands.groupBy(*_COMPARISON_KEY).agg(
        F.get(F.lit(FEATURE_COLUMNS), "feature_no").alias("feature"),
        *(F.sum(name).alias(f"n_{name}") for name in _SPLITS),
        *(
            (F.sum(f"{name}_sum") / F.sum(name)).alias(f"{name}_mean")
            for name in _SPLITS
        ),
    )
    return summary.join(distances, _COMPARISON_KEY).drop("feature_no")


def _unpivot_and_band_features(folds: Folds) -> DataFrame:
    """Unpivot to one binned row per feature value, merging all years before the first test year."""
    year = F.greatest("year", F.lit(folds.plan.first_test_year - 1)).alias("year")
    return (
        folds.frame.filter(F.col("year") >= folds.plan.train_start_year)
        .select(
            year, F.posexplode(F.array(*FEATURE_COLUMNS)).alias("feature_no", "value")
        )
        .withColumn("point", quantize_for_comparison(F.col("value")))
        .withColumn("band", magnitude_band(F.col("point"), _BANDS_PER_DOUBLING))
    )


def _aggregate_by_split(folds: Folds, values: DataFrame, by: list[str]) -> DataFrame:
    """Count and sum the values in the train and test splits of each fold."""
    split_by_year = {
        year: F.when(folds.plan.trains_for(year), "train").when(
            F.col("year") == year, "test"
        )
        for year in folds.test_years
    }
    yearly = values.groupBy("year", *by).agg(
        F.count("*").alias("n"), F.sum("value").alias("sum")
    )

    def sum_for_split(split: str, col_name: str) -> Column:
        return F.sum(F.when(F.col("side") == split, F.col(col_name)).otherwise(0))

    return (
        explode_by_test_year(yearly, "side", split_by_year)
        .groupBy("test_year", *by)
        .agg(
            *(sum_for_split(split, "n").alias(split) for split in _SPLITS),
            *(sum_for_split(split, "sum").alias(f"{split}_sum") for split in _SPLITS),
        )
    )


def _refine_candidate_bins(
    folds: Folds, values: DataFrame, bins: DataFrame, bin_cols: list[str]
) -> DataFrame:
    """Return the counts in `bins`, splitting each candidate by the last column of `bin_cols`."""
    group_cols = ["feature_no", *bin_cols]
    candidates = F.broadcast(
        bins.filter("contender").select("test_year", *group_cols[:-1])
    )
    candidate_values = values.join(candidates, group_cols[:-1], "left_semi")
    refined = _aggregate_by_split(folds, candidate_values, group_cols).join(
        candidates, candidates.columns
    )
    unrefined = bins.filter("not contender")
    return refined.unionByName(unrefined, allowMissingColumns=True).select(
        "test_year", *group_cols, *_SPLITS
    )


def _flag_candidate_bins(bins: DataFrame, bin_cols: list[str]) -> DataFrame:
    """Materialize `bins`, flagging those whose ECDF distance could exceed that at every bin edge."""
    upper_bound = F.greatest(
        _ecdf("train") - _ecdf_before("test"), _ecdf("test") - _ecdf_before("train")
    )
    max_edge_distance = F.max(_ecdf_distance()).over(
        Window.partitionBy(*_COMPARISON_KEY)
    )
    cumulative = short_running_totals(bins, _COMPARISON_KEY, bin_cols, _SPLITS)
    return materialize(
        cumulative.withColumn("contender", upper_bound > max_edge_distance)
    )


def _ecdf(split: str) -> Column:
    return F.col(f"{split}_so_far") / F.col(f"{split}_total")


def _ecdf_before(split: str) -> Column:
    return (F.col(f"{split}_so_far") - F.col(split)) / F.col(f"{split}_total")


def _ecdf_distance() -> Column:
    return F.abs(_ecdf("train") - _ecdf("test"))
