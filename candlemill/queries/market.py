"""Market-wide feature analytics across all tickers."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import market, profiles, twins
from candlemill.queries.inputs import read_gold, read_silver


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return market.rank_top_movers(read_gold(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advances, declines, median return and closes above their moving average."""
    return market.compute_market_breadth(read_silver(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's null count, range, mean and standard deviation by year."""
    return profiles.compute_yearly_profile(read_gold(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature over all bars."""
    return profiles.estimate_quantiles(read_gold(spark, data_dir))


def approx_twin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with almost perfectly correlated returns within a quarter."""
    return twins.find_correlated_pairs(read_gold(spark, data_dir))
