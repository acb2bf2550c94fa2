"""Bronze, silver and gold readers shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.bars import deduplicate
from candlemill.operators.features import compute_gold_features
from candlemill.sources.inputs import read_input


def read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bronze bars, including duplicates."""
    return read_input(spark, data_dir, "bronze_bars")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bronze bars into silver rows without writing them."""
    return deduplicate(read_loads(spark, data_dir))


def read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold features from the silver rows without writing them."""
    return compute_gold_features(read_silver(spark, data_dir))
