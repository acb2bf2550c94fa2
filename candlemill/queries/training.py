"""Queries for training data, walk-forward folds and model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.ml import dataset, drift, logistic, walk_forward
from candlemill.ml.boosting import BoostingParams
from candlemill.ml.folds import ORDER_BY_DATE, FoldPlan, Folds
from candlemill.ml.registry import ModelRegistry
from candlemill.operators.features import latest_features
from candlemill.operators.profiles import compute_correlations
from candlemill.plans import train
from candlemill.queries.inputs import read_gold, read_silver
from candlemill.schemas import FEATURE_COLUMNS, KEY_COLUMNS
from candlemill.sources.inputs import stream_input
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming import bars as streams

PARAM_GRID = [
    BoostingParams(learning_rate=rate, max_leaves=leaves)
    for rate in (0.05, 0.1)
    for leaves in (8, 32)
]


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with no null features, labelled with the next day's direction."""
    return _read_training_frame(spark, data_dir).drop("label_date")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows, tickers and labels per year and overall."""
    return dataset.profile_by_year(_read_training_frame(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    return compute_correlations(
        _read_training_frame(spark, data_dir), [*FEATURE_COLUMNS, "target"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each fold's training years and its test year."""
    return drift.feature_drift(_build_folds(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fit, validation and test rows of each yearly fold."""
    folds = Folds(
        _read_training_frame(spark, data_dir).select(*KEY_COLUMNS, "year", "target")
    )
    return folds.members().select("test_year", *KEY_COLUMNS, "role", "target")


def chronological_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build folds of labelled rows that hold out the latest dates; flag test-year label leakage."""
    labelled_df = dataset.build_training_frame(
        read_gold(spark, data_dir), drop_unlabelled=True
    )
    folds = Folds(
        labelled_df.select(*KEY_COLUMNS, "year", "target", "label_date"),
        FoldPlan(order=ORDER_BY_DATE),
    )
    has_leakage = (F.col("role") != "test") & (
        F.year("label_date") >= F.col("test_year")
    )
    return folds.members().select(
        "test_year",
        *KEY_COLUMNS,
        "role",
        "label_date",
        has_leakage.alias("looks_ahead")
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's size and the accuracy of predicting its majority training class."""
    return Folds(
        _read_training_frame(spark, data_dir).select("year", "target")
    ).majority_baseline()


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test row's probability with its fold's logistic regression model."""
    return logistic.score_with_pooled_model(_build_folds(spark, data_dir))


def per_ticker_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-ticker logistic regression models with the pooled model."""
    return logistic.compare_with_ticker_models(_build_folds(spark, data_dir))


def boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model and return its validation curve."""
    return walk_forward.validation_curve(
        spark, walk_forward.fit_final(_build_folds(spark, data_dir))
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the final model."""
    return walk_forward.fit_final(_build_folds(spark, data_dir)).model.importance(spark)


def parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over two learning rates and two tree sizes, comparing validation loss."""
    return walk_forward.search_parameters(_build_folds(spark, data_dir), PARAM_GRID)


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test row with the model trained on the preceding years."""
    folds = _build_folds(spark, data_dir)
    return walk_forward.out_of_sample_scores(
        folds, walk_forward.fit_years(folds, folds.test_years)
    )


def walk_forward_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier against the majority-class baseline for each test year."""
    folds = _build_folds(spark, data_dir)
    return walk_forward.fold_metrics(
        folds, walk_forward.fit_years(folds, folds.test_years)
    )


def train_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training end to end, publish to an empty registry and return a one-row summary."""
    registry = ModelRegistry(Warehouse.scratch(spark))
    return train.train_and_register(registry, read_gold(spark, data_dir)).summary


def next_day_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticker's next-day direction with the saved and reloaded final model."""
    warehouse = _build_warehouse_with_final_model(spark, data_dir)
    train.publish_signals(warehouse, latest_features(read_silver(spark, data_dir)))
    return warehouse.signals.read().drop("rsi_14")


def stream_next_day_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the bronze bars as a stream and return the latest predictions."""
    warehouse = _build_warehouse_with_final_model(spark, data_dir)
    streams.signals(warehouse, stream_input(spark, data_dir, "bronze_bars")).run()
    return warehouse.signals.read()


def _read_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.build_training_frame(read_gold(spark, data_dir))


def _build_folds(spark: SparkSession, data_dir: str) -> Folds:
    return Folds(
        _read_training_frame(spark, data_dir).select(
            *KEY_COLUMNS, *FEATURE_COLUMNS, "year", "target"
        )
    )


def _build_warehouse_with_final_model(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    train.publish_final_model(ModelRegistry(warehouse), read_gold(spark, data_dir))
    return warehouse
