"""Queries that evaluate the forecasts logged by external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.ml import backtest, calibration, forecasts, metrics
from candlemill.ml.dataset import build_training_frame
from candlemill.ml.folds import FoldPlan
from candlemill.queries.inputs import read_gold, read_silver
from candlemill.sources.inputs import read_input, stream_input
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming import forecasts as streams


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest forecasts to their realized next-bar returns."""
    latest_df = forecasts.get_latest_forecasts(
        read_input(spark, data_dir, "outside_forecasts")
    )
    return forecasts.join_outcomes(
        latest_df, forecasts.compute_next_returns(read_silver(spark, data_dir))
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and exact ROC AUC per model and year."""
    return forecasts.yearly_metrics(forecast_outcomes(spark, data_dir))


def forecast_metrics_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per model and ticker against a majority-class baseline.

    Each ticker's baseline comes from its training data before the test years.
    """
    fold_plan = FoldPlan()
    dataset_df = build_training_frame(read_gold(spark, data_dir))
    train_df = dataset_df.filter(fold_plan.trains_for(fold_plan.first_test_year))
    return forecasts.ticker_metrics(forecast_outcomes(spark, data_dir), train_df)


def forecast_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return metrics.threshold_curve(forecast_outcomes(spark, data_dir), ["model"])


def forecast_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration and forward returns by score decile."""
    return forecasts.decile_metrics(forecast_outcomes(spark, data_dir))


def forecast_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the bars that both scored."""
    return forecasts.compare_model_pairs(forecast_outcomes(spark, data_dir))


def forecast_recalibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration per model, mapping scores to the observed rate of up moves."""
    return calibration.isotonic_calibration(
        forecast_outcomes(spark, data_dir), ["model"]
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model's point-in-time forecasts: daily return, equity, drawdown and turnover."""
    forecasts_df = read_input(spark, data_dir, "outside_forecasts")
    return backtest.backtest(
        backtest.point_in_time_outcomes(forecasts_df, read_silver(spark, data_dir))
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per model and month."""
    month_start = F.trunc("bar_date", "month")
    outcomes_df = forecast_outcomes(spark, data_dir).withColumn(
        "month_start", month_start
    )
    return metrics.sketched_roc_auc(outcomes_df, ["model", "month_start"])


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily accuracy from the forecast and bronze bar streams."""
    warehouse = Warehouse.scratch(spark)
    forecast_stream = stream_input(spark, data_dir, "outside_forecasts")
    streams.accuracy(
        warehouse, forecast_stream, stream_input(spark, data_dir, "bronze_bars")
    ).run()
    return warehouse.forecast_accuracy.read()
