"""Evaluate logged direction forecasts against the actual next close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.indicators import ticker_series
from candlemill.functions.prices import relative_change, to_ticks
from candlemill.ml.metrics import classification_metrics, predicted_class
from candlemill.operators.keys import deduplicate_by_key
from candlemill.operators.ordering import running_totals
from candlemill.schemas import KEY_COLUMNS

FORECAST_KEY = ["model", *KEY_COLUMNS]
SCORING_ORDER = ["scored_at", "p_up"]


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast with a valid probability for each model and bar."""
    valid = forecasts.filter(F.col("p_up").between(0, 1))
    return deduplicate_by_key(valid, FORECAST_KEY, SCORING_ORDER)


def compute_next_returns(bars: DataFrame) -> DataFrame:
    """Add `target` and `next_return`, dropping bars that have no next bar."""
    close = to_ticks(F.col("close"))
    next_close = F.col("following")
    outcome_cols = {
        "target": (next_close > close).cast("int"),
        "next_return": relative_change(next_close, close),
    }
    return (
        bars.withColumn("following", to_ticks(F.lead("close").over(ticker_series())))
        .filter(next_close.isNotNull())
        .withColumns(outcome_cols)
        .drop("following")
    )


def join_outcomes(forecasts: DataFrame, next_returns: DataFrame) -> DataFrame:
    """Inner join forecasts to the outcomes from `compute_next_returns` and add `prediction`."""
    prediction = predicted_class(F.col("p_up")).alias("prediction")
    return forecasts.join(next_returns, KEY_COLUMNS).select(
        *FORECAST_KEY, "p_up", prediction, "target", "next_return"
    )


def yearly_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute class balance, accuracy, precision and ROC AUC per model and year."""
    with_year = outcomes.withColumn("year", F.year("bar_date"))
    return classification_metrics(with_year, ["model", "year"]).drop("n_up")


def ticker_metrics(outcomes: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute metrics per model and ticker, with its majority training class as the baseline."""
    majority = train_df.groupBy("ticker").agg(
        (2 * F.sum("target") > F.count("*")).alias("mostly_up")
    )
    n_rows, n_up = F.col("n_rows"), F.col("n_up")
    baseline = F.when(F.col("mostly_up"), n_up).otherwise(n_rows - n_up) / n_rows
    # A model has one outcome per ticker and date, so group size is bounded by the number of dates.
    group_cols = ["model", "ticker"]
    return (
        classification_metrics(
            outcomes.repartition(*group_cols), group_cols, small_groups=True
        )
        .join(majority, "ticker", "left")
        .withColumns(
            {"baseline_accuracy": baseline, "lift": F.col("accuracy") - baseline}
        )
        .select(
            *group_cols,
            n_rows,
            "accuracy",
            "precision",
            "roc_auc",
            "baseline_accuracy",
            "lift",
        )
    )


def daily_accuracy(outcomes: DataFrame) -> DataFrame:
    """Compute accuracy per model and date."""
    return (
        outcomes.groupBy("model", "bar_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("prediction") == F.col("target")).alias("n_correct"),
            F.sum("target").alias("n_up"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
    )


def decile_metrics(outcomes: DataFrame) -> DataFrame:
    """Bucket each model's forecasts into score deciles and summarize their outcomes."""
    with_unit_count = outcomes.drop("prediction").withColumn("n", F.lit(1))
    return (
        running_totals(with_unit_count, ["model"], ["p_up", *KEY_COLUMNS], ["n"])
        .groupBy(
            "model", F.expr("int(10 * (n_so_far - 1) div n_total + 1)").alias("decile")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min("p_up").alias("min_p_up"),
            F.max("p_up").alias("max_p_up"),
            F.avg("p_up").alias("mean_p_up"),
            F.avg("target").alias("up_rate"),
            F.avg("next_return").alias("mean_next_return"),
        )
    )


def compare_model_pairs(outcomes: DataFrame) -> DataFrame:
    """Compare each pair of models on the bars that both scored.

    Bars are pre-aggregated by `line_up`: which models scored them and which were correct. Pairs are
    built from these aggregates, whose row count depends on the number of models rather than bars.
    """
    model_result = F.struct(
        "model", (F.col("prediction") == F.col("target")).alias("right")
    )
    current, other = F.col("own"), F.col("rival")
    aggregated = (
        outcomes.withColumn("own", model_result)
        .withColumn(
            "line_up",
            F.sort_array(
                F.collect_list(current).over(Window.partitionBy(*KEY_COLUMNS))
            ),
        )
        .groupBy("line_up", current)
        .agg(
            F.count("*").alias("n_bars"),
            F.sum((F.col("p_up") - F.col("target")) ** 2).alias("error"),
        )
    )
    is_model_a = current["model"] < other["model"]
    conditions = {
        "n_shared": F.lit(True),
        "both_right": current["right"] & other["right"],
        "only_a_right": current["right"] & ~other["right"],
        "only_b_right": ~current["right"] & other["right"],
        "both_wrong": ~current["right"] & ~other["right"],
    }
    n_bars = F.col("n_bars")
    squared_error = F.col("error")
    return (
        aggregated.withColumn("rival", F.explode(F.array_remove("line_up", current)))
        .groupBy(
            F.least(current["model"], other["model"]).alias("model_a"),
            F.greatest(current["model"], other["model"]).alias("model_b"),
        )
        .agg(
            *(
                F.sum(F.when(is_model_a & c, n_bars).otherwise(0)).alias(n)
                for n, c in conditions.items()
            ),
            (
                F.sum(F.when(is_model_a, squared_error))
                / F.sum(F.when(is_model_a, n_bars))
            ).alias("brier_a"),
            (
                F.sum(F.when(~is_model_a, squared_error))
                / F.sum(F.when(~is_model_a, n_bars))
            ).alias("brier_b"),
        )
    )
