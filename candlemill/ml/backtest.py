"""Backtest each model's point-in-time forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import utc_date
from candlemill.functions.indicators import ticker_series
from candlemill.ml.forecasts import (
    FORECAST_KEY,
    SCORING_ORDER,
    get_latest_forecasts,
    compute_next_returns,
)
from candlemill.ml.metrics import predicted_class
from candlemill.operators.keys import deduplicate_by_key
from candlemill.schemas import KEY_COLUMNS


def point_in_time_outcomes(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each bar's latest valid forecast made before the next bar's date, with `next_return`.

    Later rescoring does not affect the result. A bar is tradable only if both closes are positive.
    """
    next_date = F.lead("bar_date").over(ticker_series())
    returns = compute_next_returns(
        bars.select(*KEY_COLUMNS, "close", next_date.alias("next_date"))
    )
    tradable = returns.filter((F.col("close") > 0) & (F.col("next_return") > -1))
    valid_forecasts = forecasts.filter(F.col("p_up").between(0, 1)).withColumn(
        "scored_on", utc_date(F.col("scored_at"))
    )
    latest_per_day = deduplicate_by_key(
        valid_forecasts, [*FORECAST_KEY, "scored_on"], SCORING_ORDER
    )
    return get_latest_forecasts(
        latest_per_day.join(tradable, KEY_COLUMNS).filter("scored_on < next_date")
    )


def backtest(outcomes: DataFrame) -> DataFrame:
    """Compute each model's daily results for an equal-weight portfolio of its predicted gainers.

    The benchmark holds every ticker the model scored. Transaction costs are ignored. All windows
    run over dates, per model or per model and ticker, so the date range bounds their size.
    """
    is_held = F.col("holds")
    position_window = Window.partitionBy("model", "ticker", "holds").orderBy("bar_date")
    cohorts = (
        outcomes.withColumn("holds", predicted_class(F.col("p_up")) == 1)
        .withColumn(
            "last_held", F.when(is_held, F.lag("bar_date").over(position_window))
        )
        .groupBy("model", "bar_date", "holds", "last_held")
        .agg(F.count("*").alias("n"), F.sum("next_return").alias("gain"))
    )
    date_window = Window.partitionBy("model").orderBy(F.unix_date("bar_date"))
    prev_date = F.max("bar_date").over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    portfolio_return = F.try_divide(sum_if("gain", is_held), sum_if("n", is_held))
    daily_stats = (
        cohorts.withColumn("stays", F.col("last_held") == prev_date)
        .groupBy("model", "bar_date")
        .agg(
            F.sum("n").alias("n_scored"),
            sum_if("n", is_held).alias("n_held"),
            F.coalesce(portfolio_return, F.lit(0.0)).alias("strategy_return"),
            (F.sum("gain") / F.sum("n")).alias("benchmark_return"),
            sum_if("n", F.col("stays")).alias("n_staying"),
        )
    )
    n_held = F.col("n_held")
    n_retained = F.col("n_staying")
    prev_n_held = F.lag(n_held, 1, 0).over(date_window)
    weight, prev_weight = (
        1 / F.greatest(count, F.lit(1)) for count in (n_held, prev_n_held)
    )
    entry_exit_turnover = (n_held - n_retained) * weight + (
        prev_n_held - n_retained
    ) * prev_weight
    return (
        daily_stats.withColumn(
            "equity", F.product(1 + F.col("strategy_return")).over(date_window)
        )
        .withColumn(
            "benchmark_equity",
            F.product(1 + F.col("benchmark_return")).over(date_window),
        )
        .withColumn("peak", F.greatest(F.max("equity").over(date_window), F.lit(1)))
        .withColumn("drawdown", 1 - F.col("equity") / F.col("peak"))
        .withColumn(
            "turnover", entry_exit_turnover + n_retained * F.abs(weight - prev_weight)
        )
        .drop("n_staying", "peak")
    )
