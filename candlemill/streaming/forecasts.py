"""Track each model's daily accuracy from a stream of forecasts and a stream of loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.indicators import ticker_series
from candlemill.ml import forecasts
from candlemill.operators.bars import flag_matching_keys
from candlemill.schemas import KEY_COLUMNS
from candlemill.session import materialize, run_concurrently
from candlemill.sources.histories import bars_around
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.bars import merge_loads
from candlemill.streaming.runner import StreamJob


def accuracy(warehouse: Warehouse, scored: DataFrame, loads: DataFrame) -> StreamJob:
    """Resolve forecasts when their next bar arrives, and again after any correction.

    A stream-stream join cannot retract a count, so both sides are persisted in tables. The streams
    are unioned into one query so that those tables have a single writer.
    """
    combined_df = scored.select(F.struct("*").alias("forecast")).unionByName(
        loads.select(F.struct("*").alias("load")), allowMissingColumns=True
    )
    return StreamJob(
        warehouse,
        "forecast_accuracy",
        combined_df,
        partial(_update_accuracy, warehouse),
    )


def _update_accuracy(warehouse: Warehouse, batch: DataFrame) -> None:
    scored, loads = (
        batch.filter(F.col(side).isNotNull()).select(f"{side}.*")
        for side in ("forecast", "load")
    )
    latest_forecasts_df = forecasts.get_latest_forecasts(scored)
    new_forecasts_df, new_bars_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.forecasts.upsert(
            latest_forecasts_df, forecasts.SCORING_ORDER
        ),
        lambda: merge_loads(warehouse, loads),
    )
    changed_keys_df = new_forecasts_df.select(*KEY_COLUMNS).union(
        new_bars_df.select(*KEY_COLUMNS)
    )
    # A bar affects its own outcome and the previous bar's. Bars and forecasts are never deleted,
    # so an outcome can be updated but never removed.
    is_affected = F.col("marked") | F.lead("marked").over(ticker_series())
    history_df = flag_matching_keys(
        bars_around(warehouse.silver, changed_keys_df, reach=1), changed_keys_df
    )
    returns_df = forecasts.compute_next_returns(
        history_df.withColumn("reached", is_affected)
    ).filter("reached")
    returns_df = materialize(returns_df)
    quarters = warehouse.forecasts.partitions_of(returns_df)
    outcomes_table = warehouse.forecast_outcomes
    resolved_df = outcomes_table.upsert(
        forecasts.join_outcomes(warehouse.forecasts.read(quarters), returns_df)
    )
    # Outcomes can be heavily skewed by date, so broadcast the dates to avoid a shuffle join. The
    # number of distinct dates is bounded by the calendar.
    dates_df = F.broadcast(resolved_df.select("bar_date").distinct())
    affected_outcomes_df = outcomes_table.read(quarters).join(
        dates_df, "bar_date", "left_semi"
    )
    warehouse.forecast_accuracy.upsert(forecasts.daily_accuracy(affected_outcomes_df))
