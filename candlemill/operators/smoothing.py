"""Recursive indicators: each value depends on the previous one, so window frames do not apply."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions import indicators
from candlemill.functions.prices import to_ticks
from candlemill.schemas import KEY_COLUMNS


def compute_smoothed_indicators(
    bars: DataFrame, ema_length: int = 20, rsi_length: int = 14
) -> DataFrame:
    """Compute the exponential moving average of the close and the RSI with Wilder's smoothing."""
    bar_return = indicators.simple_return(
        to_ticks(F.col("close")), 1, indicators.ticker_series()
    )
    inputs = (
        bars.repartition("ticker")
        .withColumn("bar_return", bar_return)
        .select(
            *KEY_COLUMNS,
            F.col("close").cast("double"),
            indicators.gain(F.col("bar_return")).alias("gain"),
            indicators.loss(F.col("bar_return")).alias("loss"),
        )
        .sortWithinPartitions(*KEY_COLUMNS)
    )
    weights = {
        "close": 2 / (ema_length + 1),
        "gain": 1 / rsi_length,
        "loss": 1 / rsi_length,
    }
    return inputs.mapInPandas(partial(_smooth_batches, weights), inputs.schema).select(
        *KEY_COLUMNS,
        F.col("close").alias(f"ema_{ema_length}"),
        indicators.strength_index(F.col("gain"), F.col("loss")).alias(
            f"rsi_smoothed_{rsi_length}"
        ),
    )


def _smooth_batches(
    weights: dict[str, float], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Exponentially smooth sorted batches per ticker. A batch's last result seeds the next one."""
    last_row = None
    for batch in batches:
        pdf = pd.concat([last_row, batch], ignore_index=True)
        group_id = (pdf["ticker"] != pdf["ticker"].shift()).cumsum()
        for name, weight in weights.items():
            smoothed = (
                pdf[name].groupby(group_id).ewm(alpha=weight, adjust=False).mean()
            )
            pdf[name] = smoothed.to_numpy()
        last_row = pdf.tail(1)
        yield pdf.tail(len(batch))
