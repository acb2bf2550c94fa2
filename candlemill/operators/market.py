"""Daily cross-sectional statistics, computed without moving all of a day's tickers to one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions import indicators
from candlemill.functions.doubles import quantize_for_comparison
from candlemill.functions.prices import to_ticks
from candlemill.operators.ordering import running_totals


def rank_top_movers(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers. Each task shuffles only its local top N."""
    change = F.col("return_1d")
    rank_window = Window.partitionBy("bar_date", "side").orderBy(
        F.desc("size"), "ticker"
    )
    return (
        gold.filter(change != 0)
        .withColumn("side", F.when(change > 0, "up").otherwise("down"))
        .withColumn("size", quantize_for_comparison(F.abs(change)))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "bar_date", "side", "place", "ticker", change, "volume_ratio_20d", "rsi_14"
        )
    )


def compute_market_breadth(bars: DataFrame, ma_length: int = 50) -> DataFrame:
    """Compute daily advances, declines, closes above the moving average and exact median return."""
    change, n_bars = F.col("change"), F.col("n_bars")
    return_counts = (
        _compute_daily_moves(bars, ma_length)
        .groupBy("bar_date", change)
        .agg(
            F.count("*").alias("n_bars"),
            F.count(change).alias("known"),
            F.count_if("above").alias("n_above"),
        )
    )
    rank = F.col("known_so_far")
    n_non_null = F.col("known_total")
    # With an even count the two middle ranks may fall on different returns.
    lower_median = F.min(F.when(2 * rank >= n_non_null, change))
    upper_median = F.min(F.when(2 * rank > n_non_null, change))
    directions = {"n_up": change > 0, "n_down": change < 0, "n_flat": change == 0}
    daily_stats = (
        running_totals(return_counts, ["bar_date"], ["change"], ["known"])
        .groupBy("bar_date")
        .agg(
            F.sum(n_bars).alias("n_tickers"),
            *(
                F.sum(F.when(cond, n_bars).otherwise(0)).alias(n)
                for n, cond in directions.items()
            ),
            F.sum("n_above").alias("n_above_ma"),
            ((lower_median + upper_median) / 2).alias("median_return"),
        )
    )
    # An unpartitioned window is safe here because only one row per date remains.
    net_advances = F.sum(F.col("n_up") - F.col("n_down")).over(
        Window.orderBy("bar_date")
    )
    return daily_stats.withColumn("advance_decline", net_advances)


def _compute_daily_moves(bars: DataFrame, length: int) -> DataFrame:
    """Compute each bar's return and flag closes above the moving average, compared exactly."""
    series = indicators.ticker_series()
    close = F.col("ticks")
    return (
        bars.withColumn("ticks", to_ticks(F.col("close")))
        .withColumn("total", indicators.cumulative_sum(close, series))
        .select(
            "bar_date",
            indicators.simple_return(close, 1, series).alias("change"),
            indicators.is_above_average(close, F.col("total"), length, series).alias(
                "above"
            ),
        )
    )
