"""Deduplicate loaded bars and reshape them by ticker and period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import relative_change, to_ticks
from candlemill.operators.keys import deduplicate_by_key
from candlemill.schemas import KEY_COLUMNS, VALUE_COLUMNS

LOAD_ORDER = ["loaded_at", "source", *VALUE_COLUMNS]

# Lookback length of each history span.
COMPACT_BARS = 100
SPAN_MONTHS = {"1y": 12, "5y": 60}
FULL_HISTORY_SPANS = ["full", "max"]


def deduplicate(loads: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per ticker and date, breaking ties by source and values."""
    return deduplicate_by_key(loads, KEY_COLUMNS, LOAD_ORDER)


def latest_load(condition: Column | None = None) -> Column:
    """Aggregate to the load that `deduplicate` would keep, optionally filtering by `condition`."""
    load = F.struct(*LOAD_ORDER)
    return F.max(load if condition is None else F.when(condition, load))


def flag_matching_keys(bars: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each bar's key, close and volume, with `marked` set if its key is in `keys`.

    Keys are matched to bars in a shuffle by ticker, which downstream windows need anyway.
    """
    return (
        bars.select(*KEY_COLUMNS, "close", "volume", F.lit(False).alias("marked"))
        .unionByName(
            keys.select(*KEY_COLUMNS, F.lit(True).alias("marked")),
            allowMissingColumns=True,
        )
        .repartition("ticker")
        .groupBy(*KEY_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in ("close", "volume", "marked")))
        .filter(F.isnotnull("close"))
    )


def max_bar_date(bars: DataFrame) -> Column:
    """Return the latest bar date as a scalar subquery."""
    return bars.agg(F.max("bar_date")).scalar()


def recency_rank() -> Column:
    """Rank each ticker's bars by descending date, starting at 1 for the latest."""
    return F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("bar_date")))


def nest_series(bars: DataFrame) -> DataFrame:
    """Nest deduplicated bars per ticker, newest first; the number of dates bounds array size."""
    return bars.groupBy("ticker").agg(
        F.max("bar_date").alias("last_refreshed"),
        F.count("*").alias("n_bars"),
        F.sort_array(
            F.collect_list(F.struct("bar_date", *VALUE_COLUMNS)), asc=False
        ).alias("bars"),
    )


def slice_history(bars: DataFrame, watchlist: DataFrame, as_of: Column) -> DataFrame:
    """Filter each watchlist ticker's bars to each requested span; unknown spans return no rows."""
    span = F.col("span")
    requested_spans = (
        watchlist.fillna({"span": "compact"})
        .filter(span.isin("compact", *SPAN_MONTHS, *FULL_HISTORY_SPANS))
        .select("ticker", span)
        .distinct()
    )
    in_span = span.isin(FULL_HISTORY_SPANS) | (
        (span == "compact") & (F.col("recency") <= COMPACT_BARS)
    )
    for name, months in SPAN_MONTHS.items():
        in_span |= (span == name) & (F.col("bar_date") > F.add_months("as_of", -months))
    return (
        bars.withColumns({"recency": recency_rank(), "as_of": as_of})
        .join(requested_spans, "ticker")
        .filter(in_span)
        .select("ticker", span, "bar_date", "recency", *VALUE_COLUMNS)
    )


def resample(bars: DataFrame, grains: Sequence[str] = ("week", "month")) -> DataFrame:
    """Resample bars to weeks, months, quarters or years, adding the period-over-period return."""
    periods = F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                F.trunc("bar_date", grain).alias("period_start"),
            )
            for grain in grains
        )
    )
    # Repartition by ticker so the aggregation and the window share one shuffle.
    resampled = (
        bars.repartition("ticker")
        .select("*", F.inline(periods))
        .groupBy("ticker", "grain", "period_start")
        .agg(
            F.min_by("open", "bar_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "bar_date").alias("close"),
            F.sum(F.col("volume").cast("decimal(28,0)")).alias("volume"),
            F.count("*").alias("n_bars"),
        )
    )
    close = to_ticks(F.col("close"))
    prev_close = F.lag(close).over(
        Window.partitionBy("ticker", "grain").orderBy("period_start")
    )
    return resampled.withColumn("period_return", relative_change(close, prev_close))
