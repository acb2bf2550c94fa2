"""Trailing indicators over a series of bars.

`window` covers one ticker in date order. Lookback windows span `periods` bars rather than days,
end at the current bar and are shorter at the start of a series.
"""

from functools import cache

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.prices import TICKS_PER_UNIT, relative_change

_HALF_BITS = 32


@cache
def ticker_series(*split_by: str) -> WindowSpec:
    """Return a per-ticker window ordered by date. One bar per date bounds the partition size."""
    return Window.partitionBy("ticker", *split_by).orderBy("bar_date")


def cumulative_sum(value: Column, window: WindowSpec) -> Column:
    """Return the exact running total of a 64-bit integer column, for use with `trailing_sum`.

    The high and low 32 bits are summed separately, which cannot overflow and is several times
    faster than a wide decimal.
    """
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high, low = (F.sum(half).over(frame) for half in _split_high_low(value))
    return F.struct(high.alias("upper"), low.alias("lower"))


def trailing_sum(cumsum: Column, periods: int, window: WindowSpec) -> Column:
    """Sum the last `periods` bars, rounding once to a double. Cost is independent of `periods`."""
    return _combine_high_low(*_trailing_high_low_sums(cumsum, periods, window))


def trailing_count(periods: int, window: WindowSpec) -> Column:
    """Return the number of bars in the lookback window, at most `periods`."""
    return F.least(F.row_number().over(window), F.lit(periods))


def simple_return(close_ticks: Column, periods: int, window: WindowSpec) -> Column:
    """Return the fractional change from the close `periods` bars earlier."""
    return relative_change(close_ticks, F.lag(close_ticks, periods).over(window))


def moving_average(ticks_cumsum: Column, periods: int, window: WindowSpec) -> Column:
    """Return the moving average close. Summation is exact, so a constant series gives its close."""
    divisor = trailing_count(periods, window) * float(TICKS_PER_UNIT)
    return trailing_sum(ticks_cumsum, periods, window) / divisor


def is_above_average(
    value: Column, cumsum: Column, periods: int, window: WindowSpec
) -> Column:
    """Check whether a value exceeds its mean over `periods` bars, using exact arithmetic."""
    halves = zip(
        _split_high_low(value),
        _trailing_high_low_sums(cumsum, periods, window),
        strict=True,
    )
    return (
        _combine_high_low(
            *(half * trailing_count(periods, window) - total for half, total in halves)
        )
        > 0
    )


def volume_ratio(
    volume: Column, volume_cumsum: Column, periods: int, window: WindowSpec
) -> Column:
    """Return the ratio of volume to its trailing mean, or null if the mean is zero."""
    volume_sum = trailing_sum(volume_cumsum, periods, window)
    return F.try_divide(
        volume.cast("double") * trailing_count(periods, window), volume_sum
    )


def gain(bar_return: Column) -> Column:
    """Compute the positive part of a return; zero if the return is negative or null."""
    return F.greatest(F.lit(0.0), bar_return)


def loss(bar_return: Column) -> Column:
    """Compute the magnitude of a negative return; zero if the return is positive or null."""
    return gain(-bar_return)


def return_summary(bar_return: Column, periods: int, window: WindowSpec) -> Column:
    """Summarize non-null one-bar returns as count `n`, sample `variance`, `gains` and `losses`."""
    frame = window.rowsBetween(1 - periods, Window.currentRow)
    return F.struct(
        F.count(bar_return).over(frame).alias("n"),
        F.var_samp(bar_return).over(frame).alias("variance"),
        F.sum(gain(bar_return)).over(frame).alias("gains"),
        F.sum(loss(bar_return)).over(frame).alias("losses"),
    )


def merge_return_summaries(recent: Column, earlier: Column) -> Column:
    """Merge the `return_summary` structs of two windows (Chan, Golub and LeVeque, 1979).

    `earlier` is null when the series has too little history.
    """
    parts = (recent, earlier)
    n, gains, losses = (
        recent[name] + earlier[name] for name in ("n", "gains", "losses")
    )
    recent_mean, earlier_mean = (
        F.try_divide(p["gains"] - p["losses"], p["n"]) for p in parts
    )
    ss_between = F.try_divide(
        (recent_mean - earlier_mean) ** 2 * recent["n"] * earlier["n"], n
    )
    ss_within = (part["variance"] * (part["n"] - 1) for part in parts)
    ss_total = sum(map(F.zeroifnull, ss_within), F.zeroifnull(ss_between))
    merged = F.struct(
        n.alias("n"),
        F.when(n > 1, ss_total / (n - 1)).alias("variance"),
        gains.alias("gains"),
        losses.alias("losses"),
    )
    return F.when(earlier.isNull(), recent).otherwise(merged)


def volatility(summary: Column) -> Column:
    """Compute the sample standard deviation of a summary's returns; null with fewer than two."""
    return F.sqrt(summary["variance"])


def rsi(summary: Column) -> Column:
    """Compute the relative strength index from simple, unsmoothed means of fractional returns."""
    return strength_index(summary["gains"], summary["losses"])


def strength_index(gains: Column, losses: Column) -> Column:
    """Scale the gain/loss ratio to the range 0 to 100, returning 100 when there are no losses."""
    return F.coalesce(100 - 100 / (1 + F.try_divide(gains, losses)), F.lit(100.0))


def _split_high_low(value: Column) -> list[Column]:
    long_value = value.cast("bigint")
    return [
        F.shiftright(long_value, _HALF_BITS),
        long_value.bitwiseAND(2**_HALF_BITS - 1),
    ]


def _combine_high_low(high: Column, low: Column) -> Column:
    return high * float(2**_HALF_BITS) + low


def _trailing_high_low_sums(
    cumsum: Column, periods: int, window: WindowSpec
) -> list[Column]:
    return [
        half - F.lag(half, periods, 0).over(window)
        for half in (cumsum["upper"], cumsum["lower"])
    ]
