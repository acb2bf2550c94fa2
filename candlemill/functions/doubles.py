"""Expressions for comparing and bucketing doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Features that match to this many decimal places are equal, regardless of summation order.
COMPARED_DECIMALS = 9


def quantize_for_comparison(value: Column) -> Column:
    """Scale by `10**COMPARED_DECIMALS` and round half away from zero.

    Unlike `round`, this avoids converting every double to a decimal via a string.
    """
    scaled = value * 10.0**COMPARED_DECIMALS
    rounded = F.rint(scaled)
    return F.when(
        F.abs(scaled - rounded) == 0.5, scaled + F.signum(scaled) / 2
    ).otherwise(rounded)


def magnitude_band(value: Column, bands_per_doubling: int = 256) -> Column:
    """Return a non-decreasing log-scale band index. Beyond 1, band width grows with magnitude."""
    return (F.signum(value) * F.log2(F.abs(value) + 1) * bands_per_doubling).cast("int")


def varies(column: str) -> Column:
    """Return an aggregate that checks whether a column has more than one distinct value.

    Standard deviation is unreliable here: merging partial means can give a constant column a
    tiny nonzero variance.
    """
    return F.min(column) < F.max(column)
