"""Conversions between strings, doubles and the bar table's exact numeric types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.schemas import PRICE_TYPE

TICKS_PER_UNIT = 1_000_000

_PRICE_UPPER_BOUND = 1e13
_PLAIN_DIGITS = r"^[-.0-9]*+\z"
_DECIMAL = r"^\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"
_INTEGER = r"^\s*+[+-]?\d++\s*+\z"


def is_decimal_text(text: Column) -> Column:
    """Check whether the text is a finite decimal number, of any size."""
    return text.rlike(_DECIMAL)


def is_integer_text(text: Column) -> Column:
    """Check whether the text is an integer of any size, with no decimal point or exponent."""
    return text.rlike(_INTEGER)


def is_finite(value: Column) -> Column:
    """Check that a double is not null, NaN or infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def parse_price(text: Column) -> Column:
    """Parse a price, rounding half away from zero. Return null if invalid or out of range."""
    # The decimal cast rejects 0e50, and fails the whole task on an exponent near two billion.
    magnitude = F.abs(text.try_cast("double"))
    safe_text = F.when(magnitude == 0, "0").when(magnitude < _PRICE_UPPER_BOUND, text)
    return F.when(is_decimal_text(text), safe_text.try_cast(PRICE_TYPE))


def parse_prices(texts: Column) -> Column:
    """Apply `parse_price` to an array, casting directly if it has only digits, points and signs."""
    is_plain = F.array_join(texts, "").rlike(_PLAIN_DIGITS)
    direct_cast = texts.try_cast(f"array<{PRICE_TYPE}>")
    return F.when(is_plain, direct_cast).otherwise(F.transform(texts, parse_price))


def parse_volumes(texts: Column) -> Column:
    """Parse an array of integer strings as volumes. A cast alone would trim control characters."""
    is_plain = F.array_join(texts, "").rlike(_PLAIN_DIGITS)
    validated = F.transform(texts, lambda text: F.when(is_integer_text(text), text))
    return F.when(is_plain, texts).otherwise(validated).try_cast("array<bigint>")


def format_shortest_decimal(value: Column) -> Column:
    """Format a finite, non-null double as the shortest decimal string that round-trips.

    Before Java 19, a cast formats 5e22 as 4.9999999999999996E22. Jackson, which ships with Spark,
    has the corrected algorithm on every JVM. It is not needed for up to 15 digits, since no two
    decimals that short parse to the same double.
    """
    formatter = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    cast_text = value.cast("string")
    jackson_text = F.java_method(formatter, F.lit("toString"), value, F.lit(True))
    return F.when(cast_text.rlike(r"^-?[.\d]{1,16}\z"), cast_text).otherwise(
        jackson_text
    )


def to_ticks(price: Column) -> Column:
    """Convert a price to integer millionths for fast, exact arithmetic."""
    return (price * TICKS_PER_UNIT).cast("bigint")


def relative_change(value: Column, base: Column) -> Column:
    """Return `(value - base) / base` for amounts in ticks, or null if the base is null or zero."""
    return F.try_divide(value - base, base)
