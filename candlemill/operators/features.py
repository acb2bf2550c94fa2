"""Rolling features of deduplicated bars. All windows share one shuffle and one sort."""

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions import indicators
from candlemill.functions.prices import to_ticks
from candlemill.operators.bars import flag_matching_keys, recency_rank
from candlemill.schemas import FEATURE_COLUMNS, KEY_COLUMNS

# Maps each gold feature to its indicator family and window length in bars.
GOLD_INDICATORS = {
    "return_1d": ("return", 1),
    "return_5d": ("return", 5),
    "return_20d": ("return", 20),
    "ma_5d": ("ma", 5),
    "ma_20d": ("ma", 20),
    "ma_50d": ("ma", 50),
    "volatility_20d": ("volatility", 20),
    "volume_ratio_20d": ("volume_ratio", 20),
    "rsi_14": ("rsi", 14),
}
INDICATOR_FAMILIES = ["return", "ma", "volatility", "volume_ratio", "rsi"]

# Number of preceding bars that a gold row depends on.
LOOKBACK = 49

# Spark recomputes a sliding frame for every row, so longer windows are merged from two halves.
MAX_FRAME_LENGTH = 20


def with_indicators(
    bars: DataFrame,
    specs: Mapping[str, tuple[str, int]],
    series: WindowSpec | None = None,
) -> DataFrame:
    """Add a column for each `name: (family, length)`, computed per ticker or over `series`."""
    if series is None:
        # Repartition first to keep the helper columns out of the shuffle.
        bars, series = bars.repartition("ticker"), indicators.ticker_series()
    direct_exprs, derived_exprs, lengths = {}, {}, set()
    for name, (family, length) in specs.items():
        if family in ("volatility", "rsi"):
            derived_exprs[name] = _build_indicator(family, length, series)
            lengths |= _required_window_lengths(length)
        else:
            direct_exprs[name] = _build_indicator(family, length, series)

    summaries = {
        f"_summary_{n}": _windowed_return_summary(n, series)
        for n in lengths
        if n <= MAX_FRAME_LENGTH
    }
    prepared = bars.withColumn("_close", to_ticks(F.col("close"))).withColumns(
        _build_helper_columns(series)
    )
    features = prepared.withColumns(direct_exprs | summaries)
    for length in sorted(n for n in lengths if n > MAX_FRAME_LENGTH):
        n_recent, n_earlier = _split_window_length(length)
        merged = indicators.merge_return_summaries(
            F.col(f"_summary_{n_recent}"), F.col("_earlier")
        )
        earlier = F.lag(f"_summary_{n_earlier}", n_recent).over(series)
        features = features.withColumn("_earlier", earlier).withColumn(
            f"_summary_{length}", merged
        )
    return features.withColumns(derived_exprs).select(*bars.columns, *specs)


def _split_window_length(length: int) -> tuple[int, int]:
    return length - length // 2, length // 2


def _required_window_lengths(length: int) -> set[int]:
    """Return `length` and all the sub-window lengths needed to build its summary."""
    return {length}.union(
        *map(
            _required_window_lengths,
            _split_window_length(length) if length > MAX_FRAME_LENGTH else (),
        )
    )


@lru_cache
def _build_helper_columns(series: WindowSpec) -> dict[str, Column]:
    return {
        "_return": indicators.simple_return(F.col("_close"), 1, series),
        "_close_total": indicators.cumulative_sum(F.col("_close"), series),
        "_volume_total": indicators.cumulative_sum(F.col("volume"), series),
    }


@lru_cache
def _windowed_return_summary(length: int, series: WindowSpec) -> Column:
    return indicators.return_summary(F.col("_return"), length, series)


@lru_cache
def _build_indicator(family: str, length: int, series: WindowSpec) -> Column:
    if length < 1:
        raise ValueError(f"A window needs at least one bar, not {length}.")
    match family:
        case "return":
            return indicators.simple_return(F.col("_close"), length, series)
        case "ma":
            return indicators.moving_average(F.col("_close_total"), length, series)
        case "volatility":
            return indicators.volatility(F.col(f"_summary_{length}"))
        case "volume_ratio":
            return indicators.volume_ratio(
                F.col("volume"), F.col("_volume_total"), length, series
            )
        case "rsi":
            return indicators.rsi(F.col(f"_summary_{length}"))
    raise ValueError(
        f"Unknown indicator family {family!r}; choose from {INDICATOR_FAMILIES}."
    )


def compute_gold_features(
    bars: DataFrame, keep: Sequence[str] = (), series: WindowSpec | None = None
) -> DataFrame:
    """Return each bar's key, close, volume and nine features, followed by the `keep` columns."""
    features = with_indicators(bars, GOLD_INDICATORS, series)
    return features.select(*KEY_COLUMNS, "close", "volume", *FEATURE_COLUMNS, *keep)


def is_scorable() -> Column:
    """Check that all nine features of a gold row are non-null."""
    return F.expr(" and ".join(f"{name} is not null" for name in FEATURE_COLUMNS))


def compute_multi_horizon_features(
    bars: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Return one row per bar and window length, with all five indicator families."""
    horizons = sorted(set(horizons))
    specs = {
        f"{family}_{n}": (family, n) for n in horizons for family in INDICATOR_FAMILIES
    }
    horizon_structs = (
        F.struct(
            F.lit(n).alias("horizon"),
            *(
                F.col(f"{family}_{n}").alias(f"{family}_n")
                for family in INDICATOR_FAMILIES
            ),
        )
        for n in horizons
    )
    return with_indicators(bars, specs).select(
        *KEY_COLUMNS, F.inline(F.array(*horizon_structs))
    )


def latest_features(bars: DataFrame) -> DataFrame:
    """Compute each ticker's latest gold row, using only the bars in its lookback window."""
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("bar_date"))
    full_frame = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = bars.withColumns(
        {"recency": recency_rank(), "n_bars": F.count("*").over(full_frame)}
    )
    recent_bars = ranked.filter(F.col("recency") <= LOOKBACK + 1)
    return (
        compute_gold_features(
            recent_bars, ["n_bars", "recency"], indicators.ticker_series()
        )
        .filter(F.col("recency") == 1)
        .drop("recency")
        .withColumn("scorable", is_scorable())
    )


def compute_affected_features(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the gold rows whose windows include a key in `updates`.

    Bars that are too old to contribute to these rows are filtered out before any feature is
    computed.
    """
    series = indicators.ticker_series()
    full_frame = series.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = flag_matching_keys(bars, updates).withColumn(
        "position", F.row_number().over(series)
    )
    position = F.col("position")
    update_position = F.when(F.col("marked"), position)
    flags = {
        "needed": position >= F.min(update_position).over(full_frame) - LOOKBACK,
        "reached": position <= F.max(update_position).over(series) + LOOKBACK,
    }
    input_bars = numbered.withColumns(flags).filter("needed")
    return (
        compute_gold_features(input_bars, ["reached"], series)
        .filter("reached")
        .drop("reached")
    )
