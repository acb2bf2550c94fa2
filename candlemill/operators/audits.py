"""Data quality checks on loaded bars: missing data, anomalies and mismatches between sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import utc_date
from candlemill.functions.indicators import ticker_series
from candlemill.functions.prices import relative_change, to_ticks
from candlemill.operators.bars import latest_load
from candlemill.schemas import (
    DAILY_SOURCE,
    HISTORY_SOURCE,
    KEY_COLUMNS,
    PRICE_COLUMNS,
    VALUE_COLUMNS,
)

# 2^15 registers give a standard error of about half a percent.
HLL_PRECISION = 15


def check_freshness(
    loads: DataFrame, watchlist: DataFrame, run_date: Column
) -> DataFrame:
    """Classify watchlist tickers as fresh, stale or missing on `run_date`, using calendar days."""
    date_ranges = loads.groupBy("ticker").agg(
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_refreshed"),
        F.count_distinct("bar_date").alias("n_bars"),
    )
    days_behind = F.col("days_behind")
    state = (
        F.when(days_behind.isNull(), "missing")
        .when(days_behind > 0, "stale")
        .otherwise("fresh")
    )
    return (
        watchlist.select("ticker")
        .distinct()
        .join(date_ranges, "ticker", "left")
        .withColumn("days_behind", F.datediff(run_date, "last_refreshed"))
        .fillna({"n_bars": 0})
        .select(
            "ticker",
            state.alias("state"),
            "first_date",
            "last_refreshed",
            "n_bars",
            days_behind,
        )
    )


def find_date_gaps(loads: DataFrame) -> DataFrame:
    """Find each ticker's ranges of missing trading days (dates on which any ticker has a bar)."""
    date_window = Window.orderBy("bar_date")
    # At most 366 rows per year, regardless of the number of tickers.
    calendar = (
        loads.select("bar_date")
        .distinct()
        .select(
            "bar_date",
            F.row_number().over(date_window).cast("bigint").alias("day_no"),
            F.lag("bar_date").over(date_window).alias("day_before"),
            F.lead("bar_date").over(date_window).alias("day_after"),
        )
    )
    ticker_window = ticker_series()
    return (
        loads.select(*KEY_COLUMNS)
        .distinct()
        .join(F.broadcast(calendar), "bar_date")
        .select(
            "ticker",
            F.lag("day_after").over(ticker_window).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day_no") - F.lag("day_no").over(ticker_window) - 1).alias(
                "n_missing"
            ),
            F.lag("bar_date").over(ticker_window).alias("previous_bar"),
            F.col("bar_date").alias("next_bar"),
        )
        .filter(F.col("n_missing") > 0)
    )


def find_anomalous_bars(bars: DataFrame) -> DataFrame:
    """Find bars with invalid values, or whose close changed by a factor of 1.5 or more."""
    close = F.col("close")
    prev_close = F.col("prev_close")
    is_jump = (2 * close >= 3 * prev_close) | (3 * close <= 2 * prev_close)
    low, high = F.col("low"), F.col("high")
    flags = {
        "nonpositive_price": F.least(*PRICE_COLUMNS) <= 0,
        "bad_range": ~(F.col("open").between(low, high) & close.between(low, high)),
        "negative_volume": F.col("volume") < 0,
        "jump": F.coalesce((prev_close > 0) & is_jump, F.lit(False)),
    }
    return (
        bars.withColumn("prev_close", F.lag(close).over(ticker_series()))
        .withColumns(flags)
        .filter(F.greatest(*flags))
        .select(*KEY_COLUMNS, close, prev_close, *flags)
    )


def compare_sources(loads: DataFrame) -> DataFrame:
    """Compare the two vendors' latest loads for every bar present in both sources."""
    source = F.col("source")
    daily = F.col("daily")
    history = F.col("history")
    max_price_diff = F.greatest(
        *(F.abs(daily[name] - history[name]) for name in PRICE_COLUMNS)
    )
    relative_close_diff = relative_change(
        to_ticks(daily["close"]), to_ticks(history["close"])
    )
    return (
        loads.filter(source.isin(DAILY_SOURCE, HISTORY_SOURCE))
        .groupBy(*KEY_COLUMNS)
        .agg(
            latest_load(source == DAILY_SOURCE).alias("daily"),
            latest_load(source == HISTORY_SOURCE).alias("history"),
        )
        .filter(daily.isNotNull() & history.isNotNull())
        .select(
            *KEY_COLUMNS,
            daily["close"].alias("daily_close"),
            history["close"].alias("history_close"),
            daily["volume"].alias("daily_volume"),
            history["volume"].alias("history_volume"),
            max_price_diff.alias("max_price_gap"),
            relative_close_diff.alias("close_gap_ratio"),
            ((max_price_diff == 0) & (daily["volume"] == history["volume"])).alias(
                "agree"
            ),
        )
    )


def compare_with_replay(replayed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count rows per ticker that upserting `replayed` into `stored` would insert, update or keep."""
    new, old = F.col("new"), F.col("old")
    is_affected = new.isNotNull() & ~new.eqNullSafe(old)
    return (
        replayed.select(*KEY_COLUMNS, F.struct(*VALUE_COLUMNS).alias("new"))
        .join(
            stored.select(*KEY_COLUMNS, F.struct(*VALUE_COLUMNS).alias("old")),
            KEY_COLUMNS,
            "full",
        )
        .groupBy("ticker")
        .agg(
            F.count_if(old.isNull()).alias("n_only_raw"),
            F.count_if(new.isNull()).alias("n_only_stored"),
            F.count_if(new == old).alias("n_equal"),
            F.count_if(new != old).alias("n_different"),
            F.min(F.when(is_affected, F.col("bar_date"))).alias("first_affected"),
        )
    )


def estimate_load_cardinality(loads: DataFrame) -> DataFrame:
    """Estimate the distinct tickers and bars loaded per UTC month and overall (scope `all`).

    The overall row merges the monthly HLL sketches, so the loads are read and hashed only once.
    """
    key_hashes = {"tickers": F.xxhash64("ticker"), "bars": F.xxhash64(*KEY_COLUMNS)}
    monthly = loads.groupBy(
        F.trunc(utc_date(F.col("loaded_at")), "month").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(value, HLL_PRECISION).alias(name)
            for name, value in key_hashes.items()
        ),
    )
    year_month = F.substring_index(F.col("month").cast("string"), "-", 2)
    overall = monthly.agg(
        F.lit("all").alias("scope"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in key_hashes),
    )
    sketches = monthly.select(
        year_month.alias("scope"), "n_rows", *key_hashes
    ).unionByName(overall)
    estimates = (
        F.hll_sketch_estimate(name).alias(f"approx_{name}") for name in key_hashes
    )
    return sketches.select("scope", "n_rows", *estimates)
