"""Test data builders. All tickers, prices and payloads in the tests are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import (
    DAILY_SOURCE,
    FEATURE_COLUMNS,
    HISTORY_SOURCE,
    INPUT_SCHEMAS,
)
from candlemill.session import create_small_dataframe

FIRST_DAY = date(2025, 1, 1)


def make_date(day_offset: int) -> date:
    return FIRST_DAY + timedelta(days=day_offset)


def make_timestamp(minutes: int) -> datetime:
    return datetime(2025, 3, 31, 23, 55, tzinfo=UTC) + timedelta(minutes=minutes)


def frame(records: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame, where `schema` is a DDL string or a key of `INPUT_SCHEMAS`."""
    return create_small_dataframe(
        SparkSession.active(), records, INPUT_SCHEMAS.get(schema, schema)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def make_bar(
    ticker: str,
    day_offset: int,
    close: object,
    volume: int = 100,
    loaded: int = 0,
    **overrides: object,
) -> tuple:
    """Build a bronze bar whose open, high and low default to its close."""
    prices = (
        Decimal(str(overrides.get(name, close)))
        for name in ("open", "high", "low", "close")
    )
    source = overrides.get("source", DAILY_SOURCE)
    return (
        ticker,
        make_date(day_offset),
        *prices,
        volume,
        source,
        make_timestamp(loaded),
    )


def loads(*bars: tuple) -> DataFrame:
    return frame(bars, "bronze_bars")


def make_series(ticker: str, closes: Iterable, first_day: int = 0) -> list[tuple]:
    return [make_bar(ticker, first_day + n, close) for n, close in enumerate(closes)]


def random_walk(seed: int, length: int, persistence: float = 0.5) -> list[float]:
    """Generate closes where each move repeats the last direction with probability `persistence`."""
    rng = random.Random(seed)
    closes = [100.0]
    direction = 1
    while len(closes) < length:
        direction *= 1 if rng.random() < persistence else -1
        closes.append(round(closes[-1] * (1 + direction * rng.uniform(0.001, 0.02)), 4))
    return closes


def make_messy_loads(
    seed: int, tickers: Sequence[str], days: Sequence[int]
) -> list[tuple]:
    """Loads with gaps, copies, ties, corrections, flat stretches and zero or negative values."""
    rng = random.Random(seed)
    return [
        make_bar(
            ticker,
            day_offset,
            rng.choices([0, -2.5, 10, round(rng.uniform(5, 20), 6)], [1, 1, 20, 60])[0],
            rng.choice([0, -5, 100, rng.randrange(10**7)]),
            loaded=rng.randrange(10),
            source=rng.choice([DAILY_SOURCE, HISTORY_SOURCE, "other"]),
            high=rng.choice([9, 25]),
        )
        for ticker in tickers
        for day_offset in days
        for _ in range(rng.choice([0, 1, 1, 1, 2, 5]))
    ]


def make_keyed_payload(
    closes: dict[int, object], refreshed_day: int | None = None
) -> bytes:
    """Build a daily vendor payload from a mapping of day offset to closing price."""
    price_fields = ("1. open", "2. high", "3. low", "4. close")
    last_refreshed = make_date(
        max(closes, default=0) if refreshed_day is None else refreshed_day
    )
    payload = {
        "Meta Data": {"2. Symbol": "INSIDE", "3. Last Refreshed": str(last_refreshed)},
        "Time Series (Daily)": {
            str(make_date(n)): dict.fromkeys(price_fields, str(close))
            | {"5. volume": "100"}
            for n, close in closes.items()
        },
    }
    return json.dumps(payload).encode()


def make_array_payload(*closes: tuple[int, object]) -> bytes:
    """Build a backfill payload with one bar per (day offset, close) pair."""
    price_fields = ("open", "high", "low", "close")
    bars = [
        {"date": str(make_date(n))}
        | dict.fromkeys(price_fields, str(close))
        | {"volume": 100}
        for n, close in closes
    ]
    payload = {
        "source": HISTORY_SOURCE,
        "last_refreshed": str(make_date(0)),
        "bars": bars,
    }
    return json.dumps(payload).encode()


def make_payload_files(files: dict[str, bytes]) -> DataFrame:
    return frame(files.items(), "raw_payloads")


def make_response(
    response_id: int,
    ticker: str,
    content: bytes | None,
    status: int | None = 200,
    run: int = 0,
) -> tuple:
    """Build a response for the run on day `run`, fetched `response_id` minutes after the start."""
    return (
        response_id,
        run,
        make_date(run),
        ticker,
        make_timestamp(response_id),
        status,
        content,
    )


def make_history_row(
    row_id: int, ticker: str, day_offset: int, close: float | None, volume=100
) -> tuple:
    late_evening = datetime(2025, 1, 1, 23, 30) + timedelta(days=day_offset)
    return row_id, ticker, late_evening, 1.0, 1.0, 1.0, close, volume


def make_staged_row(batch_id: int, bar_no: int, loaded_bar: tuple) -> tuple:
    *leading_fields, volume, source, received_at = loaded_bar
    volume = None if volume is None else Decimal(volume)
    return batch_id, bar_no, *leading_fields, volume, source, received_at


def make_training_frame(
    features: np.ndarray,
    targets: Iterable,
    years: Iterable[int],
    tickers: Iterable[str] = "A",
) -> DataFrame:
    """Build a training DataFrame with one nine-feature row per target, cycling through tickers."""
    samples = zip(cycle(tickers), features.tolist(), years, targets)
    rows = (
        (t, make_date(n), *x, int(year), int(y))
        for n, (t, x, year, y) in enumerate(samples)
    )
    feature_ddl = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    return frame(
        rows, f"ticker string, bar_date date, {feature_ddl}, year int, target int"
    )
