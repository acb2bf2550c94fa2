"""Column groups and table schemas shared by all jobs."""

PRICE_TYPE = "decimal(18,6)"
MAX_TICKER_LENGTH = 10
MAX_SOURCE_LENGTH = 20

# Source identifiers for the daily and historical data vendors.
DAILY_SOURCE = "alpha_vantage"
HISTORY_SOURCE = "yahoo_finance"

KEY_COLUMNS = ["ticker", "bar_date"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]

# Model inputs, in the order used by the gold table and the feature vector.
FEATURE_COLUMNS = [
    "return_1d",
    "return_5d",
    "return_20d",
    "ma_5d",
    "ma_20d",
    "ma_50d",
    "volatility_20d",
    "volume_ratio_20d",
    "rsi_14",
]


def _ddl_fields(names: list[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_KEY_FIELDS = "ticker string, bar_date date"
_BAR_FIELDS = f"{_KEY_FIELDS}, {_ddl_fields(PRICE_COLUMNS, PRICE_TYPE)}, volume bigint, source string"

BARS_SCHEMA = f"{_BAR_FIELDS}, loaded_at timestamp"
BARS_WITH_LINEAGE_SCHEMA = f"{BARS_SCHEMA}, blob_path string"
GOLD_SCHEMA = f"{_KEY_FIELDS}, close {PRICE_TYPE}, volume bigint, {_ddl_fields(FEATURE_COLUMNS, 'double')}"
FORECASTS_SCHEMA = f"model string, {_KEY_FIELDS}, p_up double, scored_at timestamp"

INPUT_SCHEMAS = {
    "watchlist": "ticker string, span string",
    "backfill_requests": "ticker string, requested_at timestamp",
    "daily_responses": (
        "response_id bigint, run_id bigint, run_date date, ticker string, "
        "fetched_at timestamp, status int, content binary"
    ),
    "history_rows": (
        f"row_id bigint, ticker string, ts timestamp_ntz, {_ddl_fields(PRICE_COLUMNS, 'double')}, volume bigint"
    ),
    "raw_payloads": "blob_path string, content binary",
    "staged_bars": (
        f"batch_id bigint, bar_no int, {_KEY_FIELDS}, {_ddl_fields(PRICE_COLUMNS, 'decimal(28,10)')}, "
        "volume decimal(28,0), source string, received_at timestamp"
    ),
    "bronze_bars": BARS_SCHEMA,
    "outside_forecasts": FORECASTS_SCHEMA,
}
