"""DuckDB reference SQL for the queries in `features`."""

from candlemill.queries.bars_sql import LATEST_LOAD_FIRST, SILVER_BARS
from candlemill.queries.ingestion_sql import (
    BACKFILL_DOCUMENTS,
    LANDED_EACH_DAY,
    STORE_AFTER_INGEST,
)
from candlemill.queries.loading_sql import (
    ACCEPTED_BARS,
    UPSERTED_BARS,
    build_bars_sql,
    build_replay_sql,
)
from candlemill.schemas import FEATURE_COLUMNS

FEATURE_LIST = ", ".join(FEATURE_COLUMNS)


def _trailing_window(length: int) -> str:
    return f"(series rows {length - 1} preceding)"


def _return(length: int) -> str:
    lagged_close = f"lag(close, {length}) over series"
    return f"(close::decimal(19, 6) - {lagged_close})::double / nullif({lagged_close}, 0)::double"


def _moving_average(length: int) -> str:
    return f"avg(close) over {_trailing_window(length)}"


def _volatility(length: int) -> str:
    return f"stddev_samp(return_1d) over {_trailing_window(length)}"


def _volume_ratio(length: int) -> str:
    return f"volume / nullif(avg(volume) over {_trailing_window(length)}, 0)"


def _rsi_from_averages(avg_gain: str, avg_loss: str) -> str:
    return f"if({avg_loss} = 0, 100, 100 - 100 / (1 + {avg_gain} / {avg_loss}))"


def _rsi(length: int) -> str:
    return _rsi_from_averages(
        *(
            f"avg(greatest({sign}return_1d, 0)) over {_trailing_window(length)}"
            for sign in "+-"
        )
    )


def _select_over_series(bars_sql: str, columns: str, series: str = "ticker") -> str:
    window_clause = f"window series as (partition by {series} order by bar_date)"
    return f"""
select {columns}
from (select *, {_return(1)} as return_1d from ({bars_sql}) {window_clause})
{window_clause}
"""


def _build_features_sql(
    bars_sql: str, *extra_columns: str, series: str = "ticker"
) -> str:
    columns = f"""ticker, bar_date, close, volume, return_1d,
    {_return(5)} as return_5d, {_return(20)} as return_20d,
    {_moving_average(5)} as ma_5d, {_moving_average(20)} as ma_20d, {_moving_average(50)} as ma_50d,
    {_volatility(20)} as volatility_20d, {_volume_ratio(20)} as volume_ratio_20d,
    {_rsi(14)} as rsi_14"""
    return _select_over_series(bars_sql, ", ".join([columns, *extra_columns]), series)


GOLD_FEATURES = _build_features_sql(SILVER_BARS)


def _build_data_tests_sql(layer: str, not_null_columns: list[str]) -> str:
    duplicate_keys_sql = f"from {layer} group by ticker, bar_date having count(*) > 1"
    tests = [
        ("not_null", name, f"count(*) - count({name})") for name in not_null_columns
    ]
    tests.append(
        ("unique", "key", f"(select count(*) from (select 1 {duplicate_keys_sql}))")
    )
    if layer == "gold":
        tests.append(
            ("bounds", "rsi_14", "count(*) filter (rsi_14 not between 0 and 100)")
        )
    return "\nunion all\n".join(
        f"select '{layer}' as layer, '{test}' as test, '{subject}' as subject, "
        f"count(*) as rows_checked, {failures} as failures from {layer}"
        for test, subject, failures in tests
    )


DATA_TESTS = f"""
with silver as ({SILVER_BARS}), gold as ({GOLD_FEATURES})
select *, failures = 0 as passed
from (
    {_build_data_tests_sql("silver", ["ticker", "bar_date", "open", "high", "low", "close", "volume"])}
    union all
    {_build_data_tests_sql("gold", ["ticker", "bar_date", "close"])}
)
"""

_STORE_AFTER_CYCLE = f"""
select blob_path, coalesce(history.content, store.content) as content
from ({STORE_AFTER_INGEST}) as store full join ({BACKFILL_DOCUMENTS}) as history using (blob_path)
"""
_BARS_AFTER_CYCLE = f"""
with replayed as ({build_replay_sql(_STORE_AFTER_CYCLE)})
select * from replayed
union all by name
select * from ({SILVER_BARS}) anti join replayed using (ticker, bar_date)
"""

FEATURES_AFTER_CYCLE = _build_features_sql(_BARS_AFTER_CYCLE, "source")

# Prefix each path with its 10-character run date so that each landed payload is parsed separately.
_ALL_LANDINGS = f"""
select run_date || '/' || blob_path as blob_path, content from ({LANDED_EACH_DAY})
union all
select '----------/' || blob_path, content from raw_payloads
"""
_BARS_AFTER_DAILY_CYCLES = f"""
select * from (
    select * replace (blob_path[12:] as blob_path), try_cast(blob_path[:10] as date) as loaded_on
    from ({build_bars_sql(_ALL_LANDINGS)})
)
qualify row_number() over (
    partition by ticker, bar_date order by blob_path desc, loaded_on desc nulls last, bar_no desc
) = 1
"""

FEATURES_AFTER_DAILY_CYCLES = _build_features_sql(
    _BARS_AFTER_DAILY_CYCLES, "blob_path", "loaded_on"
)

_UPSERTED_BARS_WITH_BATCH_ID = f"""
select bars.*, batch_id
from ({UPSERTED_BARS}) as bars left join ({ACCEPTED_BARS}) using (ticker, bar_date)
"""

REFRESHED_FEATURES = f"""
select * exclude (n_written)
from ({_build_features_sql(_UPSERTED_BARS_WITH_BATCH_ID, f"count(batch_id) over {_trailing_window(50)} as n_written")})
where n_written > 0
"""

LATEST_FEATURES = f"""
select *, count(*) over (partition by ticker) as n_bars,
    list_count([{FEATURE_LIST}]) = {len(FEATURE_COLUMNS)} as scorable
from ({GOLD_FEATURES})
qualify bar_date = max(bar_date) over (partition by ticker)
"""

_BARS_AS_OF = f"""
select past.*, (past.close, past.volume) <> (silver.close, silver.volume) as restated
from bronze_bars as past
join (select ticker, bar_date, close, volume from ({SILVER_BARS})) as silver
    using (ticker, bar_date)
where loaded_at <= timestamptz '2025-04-01 00:00:00+00'
qualify row_number() over (partition by ticker, bar_date
    order by (loaded_at, source, open, high, low, past.close, past.volume) desc) = 1
"""

FEATURES_AS_OF = _build_features_sql(_BARS_AS_OF, "restated")

_FIRST_LOADS = """
select ticker, bar_date, min(loaded_at) as first_loaded_at from bronze_bars group by all
"""
_BARS_AT_FIRST_LOADS = f"""
select *
from bronze_bars join (select distinct ticker, first_loaded_at from ({_FIRST_LOADS})) using (ticker)
where loaded_at <= first_loaded_at
qualify row_number() over (partition by ticker, first_loaded_at, bar_date {LATEST_LOAD_FIRST}) = 1
"""

FEATURES_AS_FIRST_SEEN = f"""
select *
from ({_build_features_sql(_BARS_AT_FIRST_LOADS, "first_loaded_at", series="ticker, first_loaded_at")})
semi join ({_FIRST_LOADS}) using (ticker, bar_date, first_loaded_at)
"""

MULTI_HORIZON_FEATURES = "union all".join(
    _select_over_series(
        SILVER_BARS,
        f"""ticker, bar_date, {n} as horizon, {_return(n)} as return_n, {_moving_average(n)} as ma_n,
    {_volatility(n)} as volatility_n, {_volume_ratio(n)} as volume_ratio_n, {_rsi(n)} as rsi_n""",
    )
    for n in (10, 63, 252)
)

SMOOTHED_INDICATORS = f"""
with recursive numbered as materialized (
    {_select_over_series(SILVER_BARS, "*, row_number() over series as bar_no")}
),
smoothed as (
    select ticker, bar_date, bar_no, close::double as ema_20, 0::double as gain, 0::double as loss
    from numbered where bar_no = 1
    union all
    select bar.ticker, bar.bar_date, bar.bar_no, ema_20 + (close::double - ema_20) * 2 / 21,
        (13 * gain + greatest(return_1d, 0)) / 14, (13 * loss + greatest(-return_1d, 0)) / 14
    from smoothed
    join numbered as bar on bar.ticker = smoothed.ticker and bar.bar_no = smoothed.bar_no + 1
)
select ticker, bar_date, ema_20, {_rsi_from_averages("gain", "loss")} as rsi_smoothed_14 from smoothed
"""
