"""DuckDB reference SQL for the queries in `bars`."""

_VALUE_COLUMNS = "open, high, low, close, volume"
LATEST_LOAD_FIRST = f"order by (loaded_at, source, {_VALUE_COLUMNS}) desc"

SILVER_BARS = f"""
select ticker, bar_date, {_VALUE_COLUMNS}, source, loaded_at
from bronze_bars
qualify row_number() over (partition by ticker, bar_date {LATEST_LOAD_FIRST}) = 1
"""

NESTED_SERIES = f"""
select ticker, max(bar_date) as last_refreshed, count(*) as n_bars,
    list(struct_pack(bar_date, {_VALUE_COLUMNS}) order by bar_date desc) as bars
from ({SILVER_BARS})
group by ticker
"""

WATCHED_SPANS = f"""
with wanted as (select distinct ticker, coalesce(span, 'compact') as span from watchlist),
ranked as (
    select *, max(bar_date) over () as as_of,
        (row_number() over (partition by ticker order by bar_date desc))::int as recency
    from ({SILVER_BARS})
)
select ticker, span, bar_date, recency, {_VALUE_COLUMNS}
from ranked join wanted using (ticker)
where span in ('full', 'max')
    or span = 'compact' and recency <= 100
    or span = '1y' and bar_date > as_of - interval 12 months
    or span = '5y' and bar_date > as_of - interval 60 months
"""

RESAMPLED_BARS = f"""
with periods as (
    select ticker, grain, date_trunc(grain, bar_date)::date as period_start,
        arg_min(open, bar_date) as open, max(high) as high, min(low) as low,
        arg_max(close, bar_date) as close, sum(volume)::decimal(38, 0) as volume,
        count(*) as n_bars
    from (select *, unnest(['week', 'month']) as grain from ({SILVER_BARS}))
    group by all
)
select *, (close::decimal(19, 6) - lag(close) over earlier)::double
    / nullif(lag(close) over earlier, 0)::double as period_return
from periods
window earlier as (partition by ticker, grain order by period_start)
"""

DUPLICATE_KEYS = f"""
select ticker, bar_date, count(*) as n_rows, count(distinct ({_VALUE_COLUMNS})) as n_values,
    max(loaded_at) as last_loaded_at,
    count(distinct ({_VALUE_COLUMNS})) filter (loaded_at = newest) > 1 as ambiguous
from (select *, max(loaded_at) over (partition by ticker, bar_date) as newest from bronze_bars)
group by ticker, bar_date
having count(*) > 1
"""

SERIES_STALENESS = """
with spans as (
    select ticker, min(bar_date) as first_date, max(bar_date) as last_refreshed,
        count(distinct bar_date) as n_bars,
        ((select max(bar_date) from bronze_bars) - max(bar_date))::int as days_behind
    from watchlist left join bronze_bars using (ticker)
    group by ticker
)
select ticker,
    case when n_bars = 0 then 'missing' when days_behind > 0 then 'stale' else 'fresh' end as state,
    first_date, last_refreshed, n_bars, days_behind
from spans
"""

HISTORY_GAPS = """
with steps as (
    select ticker, lag(bar_date) over (partition by ticker order by bar_date) as previous_bar,
        bar_date as next_bar
    from (select distinct ticker, bar_date from bronze_bars)
)
select ticker, min(bar_date) as gap_start, max(bar_date) as gap_end, count(*) as n_missing,
    previous_bar, next_bar
from steps
join (select distinct bar_date from bronze_bars) on bar_date > previous_bar and bar_date < next_bar
group by ticker, previous_bar, next_bar
"""

SUSPECT_BARS = f"""
with flagged as (
    select ticker, bar_date, close,
        lag(close) over (partition by ticker order by bar_date) as prev_close,
        least(open, high, low, close) <= 0 as nonpositive_price,
        high < low or greatest(open, close) > high or least(open, close) < low as bad_range,
        volume < 0 as negative_volume
    from ({SILVER_BARS})
)
select *, coalesce(prev_close > 0 and (
    2 * close::decimal(28, 6) >= 3 * prev_close::decimal(28, 6)
    or 3 * close::decimal(28, 6) <= 2 * prev_close::decimal(28, 6)), false) as jump
from flagged
where nonpositive_price or bad_range or negative_volume or jump
"""

SOURCE_COMPARISON = f"""
with chosen as (
    select * from bronze_bars
    qualify row_number() over (partition by ticker, bar_date, source {LATEST_LOAD_FIRST}) = 1
)
select ticker, bar_date, d.close as daily_close, h.close as history_close,
    d.volume as daily_volume, h.volume as history_volume,
    greatest(
        abs(d.open::decimal(19, 6) - h.open), abs(d.high::decimal(19, 6) - h.high),
        abs(d.low::decimal(19, 6) - h.low), abs(d.close::decimal(19, 6) - h.close)
    )::decimal(19, 6) as max_price_gap,
    (d.close::decimal(19, 6) - h.close)::double / nullif(h.close, 0)::double as close_gap_ratio,
    max_price_gap = 0 and d.volume = h.volume as agree
from chosen d join chosen h using (ticker, bar_date)
where d.source = 'alpha_vantage' and h.source = 'yahoo_finance'
"""

BAR_VERSIONS = f"""
with loads as (
    select * from bronze_bars
    qualify row_number() over (partition by ticker, bar_date, loaded_at {LATEST_LOAD_FIRST}) = 1
),
changes as (
    select *, ({_VALUE_COLUMNS}) is distinct from lag(({_VALUE_COLUMNS}))
        over (partition by ticker, bar_date order by loaded_at) as changed
    from loads
),
numbered as (
    select *, (count_if(changed) over (partition by ticker, bar_date order by loaded_at))::int
        as version
    from changes
)
select ticker, bar_date, version, {_VALUE_COLUMNS}, arg_min(source, loaded_at) as source,
    min(loaded_at) as valid_from,
    lead(min(loaded_at)) over (partition by ticker, bar_date order by version) as valid_to,
    count(*) as n_loads
from numbered
group by ticker, bar_date, version, {_VALUE_COLUMNS}
"""
