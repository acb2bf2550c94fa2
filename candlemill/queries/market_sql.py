"""DuckDB SQL equivalents of the queries in `market`."""

from candlemill.queries.features_sql import FEATURE_LIST, GOLD_FEATURES

TOP_MOVERS = f"""
select bar_date, if(return_1d > 0, 'up', 'down') as side,
    (row_number() over (
        partition by bar_date, side order by round(abs(return_1d), 9) desc, ticker))::int as place,
    ticker, return_1d, volume_ratio_20d, rsi_14
from ({GOLD_FEATURES})
where return_1d <> 0
qualify place <= 10
"""

MARKET_BREADTH = f"""
with compared as (
    select *, close::decimal(28, 6) * (count(*) over recent)::int > sum(close) over recent as above
    from ({GOLD_FEATURES})
    window recent as (partition by ticker order by bar_date rows 49 preceding)
),
days as (
    select bar_date, count(*) as n_tickers, count(*) filter (return_1d > 0) as n_up,
        count(*) filter (return_1d < 0) as n_down, count(*) filter (return_1d = 0) as n_flat,
        count(*) filter (above) as n_above_ma, median(return_1d) as median_return
    from compared
    group by bar_date
)
select *, (sum(n_up - n_down) over (order by bar_date))::bigint as advance_decline from days
"""

YEARLY_FEATURE_PROFILE = f"""
select year(bar_date)::int as year, feature, count(*) as n_rows, count(*) - count(value) as n_null,
    min(value) as min_value, max(value) as max_value, avg(value) as mean_value,
    stddev_samp(value) as stddev_value
from ({GOLD_FEATURES}) unpivot include nulls (value for feature in ({FEATURE_LIST}))
group by all
"""
