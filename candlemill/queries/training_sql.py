"""DuckDB SQL equivalents of the queries in `training` that do not require a fitted model."""

from itertools import combinations

from candlemill.queries.bars_sql import SILVER_BARS
from candlemill.queries.features_sql import FEATURE_LIST, GOLD_FEATURES
from candlemill.schemas import FEATURE_COLUMNS

TRAINING_FRAME = f"""
select ticker, bar_date, close::double as close, {FEATURE_LIST}, year(bar_date)::int as year,
    (lead(close) over series)::double as next_close,
    coalesce(lead(close) over series > close, false)::int as target
from ({GOLD_FEATURES})
window series as (partition by ticker order by bar_date)
qualify list_count([{FEATURE_LIST}]) = {len(FEATURE_COLUMNS)}
"""

DATASET_PROFILE = f"""
select coalesce(year::varchar, 'all') as scope, count(*) as n_rows,
    count(distinct ticker) as n_tickers, count(*) filter (target = 1) as n_up,
    count(*) filter (next_close is null) as n_unlabelled,
    min(bar_date) as first_date, max(bar_date) as last_date
from ({TRAINING_FRAME})
group by rollup (year)
"""

FEATURE_CORRELATIONS = f"with frame as materialized ({TRAINING_FRAME})" + "union all".join(
    f"""
select '{left}' as left_name, '{right}' as right_name, count(*) as n_rows,
    nullif(corr({left}, {right}), 'nan') as correlation
from frame
""" for left, right in combinations([*FEATURE_COLUMNS, "target"], 2)
)


def _build_folds_sql(dataset_sql: str, order_by: str) -> str:
    return f"""
with frame as (select * from ({dataset_sql}) where year >= 2010),
folds as (
    select distinct year as test_year from frame
    where year >= 2024 and year > (select min(year) from frame)
)
select *,
    case when year = test_year then 'test'
        when row_number() over (side order by ({order_by}) desc)
            <= greatest(1, count(*) over side // 5) then 'validation'
        else 'fit' end as role
from frame join folds on year <= test_year
window side as (partition by test_year, year = test_year)
"""


_FOLDS = _build_folds_sql(TRAINING_FRAME, "ticker, bar_date")

FOLD_MEMBERS = f"select test_year, ticker, bar_date, role, target from ({_FOLDS})"

_LABELLED_FRAME = f"""
select *
from ({TRAINING_FRAME})
join (
    select ticker, bar_date,
        lead(bar_date) over (partition by ticker order by bar_date) as label_date
    from ({SILVER_BARS})
) using (ticker, bar_date)
where next_close is not null
"""

CHRONOLOGICAL_FOLD_MEMBERS = f"""
select test_year, ticker, bar_date, role, label_date,
    role <> 'test' and year(label_date) >= test_year as looks_ahead
from ({_build_folds_sql(_LABELLED_FRAME, "bar_date, ticker")})
"""

MAJORITY_BASELINE = f"""
select test_year, test_year - 1 as train_end_year, count(*) filter (role <> 'test') as n_train,
    count(*) filter (role = 'test') as n_test,
    (2 * sum(target) filter (role <> 'test') > n_train)::int as majority_label,
    avg(target) filter (role = 'test') as class_balance,
    if(majority_label = 1, class_balance, avg(1 - target) filter (role = 'test'))
        as baseline_accuracy
from ({_FOLDS})
group by test_year
"""

FEATURE_DRIFT = f"""
with shares as (
    select test_year, feature, value, role = 'test' as is_test,
        count(*) filter (role <> 'test') over so_far / count(*) filter (role <> 'test') over whole
        - count(*) filter (role = 'test') over so_far / count(*) filter (role = 'test') over whole
        as difference
    from ({_FOLDS}) unpivot (value for feature in ({FEATURE_LIST}))
    window whole as (partition by test_year, feature), so_far as (whole order by round(value, 9))
)
select test_year, feature, count(*) filter (not is_test) as n_train,
    count(*) filter (is_test) as n_test, avg(value) filter (not is_test) as train_mean,
    avg(value) filter (is_test) as test_mean, max(abs(difference)) as ks_distance
from shares
group by test_year, feature
"""
