"""DuckDB reference SQL for the queries in `forecasts`."""

from candlemill.queries.bars_sql import SILVER_BARS
from candlemill.queries.training_sql import TRAINING_FRAME

BACKTEST = f"""
with moves as (
    select ticker, bar_date, close, lead(close) over series as next_close,
        lead(bar_date) over series as next_date
    from ({SILVER_BARS}) window series as (partition by ticker order by bar_date)
),
timely as (
    select model, ticker, bar_date, p_up > 0.5 as held,
        (next_close::decimal(19, 6) - close)::double / close::double as gain
    from outside_forecasts join moves using (ticker, bar_date)
    where isfinite(p_up) and p_up between 0 and 1 and scored_at::date < next_date
        and close > 0 and next_close > 0
    qualify row_number() over (
        partition by model, ticker, bar_date order by scored_at desc, p_up desc) = 1
),
days as (
    select model, bar_date, count(*) as n_scored, count(*) filter (held) as n_held,
        coalesce(avg(gain) filter (held), 0) as strategy_return, avg(gain) as benchmark_return,
        row_number() over (partition by model order by bar_date) as day_no
    from timely group by model, bar_date
),
changes as (
    select model, day_no + later as day_no, ticker, abs(sum((1 - 2 * later) / n_held)) as change
    from timely join days using (model, bar_date), (values (0), (1)) as steps(later)
    where held group by all
),
grown as (
    select *, product(1 + strategy_return) over so_far as equity,
        product(1 + benchmark_return) over so_far as benchmark_equity
    from days window so_far as (partition by model order by bar_date)
)
select * exclude (day_no, traded),
    1 - equity / greatest(1, max(equity) over (partition by model order by bar_date)) as drawdown,
    coalesce(traded, 0) as turnover
from grown
left join (select model, day_no, sum(change) as traded from changes group by all)
    using (model, day_no)
"""

FORECAST_OUTCOMES = f"""
with latest as (
    select * from outside_forecasts
    where isfinite(p_up) and p_up between 0 and 1
    qualify row_number() over (
        partition by model, ticker, bar_date order by scored_at desc, p_up desc) = 1
),
moves as (
    select *, lead(close) over (partition by ticker order by bar_date) as next_close
    from ({SILVER_BARS})
)
select model, ticker, bar_date, p_up, (p_up > 0.5)::int as prediction,
    (next_close > close)::int as target,
    (next_close::decimal(19, 6) - close)::double / nullif(close, 0)::double as next_return
from latest join moves using (ticker, bar_date)
where next_close is not null
"""


def build_grouped_metrics_sql(group_alias: str, group_expr: str) -> str:
    """Build SQL for exact forecast metrics grouped by model and `group_expr`, with rank-based AUC."""
    return f"""
with ranked as (
    select *, {group_expr} as scope,
        rank() over (partition by model, scope order by p_up)
        + (count(*) over (partition by model, scope, p_up) - 1) / 2 as mid_rank
    from ({FORECAST_OUTCOMES})
)
select model, scope as {group_alias}, count(*) as n_rows, sum(target)::bigint as n_up,
    avg((prediction = target)::int) as accuracy,
    coalesce(avg(target) filter (prediction = 1), 0) as precision,
    (sum(mid_rank * target) - n_up * (n_up + 1) / 2) / nullif(n_up * (n_rows - n_up), 0) as roc_auc
from ranked
group by model, scope
"""


YEARLY_METRICS = f"""
select model, year, n_rows, n_up / n_rows as class_balance, accuracy, precision, roc_auc
from ({build_grouped_metrics_sql("year", "year(bar_date)::int")})
"""

TICKER_METRICS = f"""
with habits as (
    select ticker, avg(target) > 0.5 as mostly_up
    from ({TRAINING_FRAME})
    where year between 2010 and 2023
    group by ticker
)
select model, ticker, n_rows, accuracy, precision, roc_auc,
    if(mostly_up, n_up, n_rows - n_up) / n_rows as baseline_accuracy,
    accuracy - baseline_accuracy as lift
from ({build_grouped_metrics_sql("ticker", "ticker")}) left join habits using (ticker)
"""

THRESHOLD_CURVE = f"""
select distinct model, p_up as threshold,
    (sum(target) over at_least)::bigint as true_positives,
    (sum(1 - target) over at_least)::bigint as false_positives,
    avg(target) over at_least as precision,
    true_positives / nullif(sum(target) over whole, 0) as recall,
    false_positives / nullif(sum(1 - target) over whole, 0) as false_positive_rate
from ({FORECAST_OUTCOMES})
window whole as (partition by model), at_least as (whole order by p_up desc)
"""

SCORE_DECILES = f"""
with placed as (
    select *, (10 * (row_number() over (whole order by p_up, ticker, bar_date) - 1)
        // count(*) over whole + 1)::int as decile
    from ({FORECAST_OUTCOMES})
    window whole as (partition by model)
)
select model, decile, count(*) as n_rows, min(p_up) as min_p_up, max(p_up) as max_p_up,
    avg(p_up) as mean_p_up, avg(target) as up_rate, avg(next_return) as mean_next_return
from placed
group by model, decile
"""

HEAD_TO_HEAD = f"""
with verdicts as (select *, prediction = target as hit from ({FORECAST_OUTCOMES}))
select a.model as model_a, b.model as model_b, count(*) as n_shared,
    count(*) filter (a.hit and b.hit) as both_right,
    count(*) filter (a.hit and not b.hit) as only_a_right,
    count(*) filter (not a.hit and b.hit) as only_b_right,
    count(*) filter (not a.hit and not b.hit) as both_wrong,
    avg((a.p_up - a.target) ^ 2) as brier_a, avg((b.p_up - b.target) ^ 2) as brier_b
from verdicts a join verdicts b using (ticker, bar_date)
where a.model < b.model
group by model_a, model_b
"""

DAILY_ACCURACY = f"""
select model, bar_date, count(*) as n_rows, count(*) filter (prediction = target) as n_correct,
    count(*) filter (target = 1) as n_up, n_correct / n_rows as accuracy
from ({FORECAST_OUTCOMES})
group by model, bar_date
"""
