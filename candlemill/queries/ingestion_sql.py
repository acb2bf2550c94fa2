"""DuckDB reference SQL for the queries in `ingestion`."""

from candlemill.queries.loading_sql import build_documents_sql, build_outcomes_sql

_CLASSIFIED_RESPONSES = f"""
with judged as (
    select *,
        case when status is null then 'no_response'
            when status = 429 then 'rate_limit'
            when status between 500 and 599 then 'server_error'
            when status between 400 and 499 then 'client_error'
            when json_exists(doc, '$.Note') or json_exists(doc, '$.Information') then 'rate_limit'
            when keyed and well_formed then 'ok'
            else 'malformed' end as outcome,
        if(outcome = 'ok', last_refreshed, null) as series_date
    from ({build_documents_sql("select distinct * from daily_responses")})
)
select response_id, run_id, run_date, ticker, fetched_at, status, content, outcome,
    if(outcome = 'ok', len(bars), null)::int as n_bars, series_date as last_refreshed,
    strftime(series_date, '%Y/%m/%d/') || ticker || '.json' as blob_path,
    series_date < run_date as stale
from judged
"""
_LATEST_FETCH_FIRST = "order by fetched_at desc, response_id desc"
_FINAL_RESPONSES = f"""
select *, count(*) over (partition by run_id, ticker) as attempts
from ({_CLASSIFIED_RESPONSES})
qualify row_number() over (partition by run_id, ticker {_LATEST_FETCH_FIRST}) = 1
"""


def _build_landed_responses_sql(responses_sql: str) -> str:
    return f"""
select * from ({responses_sql})
where outcome = 'ok'
qualify row_number() over (partition by blob_path {_LATEST_FETCH_FIRST}) = 1
"""


RESPONSE_OUTCOMES = f"""
select response_id, ticker, status, outcome,
    outcome in ('no_response', 'rate_limit', 'server_error') as retryable, n_bars, last_refreshed
from ({_CLASSIFIED_RESPONSES})
"""

INGEST_OUTCOMES = f"""
select run_id, ticker, run_date, attempts, outcome, last_refreshed, blob_path, stale
from ({_FINAL_RESPONSES})
"""

STORE_AFTER_INGEST = f"""
select blob_path, response_id, coalesce(landed.content, stored.content) as content,
    case when response_id is null then 'kept'
        when stored.content is null then 'added' else 'replaced' end as action
from ({_build_landed_responses_sql(_FINAL_RESPONSES)}) as landed full join raw_payloads as stored using (blob_path)
"""

LANDED_EACH_DAY = f"""
select run_date, blob_path, content from ({_FINAL_RESPONSES})
where outcome = 'ok'
qualify row_number() over (partition by run_date, blob_path {_LATEST_FETCH_FIRST}) = 1
"""

STORE_CHANGES = f"""
select blob_path, action, response_id, octet_length(content) as n_bytes, sha256(content) as sha256
from ({STORE_AFTER_INGEST})
"""

LANDED_RESPONSES = f"""
select blob_path, ticker, response_id, last_refreshed, stale, sha256(content) as sha256
from ({_build_landed_responses_sql(_CLASSIFIED_RESPONSES)})
"""

RUN_SUMMARIES = f"""
select run_id, min(run_date) as run_date, count(*) filter (outcome = 'ok') as n_ok,
    count(*) filter (outcome <> 'ok') as n_failed, count(*) filter (stale) as n_stale,
    count(*) filter (outcome = 'ok' and attempts > 1) as n_recovered,
    sum(attempts)::bigint as n_attempts, n_failed > 0 as any_failed,
    coalesce(list(ticker order by ticker) filter (outcome <> 'ok'), []) as failed_tickers
from ({INGEST_OUTCOMES})
group by run_id
"""

FAILURE_STREAKS = f"""
with records as (
    select ticker, count(*) as n_runs, count(*) filter (outcome <> 'ok') as n_failed,
        string_agg(if(outcome = 'ok', ' ', 'x'), '' order by run_date, run_id) as marks,
        last(outcome order by run_date, run_id) as last_outcome,
        max(run_date) filter (outcome = 'ok') as last_ok_date
    from ({INGEST_OUTCOMES})
    group by ticker
)
select ticker, n_runs, n_failed, length(list_max(string_split(marks, ' '))) as longest_streak,
    length(string_split(marks, ' ')[-1]) as current_streak, last_outcome, last_ok_date
from records
"""

FETCH_HEALTH = f"""
select to_timestamp(epoch_us(fetched_at) // 900000000 * 900) as window_start,
    count(*) as n_responses, count(*) filter (outcome = 'ok') as n_ok,
    count(*) filter (outcome = 'rate_limit') as n_rate_limit,
    count(*) filter (outcome in ('server_error', 'no_response')) as n_unavailable,
    count(*) filter (outcome in ('client_error', 'malformed')) as n_rejected,
    coalesce(sum(octet_length(content)), 0)::bigint as n_bytes
from ({_CLASSIFIED_RESPONSES})
group by window_start
"""

_IS_VALID_ROW = """coalesce(ts is not null and volume is not null
    and isfinite(open) and isfinite(high) and isfinite(low) and isfinite(close), false)"""
_VALID_HISTORIES = f"""
select row_id, ticker, ts::date as bar_date, columns('^(open|high|low|close)$')::varchar, volume
from history_rows
qualify bool_and({_IS_VALID_ROW}) over (partition by ticker)
"""

HISTORY_BARS = f"""
select row_id, ticker, bar_date,
    try_cast(columns('^(open|high|low|close)$') as decimal(18, 6)), volume
from ({_VALID_HISTORIES})
"""

BACKFILL_OUTCOMES = f"""
select ticker,
    case when count(row_id) = 0 then 'empty'
        when bool_and({_IS_VALID_ROW}) then 'ok' else 'malformed' end as outcome,
    count(row_id) as n_rows, if(outcome = 'ok', max(ts)::date, null) as last_refreshed,
    if(outcome = 'ok', 'historical/' || ticker || '.json', null) as blob_path
from (select distinct ticker from backfill_requests) left join history_rows using (ticker)
group by ticker
"""

BACKFILL_DOCUMENTS = f"""
select 'historical/' || ticker || '.json' as blob_path, encode(to_json(struct_pack(
    source := 'yahoo_finance', ticker, period := 'max', last_refreshed := max(bar_date),
    bars := list(struct_pack(date := bar_date, open, high, low, close, volume) order by row_id)
))::varchar) as content
from ({_VALID_HISTORIES}) semi join backfill_requests using (ticker)
group by ticker
"""

LANDED_HISTORIES = f"""
with store as materialized (
    select blob_path, coalesce(landed.content, stored.content) as content,
        case when landed.content is null then 'kept'
            when stored.content is null then 'added' else 'replaced' end as action
    from ({BACKFILL_DOCUMENTS}) as landed full join raw_payloads as stored using (blob_path)
    where regexp_full_match(blob_path, 'historical/[^/]+')
)
select * exclude (content) from store join ({build_outcomes_sql("from store")}) using (blob_path)
"""
