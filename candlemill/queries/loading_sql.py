"""DuckDB SQL equivalents of the queries in `loading`."""

from candlemill.queries.bars_sql import SILVER_BARS

_VALUE_COLUMNS = "open, high, low, close, volume"
_DECIMAL_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_INTEGER_PATTERN = r"\s*[+-]?\d+\s*"


def _parse_date_sql(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d'), try_cast({expr} as date), null)"


def build_documents_sql(files_sql: str) -> str:
    """Build SQL that adds the fields DuckDB can parse from the JSON `content` of `files_sql`."""
    return f"""
with parsed as (
    select *, row_number() over () as file_no, try(decode(content)::json) as doc from ({files_sql})
),
headers as materialized (
    select *,
        case when json_exists(doc, '$."Time Series (Daily)"') then 'alpha_vantage'
            when (doc ->> '$.source') = 'yahoo_finance' then 'yahoo_finance' end as source,
        source = 'alpha_vantage' as keyed,
        if(keyed, doc -> '$."Time Series (Daily)"', doc -> '$.bars') as body,
        doc ->> '$."Meta Data"."2. Symbol"' as symbol,
        if(keyed, doc ->> '$."Meta Data"."3. Last Refreshed"', doc ->> '$.last_refreshed') as stamp,
        {_parse_date_sql("stamp")} as last_refreshed
    from parsed
),
entries as (
    select file_no, entry.id, if(keyed, entry.key, entry.value ->> '$.date') as day,
        if(keyed,
            entry.value ->> ['/1. open', '/2. high', '/3. low', '/4. close', '/5. volume'],
            entry.value ->> ['/open', '/high', '/low', '/close', '/volume']) as texts
    from headers, json_each(body) as entry
    qualify row_number() over (partition by file_no, entry.key order by entry.id desc) = 1
),
typed as (
    select file_no, id, {_parse_date_sql("day")} as bar_date,
        [try_cast(text as decimal(18, 6)) for text in texts] as prices,
        prices[1] as open, prices[2] as high, prices[3] as low, prices[4] as close,
        try_cast(texts[5] as bigint) as volume,
        len([text for text in texts[:4] if regexp_full_match(text, '{_DECIMAL_PATTERN}')]) = 4
            and regexp_full_match(texts[5], '{_INTEGER_PATTERN}') and bar_date is not null as is_bar
    from entries
),
bodies as (
    select file_no, list(struct_pack(bar_date, {_VALUE_COLUMNS}) order by id) as listed,
        bool_and(is_bar is true) as all_bars,
        bool_and(list_count(prices[:4]) = 4 and volume is not null) as all_fit
    from typed group by file_no
)
select headers.*, coalesce(listed, []) as bars, all_fit is not false as fits,
    coalesce(all_bars is not false and last_refreshed is not null and if(keyed,
        json_type(body) = 'OBJECT' and json_type(doc, '$."Meta Data"."2. Symbol"') = 'VARCHAR',
        json_type(body) = 'ARRAY'), false) as well_formed
from headers left join bodies using (file_no)
"""


def _build_payloads_sql(store_sql: str) -> str:
    files_sql = f"select blob_path, content from ({store_sql}) where ends_with(blob_path, '.json')"
    return rf"""
select *, regexp_extract(blob_path, '([^/]*)\.json$', 1) as ticker,
    case when doc is null then 'invalid_json'
        when source is null then 'unknown_shape'
        when not well_formed then 'malformed'
        when not fits or length(ticker) > 10 and len(bars) > 0 then 'out_of_range'
        else 'ok' end as outcome
from ({build_documents_sql(files_sql)})
"""


def build_outcomes_sql(store_sql: str) -> str:
    """Build SQL for the format and validation outcome of each payload in `store_sql`."""
    return f"""
select blob_path, ticker, source, outcome, if(outcome = 'ok', len(bars), null)::int as n_bars,
    if(outcome = 'ok', last_refreshed, null) as last_refreshed
from ({_build_payloads_sql(store_sql)})
"""


def build_bars_sql(store_sql: str) -> str:
    """Build SQL that unnests the valid payloads in `store_sql` into one row per bar."""
    return f"""
select blob_path, ticker, source, symbol, last_refreshed,
    (generate_subscripts(bars, 1) - 1)::int as bar_no, unnest(bars, recursive := true)
from ({_build_payloads_sql(store_sql)})
where outcome = 'ok'
"""


def build_replay_sql(store_sql: str) -> str:
    """Build SQL that replays `store_sql` in path order, keeping the last bar for each key."""
    return f"""
select ticker, bar_date, {_VALUE_COLUMNS}, source, blob_path
from ({build_bars_sql(store_sql)})
qualify row_number() over (partition by ticker, bar_date order by blob_path desc, bar_no desc) = 1
"""


_RAW_STORE = "from raw_payloads"

PAYLOAD_OUTCOMES = build_outcomes_sql(_RAW_STORE)

_PATH_DATE = r"replace(regexp_extract(blob_path, '^(\d+/\d+/\d+)/[^/]+$', 1), '/', '-')"

LOAD_SUMMARY = f"""
select case when {_parse_date_sql(_PATH_DATE)} is not null then 'daily'
        when regexp_full_match(blob_path, 'historical/[^/]+') then 'historical'
        else 'other' end as area,
    outcome, count(*) as n_payloads, count(distinct ticker) as n_tickers,
    coalesce(sum(n_bars), 0)::bigint as n_bars, min(blob_path) as first_path
from ({PAYLOAD_OUTCOMES})
group by area, outcome
"""

KEYED_PAYLOAD_BARS = f"""
select blob_path, bar_date, ticker, symbol, last_refreshed, {_VALUE_COLUMNS}
from ({build_bars_sql(_RAW_STORE)})
where source = 'alpha_vantage'
"""

ARRAY_PAYLOAD_BARS = f"""
select blob_path, bar_no, ticker, last_refreshed, bar_date, {_VALUE_COLUMNS}
from ({build_bars_sql(_RAW_STORE)})
where source = 'yahoo_finance'
"""

REPLAYED_BARS = build_replay_sql(_RAW_STORE)

REPLAY_DIFFERENCES = f"""
with raw as (select ticker, bar_date, ({_VALUE_COLUMNS}) as replayed from ({REPLAYED_BARS})),
loaded as (select ticker, bar_date, ({_VALUE_COLUMNS}) as kept from ({SILVER_BARS}))
select ticker, count(*) filter (kept is null) as n_only_raw,
    count(*) filter (replayed is null) as n_only_stored,
    count(*) filter (replayed = kept) as n_equal,
    count(*) filter (replayed <> kept) as n_different,
    min(bar_date) filter (kept is null or replayed <> kept) as first_affected
from raw full join loaded using (ticker, bar_date)
group by ticker
"""

PAYLOAD_CONTRIBUTIONS = f"""
with wins as (select blob_path, count(*) as n from ({REPLAYED_BARS}) group by blob_path)
select blob_path, ticker, source, len(list_distinct([bar.bar_date for bar in bars])) as n_dates,
    coalesce(n, 0) as n_winning, n is null as superseded
from ({_build_payloads_sql(_RAW_STORE)}) left join wins using (blob_path)
where outcome = 'ok'
"""

STAGED_NULLS = f"""
with tested as (
    select batch_id, bar_no, ticker, bar_date, unnest([
        if(ticker is null, 'ticker', null), if(bar_date is null, 'bar_date', null),
        if(open is null, 'open', null), if(high is null, 'high', null),
        if(low is null, 'low', null), if(close is null, 'close', null),
        if(volume is null, 'volume', null)]) as column_name
    from (select batch_id, bar_no, ticker, bar_date, {_VALUE_COLUMNS} from staged_bars)
)
select batch_id, bar_no, column_name, ticker, bar_date, count(*) as n_copies
from tested
where column_name is not null
group by all
"""

_CONFORMED = """
with converted as (
    select batch_id, bar_no, ticker, bar_date,
        try_cast(round(columns('^(open|high|low|close)$'), 6) as decimal(18, 6)),
        try_cast(volume as bigint) as volume, source, received_at,
        case when list_count([open, high, low, close, volume]) < 5
                or ticker is null or bar_date is null or source is null then 'null_value'
            when length(ticker) > 10 then 'long_ticker'
            when length(source) > 20 then 'long_source'
            when round(greatest(abs(open), abs(high), abs(low), abs(close)), 6) >= 1000000000000
                then 'price_overflow'
            when try_cast(volume as bigint) is null then 'volume_overflow' end as reason
    from (select distinct * from staged_bars)
)
select *, count(reason) over (partition by batch_id) = 0 as batch_ok from converted
"""

CONFORMED_BARS = f"select * exclude (received_at) from ({_CONFORMED})"

ACCEPTED_BARS = f"""
select ticker, bar_date, {_VALUE_COLUMNS}, source, received_at as loaded_at, batch_id
from ({_CONFORMED})
where batch_ok
qualify row_number() over (
    partition by ticker, bar_date order by (received_at, batch_id, bar_no) desc) = 1
"""

UPSERTED_BARS = f"""
with accepted as ({ACCEPTED_BARS})
select * exclude (batch_id) from accepted
union all
select * from ({SILVER_BARS}) anti join accepted using (ticker, bar_date)
"""

UPSERT_CHANGES = f"""
with compared as (
    select ticker, bar_date, old.close as old_close, new.close as new_close, batch_id,
        coalesce(new.loaded_at < old.loaded_at, false) as goes_back,
        if(old.close is null, null, concat_ws(',',
            if(new.open <> old.open, 'open', null), if(new.high <> old.high, 'high', null),
            if(new.low <> old.low, 'low', null), if(new.close <> old.close, 'close', null),
            if(new.volume <> old.volume, 'volume', null))) as changed_columns
    from ({ACCEPTED_BARS}) as new left join ({SILVER_BARS}) as old using (ticker, bar_date)
)
select ticker, bar_date,
    case when changed_columns is null then 'insert'
        when changed_columns = '' then 'restamp' else 'correction' end as change_kind,
    changed_columns, old_close, new_close, batch_id, goes_back
from compared
"""
