"""Brute-force DuckDB queries used as reference implementations to test some of the reports."""

LINE_DEDUP_SQL = r"""
with split as (select doc_id, string_split(coalesce(text, ''), chr(10)) as lines from documents),
lines as (
    select doc_id, unnest(lines) as line, generate_subscripts(lines, 1) as line_no from split
),
keyed as (
    select *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as line_key
    from lines
),
common as (
    select line_key, max(doc_id) as keeper from keyed where length(line_key) >= 40
    group by line_key having count(distinct doc_id) >= 5
),
judged as (
    select *, coalesce(keeper = doc_id, true) as stays from keyed left join common using (line_key)
)
select doc_id, count(*) as n_lines, count(*) filter (not stays) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by line_no) filter (stays), '')) as kept_sha256
from judged group by doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
with recursive split as (
    select doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') as words
    from documents
),
sets as (
    select doc_id, list_distinct([array_to_string(words[i + 1:i + 4], ' ')
        for i in range(least(len(words), greatest(len(words) - 3, 1)))]) as shingles
    from split
),
held as (select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets),
links as (
    select a.doc_id as a, b.doc_id as b from held a join held b using (shingle)
    group by a.doc_id, b.doc_id, a.size, b.size
    having 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable as (
    select doc_id, doc_id as reached from documents
    union select doc_id, b from reachable join links on a = reached
),
components as (select doc_id, min(reached) as component_id from reachable group by doc_id)
select doc_id, len(shingles) as n_shingles, component_id, doc_id = component_id as kept
from sets join components using (doc_id)
"""

TOP_INNER_PRODUCTS_SQL = """
with whole as (
    select vec_id, [floor(64 * x::double) for x in embedding] as vector from embeddings
    where list_bool_and([coalesce(isfinite(x), false) for x in embedding])
),
scored as (
    select q.vec_id as query_id, v.vec_id, list_inner_product(q.vector, v.vector)::bigint as score
    from whole q join whole v on q.vec_id <> v.vec_id where q.vec_id % 20 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank,
    vec_id, score
from scored qualify rank <= 20
"""

SUBSTRING_DEDUP_SQL = r"""
with split as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
),
words as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split),
windows as (
    select *, if(count(*) over ahead = 35, string_agg(word, ' ') over ahead, null) as wording
    from words
    window ahead as (partition by doc_id order by place rows between current row and 34 following)
),
counted as (select *, count(wording) over (partition by wording) > 1 as repeated from windows),
judged as (
    select *, bool_or(repeated) over (partition by doc_id order by place rows 34 preceding) as gone
    from counted
)
select doc_id, count(word) as n_words, count(*) filter (gone) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not gone), '')) as kept_sha256
from documents left join judged using (doc_id) group by doc_id
"""
