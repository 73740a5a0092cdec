"""DuckDB SQL reference implementations of two corpus queries, over the tables in a data directory."""

ARCHIVED_PAGES = """
select page_id, payload_bytes, sha1(payload) as payload_digest,
    if(revisits, 'revisit', 'response') as record_type, if(revisits, last_id, null) as refers_to
from (
    select *, strlen(payload) as payload_bytes, max(page_id) over (partition by payload) as last_id,
        payload_bytes >= 1000 and page_id is distinct from last_id as revisits
    from (select page_id, coalesce(html, '') as payload from pages))"""

DEDUPLICATED_SUBSTRINGS = r"""
with split as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split
), windows as (
    select *, if(count(*) over ahead = 20, string_agg(word, ' ') over ahead, null) as passage
    from words
    window ahead as (partition by doc_id order by place rows between current row and 19 following)
), judged as (
    select *, passage is not null
        and row_number() over (partition by passage order by doc_id, place) > 1 as repeated
    from windows
), kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as text
    from (
        from judged
        qualify not bool_or(repeated) over (partition by doc_id order by place rows 19 preceding))
    group by doc_id
)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(text, '')) as kept_sha256
from split left join kept using (doc_id)"""
