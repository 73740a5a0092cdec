"""DuckDB reference queries for the data quality checks, run on the tables of a data directory."""

from sirenlog.functions import sql
from sirenlog.loads.sql import TYPED_SHEET
from sirenlog.plans.sql import (
    CURRENT_POSTS,
    INCIDENT_KEY,
    VALIDATED_PAGES,
    PARSED_POSTS,
)

PAGE_VERDICTS = f"""
select page_id, source_username, verdict, len(posts)::int as n_posts from {VALIDATED_PAGES}"""

POLLING_GAPS = f"""
with spans as (
    select page_id, source_username, fetched_at, count(*) >= max_results as is_full,
        min({sql.parse_timestamp("created_at")}) as oldest, max({sql.parse_timestamp("created_at")}) as newest
    from (select *, unnest(posts) ->> 'created_at' as created_at from {VALIDATED_PAGES})
    group by page_id, source_username, fetched_at, max_results
)
select p.page_id, p.source_username, max(e.newest) as gap_from, p.oldest as gap_to
from spans p
join spans e on e.source_username = p.source_username
    and (e.fetched_at, e.page_id) < (p.fetched_at, p.page_id)
where p.is_full
group by all having gap_to > gap_from"""

QUARANTINED_POSTS = f"""
select tweet_id, source_username, ingest_ts, created_at, concat_ws(', ',
    if(coalesce(tweet_id, '') = '', 'no_id', null),
    if(posted_at is null, 'bad_time', null),
    if(coalesce(text_clean, '') = '', 'no_text', null),
    if({sql.parse_timestamp("ingest_ts")} < posted_at, 'fetched_early', null)) as faults
from {PARSED_POSTS} where faults <> ''"""

EDITED_POSTS = f"""
with fetches as (
    select *, count(*) over (partition by tweet_id) as total,
        row_number() over (partition by tweet_id order by ingest_ts, text nulls first) as turn
    from {PARSED_POSTS}
)
select tweet_id, a.ingest_ts as first_fetched, b.ingest_ts as last_fetched,
    a.text_clean as old_text, b.text_clean as new_text, concat_ws(', ',
        if(a.tipo_incidente <> b.tipo_incidente, 'type', null),
        if(a.place is distinct from b.place, 'place', null),
        if(a.codes <> b.codes, 'units', null)) as changes
from fetches a join fetches b using (tweet_id)
where a.turn = 1 and b.turn = b.total and a.text_clean is distinct from b.text_clean"""

STAGE_COUNTS = f"""
select source_username, count(*) as n_raw, count(*) - count(tweet_id) as n_without_id,
    count(*) - count(fecha) as n_without_date, count(distinct tweet_id) as n_by_id,
    count(distinct (fecha, username, text_clean)) as n_by_content, n_raw - n_by_content as n_removed
from {PARSED_POSTS} group by source_username"""

SHEET_AUDIT = f"""
with sheet as (select {INCIDENT_KEY} from ({TYPED_SHEET})),
runs as (
    select fecha, {sql.normalise_cell("username")} as username, {sql.normalise_cell("ubicacion")},
        {sql.normalise_cell("texto")}
    from curated_runs
), findings as (
    select username, 'both' as finding from (from sheet intersect from runs)
    union all select username, 'missing' from (from runs except from sheet)
    union all select username, 'unknown' from (from sheet except from runs)
    union all select username, 'surplus' from (from sheet except all select distinct * from sheet)
)
select username, count(*) filter (finding = 'both') as n_both,
    count(*) filter (finding = 'missing') as n_missing,
    count(*) filter (finding = 'unknown') as n_unknown,
    count(*) filter (finding = 'surplus') as n_surplus
from findings group by username"""

EXTRACTION_COVERAGE = f"""
select source_username, date_trunc('month', fecha)::date as month, count(*) as n_posts,
    avg((tipo_incidente <> 'Incidente')::int) as typed_share,
    avg((ubicacion is not null)::int) as located_share, avg((unidades <> '')::int) as units_share
from {CURRENT_POSTS} group by all"""

RULE_CONFLICTS = f"""
with posts as (
    select tipo_incidente as winner, {sql.matching_types("core_upper")}[2:] as losers,
        count(*) over (partition by tipo_incidente) as n_won
    from {CURRENT_POSTS}
)
select winner, overridden, count(*) as n_posts, count(*) / n_won as share
from (select *, unnest(losers) as overridden from posts) group by winner, overridden, n_won"""

REVIEWED_POSTS = f"""(
    select p.*, label from {CURRENT_POSTS} p join post_reviews using (tweet_id)
    where label is not null
    qualify row_number() over (partition by tweet_id
        order by reviewed_at desc, review_id desc) = 1)"""

RULE_ACCURACY = f"""
with posts as {REVIEWED_POSTS},
types as (select tipo_incidente as tipo from posts union select label from posts),
counts as (
    select tipo as tipo_incidente,
        (select count(*) from posts where posts.tipo_incidente = tipo) as n_rule,
        (select count(*) from posts where label = tipo) as n_reviewed,
        (select count(*) from posts where posts.tipo_incidente = tipo and label = tipo) as n_agreed
    from types
)
select *, n_agreed / nullif(n_rule, 0) as "precision", n_agreed / nullif(n_reviewed, 0) as recall
from counts"""

RULE_AUDIT = f"""
with matches as (
    select rule_id, r.label = v.label as agreed,
        first(rule_id) over (partition by p.tweet_id order by priority, rule_id) as winner
    from {CURRENT_POSTS} p left join {REVIEWED_POSTS} v using (tweet_id)
    join class_rules r on keyword <> '' and contains(p.core_upper, {sql.upper("keyword")})
), defeats as (
    select rule_id, winner as loses_to from matches where winner <> rule_id group by 1, 2
    qualify row_number() over (partition by rule_id order by count(*) desc, winner) = 1
)
select rule_id, priority, keyword, label, count(winner) as n_matched,
    count(*) filter (winner = rule_id) as n_decided,
    count(agreed) filter (winner = rule_id) as n_reviewed,
    count(*) filter (winner = rule_id and agreed) as n_agreed, loses_to,
    case when n_matched = 0 then 'unmatched' when n_decided = 0 then 'shadowed' else 'active' end
        as verdict
from class_rules left join matches using (rule_id) left join defeats using (rule_id)
group by rule_id, priority, keyword, label, loses_to"""

UNCLASSIFIED_TERMS = rf"""
with terms as (
    select distinct tweet_id, tipo_incidente, unnest(string_split_regex(core_upper, '\PL')) as term
    from {CURRENT_POSTS}
), counts as (
    select term, count(*) filter (tipo_incidente = 'Incidente') as n_unclassified,
        count(*) as n_posts
    from terms where length(term) >= 4 group by term
)
select (row_number() over (order by n_unclassified desc, term))::int as position, *
from counts where n_unclassified > n_posts / 2 qualify position <= 100"""

RADIO_CODE_TYPES = f"""
select *, count(*) as n_posts, count(*) / sum(count(*)) over (partition by radio_code) as share
from (
    select list_filter({sql.tokens("text_core")},
        lambda t: regexp_full_match(t, '{sql.RADIO_CODE}'))[1] as radio_code, tipo_incidente
    from {CURRENT_POSTS})
group by radio_code, tipo_incidente"""
