"""DuckDB reference queries for the export and maintenance jobs, over a data directory's tables."""

from sirenlog.functions import sql
from sirenlog.plans.sql import (
    CURATED_FILE_LINES,
    CURATED_INCIDENTS,
    FACTS,
    INCIDENT_KEY,
    VALIDATED_PAGES,
    LANDED_INCIDENTS,
    LANDED_POSTS,
    NORMALISED_POSTS,
    PARSED_LANDED_POSTS,
    PARSED_POSTS,
    REPORT_COLUMNS,
    latest_versions_sql,
)

_TEXT_COLUMNS = ("username", "tipo_incidente", "ubicacion", "unidades", "texto")
_TIEBREAK_ORDER = "tipo_incidente desc nulls last, unidades desc nulls last"

LATEST_RUN = f"""
select {REPORT_COLUMNS}, texto from curated_runs
where run_ts = (select max(run_ts) from curated_runs)"""

LATEST_AND_OLDEST_RUN = f"{LATEST_RUN} union all {LATEST_RUN.replace('max(', 'min(')}"

# Appended rows are numbered in no guaranteed order, so these two queries omit `row_no`.
EXPORTED_CELLS = f"select coalesce(columns(*)::varchar, '') from ({LATEST_RUN})"

_NORMALISED_CELLS = "regexp_replace(coalesce(columns(*), ''), '^(nan|NaN|NaT)$', '')"

UNEXPORTED_CELLS = f"""
select * from (select {_NORMALISED_CELLS} from ({EXPORTED_CELLS}))
anti join (select {_NORMALISED_CELLS} from (select {INCIDENT_KEY} from sheet_rows)) using ({INCIDENT_KEY})
qualify row_number() over (partition by {INCIDENT_KEY} order by {_TIEBREAK_ORDER}) = 1"""

TYPED_SHEET = f"""
select row_no, {sql.parse_cell_date("s.fecha")} as fecha,
    {", ".join(f"{sql.normalise_cell(name)} as {name}" for name in _TEXT_COLUMNS)},
    ({sql.normalise_cell("s.fecha")}) is not null and ({sql.parse_cell_date("s.fecha")}) is null as bad_date
from sheet_rows s"""

MERGED_RUNS = f"""
select {REPORT_COLUMNS}, texto, min(run_ts) over incident as first_run, run_ts as last_run,
    count(distinct run_ts) over incident as n_runs
from curated_runs
window incident as (partition by {INCIDENT_KEY})
qualify row_number() over (partition by {INCIDENT_KEY} order by run_ts desc, {_TIEBREAK_ORDER}) = 1"""

RUNS_AFTER_PUBLISHING = f"""
select run_ts, count(*) as n_rows, min(fecha) as first_fecha, max(fecha) as last_fecha,
    run_ts = max(run_ts) over () as is_latest
from (
    select run_ts, fecha from curated_runs where run_ts <> '20240701T060000Z'
    union all select '20240701T060000Z', fecha from ({CURATED_INCIDENTS}))
group by run_ts"""

CYCLE_ACCOUNT_SUMMARY = f"""
with curated as (
    select distinct fecha, username, ubicacion, text_clean as texto,
        case when ingest_ts < '2025-08-01' then '20250801T000000Z'
            when ingest_ts < '2025-09-01' then '20250901T000000Z'
            else '20251001T000000Z' end as run_ts
    from {PARSED_LANDED_POSTS}
), offered as (
    select *, true as to_warehouse, true as to_sheet from curated
    union all select {INCIDENT_KEY}, '', true, false from curated_runs
    union all select {INCIDENT_KEY}, '', false, true from sheet_rows
), judged as (
    select run_ts, fecha,
        run_ts = min(run_ts) filter (to_warehouse) over (partition by {INCIDENT_KEY}) as inserted,
        run_ts = min(run_ts) filter (to_sheet) over (partition by list_transform([{INCIDENT_KEY}],
            lambda cell: if(coalesce(cell, 'nan') in ('nan', 'NaN', 'NaT'), '', cell))) as appended
    from offered
)
select run_ts, try_cast(fecha as date) as fecha, count(*) as n_curated,
    count(*) filter (inserted) as n_inserted, count(*) filter (appended) as n_appended
from judged where run_ts <> '' group by all"""

INCIDENT_HISTORY = f"""
with held as (
    select {REPORT_COLUMNS}, texto, 1 as source from ({CURATED_FILE_LINES})
    union all select {REPORT_COLUMNS}, texto, 2 from ({MERGED_RUNS})
    union all select {REPORT_COLUMNS}, text_clean, 3 from normalised_rows
    union all select *, 4 from ({NORMALISED_POSTS})
    union all select *, 5 from ({LANDED_INCIDENTS})
)
select * exclude (source), ['files', 'runs', 'normalised', 'raw', 'pages'][source] as origin,
    (count(distinct source) over (partition by {INCIDENT_KEY}))::int as n_sources
from held
qualify row_number() over (partition by {INCIDENT_KEY} order by source desc, {_TIEBREAK_ORDER}) = 1"""

RUN_CHANGES = f"""
with aged as (
    select *, struct_pack({INCIDENT_KEY}) as incident,
        dense_rank() over (order by run_ts desc) as age
    from curated_runs
    qualify row_number() over (partition by run_ts, {INCIDENT_KEY} order by {_TIEBREAK_ORDER}) = 1
)
select unnest(coalesce(n.incident, o.incident)),
    case when o.age is null then 'added' when n.age is null then 'dropped' else 'changed' end
        as change,
    o.tipo_incidente as old_tipo, o.unidades as old_unidades,
    n.tipo_incidente as new_tipo, n.unidades as new_unidades
from (from aged where age = 1) n
full join (from aged where age = 2) o on n.incident is not distinct from o.incident
where o.age is null or n.age is null or o.tipo_incidente is distinct from n.tipo_incidente
    or o.unidades is distinct from n.unidades"""

TYPE_TRANSITIONS = f"""
with winners as (
    select texto, label
    from (select distinct texto from curated_runs)
    join class_rules on keyword <> '' and contains({sql.upper("texto")}, {sql.upper("keyword")})
    qualify row_number() over (partition by texto order by priority, rule_id) = 1
)
select run_ts, tipo_incidente as old_tipo, coalesce(label, tipo_incidente) as new_tipo,
    count(*) as n_rows
from curated_runs left join winners using (texto)
group by all"""

UPSERTED_ARCHIVE = f"""
with archive as {latest_versions_sql("raw_posts where tweet_id is not null")},
batch as {latest_versions_sql(f"{LANDED_POSTS} where tweet_id is not null")},
taken as (
    select b.*, if(a.tweet_id is null, 'inserted', 'updated') as action
    from batch b left join archive a on a.tweet_id = b.tweet_id
    where a.tweet_id is null or b.ingest_ts > a.ingest_ts
)
select * from taken union all select *, 'kept' from archive anti join taken using (tweet_id)"""

DAILY_GROWTH = f"""
select fecha, count(*) filter (early) as n_before, count(*) as n_after,
    not bool_and(early) as rewritten
from (
    select fecha, min(ingest_ts) < '2025-06-01' as early from {PARSED_POSTS}
    group by fecha, username, text_clean)
group by fecha"""

PROFILE_HISTORY = """
with sightings as (
    select author_id, ingest_ts, max(struct_pack(username, name, verified)) as profile
    from raw_posts
    where author_id is not null and username is not null and name is not null
        and verified is not null
    group by all
), openings as (
    select * from sightings
    qualify profile is distinct from lag(profile) over (partition by author_id order by ingest_ts)
)
select author_id, (row_number() over history)::int as version, profile.username, profile.name,
    profile.verified, ingest_ts as valid_from, lead(ingest_ts) over history as valid_to
from openings
window history as (partition by author_id order by ingest_ts)"""

FETCH_CURSORS = f"""
with pages as {VALIDATED_PAGES},
ids as (
    select source_username, max(try_cast(post ->> 'id' as hugeint))::varchar as since_id
    from (select source_username, unnest(posts) as post from pages)
    where regexp_full_match(post ->> 'id', '[0-9]{{1,19}}') group by all
), good as (
    select source_username, max(fetched_at) as good_at from pages where payload is not null
    group by all
)
select a.source_username, since_id, make_timestamp(epoch_us(good_at)) as last_good_at, (
    select count(*) from pages p
    where p.source_username = a.source_username and payload is null
        and (good_at is null or fetched_at > good_at)) as n_failed_since
from (select source_username from api_pages union select source_username from account_profiles) a
left join ids using (source_username) left join good using (source_username)"""

SAFE_INTERVALS = f"""
select account, page_size, count(*) as n_posts, min(stay) as safe_interval_s,
    first(posted_at order by stay, posted_at) filter (stay is not null) as busiest_at
from (
    select *, date_diff('second', posted_at, lead(posted_at, page_size)
        over (partition by account, page_size order by posted_at)) as stay
    from (select account, posted_at, unnest([10, 50, 100]) as page_size from {FACTS}))
group by all"""
