"""DuckDB SQL reference implementations of the analyses, over the tables in a data directory.

These use all-pairs comparisons and exhaustive graph traversal, so they only suit small datasets.
"""

from sirenlog.functions import sql
from sirenlog.loads.sql import MERGED_RUNS
from sirenlog.plans.sql import FACTS, PARSED_POSTS, REPORT_COLUMNS
from sirenlog.rules import CLOSING_PHRASES

_MONTH = "date_trunc('month', fecha)::date"
_LOCATION = sql.upper("ubicacion")
_INCIDENTS = (
    f"(select *, {_MONTH} as month, {_LOCATION} as location from ({MERGED_RUNS}))"
)
_CALLS = f"(select *, unnest(codes) as unidad from {FACTS})"

DAILY_COUNTS = f"""
select fecha, username, tipo_incidente, count(*) as n_incidents, count(ubicacion) as n_located,
    sum(len(string_split(unidades, '-')) - 1)::bigint as n_units
from (select distinct {REPORT_COLUMNS}, text_clean from {PARSED_POSTS}) group by all"""

_TOTAL_AGGREGATES = """count(*) as n_incidents, count(distinct username) as n_authors,
    count(distinct ubicacion) as n_locations from incidents group by all having count(*) > 0"""

MONTHLY_TOTALS = f"""
with incidents as {_INCIDENTS}
select 'month_type' as level, month, tipo_incidente, {_TOTAL_AGGREGATES}
union all select 'month', month, null, {_TOTAL_AGGREGATES}
union all select 'type', null, tipo_incidente, {_TOTAL_AGGREGATES}
union all select 'all', null, null, {_TOTAL_AGGREGATES}"""

WEEKLY_PROFILE = f"""
select *, count(*) as n_posts, count(*) / sum(count(*)) over (partition by tipo_incidente) as share
from (
    select tipo_incidente, isodow({sql.to_local_time("posted_at")})::int as weekday,
        hour({sql.to_local_time("posted_at")})::int as hour
    from {FACTS})
group by tipo_incidente, weekday, hour"""

DAILY_TREND = f"""
with dated as (from {_INCIDENTS} where fecha is not null and tipo_incidente is not null),
calendar as (
    select unnest(generate_series(min(fecha), max(fecha), interval 1 day))::date as fecha from dated
), series as (
    select tipo_incidente, fecha, count(last_run) as n_incidents
    from (from (select distinct tipo_incidente from dated), calendar)
    left join dated using (tipo_incidente, fecha) group by all
), means as (
    select *, if(count(*) over w7 = 7, avg(n_incidents) over w7, null) as mean_7,
        if(count(*) over w28 = 28, avg(n_incidents) over w28, null) as baseline_28
    from series
    window w7 as (partition by tipo_incidente order by fecha rows 6 preceding),
        w28 as (partition by tipo_incidente order by fecha
            rows between 28 preceding and 1 preceding)
)
select *, coalesce(n_incidents >= 5 and n_incidents > 3 * baseline_28, false) as surge from means"""

YEAR_OVER_YEAR = f"""
with months as (
    select username, month, count(*) as n from {_INCIDENTS}
    where username is not null and fecha is not null group by all
)
select a.username, a.month, a.n as n_incidents,
    sum(if(year(b.month) = year(a.month), b.n, 0))::bigint as n_to_date,
    sum(if(b.month = a.month - interval 1 year, b.n, 0))::bigint as n_prior,
    sum(if(year(b.month) = year(a.month) - 1, b.n, 0))::bigint as n_prior_to_date,
    (a.n - n_prior) / nullif(n_prior, 0) as growth
from months a join months b on a.username = b.username and month(b.month) <= month(a.month)
group by a.username, a.month, a.n"""

UNSEEN_LOCATIONS = f"""
select {_LOCATION} as location, count(distinct (fecha, username, text_clean)) as n_incidents,
    min(fecha) as first_fecha
from normalised_rows
where ubicacion <> ''
    and location not in (select {_LOCATION} from curated_runs where ubicacion is not null)
group by all"""

HOTSPOTS = f"""
with located as (
    select *, count(tipo_incidente) over (partition by username, location, tipo_incidente) as alike
    from {_INCIDENTS} where username is not null and location is not null
)
select username,
    (row_number() over (partition by username order by count(*) desc, location))::int as position,
    location, count(*) as n_incidents, count(distinct fecha) as n_days,
    first(tipo_incidente order by alike desc, tipo_incidente) as main_type
from located group by username, location qualify position <= 10"""

RECURRING_FIRES = f"""
with days as (
    select username, location, fecha, count(*) as n_fires from {_INCIDENTS}
    where starts_with(tipo_incidente, 'Incendio') group by all
)
select a.username, a.location, a.fecha, max(b.fecha) as previous_fecha,
    min(a.fecha - b.fecha)::int as days_since, a.n_fires
from days a join days b
    on a.username = b.username and a.location = b.location and a.fecha - b.fecha between 1 and 30
group by all"""

LOCATION_ALIASES = f"""
with recursive spellings as (
    select username, location, count(*) as n_incidents, string_split(location, '') as letters,
        regexp_replace(location, '[^0-9]', '', 'g') as digits
    from {_INCIDENTS} where username is not null and location is not null group by all
), compared as (
    select a.username, a.location as a, b.location as b,
        list_position(list_transform(list_zip(a.letters, b.letters),
            lambda pair: pair[1] is distinct from pair[2]), true) as fork
    from spellings a join spellings b on a.username = b.username and a.digits = b.digits
        and a.location <> b.location and abs(length(a.location) - length(b.location)) <= 1
), alike as (
    select username, a, b from compared
    where a[fork + 1:] in (b[fork:], b[fork + 1:]) or a[fork:] = b[fork + 1:]
), family(username, location, relative) as (
    select username, location, location from spellings
    union select f.username, f.location, b
    from family f join alike on alike.username = f.username and a = f.relative
)
select s.username, s.location, s.n_incidents,
    first(r.location order by r.n_incidents desc, r.location) as canonical, count(*) as n_spellings
from spellings s join family f using (username, location)
join spellings r on r.username = f.username and r.location = f.relative
group by all"""


def with_episode(posts: str, keys: str) -> str:
    """Return a subquery that sessionizes `posts` by `keys`, adding an `episode` number."""
    return f"""(
    select *, sum(opens::int) over (partition by {keys} order by posted_at) as episode
    from (
        select *, coalesce(posted_at - interval 3600 second >
            lag(posted_at) over (partition by {keys} order by posted_at, tweet_id), true) as opens
        from {posts} where place is not null))"""


_EPISODES = f"""(
    select any_value(tweet_id) filter (opens) as first_id, account, place,
        any_value(tipo_incidente) filter (opens) as tipo_incidente,
        min(posted_at) as started_at, max(posted_at) as ended_at, count(*) as n_posts,
        count(*) filter (is_dispatch and not opens) as n_reinforcements,
        list_distinct(flatten(list(codes))) as codes
    from {with_episode(FACTS, "account, place")} group by account, place, episode)"""

EPISODES = f"select * exclude (codes), len(codes) as n_units from {_EPISODES}"

PEAK_LOADS = f"""
with spans as (
    select first_id, account, started_at, ended_at + interval 3600 second as closed_at
    from {_EPISODES}
), starts as (
    select a.account, a.started_at, count(*) as n_open, max(b.closed_at) as busy_until
    from spans a join spans b
        on a.account = b.account and b.started_at <= a.started_at and a.started_at < b.closed_at
    group by a.first_id, a.account, a.started_at
), stretches as (
    select *, least(busy_until, lead(started_at) over (partition by account order by started_at))
        as stretch_end
    from starts
)
select account, count(*) as n_episodes, max(n_open) as peak,
    first(started_at order by n_open desc, started_at) as peak_at,
    sum(date_diff('second', started_at, stretch_end))::bigint as busy_seconds
from stretches group by account"""

EPISODE_CLOSINGS = f"""
with marked as (
    select * exclude (place), split_part(place, ': ', 1) as opening,
        if(opening in {CLOSING_PHRASES} and opening <> place, opening, '') as note,
        if(note = '', place, place[length(note) + 3:]) as bare_place
    from {FACTS} where place is not null
), alarms as (select *, bare_place as place from marked where note = ''),
events as (
    select any_value(tweet_id) filter (opens) as first_id, account, place, '' as note,
        any_value(tipo_incidente) filter (opens) as tipo_incidente,
        min(posted_at) as started_at, max(posted_at) as ended_at
    from {with_episode("alarms", "account, place")} group by account, place, episode
    union all select tweet_id, account, bare_place, note, null, posted_at, null
    from marked where note <> ''
), followed as (
    select a.*, b.note as next_note, b.started_at as next_at,
        b.note <> '' and b.started_at <= a.ended_at + interval 1 day as closes
    from events a left join events b on a.account = b.account and a.place = b.place
        and b.started_at >= a.started_at and b.first_id <> a.first_id
    where a.note = ''
    qualify row_number() over (partition by a.first_id order by b.started_at, b.note) = 1
)
select first_id, account, place, tipo_incidente, started_at,
    if(closes, next_note, null) as outcome, if(closes, next_at, null) as closed_at,
    date_diff('second', started_at, closed_at) as seconds_open
from followed"""

OUTCOMES_BY_TYPE = f"""
select tipo_incidente, count(*) as n_episodes, count(outcome) as n_closed,
    avg((outcome = 'FALSO AVISO')::int) as false_alarm_share,
    quantile_cont(seconds_open // 60, 0.5) as median_minutes,
    quantile_cont(seconds_open // 60, 0.9) as p90_minutes
from ({EPISODE_CLOSINGS}) group by all"""

UNIT_WORKLOAD = f"""
select *, n_calls / sum(n_calls) over (partition by account, month) as share
from (
    select account, unidad, {_MONTH} as month, {sql.describe_unit("unidad")} as unidad_desc,
        count(*) as n_calls, count(*) filter (is_dispatch) as n_reinforcements,
        count(distinct fecha) as n_days
    from {_CALLS} group by all)"""

UNIT_KINDS_BY_TYPE = f"""
with incidents as (
    select *, row_number() over () as incident, count(*) over (partition by tipo_incidente) as total
    from {_INCIDENTS}
), pieces as (select *, trim(unnest(string_split(unidades, ',')), ' ') as piece from incidents)
select tipo_incidente, {sql.describe_unit("piece")} as unidad_desc, count(*) as n_units,
    count(distinct incident) as n_incidents, count(distinct incident) / max(total) as share
from pieces where piece <> '' group by all"""

UNIT_PAIRS = f"""
with seats as (
    select *, count(*) over (partition by account, code) as total
    from (select first_id, account, unnest(codes) as code from {_EPISODES})
)
select a.account, a.code as unit_a, b.code as unit_b, count(*) as n_together,
    count(*) / (max(a.total + b.total) - count(*)) as overlap
from seats a join seats b on a.first_id = b.first_id and a.code < b.code
group by all having count(*) >= 2"""

UNIT_GAPS = f"""
select account, unidad, count(*) as n_gaps, count(*) filter (gap <= 3600) as n_within_hour,
    min(gap) as min_gap_s, max(gap) as max_gap_s, median(gap) as median_gap_s
from (
    select *, date_diff('second',
        lag(posted_at) over (partition by account, unidad order by posted_at), posted_at) as gap
    from (select distinct account, unidad, posted_at from {_CALLS}))
where gap is not null group by all"""

FREQUENT_UNIT_SETS = f"""
with recursive held as (
    select distinct first_id, split_part(unnest(codes), '-', 1) as kind from {_EPISODES}
), subsets(first_id, kinds, last_kind, n_kinds) as (
    select first_id, kind, kind, 1 from held
    union all select s.first_id, kinds || ', ' || kind, kind, n_kinds + 1
    from subsets s join held h on h.first_id = s.first_id and kind > last_kind
), overall as (select count(distinct first_id) as total from held)
select kinds, n_kinds, count(*) as n_episodes, count(*) / total as share
from subsets, overall group by kinds, n_kinds, total
having count(*) >= 2 and 200 * count(*) >= total"""

FOLLOW_UP_DISPATCHES = f"""
with sending as (from {FACTS} where len(codes) > 0)
select a.account as first_account, b.account as second_account,
    count(distinct b.tweet_id) as n_posts, count(distinct b.fecha) as n_days
from sending a join sending b on a.place = b.place and a.account <> b.account
    and date_diff('second', a.posted_at, b.posted_at) between 1 and 3600
group by all"""

AID_NETWORKS = f"""
with recursive helped as (from ({FOLLOW_UP_DISPATCHES}) where n_days >= 2),
partners(account, partner) as (
    select distinct * from (
        select first_account, second_account from helped
        union all select second_account, first_account from helped)
), accounts as (
    select account, count(partner) as n_partners
    from (select distinct account from {FACTS}) left join partners using (account) group by all
), reach(account, member) as (
    select account, account from accounts
    union select r.account, partner from reach r join partners p on p.account = r.member
), networks as (
    select r.account, first(member order by n_partners desc, member) as hub, count(*) as n_accounts
    from reach r join accounts a on a.account = r.member group by all
), walks(account, hops, n_accounts) as (
    select account, 0, n_accounts from networks where account = hub
    union select partner, hops + 1, n_accounts
    from walks join partners using (account) where hops < n_accounts
)
select account, hub, n_partners, networks.n_accounts, min(hops) as hops
from accounts join networks using (account) join walks using (account) group by all"""

EVENT_GROUPS = f"""
with recursive posts as {FACTS},
mentions as (
    select tweet_id, posted_at,
        unnest(list_append(regexp_extract_all(coalesce(text, ''), '{sql.LINK}'), place)) as tie
    from posts
), ties as (
    select distinct a.tweet_id as a, b.tweet_id as b from mentions a join mentions b
        on a.tie = b.tie and abs(date_diff('second', a.posted_at, b.posted_at)) <= 3600
), reach(tweet_id, member) as (
    select tweet_id, tweet_id from posts
    union select tweet_id, b from reach join ties on a = member
)
select r.tweet_id, first(member order by posted_at, member) as group_id, count(*) as n_posts,
    count(distinct account) as n_accounts
from reach r join posts p on p.tweet_id = member group by all"""

# Exact baselines for the three approximate queries.
DISTINCT_LOCATIONS = f"""
select month, count(*) as n_rows, count(distinct ubicacion) as n_locations,
    sum(count(distinct ubicacion) filter (is_new)) over (order by month) as n_to_date
from (
    select {_MONTH} as month, ubicacion, month = min(month) over (partition by ubicacion) as is_new
    from {PARSED_POSTS} where fecha is not null and ubicacion is not null)
group by month"""

SORTED_DELAYS = f"""
select source_username, list(delay order by delay) as delays
from (
    select source_username, min(date_diff('second', posted_at, {sql.parse_timestamp("ingest_ts")})) as delay
    from {PARSED_POSTS} where tweet_id is not null group by source_username, tweet_id)
where delay is not null group by all"""

LOCATION_COUNTS = f"""
select ubicacion, count(*) as n_rows from {PARSED_POSTS} where ubicacion is not null group by all"""
