"""DuckDB SQL reference queries for the core jobs, run against the tables in a data directory."""

from sirenlog.functions import sql

_CONTENT_COLUMNS = "author_id, username, name, verified, created_at, text, lang"
POST_COLUMNS = f"tweet_id, {_CONTENT_COLUMNS}, ingest_ts, source_username"
REPORT_COLUMNS = "fecha, username, tipo_incidente, ubicacion, unidades"
INCIDENT_KEY = "fecha, username, ubicacion, texto"

VALIDATED_PAGES = """(
    select *, coalesce(json_extract(payload, '$.data[*]'), []) as posts,
        case when http_status <> 200 then 'http_error' when payload is null then 'bad_body'
            when len(posts) = 0 then 'empty' else 'ok' end as verdict
    from (
        select *, case when http_status = 200 and json_valid(body)
            and regexp_matches(body, '^\\s*{') then body end as payload
        from api_pages))"""

LANDED_POSTS = rf"""(
    with pages as {VALIDATED_PAGES},
    posts as (
        select page_id, source_username, fetched_at, unnest(posts) as post,
            generate_subscripts(posts, 1)::int as position
        from pages
    ), users as (
        select page_id, unnest(listed) as author, generate_subscripts(listed, 1) as entry
        from (select page_id, json_extract(payload, '$.includes.users[*]') as listed from pages)
    ), authors as (
        select page_id, author ->> 'id' as id, arg_max(author, entry) as author
        from users group by 1, 2
    )
    select p.page_id, position, post ->> 'id' as tweet_id, post ->> 'author_id' as author_id,
        if(author is null, f.username, author ->> 'username') as username,
        if(author is null, f.name, author ->> 'name') as name,
        if(author is null, f.verified, (author ->> 'verified')::boolean) as verified,
        post ->> 'created_at' as created_at,
        regexp_replace(replace(coalesce(post ->> 'text', ''), chr(10), ' '),
            '^[\x09-\x0D\x85\pZ]+|[\x09-\x0D\x85\pZ]+$', '', 'g') as text,
        post ->> 'lang' as lang,
        strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%SZ') as ingest_ts,
        p.source_username
    from posts p
    left join authors a on a.page_id = p.page_id and a.id = (post ->> 'author_id')
    left join account_profiles f on f.source_username = p.source_username)"""


def latest_versions_sql(posts: str) -> str:
    """Return a subquery that selects the most recently fetched row per `tweet_id` from `posts`."""
    order_by = f"ingest_ts, {_CONTENT_COLUMNS}, source_username".replace(
        ",", " desc nulls last,"
    )
    return f"""(
    select {POST_COLUMNS} from {posts}
    qualify row_number() over (partition by tweet_id order by {order_by} desc) = 1)"""


PARSED_POSTS = sql.with_parsed_fields("raw_posts")
PARSED_LANDED_POSTS = sql.with_parsed_fields(LANDED_POSTS)
CURRENT_POSTS = sql.with_parsed_fields(
    latest_versions_sql("raw_posts where tweet_id is not null")
)
FACTS = f"(select *, source_username as account from {CURRENT_POSTS} where posted_at is not null)"

INGESTED_POSTS = f"select {POST_COLUMNS}, fecha from {PARSED_LANDED_POSTS}"

NORMALISED_POSTS = f"select {REPORT_COLUMNS}, text_clean from {PARSED_POSTS}"

CURATED_INCIDENTS = f"""
select {REPORT_COLUMNS}, text_clean as texto from normalised_rows
qualify row_number() over (partition by fecha, username, ubicacion, text_clean
    order by tipo_incidente desc nulls last, unidades desc nulls last) = 1"""

INCIDENT_REGISTER = f"""
select row_number() over (order by fecha desc, username, tipo_incidente, ubicacion, unidades) as n,
    {REPORT_COLUMNS}
from curated_runs"""

LATEST_INCIDENTS = (
    f"select * replace (n::int as n) from ({INCIDENT_REGISTER}) where n <= 50"
)

LANDED_INCIDENTS = (
    f"select distinct {REPORT_COLUMNS}, text_clean as texto from {PARSED_LANDED_POSTS}"
)

LAST_FETCHED_INCIDENTS = f"""
select tweet_id, {REPORT_COLUMNS}, text_clean as texto from {PARSED_LANDED_POSTS}
qualify row_number() over (partition by tweet_id order by ingest_ts desc,
    fecha desc nulls last, username desc nulls last, text_clean desc) = 1"""

NEWEST_NORMALISED_POSTS = f"""
{NORMALISED_POSTS} order by fecha desc nulls last, username, text_clean limit 100000"""

LOCAL_DATES = f"""
select tweet_id, created_at, strftime(posted_at, '%Y-%m-%dT%H:%M:%SZ') as created_utc, fecha,
    {sql.to_local_time("posted_at", "Pacific/Easter")}::date as fecha_island
from {PARSED_POSTS}"""

CLEAN_TEXTS = f"select tweet_id, text_clean, text_core from {PARSED_POSTS}"

_TYPED_CODES = sql.filter_unit_codes("string_split(core_upper, ' ')")
_LEGACY_CODES = (
    f"list_transform({_TYPED_CODES}, lambda t: if(contains(t, '-'), t, '1-2'))"
)

UNIT_CODES = f"""
select tweet_id, unidades, {sql.join_items(_LEGACY_CODES)} as unidades_legacy from {PARSED_POSTS}"""

UNIT_DESCRIPTIONS = f"""
select *, split_part(unidad, '-', 1) as unidad_prefix, {sql.describe_unit("unidad")} as unidad_desc
from (
    select tweet_id, generate_subscripts(string_split(unidades, ', '), 1)::int as position,
        unnest(string_split(unidades, ', ')) as unidad
    from {PARSED_POSTS} where unidades <> '')"""

INCIDENT_TYPES = f"select tweet_id, tipo_incidente from {PARSED_POSTS}"

INCIDENT_LOCATIONS = f"select tweet_id, ubicacion from {PARSED_POSTS}"

DISPATCHED_UNITS = f"select tweet_id, {sql.join_items('codes')} as units, is_dispatch from {PARSED_POSTS}"

PLACE_KEYS = f"select tweet_id, place from {PARSED_POSTS}"

ACCENT_FOLDED_TYPES = rf"""
select tweet_id, {sql.classify_incident_type("folded")} as tipo_incidente,
    {sql.classify_incident_type("folded")} <> plain_type as changed
from (
    select tweet_id, tipo_incidente as plain_type, regexp_replace(
        translate(core_upper, 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), '[\x{{300}}-\x{{36F}}]', '', 'g') as folded
    from {PARSED_POSTS})"""

RULE_TABLE_TYPES = f"""
with posts as {PARSED_POSTS},
winners as (
    select core_upper, rule_id, label
    from (select distinct core_upper from posts)
    join class_rules on keyword <> '' and contains(core_upper, {sql.upper("keyword")})
    qualify row_number() over (partition by core_upper order by priority, rule_id) = 1
)
select tweet_id, rule_id, coalesce(label, 'Incidente') as tipo_incidente
from posts left join winners using (core_upper)"""

LATEST_POST_VERSIONS = f"select * from {latest_versions_sql('raw_posts')}"

INCIDENT_FACTS = f"""
select tweet_id, account, posted_at, fecha, tipo_incidente, place, {sql.join_items("codes")} as units,
    is_dispatch
from {FACTS}"""

_LINES = """(
    select file_id, header, generate_subscripts(cells, 1)::int as line_no, unnest(cells) as line
    from stage_files)"""


def _cell_sql(name: str) -> str:
    return f"line[list_position(header, '{name}')]"


def _cell_list_sql(names: str) -> str:
    return f"[{', '.join(map(_cell_sql, names.split()))}]"


CONFORMED_FILE_LINES = f"""
select file_id, line_no, {sql.parse_cell_date(_cell_sql("fecha"))} as fecha, {_cell_sql("username")} as username,
    {_cell_sql("tipo_incidente")} as tipo_incidente, {_cell_sql("ubicacion")} as ubicacion,
    {_cell_sql("unidades")} as unidades
from {_LINES}"""

CURATED_FILE_LINES = f"""
select file_id, line_no, {sql.parse_cell_date(_cell_sql("fecha"))} as fecha, {_cell_sql("username")} as username,
    if(list_contains(header, 'tipo_incidente'), {_cell_sql("tipo_incidente")}, 'No clasificado')
        as tipo_incidente,
    {_cell_sql("ubicacion")} as ubicacion, {_cell_sql("unidades")} as unidades,
    case when list_contains(header, 'text_clean') then {_cell_sql("text_clean")}
        when list_contains(header, 'texto') then {_cell_sql("texto")} else {_cell_sql("text")} end as texto
from {_LINES}
where list_contains(header, 'fecha')
qualify line_no = min(line_no) over (partition by file_id,
    if(list_has_any(header, ['tweet_id', 'id', 'id_str', 'tweetId']),
        {_cell_list_sql("tweet_id id id_str tweetId")}, {_cell_list_sql("fecha username ubicacion text_clean")}))"""

_MISSING_COLUMNS = f"""list_filter(string_split('{REPORT_COLUMNS}, texto', ', '),
    lambda name: not list_contains(header, name))"""

FILE_ACCEPTANCE = f"""
select file_id, missing = '' as accepted, missing, n_lines, if(missing = '', n_lines, 0) as n_loaded
from (select file_id, {sql.join_items(_MISSING_COLUMNS)} as missing, len(cells) as n_lines from stage_files)"""

FILE_LINE_DATES = f"""
select file_id, line_no,
    if(derived, {sql.to_local_time(sql.parse_timestamp("created_at"))}::date, {sql.parse_cell_date("day")}) as fecha,
    derived
from (
    select *, {_cell_sql("fecha")} as day, {_cell_sql("created_at")} as created_at,
        not list_contains(header, 'fecha') as derived
    from {_LINES} where list_has_any(header, ['fecha', 'created_at']))"""
