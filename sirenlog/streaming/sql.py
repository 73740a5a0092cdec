"""DuckDB reference queries for each streaming job's final output, over a data directory's tables."""

from sirenlog.analytics.sql import with_episode
from sirenlog.loads.sql import MERGED_RUNS
from sirenlog.plans.sql import (
    POST_COLUMNS,
    PARSED_LANDED_POSTS,
    PARSED_POSTS,
    REPORT_COLUMNS,
)

_VALID_POSTS = (
    f"(from {PARSED_POSTS} where tweet_id is not null and posted_at is not null)"
)

POSTS_BY_PAGE = (
    f"select page_id, position, {POST_COLUMNS}, fecha from {PARSED_LANDED_POSTS}"
)

FIRST_LANDED_INCIDENTS = f"""
select tweet_id, {REPORT_COLUMNS}, text_clean as texto from {PARSED_LANDED_POSTS}
where tweet_id is not null and posted_at is not null
qualify row_number() over (partition by tweet_id order by page_id, position) = 1"""

# Row numbering order is unspecified, so `row_no` is omitted.
SHEET_FEED_CELLS = f"""
select distinct coalesce(columns(*)::varchar, '')
from (select {REPORT_COLUMNS}, text_clean as texto from {PARSED_POSTS})"""

CURRENT_INCIDENTS = f"select {REPORT_COLUMNS}, texto, last_run from ({MERGED_RUNS})"

HOURLY_COUNTS = f"""
select date_trunc('hour', posted_at) as hour_start, tipo_incidente,
    count(distinct tweet_id) as n_posts
from {_VALID_POSTS} group by all"""

BURST_ALERTS = f"""
select source_username, window_start, window_start + interval 1 hour as window_end,
    count(distinct tweet_id) as n_posts
from (
    select *, time_bucket(interval 15 minute, posted_at) - to_minutes(unnest([0, 15, 30, 45]))
        as window_start
    from {_VALID_POSTS} where tipo_incidente <> 'Incidente')
group by all having n_posts >= 5"""

LIVE_EPISODES = f"""
select source_username, place, min(posted_at) as started_at, max(posted_at) as ended_at,
    count(distinct tweet_id) as n_posts
from {with_episode(_VALID_POSTS, "source_username, place")} group by source_username, place, episode"""

UNIT_BOARD = f"""
select source_username, unidad, posted_at as last_at, tweet_id, tipo_incidente, place
from (select *, unnest(codes) as unidad from {_VALID_POSTS})
qualify row_number() over (partition by source_username, unidad
    order by posted_at desc, tweet_id desc, ingest_ts desc, text desc) = 1"""
