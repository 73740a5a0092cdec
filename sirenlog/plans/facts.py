"""Deduplicate posts by id and build the fact table used for analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from sirenlog import schemas
from sirenlog.functions.units import SEPARATOR
from sirenlog.operators.dedupe import keep_greatest
from sirenlog.operators.lineage import filter_without_pushdown
from sirenlog.plans.readings import with_parsed_fields, with_times
from sirenlog.rules import DEFAULT_ZONE, STANDARD_RULES, ExtractionRules
from sirenlog.sources.stages import Stage, WriteResult, ObservedCounts


def get_latest_versions(posts: DataFrame) -> DataFrame:
    """Return the most recently fetched row per `tweet_id`. Null ids form a single group."""
    return keep_greatest(
        posts.select(schemas.POST_SCHEMA.names), ["tweet_id"], by=["ingest_ts"]
    )


def get_current_posts(posts: DataFrame) -> DataFrame:
    """Return the latest version of each post, excluding rows with a null id."""
    return get_latest_versions(posts.filter(col("tweet_id").isNotNull()))


def build_facts(
    posts: DataFrame,
    zone: str = DEFAULT_ZONE,
    rules: ExtractionRules = STANDARD_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the time, type, place and units of each post with an id and a valid timestamp."""
    return _select_facts(with_times(get_current_posts(posts), zone), rules, keep)


def write_facts(
    posts: DataFrame,
    path: str,
    zone: str = DEFAULT_ZONE,
    rules: ExtractionRules = STANDARD_RULES,
) -> WriteResult:
    """Overwrite the fact table at `path` and report counts of written and excluded rows."""
    raw_metrics = ObservedCounts("fetched rows", without_id=col("tweet_id").isNull())
    post_metrics = ObservedCounts("posts", unreadable_times=col("posted_at").isNull())
    timestamped_posts = post_metrics.watch(
        with_times(get_current_posts(raw_metrics.watch(posts)), zone)
    )
    written = Stage(posts.sparkSession, path).write(
        _select_facts(timestamped_posts, rules)
    )
    counts = {**raw_metrics.report(), **post_metrics.report()}
    return WriteResult(
        written, {**counts, "rows": counts["rows"] - counts["unreadable_times"]}
    )


def _select_facts(
    posts: DataFrame, rules: ExtractionRules, keep: Sequence[str] = ()
) -> DataFrame:
    return with_parsed_fields(
        filter_without_pushdown(posts, col("posted_at").isNotNull()), rules
    ).select(
        "tweet_id",
        col("source_username").alias("account"),
        "posted_at",
        "fecha",
        "tipo_incidente",
        "place",
        concat_ws(SEPARATOR, "codes").alias("units"),
        "is_dispatch",
        *keep,
    )
