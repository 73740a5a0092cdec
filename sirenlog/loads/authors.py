"""Author profile history as a type 2 slowly changing dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, substring

from sirenlog.operators.dedupe import keep_greatest
from sirenlog.operators.lineage import checkpoint
from sirenlog.operators.running import (
    RunningAggregate,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)

PROFILE_COLUMNS = ("username", "name", "verified")


def build_profile_history(posts: DataFrame) -> DataFrame:
    """Return one row per author profile version, with `valid_from` and `valid_to` fetch times.

    Rows with an incomplete profile are ignored. Reverting to an earlier profile adds a new version.
    """
    complete_profiles = posts.select(
        "author_id", "ingest_ts", *PROFILE_COLUMNS
    ).dropna()
    snapshots = checkpoint(keep_greatest(complete_profiles, ["author_id", "ingest_ts"]))
    profile = struct(*PROFILE_COLUMNS)
    with_previous = _with_running_by_author(
        snapshots, previous=max_before(struct("ingest_ts", profile.alias("profile")))
    )
    changes = with_previous.filter(~profile.eqNullSafe(col("previous.profile"))).drop(
        "previous"
    )
    versions = _with_running_by_author(
        checkpoint(changes),
        earlier=sum_before(lit(1)),
        valid_to=min_after(col("ingest_ts")),
    )
    return versions.select(
        "author_id",
        (col("earlier") + 1).cast("int").alias("version"),
        *PROFILE_COLUMNS,
        col("ingest_ts").alias("valid_from"),
        "valid_to",
    )


def _with_running_by_author(df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
    month = substring("ingest_ts", 1, len("yyyy-MM"))
    return with_running_aggregates(
        df, ["author_id"], ["ingest_ts"], month, **aggregates
    )
