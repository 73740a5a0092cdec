"""Sessionize posts into episodes by account and place, splitting on an inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    floor,
    inline,
    lit,
    max_by,
    posexplode_outer,
    size,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from sirenlog.functions.times import DAY
from sirenlog.functions.units import split_units
from sirenlog.operators.lineage import checkpoint, filter_without_pushdown
from sirenlog.operators.running import max_before, sum_before, with_running_aggregates
from sirenlog.operators.sessions import aggregate_by_slot, with_session_start
from sirenlog.rules import EPISODE_GAP_SECONDS

EPISODE_KEYS = ("account", "place")


def filter_posts_with_place(facts: DataFrame) -> DataFrame:
    """Keep facts with a non-null `place` and add their Unix timestamp as `second`."""
    posts_with_place = filter_without_pushdown(facts, col("place").isNotNull())
    return posts_with_place.withColumn("second", unix_seconds("posted_at"))


def build_episodes(
    facts: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Return one row per episode with its first post, time range, counts and distinct unit `codes`.

    Consecutive posts in an episode are at most `gap_seconds` apart. Posts are pre-aggregated by
    time slot to limit skew: even a place with a third of all posts sends only one row per slot to
    a task. The unit code format bounds the size of `codes`.
    """
    exploded_codes = posexplode_outer(split_units(col("units"))).alias("index", "code")
    is_first_row_of_post = zeroifnull("index") == 0
    slot_aggregates = aggregate_by_slot(
        filter_posts_with_place(facts).select("*", exploded_codes),
        EPISODE_KEYS,
        gap_seconds,
        F.min(struct("second", "tweet_id", "tipo_incidente", "is_dispatch")).alias(
            "first"
        ),
        count_if(is_first_row_of_post).alias("n_posts"),
        count_if(is_first_row_of_post & col("is_dispatch")).alias("n_dispatches"),
        collect_set("code").alias("codes"),
    )
    first_post = F.min("first")
    return (
        with_session_start(slot_aggregates, EPISODE_KEYS, gap_seconds)
        .groupBy(*EPISODE_KEYS, "session_start")
        .agg(
            first_post["tweet_id"].alias("first_id"),
            first_post["tipo_incidente"].alias("tipo_incidente"),
            timestamp_seconds(F.max("last_second")).alias("ended_at"),
            F.sum("n_posts").alias("n_posts"),
            (F.sum("n_dispatches") - first_post["is_dispatch"].cast("int")).alias(
                "n_reinforcements"
            ),
            array_distinct(flatten(collect_list("codes"))).alias("codes"),
        )
        .select(
            "first_id",
            *EPISODE_KEYS,
            "tipo_incidente",
            timestamp_seconds("session_start").alias("started_at"),
            "ended_at",
            "n_posts",
            "n_reinforcements",
            size("codes").cast("bigint").alias("n_units"),
            "codes",
        )
    )


def compute_peak_concurrency(
    episodes: DataFrame, timeout_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Compute each account's peak concurrent episodes, earliest peak time and total busy time.

    An episode stays open for `timeout_seconds` after its last post. A sweep line sums open (+1)
    and close (-1) events per second; their running total is the number of open episodes.
    """
    open_event = struct(
        unix_seconds("started_at").alias("second"), lit(1).alias("step")
    )
    close_second = unix_seconds("ended_at") + timeout_seconds
    close_event = struct(close_second.alias("second"), lit(-1).alias("step"))
    deltas = checkpoint(
        episodes.select("account", inline(array(open_event, close_event)))
        .groupBy("account", "second")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("opened"))
    )
    second = col("second")
    running_totals = with_running_aggregates(
        deltas,
        keys=["account"],
        order=["second"],
        block=floor(second / (7 * DAY)),
        open_before=sum_before(col("step")),
        previous=max_before(second),
    )
    n_open = col("open_before") + col("step")
    return running_totals.groupBy("account").agg(
        F.sum("opened").alias("n_episodes"),
        F.max(n_open).alias("peak"),
        timestamp_seconds(max_by(second, struct(n_open, -second))).alias("peak_at"),
        F.sum(when(col("open_before") > 0, second - col("previous"))).alias(
            "busy_seconds"
        ),
    )
