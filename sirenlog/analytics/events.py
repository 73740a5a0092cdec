"""Cluster posts from all accounts into real-world events, connected by shared places and URLs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    struct,
    unix_seconds,
)

from sirenlog.functions.text import extract_links
from sirenlog.operators.graphs import connected_components, with_component
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import checkpoint
from sirenlog.operators.sessions import (
    get_time_slot,
    aggregate_by_slot,
    with_session_start,
)
from sirenlog.rules import EPISODE_GAP_SECONDS

_POST_COLUMNS = ("tweet_id", "account", "second")


def assign_event_groups(
    facts: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Assign each post to a group, identified by its earliest post. `facts` must include `text`.

    Posts are connected if they share a place or URL within `gap_seconds`. To avoid enumerating
    these pairs, the mentions of each place and URL are sessionized. Each session is one graph node,
    represented by its earliest post (the anchor), and only posts in multiple sessions add edges.
    """
    match_keys = array_append(
        extract_links(coalesce("text", lit(""))), col("place")
    ).alias("ties")
    facts_with_second = facts.withColumn("second", unix_seconds("posted_at"))
    posts = checkpoint(facts_with_second.select(*_POST_COLUMNS, match_keys))
    mentions = posts.select(
        *_POST_COLUMNS,
        get_time_slot(col("second"), gap_seconds).alias("slot"),
        explode("ties").alias("tie")
    )
    posts_with_anchors = checkpoint(
        lookup_join(
            mentions, _find_session_anchors(mentions, gap_seconds), ["tie", "slot"]
        )
        .groupBy(*_POST_COLUMNS)
        .agg(collect_set("anchor").alias("anchors"))
        .withColumn("node", coalesce(array_min("anchors"), "tweet_id"))
    )
    edges = posts_with_anchors.select("node", explode("anchors").alias("other"))
    members = with_component(
        posts_with_anchors.drop("anchors"), "node", connected_components(edges)
    )
    members = checkpoint(members)
    groups = members.groupBy("component").agg(
        min_by("tweet_id", struct("second", "tweet_id")).alias("group_id"),
        count("*").alias("n_posts"),
        count_distinct("account").alias("n_accounts"),
    )
    posts_with_group = lookup_join(members, groups, ["component"])
    return posts_with_group.select("tweet_id", "group_id", "n_posts", "n_accounts")


def _find_session_anchors(mentions: DataFrame, gap_seconds: int) -> DataFrame:
    """Map each (place or URL, slot) to its session's earliest post, skipping single-post sessions."""
    slot_aggregates = aggregate_by_slot(
        mentions.filter(col("tie").isNotNull()).drop("slot"),
        ["tie"],
        gap_seconds,
        F.min(struct("second", "tweet_id")).alias("first"),
        count("*").alias("n_posts"),
    )
    session_window = Window.partitionBy("tie", "session_start")
    session_aggregates = {
        "first": F.min("first").over(session_window),
        "n_posts": F.sum("n_posts").over(session_window),
    }
    return (
        with_session_start(slot_aggregates, ["tie"], gap_seconds)
        .withColumns(session_aggregates)
        .filter(col("n_posts") > 1)
        .select("tie", "slot", col("first.tweet_id").alias("anchor"))
    )
