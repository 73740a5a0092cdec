"""Mutual aid between accounts, inferred from dispatches to places another account reported."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from sirenlog.analytics.episodes import filter_posts_with_place
from sirenlog.operators.graphs import (
    symmetrize_edges,
    compute_hops_from_leader,
    simplify_edges,
)
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import (
    checkpoint,
    filter_without_pushdown,
    checkpoint_to_parquet,
)
from sirenlog.operators.parallelism import repartition_for_fan_out
from sirenlog.operators.sessions import get_time_slot
from sirenlog.rules import EPISODE_GAP_SECONDS

# A (place, slot) key with more accounts than this is salted (column `lane`) to limit join skew.
_ACCOUNTS_PER_SALT = 64

_CELL_KEYS = ["place", "slot"]
_SALTED_CELL_KEYS = [*_CELL_KEYS, "lane"]


def count_follow_up_dispatches(
    facts: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Count, per account pair, the second's dispatches within `gap_seconds` after the first's.

    To avoid a post-level self-join, posts are aggregated to one row per account and cell, where a
    cell is a place and a time slot of `gap_seconds`. A post follows an account if it comes after
    that account's first post in the cell, or within `gap_seconds` of its last post in the previous
    slot (`reach`). The join therefore only pairs accounts that share a cell, which are the pairs
    relevant to the result.
    """
    cell_activity = checkpoint(_aggregate_cell_activity(facts, gap_seconds))
    n_salts = ceil(col("count") / _ACCOUNTS_PER_SALT).alias("lanes")
    shared_cells = (
        cell_activity.groupBy(_CELL_KEYS)
        .count()
        .filter(col("count") > 1)
        .select(*_CELL_KEYS, n_salts)
    )
    shared_activity = checkpoint(
        lookup_join(cell_activity, shared_cells, _CELL_KEYS, "inner")
    )
    leaders = shared_activity.select(
        *_CELL_KEYS,
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
        col("account").alias("first_account"),
        "first_second",
        "reach",
    )
    followers = shared_activity.filter(size("posts") > 0).select(
        *_CELL_KEYS,
        pmod(xxhash64("account"), "lanes").alias("lane"),
        col("account").alias("second_account"),
        "posts",
    )
    second = col("second")
    return (
        repartition_for_fan_out(leaders, *_SALTED_CELL_KEYS)
        .join(repartition_for_fan_out(followers, *_SALTED_CELL_KEYS), _SALTED_CELL_KEYS)
        .filter(col("first_account") != col("second_account"))
        .select(
            "first_account", "second_account", "first_second", "reach", inline("posts")
        )
        .filter((second > col("first_second")) | (second <= col("reach")))
        .groupBy("first_account", "second_account")
        .agg(F.sum("count").alias("n_posts"), count_distinct("fecha").alias("n_days"))
    )


def _aggregate_cell_activity(facts: DataFrame, gap_seconds: int) -> DataFrame:
    """Return one row per cell and account, with up to `gap_seconds` per-second counts in `posts`."""
    second = col("second")
    is_own_slot = col("ahead") == 0
    return (
        filter_without_pushdown(filter_posts_with_place(facts), col("units") != "")
        .groupBy("place", "account", "second", "fecha")
        .count()
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            "place",
            (get_time_slot(second, gap_seconds) + col("ahead")).alias("slot"),
            "account",
        )
        .agg(
            F.min(when(is_own_slot, second)).alias("first_second"),
            F.max(when(~is_own_slot, second + gap_seconds)).alias("reach"),
            collect_list(when(is_own_slot, struct("second", "fecha", "count"))).alias(
                "posts"
            ),
        )
    )


def build_aid_networks(
    facts: DataFrame, min_days: int = 2, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Return each account with its partner network's hub and size, and its `hops` from the hub.

    Two accounts are partners if one followed up on the other's dispatches on at least `min_days`
    days. The hub is the account with the most partners in the network.
    """
    facts = checkpoint(facts.select("account", "place", "units", "posted_at", "fecha"))
    frequent_follow_ups = count_follow_up_dispatches(facts, gap_seconds).filter(
        col("n_days") >= min_days
    )
    pairs = frequent_follow_ups.select("first_account", "second_account").toDF(
        "node", "other"
    )
    partner_edges = checkpoint_to_parquet(simplify_edges(pairs))

    degrees = (
        symmetrize_edges(partner_edges)
        .groupBy("node")
        .agg(count("*").alias("n_partners"))
    )
    hub_priority = struct((-col("n_partners")).alias("rank"), col("node").alias("hub"))
    hub_distances = compute_hops_from_leader(
        partner_edges, degrees.withColumn("leader", hub_priority)
    )
    members = hub_distances.select("node", "leader.hub", "hops")
    network_sizes = members.groupBy("hub").agg(count("*").alias("n_accounts"))
    member_stats = lookup_join(members.join(degrees, "node"), network_sizes, ["hub"])
    return (
        facts.select("account")
        .distinct()
        .join(member_stats.withColumnRenamed("node", "account"), "account", "left")
        .fillna({"n_partners": 0, "n_accounts": 1, "hops": 0})
        .withColumn("hub", coalesce("hub", "account"))
        .select("account", "hub", "n_partners", "n_accounts", "hops")
    )
