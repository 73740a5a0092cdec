"""Unit usage analytics. A unit is identified by its account and its code."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_prepend,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    explode,
    floor,
    lit,
    median,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
)

from sirenlog.analytics.volumes import truncate_to_month
from sirenlog.functions.times import DAY, HOUR
from sirenlog.functions.units import SEPARATOR, describe_kind, split_units, unit_kind
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import checkpoint
from sirenlog.operators.parallelism import repartition_for_fan_out
from sirenlog.operators.running import max_before, with_running_aggregates
from sirenlog.operators.shares import share_within
from sirenlog.rules import STANDARD_RULES, ExtractionRules

_UNITS_PER_SALT = 64


def _explode_unit_calls(facts: DataFrame) -> DataFrame:
    return facts.withColumn("unidad", explode(split_units(col("units"))))


def compute_workload(
    facts: DataFrame, rules: ExtractionRules = STANDARD_RULES
) -> DataFrame:
    """Count each unit's calls per month and compute its share of the account's monthly calls."""
    # Track active days in a bitmask to avoid the extra aggregation of a distinct count.
    day_bitmask = bit_or(call_function("shiftleft", lit(1), dayofmonth("fecha") - 1))
    return (
        _explode_unit_calls(facts)
        .groupBy("account", "unidad", truncate_to_month())
        .agg(
            describe_kind(unit_kind(col("unidad")), rules).alias("unidad_desc"),
            count("*").alias("n_calls"),
            count_if("is_dispatch").alias("n_reinforcements"),
            bit_count(day_bitmask).cast("bigint").alias("n_days"),
        )
        .withColumn("share", share_within("n_calls", "account", "month"))
    )


def count_kinds_by_type(
    incidents: DataFrame, rules: ExtractionRules = STANDARD_RULES
) -> DataFrame:
    """Count listed units, and the incidents that list them, per incident type and unit kind.

    Identical unit lists are pre-aggregated before the explode. Each list also emits one sentinel
    row with an empty code, and the sentinel rows sum to the incident type's total.
    """
    codes_with_sentinel = array_prepend(split_units(coalesce("unidades", lit(""))), "")
    kind_description = describe_kind(unit_kind(col("piece")), rules).alias(
        "unidad_desc"
    )
    type_window = Window.partitionBy("tipo_incidente")
    type_total = F.sum(when(col("is_total"), col("n_incidents"))).over(type_window)
    return (
        incidents.groupBy("tipo_incidente", "unidades")
        .count()
        .withColumn("piece", explode(codes_with_sentinel))
        .groupBy(
            "tipo_incidente",
            "unidades",
            kind_description,
            (col("piece") == "").alias("is_total"),
        )
        .agg(F.sum("count").alias("n_units"), F.max("count").alias("n_incidents"))
        .groupBy("tipo_incidente", "unidad_desc", "is_total")
        .agg(
            F.sum("n_units").alias("n_units"), F.sum("n_incidents").alias("n_incidents")
        )
        .withColumn("share", col("n_incidents") / type_total)
        .filter(~col("is_total"))
        .drop("is_total")
    )


def compute_dispatch_gaps(facts: DataFrame) -> DataFrame:
    """Summarise the seconds between consecutive calls for each unit with more than one call.

    The exact median keeps a count per distinct gap length. A unit's gaps sum to at most the
    observation period, so a year of data yields fewer than 8,000 distinct lengths.
    """
    keys = ["account", "unidad"]
    epoch_seconds = col("second")
    call_times = (
        _explode_unit_calls(facts)
        .select(*keys, unix_seconds("posted_at").alias("second"))
        .distinct()
    )
    time_bucket = floor(epoch_seconds / (28 * DAY))
    return (
        with_running_aggregates(
            checkpoint(call_times),
            keys,
            ["second"],
            time_bucket,
            previous=max_before(epoch_seconds),
        )
        .select(*keys, (epoch_seconds - col("previous")).alias("gap"))
        .filter(col("gap").isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n_gaps"),
            count_if(col("gap") <= HOUR).alias("n_within_hour"),
            F.min("gap").alias("min_gap_s"),
            F.max("gap").alias("max_gap_s"),
            median("gap").alias("median_gap_s"),
        )
    )


def find_co_occurring_units(episodes: DataFrame, min_episodes: int = 2) -> DataFrame:
    """Return each account's unit pairs that share at least `min_episodes`, with their Jaccard index.

    Pairs are generated from unit codes, never by self-joining posts or episodes. Episodes with the
    same unit set are aggregated into one weighted row, and units with fewer than `min_episodes`
    episodes are pruned before pairing.
    """
    unit_sets = checkpoint(
        episodes.groupBy("account", sort_array("codes").alias("codes"))
        .agg(count("*").alias("weight"))
        .withColumn("crew", monotonically_increasing_id())
    )
    memberships = unit_sets.select(
        "account", "crew", "weight", explode("codes").alias("code")
    )
    unit_totals = memberships.groupBy("account", "code").agg(
        F.sum("weight").alias("total")
    )
    pruned_sets = (
        lookup_join(
            memberships,
            unit_totals.filter(col("total") >= min_episodes),
            ["account", "code"],
            "inner",
        )
        .groupBy("account", "crew", "weight")
        .agg(sort_array(collect_list(struct("code", "total"))).alias("members"))
    )
    intersection_size = F.sum("weight")
    union_size = F.max(col("a.total") + col("b.total")) - intersection_size
    return (
        _generate_unit_pairs(pruned_sets)
        .groupBy(
            "account", col("a.code").alias("unit_a"), col("b.code").alias("unit_b")
        )
        .agg(
            intersection_size.alias("n_together"),
            (intersection_size / union_size).alias("overlap"),
        )
        .filter(col("n_together") >= min_episodes)
    )


def _generate_unit_pairs(unit_sets: DataFrame) -> DataFrame:
    """Pair each member `a` of a set with each later member `b`, salting large sets to limit skew."""
    size = F.size("members")
    salted_sets = (
        unit_sets.filter(size > 1)
        .withColumn("lane", explode(sequence(lit(1), size, lit(_UNITS_PER_SALT))))
        .withColumn("members", F.slice("members", col("lane"), size))
    )
    return (
        repartition_for_fan_out(salted_sets, "crew", "lane")
        .select(
            "*", posexplode(F.slice("members", 1, _UNITS_PER_SALT)).alias("index", "a")
        )
        .withColumn("b", explode(F.slice("members", col("index") + 2, size)))
    )


def find_frequent_kind_sets(
    episodes: DataFrame, support_denominator: int = 200, min_episodes: int = 2
) -> DataFrame:
    """Mine frequent itemsets of unit kinds with FP-growth.

    An itemset must occur in at least `min_episodes` episodes, and in at least
    1 / `support_denominator` of the episodes that have units.
    """
    kinds = array_distinct(transform("codes", unit_kind)).alias("kinds")
    baskets = checkpoint(episodes.select(kinds)).filter(F.size("kinds") > 0)
    basket_count = baskets.count()
    min_count = max(min_episodes, ceil(basket_count / support_denominator))
    # FP-growth converts support back to a count with ceil(); subtracting 0.5 keeps that count exact.
    min_support = (min_count - 0.5) / max(basket_count, min_count)
    itemsets = (
        FPGrowth(itemsCol="kinds", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter(col("freq") >= min_count).select(
        array_join(sort_array("items"), SEPARATOR).alias("kinds"),
        F.size("items").alias("n_kinds"),
        col("freq").alias("n_episodes"),
        (col("freq") / basket_count).alias("share"),
    )
