"""Location analytics. `location` is `ubicacion` in upper case, for case-insensitive grouping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    lag,
    min_by,
    mode,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    upper,
)

from sirenlog.operators.graphs import connected_components, with_component
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import checkpoint
from sirenlog.operators.parallelism import repartition_small_scan
from sirenlog.operators.spelling import find_single_edit_edges

FIRE_TYPE_PREFIX = "Incendio"


def _filter_located_incidents(
    incidents: DataFrame, *required_columns: str
) -> DataFrame:
    located_incidents = incidents.dropna(subset=["ubicacion", *required_columns])
    return located_incidents.withColumn("location", upper("ubicacion"))


def find_unseen_locations(normalised: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the locations in a normalised stage that do not appear in any stored run."""
    return (
        _filter_located_incidents(normalised.filter(col("ubicacion") != ""))
        .groupBy("location")
        .agg(
            count_distinct(struct("fecha", "username", "text_clean")).alias(
                "n_incidents"
            ),
            F.min("fecha").alias("first_fecha"),
        )
        .join(
            _filter_located_incidents(runs).select("location").distinct(),
            "location",
            "anti",
        )
    )


def find_hotspots(incidents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each author's `top_n` locations by incident count, with the most common type at each.

    The date range bounds the size of each location's set of days, and Spark applies the per-author
    `top_n` limit within each task before the window's shuffle.
    """
    rank_window = Window.partitionBy("username").orderBy(
        desc("n_incidents"), "location"
    )
    return (
        _filter_located_incidents(incidents, "username")
        .groupBy("username", "location")
        .agg(
            count("*").alias("n_incidents"),
            size(collect_set("fecha")).cast("bigint").alias("n_days"),
            mode("tipo_incidente", deterministic=True).alias("main_type"),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "username", "position", "location", "n_incidents", "n_days", "main_type"
        )
    )


def find_recurring_fires(incidents: DataFrame, within_days: int = 30) -> DataFrame:
    """Return the days an author reported another fire at the same location within `within_days`."""
    location_window = Window.partitionBy("username", "location").orderBy("fecha")
    return (
        _filter_located_incidents(incidents, "username", "fecha")
        .filter(col("tipo_incidente").startswith(FIRE_TYPE_PREFIX))
        .groupBy("username", "location", "fecha")
        .agg(count("*").alias("n_fires"))
        .withColumn("previous_fecha", lag("fecha").over(location_window))
        .withColumn("days_since", datediff("fecha", "previous_fecha"))
        .filter(col("days_since") <= within_days)
        .select(
            "username", "location", "fecha", "previous_fecha", "days_since", "n_fires"
        )
    )


def resolve_aliases(incidents: DataFrame) -> DataFrame:
    """Map each author's locations to a canonical spelling.

    Spellings connected by single-character edits form a cluster; the most frequent is canonical.
    """
    spellings = checkpoint(
        _filter_located_incidents(incidents, "username")
        .groupBy("username", "location")
        .agg(count("*").alias("n_incidents"))
        .withColumn("spelling", monotonically_increasing_id())
    )
    typo_edges = find_single_edit_edges(
        repartition_small_scan(spellings), "spelling", "location", within=["username"]
    )
    members = checkpoint(
        with_component(spellings, "spelling", connected_components(typo_edges))
    )
    clusters = members.groupBy("component").agg(
        min_by("location", struct(-col("n_incidents"), "location")).alias("canonical"),
        count("*").alias("n_spellings"),
    )
    return lookup_join(members, clusters, ["component"]).drop("spelling", "component")
