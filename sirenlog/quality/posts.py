"""Data quality checks on raw posts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from sirenlog.functions.text import clean
from sirenlog.functions.times import parse_timestamp
from sirenlog.plans.readings import with_clean_text, with_times
from sirenlog.rules import DEFAULT_ZONE
from sirenlog.sources.stages import Stage, ObservedCounts


@dataclass(frozen=True)
class QuarantineResult:
    """Valid and quarantined rows as written, with the failure count for each check."""

    usable: DataFrame
    faulty: DataFrame
    counts: dict[str, int]


def _is_blank(text: Column) -> Column:
    return coalesce(text, lit("")) == ""


def _build_quality_checks() -> dict[str, Column]:
    return {
        "no_id": _is_blank(col("tweet_id")),
        "bad_time": col("posted_at").isNull(),
        "no_text": _is_blank(clean(col("text"))),
        "fetched_early": parse_timestamp(col("ingest_ts")) < col("posted_at"),
    }


def with_faults(posts: DataFrame) -> DataFrame:
    """Add `faults`: the comma-separated names of a row's failed checks, empty for a valid row."""
    failed_checks = (
        when(condition, name) for name, condition in _build_quality_checks().items()
    )
    return with_times(posts).select(
        *posts.columns, concat_ws(", ", *failed_checks).alias("faults")
    )


def quarantine_posts(posts: DataFrame, path: str) -> QuarantineResult:
    """Write all rows to `path` in a single pass, partitioned into `side=usable` and `side=faulty`."""
    faults = col("faults")
    partition_col = col("side")
    metrics = ObservedCounts(
        "post faults",
        **{name: faults.contains(name) for name in _build_quality_checks()}
    )
    status = when(faults == "", "usable").otherwise("faulty")
    validated_posts = with_faults(posts).withColumn("side", status)
    written = Stage(posts.sparkSession, path).write(
        metrics.watch(validated_posts), partition_by=["side"]
    )
    return QuarantineResult(
        usable=written.filter(partition_col == "usable").select(posts.columns),
        faulty=written.filter(partition_col == "faulty").drop("side"),
        counts=metrics.report(),
    )


def reconcile_stages(posts: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count each account's rows before and after deduplication by id and by content."""
    return (
        with_clean_text(with_times(posts, zone))
        .groupBy("source_username")
        .agg(
            count("*").alias("n_raw"),
            count_if(col("tweet_id").isNull()).alias("n_without_id"),
            count_if(col("fecha").isNull()).alias("n_without_date"),
            count_distinct("tweet_id").alias("n_by_id"),
            count_distinct(struct("fecha", "username", "text_clean")).alias(
                "n_by_content"
            ),
        )
        .withColumn("n_removed", col("n_raw") - col("n_by_content"))
    )
