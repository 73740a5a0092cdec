"""Data quality checks on landed API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    floor,
    size,
    transform,
    unix_seconds,
    when,
)

from sirenlog.functions.times import HOUR, parse_timestamp
from sirenlog.operators.dedupe import keep_least
from sirenlog.operators.lineage import checkpoint, filter_without_pushdown
from sirenlog.operators.running import max_before, with_running_aggregates
from sirenlog.sources.landing import with_verdict


def summarise_page_verdicts(validated_pages: DataFrame) -> DataFrame:
    """Return each page's validation verdict and post count."""
    n_posts = when(col("verdict") == "ok", size("payload.data")).otherwise(0)
    return validated_pages.select(
        "page_id", "source_username", "verdict", n_posts.alias("n_posts")
    )


def find_polling_gaps(pages: DataFrame) -> DataFrame:
    """Return the pages before which posts may have been missed, with each gap's time range.

    A fetch returns only an account's newest posts. If a page is full and its oldest post is newer
    than everything on earlier pages, posts in between may be missing.
    """
    post_times = transform("payload.data.created_at", parse_timestamp)
    page_ranges = (
        with_verdict(pages)
        .withColumn("times", post_times)
        .select(
            "page_id",
            "source_username",
            "fetched_at",
            (size("times") >= col("max_results")).alias("full"),
            array_min("times").alias("oldest"),
            array_max("times").alias("newest"),
        )
    )
    valid_ranges = filter_without_pushdown(page_ranges, col("newest").isNotNull())
    order = ["fetched_at", "page_id"]
    # Among pages with the same newest timestamp only the first can reveal a gap, so deduplicate here.
    with_previous_max = with_running_aggregates(
        checkpoint(keep_least(valid_ranges, ["source_username", "newest"], by=order)),
        keys=["source_username"],
        order=order,
        block=floor(unix_seconds("fetched_at") / HOUR),
        gap_from=max_before(col("newest")),
    )
    gaps = with_previous_max.filter(col("full") & (col("oldest") > col("gap_from")))
    return gaps.select(
        "page_id", "source_username", "gap_from", col("oldest").alias("gap_to")
    )
