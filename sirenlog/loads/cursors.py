"""Per-account cursors for resuming incremental fetches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, transform, when

from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import checkpoint
from sirenlog.sources.landing import is_good, with_verdict


def _parse_post_id(post_id: Column) -> Column:
    return when(post_id.rlike(r"\A[0-9]{1,19}\z"), post_id.cast("decimal(19, 0)"))


def compute_account_cursors(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each account's latest landed post id, last successful fetch, and failures since."""
    fetches = checkpoint(
        with_verdict(pages).select(
            "source_username",
            when(is_good(), col("fetched_at")).alias("good_at"),
            when(~is_good(), col("fetched_at")).alias("failed_at"),
            array_max(transform("payload.data.id", _parse_post_id)).alias("newest_id"),
        )
    )
    cursors = (
        fetches.unionByName(
            profiles.select("source_username"), allowMissingColumns=True
        )
        .groupBy("source_username")
        .agg(
            F.max("newest_id").cast("string").alias("since_id"),
            F.max("good_at").alias("last_good_at"),
        )
    )
    failure_counts = (
        lookup_join(
            fetches.filter(col("failed_at").isNotNull()), cursors, ["source_username"]
        )
        .filter(col("last_good_at").isNull() | (col("failed_at") > col("last_good_at")))
        .groupBy("source_username")
        .agg(count("*").alias("n_failed_since"))
    )
    return cursors.join(failure_counts, "source_username", "left").fillna(
        {"n_failed_since": 0}
    )
