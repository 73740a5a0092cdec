"""Detect posts that were edited after they were first fetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, when

from sirenlog.operators.lineage import filter_without_pushdown
from sirenlog.plans.readings import with_parsed_fields

# Maps each change label to the parsed column that is compared to detect it.
_COMPARED_FIELDS = {"type": "tipo_incidente", "place": "place", "units": "codes"}


def find_edited_posts(posts: DataFrame) -> DataFrame:
    """Return posts whose cleaned text differs between first and last fetch, with the changed fields.

    The curated stage has no ids, so it contains each of these posts twice. Posts are aggregated to
    their first and last text up front, so only those whose texts differ are parsed.
    """
    version = struct("ingest_ts", "text")
    version_pairs = (
        posts.filter(col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(F.min(version).alias("old"), F.max(version).alias("new"))
        .filter(~col("old.text").eqNullSafe(col("new.text")))
    )
    old, new = col("old"), col("new")
    parsed = _parse_version_text(_parse_version_text(version_pairs, "old"), "new")
    changes = (
        when(~old[field].eqNullSafe(new[field]), label)
        for label, field in _COMPARED_FIELDS.items()
    )
    return filter_without_pushdown(
        parsed, ~old["text_clean"].eqNullSafe(new["text_clean"])
    ).select(
        "tweet_id",
        old["ingest_ts"].alias("first_fetched"),
        new["ingest_ts"].alias("last_fetched"),
        old["text_clean"].alias("old_text"),
        new["text_clean"].alias("new_text"),
        concat_ws(", ", *changes).alias("changes"),
    )


def _parse_version_text(version_pairs: DataFrame, version_col: str) -> DataFrame:
    """Replace the raw text in the `version_col` struct with the fields parsed from it."""
    parsed = with_parsed_fields(version_pairs.select("*", f"{version_col}.*"))
    version = struct("ingest_ts", "text_clean", *_COMPARED_FIELDS.values())
    return parsed.withColumn(version_col, version).select(version_pairs.columns)
