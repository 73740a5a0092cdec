"""Parsing and validation of raw posts for the streaming views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from sirenlog.operators.lineage import filter_without_pushdown
from sirenlog.plans.readings import with_parsed_fields, with_times
from sirenlog.rules import ExtractionRules


def parse_valid_posts(stream_df: DataFrame, rules: ExtractionRules) -> DataFrame:
    """Keep posts with an ID and a parseable timestamp, adding parsed fields and the epoch `second`."""
    timestamped_df = with_times(stream_df.filter(col("tweet_id").isNotNull()))
    valid_df = filter_without_pushdown(timestamped_df, col("posted_at").isNotNull())
    return with_parsed_fields(
        valid_df.withColumn("second", unix_seconds("posted_at")), rules
    )
