"""Quality metrics for the keyword rules: coverage, conflicts, accuracy and candidate keywords.

Each report takes raw posts and deduplicates them to the latest version of each post.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    trunc,
    try_divide,
    when,
)

from sirenlog.functions.incident_types import matching_types
from sirenlog.functions.places import radio_code
from sirenlog.functions.text import words
from sirenlog.operators.dedupe import keep_greatest
from sirenlog.operators.numbering import top_n
from sirenlog.operators.shares import share_within
from sirenlog.plans.facts import get_current_posts
from sirenlog.plans.readings import with_parsed_fields, with_times
from sirenlog.rules import DEFAULT_ZONE, STANDARD_RULES, ExtractionRules


def _read(posts: DataFrame, rules: ExtractionRules) -> DataFrame:
    return with_parsed_fields(get_current_posts(posts), rules)


def _fraction(condition: Column) -> Column:
    return count_if(condition) / count("*")


def compute_coverage(
    posts: DataFrame, zone: str = DEFAULT_ZONE, rules: ExtractionRules = STANDARD_RULES
) -> DataFrame:
    """Compute the share of posts with an extracted type, location and units per account and month."""
    return (
        with_times(_read(posts, rules), zone)
        .groupBy("source_username", trunc("fecha", "month").alias("month"))
        .agg(
            count("*").alias("n_posts"),
            _fraction(col("tipo_incidente") != rules.unmatched_type).alias(
                "typed_share"
            ),
            _fraction(col("ubicacion").isNotNull()).alias("located_share"),
            _fraction(col("unidades") != "").alias("units_share"),
        )
    )


def find_rule_conflicts(
    posts: DataFrame, rules: ExtractionRules = STANDARD_RULES
) -> DataFrame:
    """Count how often each rule overrides a lower-priority rule that matches the same post.

    Posts are pre-aggregated by their set of matching rules, which has low cardinality.
    """
    label_sets_df = (
        _read(posts, rules)
        .groupBy(matching_types(col("rule_text"), rules).alias("labels"))
        .count()
        .withColumn("labels", array_compact("labels"))
        .withColumn("winner", get("labels", 0))
        .withColumn("n_won", F.sum("count").over(Window.partitionBy("winner")))
    )
    return (
        label_sets_df.withColumn(
            "overridden", explode(array_remove("labels", col("winner")))
        )
        .groupBy("winner", "overridden")
        .agg(
            F.sum("count").alias("n_posts"),
            (F.sum("count") / F.max("n_won")).alias("share"),
        )
    )


def get_reviewed_types(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null review label of each post as `reviewed_type`."""
    labelled_df = reviews.filter(col("label").isNotNull())
    latest_df = keep_greatest(
        labelled_df, ["tweet_id"], by=["reviewed_at", "review_id"]
    )
    return latest_df.select("tweet_id", col("label").alias("reviewed_type"))


def evaluate_rules(
    posts: DataFrame, reviews: DataFrame, rules: ExtractionRules = STANDARD_RULES
) -> DataFrame:
    """Compute the precision and recall of the rules per type, on manually labelled posts."""
    reviewed_df = with_parsed_fields(
        get_current_posts(posts).join(get_reviewed_types(reviews), "tweet_id"), rules
    )
    rule_type = col("tipo_incidente").alias("rule_type")
    confusion_df = reviewed_df.groupBy(rule_type, "reviewed_type").count()
    incident_type = explode(array_distinct(array("rule_type", "reviewed_type")))
    is_predicted = col("rule_type") == col("tipo_incidente")
    is_actual = col("reviewed_type") == col("tipo_incidente")

    def count_posts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        confusion_df.withColumn("tipo_incidente", incident_type)
        .groupBy("tipo_incidente")
        .agg(
            count_posts_where(is_predicted).alias("n_rule"),
            count_posts_where(is_actual).alias("n_reviewed"),
            count_posts_where(is_predicted & is_actual).alias("n_agreed"),
        )
        .withColumn("precision", try_divide("n_agreed", "n_rule"))
        .withColumn("recall", try_divide("n_agreed", "n_reviewed"))
    )


def find_keyword_candidates(
    posts: DataFrame,
    limit: int = 100,
    min_letters: int = 4,
    rules: ExtractionRules = STANDARD_RULES,
) -> DataFrame:
    """Return the `limit` most frequent words among those found mostly in unclassified posts."""
    terms_df = (
        _read(posts, rules)
        .withColumn("unclassified", col("tipo_incidente") == rules.unmatched_type)
        .select(
            "unclassified", explode(words(col("core_upper"), min_letters)).alias("term")
        )
        .groupBy("term")
        .agg(
            count_if("unclassified").alias("n_unclassified"),
            count("*").alias("n_posts"),
        )
        .filter(2 * col("n_unclassified") > col("n_posts"))
    )
    return top_n(terms_df, "position", [desc("n_unclassified"), asc("term")], limit)


def count_types_by_radio_code(
    posts: DataFrame, rules: ExtractionRules = STANDARD_RULES
) -> DataFrame:
    """Compute the distribution of rule-assigned incident types for each radio code."""
    return (
        _read(posts, rules)
        .groupBy(
            radio_code(col("text_core"), rules).alias("radio_code"), "tipo_incidente"
        )
        .agg(count("*").alias("n_posts"))
        .withColumn("share", share_within("n_posts", "radio_code"))
    )
