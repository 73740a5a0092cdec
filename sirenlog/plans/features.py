"""Derived post features that are not part of the standard tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode

from sirenlog.functions import units
from sirenlog.functions.incident_types import classify_incident_type
from sirenlog.functions.text import fold_accents
from sirenlog.operators.keywords import with_first_rule
from sirenlog.plans.readings import with_parsed_fields
from sirenlog.rules import STANDARD_RULES, ExtractionRules


def describe_units(
    posts: DataFrame, rules: ExtractionRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per unit code in each post, with its position, prefix and description."""
    codes = posexplode(units.split_units(col("unidades"))).alias("index", "unidad")
    exploded = with_parsed_fields(posts, rules).select("tweet_id", codes)
    return exploded.select(
        "tweet_id",
        (col("index") + 1).alias("position"),
        "unidad",
        units.unit_kind(col("unidad")).alias("unidad_prefix"),
    ).withColumn("unidad_desc", units.describe_kind(col("unidad_prefix"), rules))


def classify_accent_folded(
    posts: DataFrame, rules: ExtractionRules = STANDARD_RULES
) -> DataFrame:
    """Classify posts ignoring accents, and flag those whose incident type `changed` as a result."""
    folded = with_parsed_fields(posts, rules).withColumn(
        "folded", fold_accents(col("core_upper"))
    )
    return folded.withColumn(
        "folded_type", classify_incident_type(col("folded"), rules)
    ).select(
        "tweet_id",
        col("folded_type").alias("tipo_incidente"),
        (col("folded_type") != col("tipo_incidente")).alias("changed"),
    )


def classify_with_rule_table(
    posts: DataFrame, rule_table: DataFrame, rules: ExtractionRules = STANDARD_RULES
) -> DataFrame:
    """Classify posts using a keyword rule table, returning the incident type and matched rule id."""
    texts = with_parsed_fields(posts, rules).select("tweet_id", "text_core")
    return with_first_rule(texts, "text_core", rule_table).select(
        "tweet_id",
        "rule.rule_id",
        coalesce("rule.label", lit(rules.unmatched_type)).alias("tipo_incidente"),
    )
