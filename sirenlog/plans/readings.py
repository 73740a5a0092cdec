"""Derived columns parsed from a single post.

Jobs add all derived columns and select the ones they need; Spark prunes the rest before execution.
Intermediate text shared by several expressions gets its own column first, so it is computed once.
All transformations are row-level, so they work on both streaming and batch DataFrames.
"""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper

from sirenlog.functions import places, text, units
from sirenlog.functions.incident_types import classify_incident_type
from sirenlog.functions.times import to_local_date, parse_timestamp
from sirenlog.rules import DEFAULT_ZONE, STANDARD_RULES, ExtractionRules


def with_times(posts: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add `posted_at`, and its local date `fecha` unless that column already exists."""
    timestamped_posts = posts.withColumn(
        "posted_at", parse_timestamp(col("created_at"))
    )
    if "fecha" in posts.columns:
        return timestamped_posts
    return timestamped_posts.withColumn("fecha", to_local_date(col("posted_at"), zone))


def with_clean_text(posts: DataFrame) -> DataFrame:
    """Add `text_clean`: `text` without URLs, non-standard dashes or extra whitespace."""
    return posts.withColumn("text_clean", text.clean(col("text")))


def with_parsed_fields(
    posts: DataFrame, rules: ExtractionRules = STANDARD_RULES
) -> DataFrame:
    """Add the fields parsed from `text`, or from `text_clean` if there is no `text` column.

    * `text_core`, `core_upper`: the cleaned text without its dispatch prefix, and its uppercase form.
    * `rule_text`: the text that keyword rules are matched against.
    * `tipo_incidente`, `ubicacion`, `unidades`: type, location and units for the standard tables.
    * `place`, `codes`, `is_dispatch`: stricter fields that analytics jobs use to match posts.
    """
    parsed = with_clean_text(posts) if "text" in posts.columns else posts
    for layer in _build_column_layers(posts.sparkSession.sparkContext, rules):
        parsed = parsed.withColumns(layer)
    return parsed


@lru_cache(maxsize=8)
def _build_column_layers(
    context: SparkContext, rules: ExtractionRules
) -> tuple[dict[str, Column], ...]:
    """Build the column expressions in layers, each depending on the previous ones.

    Building them takes hundreds of calls into the JVM of `context`, so the result is cached.
    """
    text_clean = col("text_clean")
    text_core = col("text_core")
    core_upper = col("core_upper")
    unit_text = upper(text_clean) if rules.units_from_dispatch_prefix else core_upper
    return (
        {"text_core": text.strip_dispatch_prefix(text_clean)},
        {"core_upper": upper(text_core)},
        {
            "rule_text": (
                text.fold_accents(core_upper) if rules.fold_accents else core_upper
            )
        },
        {
            "tipo_incidente": classify_incident_type(col("rule_text"), rules),
            "ubicacion": places.extract_location(text_core, rules),
            "unidades": units.extract_unit_list(unit_text, rules),
            "place": places.build_place_key(core_upper, rules),
            "codes": units.extract_dispatched_codes(upper(text_clean), rules),
            "is_dispatch": text.has_dispatch_prefix(text_clean),
        },
    )
