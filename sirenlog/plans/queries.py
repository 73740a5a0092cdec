"""Entry points that run the core jobs on a data directory. Writes go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from sirenlog.folders import scratch_path
from sirenlog.functions.times import to_local_date, format_utc_timestamp
from sirenlog.functions.units import SEPARATOR, extract_unit_list
from sirenlog.operators.parallelism import repartition_small_scan
from sirenlog.plans import facts, features, mixed_files
from sirenlog.plans.addresses import extract_addresses
from sirenlog.plans.readings import with_parsed_fields, with_times
from sirenlog.rules import ISLAND_ZONE, LEGACY_RULES
from sirenlog.sources.tables import resolve_table_path, read_table
from sirenlog.sources.warehouse import Warehouse


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_posts")


def _read_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw posts, repartitioning small inputs for jobs that parse text before any shuffle."""
    return repartition_small_scan(_posts(spark, data_dir))


def _get_landing_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return resolve_table_path(spark, data_dir, "api_pages"), resolve_table_path(
        spark, data_dir, "account_profiles"
    )


def local_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's UTC posting time and its local date on the mainland and on Easter Island."""
    return with_times(_posts(spark, data_dir)).select(
        "tweet_id",
        "created_at",
        format_utc_timestamp(col("posted_at")).alias("created_utc"),
        "fecha",
        to_local_date(col("posted_at"), ISLAND_ZONE).alias("fecha_island"),
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's cleaned text, with and without its dispatch prefix."""
    return with_parsed_fields(_read_raw_posts(spark, data_dir)).select(
        "tweet_id", "text_clean", "text_core"
    )


def unit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's unit list in both the current and the legacy export format."""
    legacy_units = extract_unit_list(col("core_upper"), LEGACY_RULES).alias(
        "unidades_legacy"
    )
    return with_parsed_fields(_read_raw_posts(spark, data_dir)).select(
        "tweet_id", "unidades", legacy_units
    )


def unit_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit mentioned in a post, with a description of its unit type."""
    return features.describe_units(_read_raw_posts(spark, data_dir))


def incident_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row's incident type using the built-in keyword rules."""
    return with_parsed_fields(_read_raw_posts(spark, data_dir)).select(
        "tweet_id", "tipo_incidente"
    )


def incident_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's location as it appears in the standard tables."""
    return with_parsed_fields(_read_raw_posts(spark, data_dir)).select(
        "tweet_id", "ubicacion"
    )


def dispatched_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's dispatched units, including those in the dispatch prefix or between commas."""
    units = concat_ws(SEPARATOR, "codes").alias("units")
    return with_parsed_fields(_read_raw_posts(spark, data_dir)).select(
        "tweet_id", units, "is_dispatch"
    )


def place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's normalised place key, used to match posts about the same incident."""
    return with_parsed_fields(_read_raw_posts(spark, data_dir)).select(
        "tweet_id", "place"
    )


def incident_types_accent_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row ignoring accents, and flag the rows whose incident type changes."""
    return features.classify_accent_folded(_read_raw_posts(spark, data_dir))


def classify_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row using the operator-maintained keyword rule table."""
    rule_table = read_table(spark, data_dir, "class_rules")
    return features.classify_with_rule_table(
        _read_raw_posts(spark, data_dir), rule_table
    )


def address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's street, number, cross street, town and geocoding query."""
    return extract_addresses(_posts(spark, data_dir))


def latest_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched version of each post."""
    return facts.get_latest_versions(_posts(spark, data_dir))


def incident_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: the time, type, place and units of each post."""
    output_path = scratch_path(spark, "facts")
    return facts.write_facts(_posts(spark, data_dir), output_path).rows


def curate_mixed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one curated table from legacy stage files, deduplicating each file on its own key."""
    output_path = scratch_path(spark, "files")
    files = read_table(spark, data_dir, "stage_files")
    return mixed_files.write_curated_files(
        files, f"{output_path}/curated", f"{output_path}/decisions"
    ).rows


def conform_mixed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the lines of legacy stage files to the report schema."""
    return mixed_files.conform_files(read_table(spark, data_dir, "stage_files"))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load legacy stage files into the warehouse and report each file's status and missing columns."""
    warehouse = Warehouse(scratch_path(spark, "warehouse"))
    return mixed_files.load_complete_files(
        read_table(spark, data_dir, "stage_files"), warehouse
    )


def mixed_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local date of each legacy stage file line, derived if the file has no date column."""
    return mixed_files.resolve_line_dates(read_table(spark, data_dir, "stage_files"))
