"""Entry points that run the quality checks on a data directory. Writes go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from sirenlog.folders import scratch_path
from sirenlog.operators.parallelism import repartition_small_scan
from sirenlog.quality import pages, posts, rules
from sirenlog.quality.edits import find_edited_posts
from sirenlog.quality.rule_table import audit_rules
from sirenlog.quality.sheet import reconcile_sheet
from sirenlog.sources.tables import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_posts")


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which infrequent polling may have missed an account's posts."""
    return pages.find_polling_gaps(read_table(spark, data_dir, "api_pages"))


def post_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined rows with their failed checks. Valid rows are written separately."""
    output_path = scratch_path(spark, "screened")
    quarantined = posts.quarantine_posts(
        repartition_small_scan(_posts(spark, data_dir)), output_path
    ).faulty
    return quarantined.select(
        "tweet_id", "source_username", "ingest_ts", "created_at", "faults"
    )


def post_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts edited between fetches, and whether their type, place or units changed."""
    return find_edited_posts(_posts(spark, data_dir))


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's row counts between the raw and curated stages."""
    return posts.reconcile_stages(repartition_small_scan(_posts(spark, data_dir)))


def sheet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-author discrepancies between the export sheet and the stored runs."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return reconcile_sheet(sheet_rows, read_table(spark, data_dir, "curated_runs"))


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of posts with a type, a location and units, per account and month."""
    return rules.compute_coverage(_posts(spark, data_dir))


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of conflicting rules resolved only by rule order, with conflict counts."""
    return rules.find_rule_conflicts(_posts(spark, data_dir))


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision and recall of each built-in rule against manually reviewed labels."""
    return rules.evaluate_rules(
        _posts(spark, data_dir), read_table(spark, data_dir, "post_reviews")
    )


def rule_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches and accuracy of each operator-maintained rule, and flag unused rules."""
    reviews, rule_table = (
        read_table(spark, data_dir, name) for name in ("post_reviews", "class_rules")
    )
    return audit_rules(_posts(spark, data_dir), reviews, rule_table)


def unclassified_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 keyword candidates from unclassified posts."""
    return rules.find_keyword_candidates(_posts(spark, data_dir))


def radio_code_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident type counts for each radio code."""
    return rules.count_types_by_radio_code(_posts(spark, data_dir))
