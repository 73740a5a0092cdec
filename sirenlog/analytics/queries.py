"""Analytics queries that run on a data directory. Any writes go to a scratch directory.

Each query starts from the raw posts or the stored runs. If you maintain the fact table or the
merged warehouse table, pass it directly to the underlying functions instead.
"""

from pyspark.sql import DataFrame, SparkSession

from sirenlog.analytics import (
    closings,
    estimates,
    locations,
    mutual_aid,
    units,
    volumes,
)
from sirenlog.analytics.episodes import build_episodes, compute_peak_concurrency
from sirenlog.analytics.events import assign_event_groups
from sirenlog.folders import scratch_path
from sirenlog.operators.parallelism import repartition_small_scan
from sirenlog.plans.facts import build_facts
from sirenlog.schemas import INCIDENT_KEY
from sirenlog.sources.stages import Stage
from sirenlog.sources.tables import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_posts")


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_facts(_posts(spark, data_dir))


def _load_incident_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "curated_runs").select(*INCIDENT_KEY).distinct()


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of posts by local weekday and hour for each incident type."""
    return volumes.compute_weekly_profile(_load_facts(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each author's monthly and year-to-date incident counts with the previous year."""
    return volumes.compare_year_over_year(_load_incident_keys(spark, data_dir))


def new_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged locations that do not yet appear in any curated run."""
    staged_rows = read_table(spark, data_dir, "normalised_rows")
    return locations.find_unseen_locations(
        staged_rows, read_table(spark, data_dir, "curated_runs")
    )


def location_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location to its canonical spelling, so typos don't become separate map points."""
    return locations.resolve_aliases(_load_incident_keys(spark, data_dir))


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each alarm and its reinforcements into an episode, with its time range and unit count."""
    return build_episodes(_load_facts(spark, data_dir)).drop("codes")


def peak_concurrent_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's peak number of concurrent episodes and total busy time."""
    return compute_peak_concurrency(build_episodes(_load_facts(spark, data_dir)))


def episode_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode with its outcome and closing time, if it has a closing note."""
    return closings.with_closings(_load_facts(spark, data_dir))


def closing_outcomes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to close and false alarm share for each incident type."""
    return closings.summarise_outcomes_by_type(episode_closings(spark, data_dir))


def unit_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's monthly call count and its share of the account's total."""
    return units.compute_workload(_load_facts(spark, data_dir))


def unit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often pairs of an account's units attend the same episode."""
    return units.find_co_occurring_units(build_episodes(_load_facts(spark, data_dir)))


def unit_dispatch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time between consecutive calls for each unit."""
    return units.compute_dispatch_gaps(_load_facts(spark, data_dir))


def frequent_unit_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of unit kinds that frequently attend the same episode."""
    return units.find_frequent_kind_sets(build_episodes(_load_facts(spark, data_dir)))


def cross_account_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each account dispatches units to a place shortly after another account."""
    return mutual_aid.count_follow_up_dispatches(_load_facts(spark, data_dir))


def mutual_aid_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's mutual aid network and its distance from the hub."""
    return mutual_aid.build_aid_networks(_load_facts(spark, data_dir))


def linked_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post to a real-world event, matching across all accounts."""
    return assign_event_groups(build_facts(_posts(spark, data_dir), keep=["text"]))


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's delay between posting and first fetch."""
    return estimates.estimate_fetch_delay_quantiles(_posts(spark, data_dir))
