"""Incident volume aggregations by day, month, hour and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_size,
    col,
    collect_list,
    count_distinct,
    date_from_unix_date,
    datediff,
    get,
    grouping_id,
    hour,
    lit,
    month,
    posexplode,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from sirenlog.functions.times import to_local_time
from sirenlog.functions.units import split_units
from sirenlog.operators.lineage import checkpoint
from sirenlog.operators.shares import share_within
from sirenlog.rules import DEFAULT_ZONE

# A surge day has at least SURGE_MINIMUM incidents and more than SURGE_FACTOR times the baseline.
SURGE_MINIMUM = 5
SURGE_FACTOR = 3


def truncate_to_month(date_col: str = "fecha") -> Column:
    """Truncate a date column to the first day of its month, aliased as `month`."""
    return trunc(date_col, "month").alias("month")


def compute_daily_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents, incidents with a location, and listed units per day, author and type."""
    return incidents.groupBy("fecha", "username", "tipo_incidente").agg(
        F.count("*").alias("n_incidents"),
        F.count("ubicacion").alias("n_located"),
        zeroifnull(F.sum(array_size(split_units(col("unidades"))))).alias("n_units"),
    )


def compute_monthly_totals(incidents: DataFrame) -> DataFrame:
    """Count incidents, authors and locations by month and type; `level` names the grouping set."""
    levels = lit(["month_type", "month", "type", "all"])
    return (
        incidents.select(truncate_to_month(), "tipo_incidente", "username", "ubicacion")
        .cube("month", "tipo_incidente")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.count("*").alias("n_incidents"),
            count_distinct("username").alias("n_authors"),
            count_distinct("ubicacion").alias("n_locations"),
        )
        .select(
            "level",
            "month",
            "tipo_incidente",
            "n_incidents",
            "n_authors",
            "n_locations",
        )
    )


def compute_weekly_profile(facts: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute the distribution of each type's posts by local weekday (Monday is 1) and hour."""
    weekday = (F.weekday("clock") + 1).alias("weekday")
    return (
        facts.withColumn("clock", to_local_time(col("posted_at"), zone))
        .groupBy("tipo_incidente", weekday, hour("clock").alias("hour"))
        .agg(F.count("*").alias("n_posts"))
        .withColumn("share", share_within("n_posts", "tipo_incidente"))
    )


def build_daily_series(incidents: DataFrame) -> DataFrame:
    """Build a zero-filled daily series of `n_incidents` per type over the full date range.

    The range runs from the first incident of any type to the last. `day` is the zero-based day
    index, and `days_left` is the number of days until the last date.
    """
    keys = ["tipo_incidente", "fecha"]
    counts = checkpoint(
        incidents.groupBy(*keys).agg(F.count("*").alias("n_incidents")).dropna()
    )
    start_date, end_date = (
        date_from_unix_date(lit(epoch_day).cast("int"))
        for epoch_day in counts.agg(
            unix_date(F.min("fecha")), unix_date(F.max("fecha"))
        ).first()
    )
    incident_types = counts.select("tipo_incidente").distinct()
    return (
        incident_types.select(
            "*", posexplode(sequence(start_date, end_date)).alias("day", "fecha")
        )
        .withColumn("days_left", datediff(end_date, "fecha"))
        .join(counts, keys, "left")
        .fillna({"n_incidents": 0})
    )


def compute_daily_trend(incidents: DataFrame) -> DataFrame:
    """Return each type's daily series with a 7-day moving average, 28-day baseline and surge flag."""
    type_window = Window.partitionBy("tipo_incidente").orderBy("day")

    def rolling_sum(start: int, end: int) -> Column:
        has_full_window = col("day") + start >= 0
        return when(
            has_full_window,
            F.sum("n_incidents").over(type_window.rowsBetween(start, end)),
        )

    count = col("n_incidents")
    baseline_sum = col("before")
    is_surge = (count >= SURGE_MINIMUM) & (28 * count > SURGE_FACTOR * baseline_sum)
    return (
        build_daily_series(incidents)
        .withColumns({"week": rolling_sum(-6, 0), "before": rolling_sum(-28, -1)})
        .select(
            "tipo_incidente",
            "fecha",
            "n_incidents",
            (col("week") / 7).alias("mean_7"),
            (baseline_sum / 28).alias("baseline_28"),
            (baseline_sum.isNotNull() & is_surge).alias("surge"),
        )
    )


def compare_year_over_year(incidents: DataFrame) -> DataFrame:
    """Compare each author's monthly and year-to-date counts with those of the prior year."""
    author_window = Window.partitionBy("username").orderBy(
        12 * year("month") + month("month")
    )
    count = col("n_incidents")

    def sum_year_to_date(years_back: int) -> Column:
        end_month = add_months("month", -12 * years_back)
        ytd_months = F.filter(
            "recent",
            lambda row: row["month"].between(trunc(end_month, "year"), end_month),
        )
        return aggregate(
            ytd_months["n_incidents"], lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    prior_year_count = zeroifnull(
        F.sum(count).over(author_window.rangeBetween(-12, -12))
    )
    trailing_months = collect_list(struct("month", count)).over(
        author_window.rangeBetween(-23, 0)
    )
    return (
        incidents.dropna(subset=["username", "fecha"])
        .groupBy("username", truncate_to_month())
        .agg(F.count("*").alias("n_incidents"))
        .withColumns({"recent": trailing_months, "n_prior": prior_year_count})
        .select(
            "username",
            "month",
            count,
            sum_year_to_date(0).alias("n_to_date"),
            "n_prior",
            sum_year_to_date(1).alias("n_prior_to_date"),
            try_divide(count - col("n_prior"), "n_prior").alias("growth"),
        )
    )
