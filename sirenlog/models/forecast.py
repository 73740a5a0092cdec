"""Forecast daily incident counts per type and backtest on the most recent days.

Each forecast is the median over comparable days: the most recent ones, and those in the same season
of earlier years. Weekday effects are removed first and reapplied afterwards. The median minimizes
absolute error and is robust to outliers such as a single storm.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    get,
    lit,
    median,
    sequence,
    when,
    zeroifnull,
)

from sirenlog.analytics.volumes import build_daily_series
from sirenlog.operators.lineage import checkpoint

HORIZON_DAYS = 28
RECENT_DAYS = 28
SEASON_DAYS = 28

_DAYS_PER_YEAR = 365.25

# Additive smoothing for the weekday ratio, so that low counts can't inflate it.
_WEEKDAY_PRIOR = 5


def backtest(incidents: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return the `actual` count, `forecast` and mean `baseline` for the last `horizon` days.

    The forecast and baseline use only data from before that period.
    """
    series = checkpoint(
        build_daily_series(incidents).withColumn("weekday", F.weekday("fecha"))
    )
    history = series.filter(col("days_left") >= horizon)
    weekday_effect = get(lit(_estimate_weekday_effects(history)), col("weekday"))

    target = col("target")
    lag_days = col("days_left") - target
    near_anniversary = (lag_days + SEASON_DAYS) % _DAYS_PER_YEAR <= 2 * SEASON_DAYS
    in_season = near_anniversary & (lag_days > SEASON_DAYS)
    is_comparable = in_season | (col("days_left") < horizon + RECENT_DAYS)
    levels = (
        history.withColumn("target", explode(sequence(lit(0), lit(horizon - 1))))
        .groupBy("tipo_incidente", target.alias("days_left"))
        .agg(
            avg("n_incidents").alias("mean"),
            median(when(is_comparable, col("n_incidents") / weekday_effect)).alias(
                "level"
            ),
        )
    )
    return (
        series.filter(col("days_left") < horizon)
        .join(levels, ["tipo_incidente", "days_left"], "left")
        .select(
            "tipo_incidente",
            "fecha",
            col("n_incidents").alias("actual"),
            zeroifnull("mean").alias("baseline"),
            (zeroifnull("level") * weekday_effect).alias("forecast"),
        )
    )


def _estimate_weekday_effects(history: DataFrame) -> list[float]:
    """Return each weekday's volume relative to the median day, across all types, Monday first."""
    daily_totals = history.groupBy("fecha", "weekday").agg(
        F.sum("n_incidents").alias("total")
    )
    medians = dict(
        daily_totals.rollup("weekday").agg(median("total") + _WEEKDAY_PRIOR).collect()
    )
    return [
        medians[weekday] / medians[None] if weekday in medians else 1.0
        for weekday in range(7)
    ]
