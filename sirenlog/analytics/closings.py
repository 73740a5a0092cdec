"""Episode outcomes, derived from dispatchers' closing notes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lead,
    lit,
    percentile,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from sirenlog.analytics.episodes import (
    EPISODE_KEYS,
    build_episodes,
    filter_posts_with_place,
)
from sirenlog.functions.text import any_of
from sirenlog.functions.times import DAY
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import checkpoint
from sirenlog.operators.sessions import get_time_slot
from sirenlog.rules import CLOSING_PHRASES, EPISODE_GAP_SECONDS, FALSE_ALARM


def with_closings(
    facts: DataFrame,
    max_delay_seconds: int = DAY,
    phrases: Sequence[str] = CLOSING_PHRASES,
) -> DataFrame:
    """Return each alarm's episode with the `outcome` and time of its closing note, if any.

    A closing note repeats the alarm text, prefixed with one of `phrases`. The first note after an
    episode starts closes it, unless another episode has since started at that place or the note
    comes more than `max_delay_seconds` after the episode's last post.
    """
    prefix_pattern = rf"\A({any_of(phrases)}): "
    parsed_columns = {
        "note": regexp_extract("place", prefix_pattern, 1),
        "place": regexp_replace("place", prefix_pattern, ""),
    }
    posts = checkpoint(filter_posts_with_place(facts).withColumns(parsed_columns))
    episodes = checkpoint(build_episodes(posts.filter(col("note") == "")))
    notes = _select_candidate_notes(posts.filter(col("note") != ""), episodes)
    timeline_window = Window.partitionBy(*EPISODE_KEYS).orderBy("started_at", "note")
    delay_seconds = unix_seconds("next.started_at") - unix_seconds("ended_at")
    is_closed = (col("next.note") != "") & (delay_seconds <= max_delay_seconds)
    return (
        episodes.withColumn("note", lit(""))
        .unionByName(notes, allowMissingColumns=True)
        .withColumn("next", lead(struct("note", "started_at")).over(timeline_window))
        .filter(col("note") == "")
        .select(
            "first_id",
            *EPISODE_KEYS,
            "tipo_incidente",
            "started_at",
            when(is_closed, col("next.note")).alias("outcome"),
            when(is_closed, col("next.started_at")).alias("closed_at"),
        )
        .withColumn(
            "seconds_open", unix_seconds("closed_at") - unix_seconds("started_at")
        )
    )


def _select_candidate_notes(notes: DataFrame, episodes: DataFrame) -> DataFrame:
    """Keep each time slot's first note, and its first note at or after an episode's start.

    Only these notes can close an episode. At most one episode starts per slot, so the number of
    slots bounds the size of each place's window partition.
    """
    start_second = unix_seconds("started_at")
    episode_starts = episodes.select(
        *EPISODE_KEYS,
        get_time_slot(start_second, EPISODE_GAP_SECONDS).alias("slot"),
        start_second.alias("start"),
    )
    notes_with_slot = notes.withColumn(
        "slot", get_time_slot(col("second"), EPISODE_GAP_SECONDS)
    )
    return (
        lookup_join(notes_with_slot, episode_starts, [*EPISODE_KEYS, "slot"])
        .groupBy(*EPISODE_KEYS, "slot", col("second") >= col("start"))
        .agg(F.min(struct(col("posted_at").alias("started_at"), "note")).alias("first"))
        .select(*EPISODE_KEYS, "first.*")
    )


def summarise_outcomes_by_type(
    episodes: DataFrame, false_alarm_outcome: str = FALSE_ALARM
) -> DataFrame:
    """Compute episode counts, false alarm share and time to close for each incident type.

    Durations are floored to minutes, so the exact percentiles buffer one count per distinct minute
    rather than one value per episode.
    """
    duration_percentiles = percentile(floor(col("seconds_open") / 60), [0.5, 0.9])
    n_false_alarms = count_if(col("outcome") == false_alarm_outcome)
    return episodes.groupBy("tipo_incidente").agg(
        count("*").alias("n_episodes"),
        count("outcome").alias("n_closed"),
        try_divide(n_false_alarms, count("outcome")).alias("false_alarm_share"),
        duration_percentiles[0].alias("median_minutes"),
        duration_percentiles[1].alias("p90_minutes"),
    )
