"""Consolidate incidents from all sources into a single history table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, col, lit, struct, when

from sirenlog.operators.columns import conform_to_schema, require_columns
from sirenlog.schemas import CURATED_SCHEMA, INCIDENT_KEY
from sirenlog.sources.stages import Stage, WriteResult, ObservedCounts


def write_history(sources: Mapping[str, DataFrame], path: str) -> WriteResult:
    """Overwrite the table at `path` with the deduplicated incidents from the named `sources`.

    Later sources take precedence: the last one containing an incident is its `origin` and supplies
    its type and units. All sources are merged in a single shuffle, using a bitmask to track which
    ones contain each incident. The returned counts give the number of incidents that each source
    contains and the number for which it is the origin.
    """
    tagged_dfs = []
    for rank, (name, df) in enumerate(sources.items()):
        df = df.withColumnRenamed("text_clean", "texto")
        require_columns(df, CURATED_SCHEMA.names, f"the source {name}")
        tagged_dfs.append(
            conform_to_schema(df, CURATED_SCHEMA).withColumn("source", lit(1 << rank))
        )
    names_by_bit = {1 << rank: name for rank, name in enumerate(sources)}
    origin = coalesce(
        *(when(col("source") == bit, name) for bit, name in names_by_bit.items())
    )
    history = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*INCIDENT_KEY)
        .agg(
            F.max(struct("source", "tipo_incidente", "unidades")).alias("best"),
            bit_or("source").alias("holders"),
        )
        .select("*", "best.*")
    )
    counts = ObservedCounts(
        "history",
        **{
            f"in_{name}": col("holders").bitwiseAND(bit) > 0
            for bit, name in names_by_bit.items()
        },
        **{f"from_{name}": col("source") == bit for bit, name in names_by_bit.items()},
    )
    columns = (
        *CURATED_SCHEMA.names,
        origin.alias("origin"),
        bit_count("holders").alias("n_sources"),
    )
    stored = Stage(history.sparkSession, path).write(
        counts.watch(history).select(*columns)
    )
    return WriteResult(stored, counts.report())
