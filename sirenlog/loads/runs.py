"""List, compare and reclassify stored curated runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, struct, when

from sirenlog.operators.keywords import with_first_rule
from sirenlog.schemas import CURATED_SCHEMA, INCIDENT_KEY
from sirenlog.sources.runs import RunStore


def get_latest_run_names(runs: DataFrame, count: int) -> list[str]:
    """Return the latest `count` distinct `run_ts` values, newest first."""
    run_names = runs.select("run_ts").distinct().orderBy(desc("run_ts"))
    return [row.run_ts for row in run_names.take(count)]


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the latest run's rows. Its name is collected first so the scan prunes other runs."""
    return runs.filter(col("run_ts").isin(get_latest_run_names(runs, 1)))


def list_runs(store: RunStore) -> DataFrame:
    """Return the row count and date range of each non-empty stored run."""
    return (
        store.read()
        .groupBy("run_ts")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
        )
        .withColumn("is_latest", col("run_ts").isin(store.runs()[-1:]))
    )


def diff_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the incidents added, dropped or changed between the previous run and the latest."""
    latest_names = get_latest_run_names(runs, 2)

    def get_run_values(run_names: Sequence[str]) -> Column:
        return F.max(
            when(col("run_ts").isin(run_names), struct("tipo_incidente", "unidades"))
        )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("changed")
    )
    return (
        runs.filter(col("run_ts").isin(latest_names))
        .groupBy(*INCIDENT_KEY)
        .agg(
            get_run_values(latest_names[1:]).alias("old"),
            get_run_values(latest_names[:1]).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *INCIDENT_KEY,
            change_type.alias("change"),
            old["tipo_incidente"].alias("old_tipo"),
            old["unidades"].alias("old_unidades"),
            new["tipo_incidente"].alias("new_tipo"),
            new["unidades"].alias("new_unidades"),
        )
    )


def retyped(runs: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Set each row's type from the first matching rule, if any; keep the old type in `old_tipo`."""
    old_type = col("tipo_incidente")
    return (
        with_first_rule(runs, "texto", rule_table)
        .withColumns(
            {"old_tipo": old_type, "tipo_incidente": coalesce("rule.label", old_type)}
        )
        .select(*CURATED_SCHEMA.names, "old_tipo", "run_ts")
    )


def reclassify(runs: DataFrame, rule_table: DataFrame, output_path: str) -> DataFrame:
    """Reclassify all runs by `rule_table`, write them to `output_path`, and count type transitions.

    Rows that match no rule keep their type. The input runs are not modified, and the output stores
    the previous type in an additional `old_tipo` column.
    """
    reclassified = retyped(runs, rule_table)
    RunStore.create(reclassified, output_path)
    return (
        runs.sparkSession.read.schema(reclassified.schema)
        .parquet(output_path)
        .groupBy("run_ts", "old_tipo", col("tipo_incidente").alias("new_tipo"))
        .agg(F.count("*").alias("n_rows"))
    )
