"""Reconciliation of the export sheet against the curated runs it was loaded from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from sirenlog.functions.cells import cell_value
from sirenlog.loads.sheet import typed_rows
from sirenlog.schemas import INCIDENT_KEY


def reconcile_sheet(sheet_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Count matched, runs-only and sheet-only incidents, and duplicate sheet rows, per author."""
    normalised_keys = {
        name: cell_value(col(name)) for name in INCIDENT_KEY if name != "fecha"
    }
    exported_df = typed_rows(sheet_rows).select(
        *INCIDENT_KEY, lit(True).alias("in_sheet")
    )
    curated_df = runs.withColumns(normalised_keys).select(
        *INCIDENT_KEY, lit(False).alias("in_sheet")
    )
    sheet_count = col("copies")
    in_runs = col("stored")
    return (
        exported_df.union(curated_df)
        .groupBy(*INCIDENT_KEY)
        .agg(
            count_if("in_sheet").alias("copies"),
            bool_or(~col("in_sheet")).alias("stored"),
        )
        .groupBy("username")
        .agg(
            count_if(in_runs & (sheet_count > 0)).alias("n_both"),
            count_if(sheet_count == 0).alias("n_missing"),
            count_if(~in_runs).alias("n_unknown"),
            (F.sum(sheet_count) - count_if(sheet_count > 0)).alias("n_surplus"),
        )
    )
