"""Checkpointing and optimizer barriers that avoid expensive recomputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when

from sirenlog.folders import scratch_path
from sirenlog.session import checkpoint_root


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that it survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint `df` by writing it to Parquet and reading it back.

    This costs slightly more than `checkpoint` but gives Spark accurate size statistics. A regular
    checkpoint inherits the size estimate, which compounds in iterative joins until planning takes
    longer than execution.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Spark pushes a plain filter below the projection by inlining the column expressions, so a regex
    chain runs once per reference and again for the output. Generators are not pushed down, and this
    one emits a row only where `condition` is true.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(0))))).drop("_kept")
