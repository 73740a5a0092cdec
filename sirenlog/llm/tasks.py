"""Helpers for running Python code on executors and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from sirenlog.folders import distribute_library
from sirenlog.operators.lineage import checkpoint_to_parquet
from sirenlog.operators.parallelism import repartition_for_fan_out
from sirenlog.session import default_settings

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def prepare(spark: SparkSession) -> None:
    """Distribute the library to the executors once, and cap the Arrow batch size for long texts.

    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")
    distribute_library(spark)


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage and clean up the upstream shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint_to_parquet(rows)


def coalesce_small_partitions(
    rows: DataFrame, target_partition_bytes: int = 128 << 20
) -> DataFrame:
    """Coalesce small partitions, for tasks that run faster after warming up.

    This does not shuffle, and never coalesces below one partition per core.
    """
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        min(max(num_cores, estimated_bytes // target_partition_bytes), 2**31 - 1)
    )


def make_batch_udf(
    spark: SparkSession, compute: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from `compute`, which maps Arrow arrays to a list of `return_type` values."""
    prepare(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(compute(*columns), arrow_type)

    # Mark as nondeterministic so Spark does not inline the UDF into filters and evaluate it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()


def make_row_udf(
    spark: SparkSession, compute: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a UDF like `make_batch_udf`, but call `compute` with the values of one row at a time."""

    def apply_to_rows(*columns: pa.Array) -> list:
        return list(map(compute, *(column.to_pylist() for column in columns)))

    return make_batch_udf(spark, apply_to_rows, return_type)


def map_partitions_in_arrow(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `compute`, which yields the columns of `schema` in batches."""
    prepare(rows.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            if columns:
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(apply, spark_schema)


def per_group(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each group as one Arrow table. Choose `keys` that bound the group size."""
    prepare(rows.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(list(compute(group)), schema=arrow_schema)

    return (
        repartition_for_fan_out(rows, *keys)
        .groupBy(*keys)
        .applyInArrow(apply, spark_schema)
    )


def sum_batch_counts(
    rows: DataFrame,
    count_batch: Callable[[pa.RecordBatch], np.ndarray],
    num_counters: int,
) -> np.ndarray:
    """Sum element-wise the arrays of `num_counters` counts that `count_batch` returns per batch."""

    def sum_partition(batches):
        yield np.arange(num_counters), sum(
            map(count_batch, batches), np.zeros(num_counters, np.int64)
        )

    counts_df = (
        map_partitions_in_arrow(rows, sum_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
    )
    totals = np.zeros(num_counters, np.int64)
    for index, count in counts_df.collect():
        totals[index] = count
    return totals
