"""Increase parallelism for small, CPU-intensive inputs, since Spark sizes tasks by bytes alone."""

from pyspark.sql import DataFrame

# Caps the task count, and thus the output file count, when a large cluster runs a small batch.
_MAX_FAN_OUT = 8


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame if it would leave at least half the cores idle.

    A few megabytes of text can take seconds to process. Input that already has enough partitions is
    returned unchanged, without a shuffle.
    """
    num_partitions = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 0 < 2 * num_partitions <= num_cores:
        return df.repartition(min(num_cores, _MAX_FAN_OUT * num_partitions))
    return df


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` with a fixed partition count, before a step that multiplies rows.

    AQE would otherwise coalesce the small partitions and run that step in only a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
