"""Backfill a streaming job's tables from a table of historical data."""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, zeroifnull

from sirenlog.folders import Folder
from sirenlog.parameters import require_positive
from sirenlog.streaming.feed import FileStreamSource
from sirenlog.streaming.job import StreamJob


def backfill(
    job: StreamJob,
    source: FileStreamSource,
    history_df: DataFrame,
    arrival_order: Column,
    steps: int = 3,
) -> None:
    """Replay `history_df` through `source` in `steps` chunks, split by the numeric `arrival_order`.

    After each chunk, the job restarts from its checkpoint and runs until it has caught up. Its
    tables and state end up as if it had been running continuously, so it can resume from there.
    """
    require_positive(steps=steps)
    arrival_df = history_df.withColumn("_arrival", arrival_order)
    quantiles = [step / steps for step in range(1, steps + 1)]
    bounds = arrival_df.agg(percentile_approx("_arrival", quantiles)).first()[0] or []
    step_index = sum(
        ((col("_arrival") > bound).cast("int") for bound in bounds[:-1]), lit(0)
    )
    # Write all chunks in one pass to a staging directory that streams ignore, then move them into place.
    source_dir = Folder(job.spark, source.source)
    staging_dir = f"_backfill-{uuid4().hex}"
    chunked_df = arrival_df.withColumn("backfill_step", zeroifnull(step_index)).drop(
        "_arrival"
    )
    chunked_df.write.partitionBy("backfill_step").format(source.format).save(
        source_dir / staging_dir
    )
    for step in range(steps):
        for name in source_dir.names(
            partition_dir := f"{staging_dir}/backfill_step={step}"
        ):
            source_dir.rename(f"{partition_dir}/{name}", f"{step}-{name}")
        job.start(replace(source, interval=None)).awaitTermination()
