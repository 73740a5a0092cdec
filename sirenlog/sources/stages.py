"""Pipeline stages: Parquet directories that one job fully overwrites and the next job reads.

A status file next to each stage, `_status/<name>.json`, records whether its last write completed.
Readers reject an incomplete stage, and writers refuse to overwrite data that has no status file, so
that a mistyped path cannot wipe an unrelated directory.
"""

import logging
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from sirenlog import schemas
from sirenlog.errors import MissingInput, StorageConflict
from sirenlog.folders import Folder
from sirenlog.operators.columns import conform_to_schema, find_type_mismatches
from sirenlog.parameters import require_text

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageSpec:
    """Definition of a pipeline stage: its name, the step that produces it, and its schema."""

    name: str
    step: str
    schema: StructType


RAW = StageSpec("raw", "ingest", schemas.RAW_SCHEMA)
NORMALISED = StageSpec("normalised", "normalise", schemas.NORMALISED_SCHEMA)
CURATED = StageSpec("curated", "curate", schemas.CURATED_SCHEMA)


class Stage:
    """Reads and writes the stage at `path` and tracks its completion status."""

    def __init__(self, spark: SparkSession, path: str):
        require_text(path=path)
        self.spark = spark
        self.path = path.rstrip("/")
        parent, self._name = posixpath.split(self.path)
        self._parent = Folder(spark, parent or ".")
        self._record = f"_status/{self._name}.json"

    def status(self) -> dict | None:
        """Return the last write's status, or None if there is no status file (external data)."""
        if not self._parent.exists(self._record):
            return None
        try:
            return self._parent.read_note(self._record)
        except ValueError:
            return {"complete": False}

    def record(self, complete: bool, **details: str) -> None:
        """Write the status file with the completion flag and any `details` about the write."""
        self._parent.write_note(self._record, {"complete": complete, **details})

    def is_complete(self) -> bool:
        """Return whether the stage exists and is not marked as incomplete."""
        status = self.status()
        return self._parent.exists(self._name) and (
            status is None or status["complete"]
        )

    def require(self, spec: StageSpec) -> None:
        """Raise `MissingInput`, naming the upstream step to run, unless the stage is complete."""
        if not self.is_complete():
            raise MissingInput(
                f"no complete {spec.name} stage at {self.path}; run the {spec.step} step first"
            )

    def read(self, spec: StageSpec) -> DataFrame:
        """Read the stage's existing columns, casting those in `spec` to their declared types."""
        self.require(spec)
        declared_fields = {field.name: field for field in spec.schema}
        df = self.spark.read.parquet(self.path)
        schema = StructType(
            [declared_fields.get(field.name, field) for field in df.schema]
        )
        return conform_to_schema(df, schema) if find_type_mismatches(df, schema) else df

    @contextmanager
    def replacing(self) -> Iterator[None]:
        """Mark the stage as incomplete until the enclosed write succeeds."""
        if self.status() is None and self._parent.names(self._name):
            raise StorageConflict(
                f"{self.path} holds data that isn't a stage; choose another path"
            )
        self.record(complete=False)
        yield
        self.record(complete=True)

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the stage with `rows` and return them read back from storage."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        with self.replacing():
            writer.parquet(self.path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(rows.schema).parquet(self.path)


class ObservedCounts:
    """Row counts for named conditions, observed during a write to avoid a second pass."""

    def __init__(self, job: str, **conditions: Column):
        self._job = job
        self._conditions = conditions
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Return `rows` with an observation attached that collects counts on the next action."""
        counts = (
            count_if(condition).alias(name)
            for name, condition in self._conditions.items()
        )
        return rows.observe(self._observation, count("*").alias("rows"), *counts)

    def report(self) -> dict[str, int]:
        """Log and return the counts, including the total under `rows`. Call after the write."""
        metrics = self._observation.get
        counts = {name: metrics.get(name, 0) for name in ("rows", *self._conditions)}
        log.info(
            "%s: %s", self._job, ", ".join(f"{name}={n}" for name, n in counts.items())
        )
        return counts


@dataclass(frozen=True)
class WriteResult:
    """The rows written by a job and the counts it reports."""

    rows: DataFrame
    counts: dict[str, int]
