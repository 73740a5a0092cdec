"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sirenlog.errors import StorageConflict
from sirenlog.folders import Folder
from sirenlog.parameters import require_text
from sirenlog.sources.partitioning import Partitioning
from sirenlog.sources.snapshots import SnapshotTable
from sirenlog.streaming.feed import FileStreamSource


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that reads files with the schema `reads` and maintains tables under `target`."""

    reads: ClassVar[StructType]

    spark: SparkSession
    target: str

    def __post_init__(self) -> None:
        require_text(target=self.target)

    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start the job, resuming from the source's checkpoint if there is one."""
        stream_df = self.prepare(source.read(self.spark, self.reads))
        self._pair_with(source.progress)
        return source.start(stream_df, self.store)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def _pair_with(self, checkpoint_path: str) -> None:
        """Raise unless the target and checkpoint are both new to this job or were initialised together.

        Batch IDs are only meaningful within one checkpoint. With a mismatched checkpoint, the job
        would treat new batches as already committed, or skip files that were read previously.
        """
        marker_name = f"_{type(self).__name__}.json"
        folders = [Folder(self.spark, path) for path in (self.target, checkpoint_path)]
        markers = [
            folder.read_note(marker_name) if folder.exists(marker_name) else None
            for folder in folders
        ]
        if markers[0] != markers[1]:
            raise StorageConflict(
                f"{self.target} and {checkpoint_path} were not started together"
            )
        if markers[0] is None:
            marker = {"pair": uuid4().hex}
            for folder in folders:
                folder.write_note(marker_name, marker)

    def _table(
        self, name: str, schema: StructType, partitioning: Partitioning
    ) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.target}/{name}", schema, partitioning)
