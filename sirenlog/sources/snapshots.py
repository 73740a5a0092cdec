"""Partitioned Parquet tables with atomic, snapshot-based commits and upserts.

Spark can't atomically overwrite several partitions of a plain directory, so a failure mid-write
loses data. Instead, each commit writes its rows to a new directory under `data/`, then publishes a
small manifest under `snapshots/` that lists the table's current data directories. Until then,
readers see the previous snapshot. Unaffected partitions are not read, and directories with no
replaced rows are not rewritten.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from sirenlog.errors import StorageConflict
from sirenlog.folders import Folder
from sirenlog.operators.columns import create_empty_df
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import checkpoint, checkpoint_to_parquet
from sirenlog.operators.ranges import in_even_ranges
from sirenlog.parameters import require_text
from sirenlog.session import default_settings
from sirenlog.sources.partitioning import Partitioning

# Each file has a fixed write overhead, so even small commits are spread across many tasks.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Compaction threshold: appends leave at most this many directories per partition.
MAX_FOLDERS = 100


class SnapshotTable:
    """The table at `path`, opened at its latest snapshot. Supports one writer at a time.

    `notes` is metadata committed with each snapshot, so a job can record its load progress
    atomically with the rows it writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
    ):
        require_text(table=path)
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        self.folder = Folder(spark, path)
        self.version = 0
        self.notes: dict = {}
        self.folders: dict[str, list[str]] = {}
        if snapshot_files := self.folder.names("snapshots"):
            latest = self.folder.read_note(f"snapshots/{snapshot_files[-1]}")
            if latest["partitioning"] != partitioning.name:
                raise StorageConflict(
                    f"{path} is partitioned by {latest['partitioning']}"
                )
            self.version = latest["version"]
            self.notes = latest["notes"]
            self.folders = latest["folders"]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given `partitions`, or the whole table by default."""
        return self._read(
            self._folders_of(self.folders if partitions is None else partitions)
        )

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Collect the row count per partition of `rows`; the partitioning bounds the result size."""
        return dict(rows.groupBy(self.partitioning.value).count().collect())

    def write(
        self, rows: DataFrame, replacing: Collection[str] = (), **notes: object
    ) -> None:
        """Write `rows` to the table, overwriting the partitions listed in `replacing`."""
        self._change(self._balanced(rows), self._folders_of(replacing), notes)

    def append(self, rows: DataFrame, **notes: object) -> None:
        """Append `rows`. In partitions with too many directories, compact the smaller half."""
        dirs_to_compact = self._small_folders()
        combined_df = self._read(dirs_to_compact).union(rows.select(self.schema.names))
        self._change(self._balanced(combined_df), dirs_to_compact, notes)

    def merge(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        by: Sequence[str] | None = None,
        **notes: object,
    ) -> None:
        """Upsert `batch`, which must have one row per key, writing only what changes.

        `merge_fn` receives the union of the batch and the existing rows with the same keys, and
        must return one row per key. New keys are appended, a directory is rewritten only if one of
        its rows is updated, and a batch that changes nothing writes no data. A row's keys must
        determine its partition.

        If the `by` columns are enough to choose between rows, `merge_fn` receives only those and
        the keys. Where it changes them, the remaining columns are taken from the batch.
        """
        if not self.folders:
            self.write(batch, **notes)
            return
        # Materializing the batch gives Spark size statistics, so it can broadcast a small one.
        batch = checkpoint_to_parquet(batch.select(self.schema.names))
        row_counts = self.partitions_of(batch)
        candidate_dirs = self._folders_of(row_counts)
        if not candidate_dirs:
            self.append(batch, **notes)
            return
        source_dir = regexp_extract(
            "_metadata.file_path", "(data/[^/]+/[^/]+)/[^/]+$", 1
        )
        compare_cols = self.schema.names if by is None else [*keys, *by]
        target_df = self._read(candidate_dirs).select(
            *compare_cols, source_dir.alias("_folder")
        )
        matched_df = checkpoint(
            lookup_join(target_df, batch.select(*keys), keys, "semi")
        )
        existing_df = matched_df.drop("_folder")
        merged_df = merge_fn(
            existing_df.unionByName(batch.select(compare_cols))
        ).select(compare_cols)
        upserts_df = checkpoint_to_parquet(
            lookup_join(merged_df, existing_df, compare_cols, "anti")
        )
        upsert_dirs_df = lookup_join(
            upserts_df.select(*keys), matched_df.select(*keys, "_folder"), keys
        )
        changed_dirs = {
            row[0] for row in upsert_dirs_df.select("_folder").distinct().collect()
        }
        if not changed_dirs:
            self.note(**notes)
            return
        if by is not None:
            upserts_df = lookup_join(batch.drop(*by), upserts_df, keys, "inner")
        rewrite_dirs = sorted({*changed_dirs, *self._small_folders()} - {None})
        sizes = self._sizes(rewrite_dirs, batch, row_counts)
        self._change(
            self._overlaid(self._read(rewrite_dirs), upserts_df, keys, sizes),
            rewrite_dirs,
            notes,
        )

    def note(self, **notes: object) -> None:
        """Commit a metadata-only snapshot with `notes`, unless they are unchanged."""
        if (merged_notes := {**self.notes, **notes}) != self.notes:
            self._publish(self.folders, merged_notes)

    def unused_folders(self) -> list[str]:
        """List directories left by older snapshots or aborted commits, for a retention job."""
        referenced_dirs = {name for names in self.folders.values() for name in names}
        all_dirs = (
            f"data/{commit_id}/{name}"
            for commit_id in self.folder.names("data")
            for name in self.folder.names(f"data/{commit_id}")
            if name.startswith("part=")
        )
        return [self.folder / name for name in all_dirs if name not in referenced_dirs]

    def _folders_of(self, partitions: Iterable[str]) -> list[str]:
        return [name for part in partitions for name in self.folders.get(part, ())]

    def _small_folders(self) -> list[str]:
        fragmented = (
            names for names in self.folders.values() if len(names) >= MAX_FOLDERS
        )
        smaller_halves = (
            sorted(names, key=self.folder.size)[: len(names) // 2]
            for names in fragmented
        )
        return [name for half in smaller_halves for name in half]

    def _read(self, dirs: Sequence[str]) -> DataFrame:
        if not dirs:
            return create_empty_df(self.spark, self.schema)
        # Cap the listing parallelism; by default Spark launches one task per directory.
        listing_conf = {
            _LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)
        }
        with default_settings(self.spark, listing_conf):
            return self.spark.read.schema(self.schema).parquet(
                *(self.folder / name for name in dirs)
            )

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self.partitioning.value.alias("part"))

    def _balanced(self, rows: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return self._with_part(rows).hint("rebalance", "part")

    def _sizes(
        self, dirs: Iterable[str], batch: DataFrame, row_counts: Mapping[str, int]
    ) -> dict[str, int]:
        """Estimate bytes per partition of `dirs` plus a materialized `batch`, without a scan."""
        batch_bytes = int(
            batch._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        batch_rows = sum(row_counts.values())
        sizes = Counter(
            {
                part: batch_bytes * count // batch_rows
                for part, count in row_counts.items()
            }
        )
        for name in dirs:
            sizes[name.rpartition("/part=")[2]] += self.folder.size(name)
        return sizes

    def _overlaid(
        self,
        existing_df: DataFrame,
        upserts_df: DataFrame,
        keys: Sequence[str],
        sizes: Mapping[str, int],
    ) -> DataFrame:
        """Apply `upserts_df` to `existing_df` by key and return the rows partitioned for writing.

        A single range shuffle co-locates the rows of each key, keeps small partitions in few files
        and splits large ones. A join against many upserts would shuffle the existing rows again.
        """
        old_df = self._with_part(existing_df).withColumn("_wins", lit(False))
        new_df = self._with_part(upserts_df).withColumn("_wins", lit(True))
        combined_df = in_even_ranges(old_df.union(new_df), "part", sizes, keys)
        has_upsert = F.max("_wins").over(Window.partitionBy("part", *keys, "_range"))
        merged_df = combined_df.withColumn("_replaced", has_upsert).filter(
            "_wins or not _replaced"
        )
        return merged_df.drop("_wins", "_replaced", "_range")

    def _change(
        self, partitioned_df: DataFrame, replaced_dirs: Iterable[str], notes: dict
    ) -> None:
        commit_dir = f"data/{uuid4().hex}"
        removed_dirs = set(replaced_dirs)
        with default_settings(partitioned_df.sparkSession, _PARALLEL_WRITE_SETTINGS):
            partitioned_df.write.partitionBy("part").parquet(self.folder / commit_dir)

        added_dirs = [
            f"{commit_dir}/{name}"
            for name in self.folder.names(commit_dir)
            if "part=" in name
        ]
        dirs_by_partition: dict[str, list[str]] = {}
        for name in (*self._folders_of(self.folders), *added_dirs):
            if name not in removed_dirs:
                dirs_by_partition.setdefault(name.rpartition("/part=")[2], []).append(
                    name
                )
        self._publish(dirs_by_partition, {**self.notes, **notes})

    def _publish(self, dirs_by_partition: dict[str, list[str]], notes: dict) -> None:
        version = self.version + 1
        snapshot = {
            "version": version,
            "partitioning": self.partitioning.name,
            "notes": notes,
            "folders": dirs_by_partition,
        }
        self.folder.publish_note(f"snapshots/{version:010d}.json", snapshot)
        self.version, self.notes, self.folders = version, notes, dirs_by_partition
