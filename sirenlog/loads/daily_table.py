"""Curated table partitioned by day, which accepts late-arriving posts without a full rewrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import checkpoint
from sirenlog.plans.curate import incidents_of
from sirenlog.rules import DEFAULT_ZONE, STANDARD_RULES, ExtractionRules
from sirenlog.schemas import CURATED_SCHEMA
from sirenlog.sources.partitioning import by_date
from sirenlog.sources.snapshots import SnapshotTable


class DailyTable:
    """Table at `path` of incidents extracted from posts using time zone `zone` and `rules`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zone: str = DEFAULT_ZONE,
        rules: ExtractionRules = STANDARD_RULES,
    ):
        self.table = SnapshotTable(spark, path, CURATED_SCHEMA, by_date("fecha", "day"))
        self.zone = zone
        self.rules = rules

    def rebuild(self, posts: DataFrame) -> None:
        """Overwrite the table with the incidents extracted from the raw `posts`."""
        self.table.write(
            incidents_of(posts, self.zone, self.rules), replacing=self.table.folders
        )

    def refresh(self, posts: DataFrame) -> DataFrame:
        """Insert and return the incidents from the raw `posts` that are not yet in the table.

        Reads only the partitions that `posts` touches, and rewrites only those with new incidents.
        """
        batch = checkpoint(incidents_of(posts, self.zone, self.rules))
        existing = self.table.read(self.table.partitions_of(batch))
        inserted = checkpoint(
            lookup_join(batch, existing, ["fecha", "username", "texto"], "anti")
        )
        if changed_days := self.table.partitions_of(inserted):
            retained = existing.filter(
                self.table.partitioning.value.isin(*changed_days)
            )
            self.table.write(retained.unionByName(inserted), replacing=changed_days)
        return inserted

    def growth(self, inserted: DataFrame) -> DataFrame:
        """Return daily row counts before and after the `refresh` that returned `inserted`."""
        counts_after = (
            self.table.read().groupBy("fecha").agg(count("*").alias("n_after"))
        )
        n_inserted = zeroifnull("count")
        return lookup_join(
            counts_after, inserted.groupBy("fecha").count(), ["fecha"]
        ).select(
            "fecha",
            (col("n_after") - n_inserted).alias("n_before"),
            "n_after",
            (n_inserted > 0).alias("rewritten"),
        )
