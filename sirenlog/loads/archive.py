"""Archive of raw posts, holding the most recently fetched row for each post id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when

from sirenlog.operators.lineage import checkpoint_to_parquet
from sirenlog.plans.facts import get_current_posts
from sirenlog.schemas import INT, POST_SCHEMA, record
from sirenlog.sources.partitioning import by_post_id
from sirenlog.sources.snapshots import SnapshotTable
from sirenlog.sources.stages import Stage

# Each row also records the archive versions in which it was first inserted and last written.
ARCHIVE_SCHEMA = record(POST_SCHEMA, inserted_in=INT, written_in=INT)

# These columns alone resolve merge conflicts, so comparing rows doesn't require reading post text.
_RECENCY_COLUMNS = ("ingest_ts", "inserted_in", "written_in")


class PostArchive:
    """Post archive at `path`, partitioned by id range so recent posts rewrite few partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, ARCHIVE_SCHEMA, by_post_id())

    def upsert(self, posts: DataFrame, without_id: str | None = None) -> None:
        """Insert new posts, and update those fetched more recently than the archived row.

        Rows with a null id can't be archived; they are written to the `without_id` path, if given.
        """
        if without_id is not None:
            posts = checkpoint_to_parquet(posts)
            Stage(self.table.spark, without_id).write(
                posts.filter(col("tweet_id").isNull())
            )
        version = lit(self.table.version + 1)
        batch = get_current_posts(posts).withColumns(
            {"inserted_in": version, "written_in": version}
        )
        self.table.merge(batch, ["tweet_id"], _keep_latest_fetch, by=_RECENCY_COLUMNS)

    def read(self) -> DataFrame:
        """Return all posts with the `action` from the last upsert: inserted, updated or kept."""
        version = self.table.version
        action = (
            when(col("inserted_in") == version, "inserted")
            .when(col("written_in") == version, "updated")
            .otherwise("kept")
        )
        return self.table.read().select(*POST_SCHEMA.names, action.alias("action"))


def _keep_latest_fetch(rows: DataFrame) -> DataFrame:
    """Keep the most recently fetched row for each post, preferring the archived row on ties."""
    recency_window = Window.partitionBy("tweet_id").orderBy(
        desc("ingest_ts"), "written_in"
    )
    unbounded_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = rows.withColumns(
        {
            "inserted_in": F.min("inserted_in").over(unbounded_window),
            "rank": row_number().over(recency_window),
        }
    )
    return ranked.filter("rank = 1")
