"""Spark session setup for the CLI, and the shared checkpoint directory for intermediate data."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sirenlog.errors import InvalidParameter

# These settings do not affect results. Sizing (memory, shuffle partitions) is left to the cluster.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "sirenlog", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by `settings`."""
    conf = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any key that is already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared by all executors and outlive them.

    Clusters must configure it through `spark.checkpoint.dir`. Only a local session falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise InvalidParameter(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="sirenlog-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")
