"""Table access for a data directory, with one Parquet file or directory named after each table.

External tables, such as the stages of a run, are registered in the directory's `PATHS_FILE`, a JSON
object that maps table names to paths.
"""

from pyspark.sql import DataFrame, SparkSession

from sirenlog import schemas
from sirenlog.errors import raise_if_missing
from sirenlog.folders import Folder

TABLES = {
    "api_pages": schemas.PAGE_SCHEMA,
    "account_profiles": schemas.PROFILE_SCHEMA,
    "raw_posts": schemas.POST_SCHEMA,
    "normalised_rows": schemas.NORMALISED_SCHEMA,
    "curated_runs": schemas.CURATED_RUN_SCHEMA,
    "sheet_rows": schemas.SHEET_SCHEMA,
    "stage_files": schemas.STAGE_FILE_SCHEMA,
    "post_reviews": schemas.REVIEW_SCHEMA,
    "class_rules": schemas.KEYWORD_RULE_SCHEMA,
}

PATHS_FILE = "sirenlog-paths.json"


def default_table_path(data_dir: str, name: str) -> str:
    """Return the default path of table `name` inside the data directory."""
    return f"{data_dir}/{name}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of table `name`, preferring an override in `PATHS_FILE` to the default."""
    folder = Folder(spark, str(data_dir))
    path_overrides = folder.read_note(PATHS_FILE) if folder.exists(PATHS_FILE) else {}
    return path_overrides.get(name, default_table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` with its declared schema."""
    path = resolve_table_path(spark, data_dir, name)
    with raise_if_missing(f"there is no table {name} at {path}"):
        return spark.read.schema(TABLES[name]).parquet(path)
