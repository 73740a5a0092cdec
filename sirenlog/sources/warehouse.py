"""The warehouse table that exports append to."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sirenlog.parameters import require_text


@dataclass(frozen=True)
class Warehouse:
    """A table backed by any Spark data source.

    `target` is passed to the source as its path: a directory for file formats, or a qualified table
    name for most warehouse connectors. With `in_catalog`, it names a table in the session catalog.
    """

    target: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    in_catalog: bool = False

    def __post_init__(self) -> None:
        require_text(target=self.target)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to the table."""
        writer = rows.write.format(self.format).options(**self.options).mode("append")
        if self.in_catalog:
            writer.saveAsTable(self.target)
        else:
            writer.save(self.target)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the whole table."""
        reader = spark.read.format(self.format).options(**self.options)
        return (
            reader.table(self.target) if self.in_catalog else reader.load(self.target)
        )
