"""Streaming jobs that write to the export sheet and the warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex

from sirenlog.functions.cells import as_cell
from sirenlog.loads.warehouse import current_incidents
from sirenlog.operators.lineage import checkpoint
from sirenlog.plans.readings import with_clean_text, with_parsed_fields, with_times
from sirenlog.rules import DEFAULT_ZONE, STANDARD_RULES, ExtractionRules
from sirenlog.schemas import CURATED_RUN_SCHEMA, INCIDENT_KEY, POST_SCHEMA
from sirenlog.sources.partitioning import by_date
from sirenlog.sources.sheet import Sheet
from sirenlog.sources.snapshots import SnapshotTable
from sirenlog.streaming.job import StreamJob
from sirenlog.streaming.once import drop_local_duplicates


@dataclass(frozen=True)
class SheetFeed(StreamJob):
    """Deduplicate incidents from the raw posts and append each to `sheet` exactly once."""

    reads = POST_SCHEMA

    zone: str = DEFAULT_ZONE
    rules: ExtractionRules = STANDARD_RULES

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        cell_cols = [
            as_cell(col(name)).alias(name)
            for name in ("fecha", "username", "text_clean")
        ]
        cells_df = drop_local_duplicates(
            with_clean_text(with_times(stream_df, self.zone)).select(cell_cols)
        )
        # Deduplicate on a digest so the state store doesn't hold each incident's full text.
        digest = unhex(sha2(to_json(struct("*")), 256))
        return cells_df.withColumn("digest", digest).dropDuplicates(["digest"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sheet = self._sheet()
        batch_label = f"batch{batch_id}"
        if sheet.ends_with(batch_label):
            # Spark only commits state when a batch is evaluated, so materialise the unused rows.
            checkpoint(batch_df)
        else:
            incidents_df = with_parsed_fields(batch_df, self.rules).withColumnRenamed(
                "text_clean", "texto"
            )
            sheet.append(incidents_df, batch_label)

    def result(self) -> DataFrame:
        return self._sheet().read()

    def _sheet(self) -> Sheet:
        return Sheet(self.spark, f"{self.target}/sheet")


@dataclass(frozen=True)
class WarehouseFeed(StreamJob):
    """Upsert each incident's row from its latest run into `warehouse`, regardless of arrival order.

    The merge is order-independent and idempotent, so batch IDs don't need to be tracked.
    """

    reads = CURATED_RUN_SCHEMA

    grain: str = "day"

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._warehouse().merge(
            current_incidents(batch_df), INCIDENT_KEY, current_incidents
        )

    def result(self) -> DataFrame:
        return self._warehouse().read().withColumnRenamed("run_ts", "last_run")

    def _warehouse(self) -> SnapshotTable:
        return self._table(
            "warehouse", CURATED_RUN_SCHEMA, by_date("fecha", self.grain)
        )
