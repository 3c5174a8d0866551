"""Streaming jobs that extract archives and load landing files as they arrive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.ingest.archives import (
    PUBLICATION_SCHEDULE,
    Publication,
    is_accepted,
    route_entries,
    skipped_archives,
)
from pedalake.ingest.bronze import Bronze, with_lineage
from pedalake.ingest.month_files import LANDING_FOLDER, write_month_files
from pedalake.operators.joins import semi_join
from pedalake.operators.ranking import first_per_group
from pedalake.schemas import Era
from pedalake.sinks.warehouse import Warehouse
from pedalake.streaming.job import StreamJob


class ArchiveIngestor(StreamJob):
    """Keeps the monthly landing files up to date from a stream of archives.

    Each archive is extracted once and the extracted parts are retained. When a new archive member arrives for a
    month, that month's file is rebuilt from all of its members, so the result is independent of arrival order.
    """

    name = "archives_to_landing"

    def __init__(
        self, warehouse: Warehouse, published: Publication = PUBLICATION_SCHEDULE
    ):
        super().__init__(warehouse)
        self.published = published
        self._entries = warehouse.table("state.archive_entries")
        self._written = warehouse.table("state.written_months")

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        self._entries.append(
            route_entries(batch_df, self.warehouse.folder("pieces"), self.published),
            batch_id,
        )
        affected_months = (
            self._entries.read_last_write()
            .where(is_accepted())
            .select("month_key")
            .distinct()
        )
        members = semi_join(self._entries.read().where(is_accepted()), affected_months)
        self._written.append(
            write_month_files(members, self.warehouse.folder(LANDING_FOLDER)), batch_id
        )

    def months(self) -> DataFrame:
        """Return the latest write record for each monthly file."""
        return first_per_group(
            self._written.read(), ["month_key"], [F.desc("member_count")]
        )

    def skipped(self) -> DataFrame:
        """Return the archives that produced no data, with the reason recorded at ingestion."""
        return skipped_archives(self._entries.read())


class BronzeLoader(StreamJob):
    """Appends a stream of one era's landing records to its bronze table. Files are never split across batches."""

    def __init__(self, warehouse: Warehouse, era: Era):
        super().__init__(warehouse)
        self.era = era
        self.name = f"landing_to_{era.table_name}"

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        Bronze(self.warehouse).append(
            self.era, with_lineage(batch_df, self.era, datetime.now(UTC)), batch_id
        )
