"""The daily job: extracts archives to landing files, loads bronze, builds silver and the marts, and runs data tests."""

import json
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.files import SharedPath
from pedalake.ingest.archives import PUBLICATION_SCHEDULE, Publication
from pedalake.ingest.bronze import Bronze, load_era
from pedalake.ingest.headers import publish_audit
from pedalake.ingest.inventory import publish_unread_files
from pedalake.ingest.month_files import LANDING_FOLDER, land_archives
from pedalake.operators.joins import union_all
from pedalake.plans.build import MODEL_TABLES, BuildReport, ModelResult, build_models
from pedalake.schemas import CURRENT, ERAS, LEGACY, Era
from pedalake.session import run_concurrently
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.landing import LandingFolder


class DailyRefresh:
    """An idempotent daily run, identified by its run time. A rerun resumes from the first incomplete step.

    Each completed step writes a marker file to the warehouse. Bronze appends also record the run ID in the table,
    in case the job fails between an append and its marker; all other steps simply overwrite their output.
    With ``strict_headers``, a header mismatch fails the run before anything is loaded.
    """

    def __init__(
        self,
        archives: DataFrame,
        warehouse: Warehouse,
        run_time: datetime,
        published: Publication = PUBLICATION_SCHEDULE,
        strict_headers: bool = False,
    ):
        self.archives = archives
        self.warehouse = warehouse
        self.run_time = run_time
        self.published = published
        self.strict_headers = strict_headers
        self.run_id = f"run-{run_time.astimezone(UTC):%Y%m%dT%H%M%S.%f}"
        self.bronze = Bronze(warehouse)
        self.landing = LandingFolder.at(
            warehouse.spark, warehouse.folder(LANDING_FOLDER), published.eras
        )

    def run(self, stop_after: str | None = None) -> BuildReport | None:
        """Run the pending steps in order. Return the build report, or None if stopped before the transform step.

        Corrupt archives, unread files, header mismatches and test failures are written to the reports namespace
        and, by default, don't fail the run.
        """
        steps = {
            "land": self._land,
            "audit_headers": self._audit_headers,
            "append_legacy": lambda: self._append(LEGACY),
            "append_current": lambda: self._append(CURRENT),
            "transform": self._transform,
        }
        if stop_after is not None and stop_after not in steps:
            raise ValueError(f"stop_after must be one of {', '.join(steps)}")
        for name, step in steps.items():
            if not self._marker(name).exists():
                self._marker(name).create_text(json.dumps(step()))
            if name == stop_after:
                break
        if not self._marker("transform").exists():
            return None
        return BuildReport(
            [
                ModelResult(*result)
                for result in json.loads(self._marker("transform").read_text())
            ]
        )

    def stored_sizes(self) -> dict[str, int]:
        """Return the number of landing files and the current row count of each table."""
        tables = {era.table_name: self.bronze.table(era) for era in ERAS}
        tables |= {
            model: self.warehouse.table(name) for model, name in MODEL_TABLES.items()
        }
        datasets = {"landing": self.landing.csv_files()} | {
            name: table.read() for name, table in tables.items()
        }
        rows = union_all(
            dataset.select(F.lit(name).alias("dataset"))
            for name, dataset in datasets.items()
        )
        counts = dict(rows.groupBy("dataset").count().collect())
        return {name: counts.get(name, 0) for name in datasets}

    def _land(self) -> None:
        land_archives(self.archives, self.warehouse, self.published)

    def _append(self, era: Era) -> None:
        load_era(self.landing, self.bronze, era, self.run_time, self.run_id)

    def _audit_headers(self) -> None:
        audits = [
            publish_unread_files,
            partial(publish_audit, strict=self.strict_headers),
        ]
        run_concurrently(
            self.warehouse.spark,
            lambda audit: audit(self.landing, self.warehouse),
            audits,
        )

    def _transform(self) -> list[ModelResult]:
        return build_models(
            self.bronze.raw_trips(), self.warehouse, self.run_time
        ).outcomes

    def _marker(self, step: str) -> SharedPath:
        return SharedPath(
            self.warehouse.spark,
            self.warehouse.folder(f"runs/{self.run_id}/{step}.json"),
        )
