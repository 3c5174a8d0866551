"""The output location for jobs: one root folder containing the landing files and all table namespaces."""

import json
import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pedalake.files import SharedPath
from pedalake.session import (
    run_concurrently,
    limit_listing_tasks,
    new_scratch_path,
    use_utc,
)
from pedalake.sinks.metastore import Metastore
from pedalake.sinks.table import Table

NAMESPACES = (
    "bronze",
    "silver",
    "gold",
    "quarantine",
    "recovered",
    "routed",
    "reports",
)

log = logging.getLogger(__name__)


class Warehouse:
    """Stores tables at ``<root>/<namespace>/<name>``. Namespaces and tables are created on first write.

    Every write to a public table also registers it in the catalog under its name, prefixed with
    ``catalog_prefix``. A prefix of None disables registration.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str | None = ""):
        self.spark = use_utc(spark)
        self.root = SharedPath(spark, root).qualified()
        self.metastore = (
            None
            if catalog_prefix is None
            else Metastore(spark, catalog_prefix, self.folder("catalog"))
        )
        limit_listing_tasks(spark)

    @classmethod
    def scratch(
        cls, spark: SparkSession, catalog_prefix: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"), catalog_prefix)

    def table(self, name: str) -> Table:
        """The table with a name such as ``gold.gold_popular_routes``."""
        namespace, table_name = name.split(".", 1)
        register = (
            partial(self.metastore.register_table, name)
            if self.metastore and namespace in NAMESPACES
            else None
        )
        return Table(self.spark, f"{self.root}/{namespace}/{table_name}", register)

    def table_names(self) -> list[str]:
        """List the existing public tables, excluding those internal to jobs."""
        folders = {
            namespace: SharedPath(self.spark, self.folder(namespace))
            for namespace in NAMESPACES
        }
        names = [
            f"{namespace}.{child}"
            for namespace, folder in folders.items()
            for child in folder.child_names()
        ]
        return sorted(name for name in names if self.table(name).exists())

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently and return their stored contents."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    lambda name: self.table(name).replace(tables[name]),
                    tables,
                ),
            )
        )

    def report(self, name: str, **metrics: float | None) -> None:
        """Log a job's metrics and save them to a new JSON file under ``reports/<name>``."""
        log.info("%s: %s", name, metrics)
        SharedPath(
            self.spark, self.folder(f"reports/{name}/{_utc_timestamp()}.json")
        ).create_text(json.dumps(metrics))

    def model_folder(self, name: str) -> str:
        """Return a timestamped path under ``models/<name>`` for a fitted model, so earlier versions stay available."""
        return self.folder(f"models/{name}/{_utc_timestamp()}")

    def folder(self, name: str) -> str:
        """Return a path for non-table data such as landing files, fitted models or streaming checkpoints."""
        return f"{self.root}/{name}"

    def isolated(self, name: str) -> "Warehouse":
        """Return a warehouse with separate namespaces, for builds that must not modify this one's tables."""
        prefix = self.metastore and f"{self.metastore.prefix}{name}_"
        return Warehouse(self.spark, self.folder(f"targets/{name}"), prefix)


def _utc_timestamp() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
