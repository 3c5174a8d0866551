"""Audits the published tables and views by looking them up by name in the catalog."""

from pyspark.sql import DataFrame

from pedalake.descriptions import TABLE_DESCRIPTIONS
from pedalake.session import run_concurrently, create_report_df
from pedalake.sinks.warehouse import Warehouse

_AUDIT_SCHEMA = """
    layer string, object_name string, object_type string, row_count bigint, description string, described_columns int
"""


def audit_published_objects(warehouse: Warehouse) -> DataFrame:
    """Report the type, row count and descriptions of the bronze tables, silver and the marts from a new session."""
    session = warehouse.spark.newSession()

    def audit_object(name: str) -> tuple:
        qualified_name = warehouse.metastore.name_of(name)
        metadata = session.catalog.getTable(qualified_name)
        described_count = sum(
            bool((column.description or "").strip())
            for column in session.catalog.listColumns(qualified_name)
        )
        object_type = "view" if metadata.tableType == "VIEW" else "table"
        return (
            *name.split("."),
            object_type,
            session.table(qualified_name).count(),
            metadata.description,
            described_count,
        )

    return create_report_df(
        warehouse.spark,
        run_concurrently(session, audit_object, TABLE_DESCRIPTIONS),
        _AUDIT_SCHEMA,
    )
