"""Registers tables and views, with their descriptions, in the Spark catalog."""

from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import SparkSession

from pedalake.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from pedalake.files import SharedPath, literal_path
from pedalake.schemas import identifier
from pedalake.sinks.table import Table

_OWNER_PROPERTY = "pedalake.registered"


@dataclass(frozen=True)
class Metastore:
    """Manages a warehouse's catalog entries. Each namespace maps to a database whose name starts with ``prefix``.

    Tables are external, so dropping an entry never deletes data. Objects not registered by pedalake are never replaced.
    """

    spark: SparkSession
    prefix: str
    folder: str

    def name_of(self, name: str) -> str:
        """How SQL refers to a table such as ``gold.gold_popular_routes``."""
        return ".".join(map(_quote_identifier, f"{self.prefix}{name}".split(".", 1)))

    def register_table(self, name: str, table: Table) -> None:
        """Register the table's current locations under ``name``. The update is atomic unless the schema has changed."""
        qualified_name = self._prepare(name)
        location = _quote_literal(_location_glob(table))
        columns = [
            (field.name, field.dataType.simpleString()) for field in table.schema()
        ]
        object_type = self._kind(qualified_name)
        if (
            object_type == "TABLE"
            and [
                (column.name, column.dataType)
                for column in self.spark.catalog.listColumns(qualified_name)
            ]
            == columns
        ):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
            return
        if object_type:
            self.spark.sql(f"DROP {object_type} {qualified_name}")
        columns_ddl = ", ".join(
            f"{_quote_identifier(column)} {data_type} {_column_comment_clause(column)}"
            for column, data_type in columns
        )
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet OPTIONS (recursiveFileLookup = true) "
            f"LOCATION {location} {_table_metadata_clause(name)}"
        )

    def register_view(self, name: str, query: str) -> None:
        """Create or replace a persistent view."""
        qualified_name = self._prepare(name)
        if self._kind(qualified_name) == "TABLE":
            self.spark.sql(f"DROP TABLE {qualified_name}")
        columns_ddl = ", ".join(
            f"{_quote_identifier(column)} {_column_comment_clause(column)}"
            for column in self.spark.sql(query).columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} ({columns_ddl}) {_table_metadata_clause(name)} AS {query}"
        )

    def _prepare(self, name: str) -> str:
        namespace = name.partition(".")[0]
        location = _quote_literal(f"{self.folder}/{namespace}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.prefix + namespace)} LOCATION {location}"
        )
        return self.name_of(name)

    def _kind(self, qualified_name: str) -> str | None:
        """Return TABLE or VIEW, or None if the object does not exist. Raise if pedalake did not register it."""
        if not self.spark.catalog.tableExists(qualified_name):
            return None
        if _OWNER_PROPERTY not in dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        ):
            raise FileExistsError(
                f"{qualified_name} belongs to something else. Choose another catalog prefix."
            )
        return (
            "VIEW"
            if self.spark.catalog.getTable(qualified_name).tableType == "VIEW"
            else "TABLE"
        )


def _location_glob(table: Table) -> str:
    """Return a path or glob matching the table's directories, since a catalog table can have only one location."""
    locations = table.locations()
    if not locations:
        locations = [f"{table.location}/empty"]
        SharedPath(table.spark, locations[0]).make_folder()
    if len(locations) == 1:
        return literal_path(locations[0])
    common_parent = commonprefix(locations).rpartition("/")[0]
    relative_paths = [
        literal_path(location[len(common_parent) + 1 :]).replace(",", r"\,")
        for location in locations
    ]
    return f"{literal_path(common_parent)}/{{{','.join(relative_paths)}}}"


def _table_metadata_clause(name: str) -> str:
    return f"{_comment_clause(TABLE_DESCRIPTIONS.get(name))} TBLPROPERTIES ('{_OWNER_PROPERTY}' = true)"


def _column_comment_clause(name: str) -> str:
    return _comment_clause(COLUMN_DESCRIPTIONS.get(identifier(name)))


def _comment_clause(description: str | None) -> str:
    return f"COMMENT {_quote_literal(description)}" if description else ""


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
