"""Publish the models to a warehouse."""

from pyspark.sql import DataFrame

from pedalake.models.gold import MARTS
from pedalake.models.silver import (
    DEFAULT_RULES,
    SILVER_TABLE,
    SilverRules,
    deduplicate_rides,
    with_quality_flags,
)
from pedalake.models.views import MART_VIEWS
from pedalake.schemas import TRIP_COLUMNS, RawTrips
from pedalake.session import materialize
from pedalake.sinks.warehouse import Warehouse

REJECTED_TABLE = "quarantine.rejected_trips"


def publish_silver(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the silver table and return the stored rows."""
    return warehouse.table(SILVER_TABLE).replace(silver)


def publish_mart(name: str, warehouse: Warehouse, as_view: bool = False) -> DataFrame:
    """Rebuild one of ``MARTS`` from the stored silver table, overwrite its gold table and return the stored rows.

    With ``as_view``, no data is written: the mart is a persistent catalog view that always reflects current silver.
    """
    table = warehouse.table(f"gold.{name}")
    if not as_view:
        return table.replace(MARTS[name](warehouse.table(SILVER_TABLE).read()))
    if warehouse.metastore is None:
        raise ValueError("Views need a warehouse that is registered in the catalog.")
    if table.exists():
        raise FileExistsError(
            f"{table.location} holds a stored mart, which would go stale beside a view."
        )
    query = MART_VIEWS[name].format(silver=warehouse.metastore.name_of(SILVER_TABLE))
    warehouse.metastore.register_view(f"gold.{name}", query)
    return warehouse.spark.table(warehouse.metastore.name_of(f"gold.{name}"))


def read_mart(name: str, warehouse: Warehouse) -> DataFrame:
    """Read a mart's stored table if it exists; otherwise compute it from silver, as its view would."""
    table = warehouse.table(f"gold.{name}")
    return (
        table.read()
        if table.exists()
        else MARTS[name](warehouse.table(SILVER_TABLE).read())
    )


def register_tables_and_views(warehouse: Warehouse) -> None:
    """Register all tables in a catalog that doesn't have them yet, and create views for non-materialized marts."""
    names = warehouse.table_names()
    for name in names:
        warehouse.metastore.register_table(name, warehouse.table(name))
    for mart in MARTS:
        if SILVER_TABLE in names and f"gold.{mart}" not in names:
            publish_mart(mart, warehouse, as_view=True)


def publish_with_quarantine(
    raw: RawTrips, warehouse: Warehouse, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Write valid rides to silver, quarantine the rest with all rejection reasons, and return the quarantined rows."""
    validation_columns = {"reasons": rules.reasons(), "accepted": rules.accepts()}
    validated = materialize(
        deduplicate_rides(rules.conform(raw)).withColumns(validation_columns)
    )
    accepted = with_quality_flags(validated.where("accepted").select(*TRIP_COLUMNS))
    rejected = validated.where("NOT accepted").drop("accepted")
    return warehouse.replace_all({SILVER_TABLE: accepted, REJECTED_TABLE: rejected})[
        REJECTED_TABLE
    ]
