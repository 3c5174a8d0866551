"""Change data capture (CDC) for silver loads and rebuilds, so consumers don't have to reread the full table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalake.models.conform import conform
from pedalake.models.silver import (
    DEFAULT_RULES,
    SilverRules,
    deduplicate_rides,
    get_distinct_ride_ids,
)
from pedalake.operators.joins import semi_join
from pedalake.schemas import FACT_COLUMNS, RawTrips
from pedalake.sinks.warehouse import Warehouse

CHANGE_TABLE = "silver.changes"

# Columns used for change detection. Source file and ingestion time are excluded because they differ after a reload.
_TRACKED_COLUMNS = [*FACT_COLUMNS, "schema_era"]


def compute_changes_per_load(
    trips: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the silver inserts, updates and deletes for every daily load in one pass.

    Later loads always supersede earlier ones, so a ride's state after a load is that load's deduplicated record,
    and each ride's window has at most one row per load.
    """
    dated_trips = trips.withColumn("load_date", F.to_date("ingestion_timestamp")).where(
        F.col("load_date").isNotNull()
    )
    deduplicated = deduplicate_rides(dated_trips, within=("load_date",))
    states = deduplicated.select(
        "load_date",
        "ride_id",
        F.when(rules.accepts(), F.struct(*_TRACKED_COLUMNS)).alias("after"),
    )
    transitions = states.withColumn(
        "before",
        F.lag("after").over(Window.partitionBy("ride_id").orderBy("load_date")),
    )
    change_type = _change_type(F.col("before"), F.col("after")).alias("change_type")
    changes = transitions.select(
        "load_date",
        "ride_id",
        change_type,
        F.coalesce("after", "before").alias("state"),
    )
    return changes.where(F.col("change_type").isNotNull()).select(
        "load_date", "ride_id", "change_type", "state.*"
    )


def publish_changes(raw: RawTrips, warehouse: Warehouse) -> DataFrame:
    """Append the changes from all loads after the last published date, and return the full change table.

    Run this only after the day's load is complete, because published dates are not reprocessed.
    """
    table = warehouse.table(CHANGE_TABLE)
    trips = conform(raw)
    high_watermark = (
        table.read().agg(F.max("load_date").cast("string")).first()[0]
        if table.exists()
        else None
    )
    if high_watermark is None:
        table.append(compute_changes_per_load(trips))
    else:
        affected_ride_ids = get_distinct_ride_ids(
            trips.where(F.to_date("ingestion_timestamp") > high_watermark)
        )
        table.append(
            compute_changes_per_load(semi_join(trips, affected_ride_ids)).where(
                F.col("load_date") > high_watermark
            )
        )
    return table.read()


def diff_silver(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rides that differ between two silver tables, with their change_type and latest values.

    A ride that differs only in source file or ingestion time is classified as a reload.
    """

    def prepare_join_side(silver: DataFrame, name: str) -> DataFrame:
        row = F.struct(
            F.struct(*_TRACKED_COLUMNS).alias("content"),
            "source_file",
            "ingestion_timestamp",
        )
        return silver.select(F.col("ride_id").alias(f"{name}_id"), row.alias(name))

    joined = prepare_join_side(old, "old").join(
        prepare_join_side(new, "new"),
        F.col("old_id").eqNullSafe(F.col("new_id")),
        "full",
    )
    changes = joined.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce("new_id", "old_id").alias("ride_id"),
        _change_type(F.col("old.content"), F.col("new.content"))
        .otherwise("reload")
        .alias("change_type"),
        F.coalesce("new", "old").alias("row"),
    )
    return changes.select(
        "ride_id",
        "change_type",
        "row.content.*",
        "row.source_file",
        "row.ingestion_timestamp",
    )


def _change_type(before: Column, after: Column) -> Column:
    return (
        F.when(before.isNull() & after.isNotNull(), "insert")
        .when(before.isNotNull() & after.isNull(), "delete")
        .when(before != after, "update")
    )
