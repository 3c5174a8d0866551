"""Reconciles row counts from bronze to the marts to detect data loss and double counting that row-level tests miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalake.models.conform import legacy_ride_id
from pedalake.models.gold import MART_DATE_COLUMNS
from pedalake.models.silver import (
    DEFAULT_RULES,
    SilverRules,
    build_silver,
    filter_eligible_trips,
    deduplicate_rides,
    with_quality_flags,
)
from pedalake.operators.joins import join_lookup, union_all
from pedalake.quality.expectations import unique
from pedalake.schemas import FACT_COLUMNS, RawTrips
from pedalake.session import materialize

# Measures per mart, as (measure name, mart column to sum, silver timestamp column that determines the period).
_MEASURES = {
    "gold_trips_by_station_hour": [("hourly_trips", "trip_count", "started_at")],
    "gold_member_vs_casual": [("rider_trips", "trip_count", "started_at")],
    "gold_popular_routes": [("route_trips", "trip_count", None)],
    "gold_station_net_flow": [
        ("departures", "departure_count", "started_at"),
        ("arrivals", "arrival_count", "ended_at"),
    ],
}


def reconcile_totals(silver: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Compare each mart's monthly totals with the eligible silver trip counts they should equal."""

    def measure_struct(measure: str, time_col: str | None, total: Column) -> Column:
        period = F.date_format(time_col, "yyyy-MM") if time_col else F.lit("all")
        return F.struct(F.lit(measure).alias("measure"), period.alias("period"), total)

    daily_counts = (
        filter_eligible_trips(silver)
        .groupBy(
            *[
                F.to_date(time_col).alias(time_col)
                for time_col in ("started_at", "ended_at")
            ]
        )
        .count()
    )
    measure_dfs, silver_structs = [], []
    for name, measures in _MEASURES.items():
        date_col = MART_DATE_COLUMNS.get(name)
        mart_structs = [
            measure_struct(measure, date_col, F.col(column).alias("mart_total"))
            for measure, column, _ in measures
        ]
        measure_dfs.append(
            marts[name].select(
                F.inline(F.array(*mart_structs)), F.lit(0).alias("silver_total")
            )
        )
        silver_structs += [
            measure_struct(measure, time_col, F.col("count").alias("silver_total"))
            for measure, _, time_col in measures
        ]
    measure_dfs.append(
        daily_counts.select(
            F.inline(F.array(*silver_structs)), F.lit(0).alias("mart_total")
        )
    )

    sums = [F.sum(column).alias(column) for column in ("mart_total", "silver_total")]
    difference = F.col("mart_total") - F.col("silver_total")
    totals = (
        union_all(measure_dfs)
        .groupBy("measure", "period")
        .agg(*sums)
        .where("mart_total > 0 OR silver_total > 0")
    )
    return totals.withColumns(
        {"difference": difference, "exceeds_silver": difference > 0}
    )


def build_file_funnel(raw: RawTrips, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Count each source file's bronze rows by outcome: superseded, rejected, over 24 hours or eligible for the marts."""
    lineage = union_all(df.select("source_file", "ingestion_timestamp") for df in raw)
    bronze_counts = lineage.groupBy("source_file").agg(
        F.count_distinct("ingestion_timestamp").alias("load_count"),
        F.count("*").alias("bronze_rows"),
    )
    accepted = F.col("accepted")
    too_long = F.col("is_over24hour_trip")
    outcomes = {
        "rejected_rows": ~accepted,
        "over24hour_rows": accepted & too_long,
        "eligible_rows": accepted & ~too_long,
    }
    deduplicated = with_quality_flags(deduplicate_rides(rules.conform(raw))).withColumn(
        "accepted", rules.accepts()
    )
    outcome_counts = deduplicated.groupBy("source_file").agg(
        *[F.count_if(condition).alias(name) for name, condition in outcomes.items()]
    )
    superseded = (F.col("bronze_rows") - sum(map(F.col, outcomes))).alias(
        "superseded_rows"
    )
    return (
        bronze_counts.join(outcome_counts, "source_file", "left")
        .fillna(0, list(outcomes))
        .select(*bronze_counts.columns, superseded, *outcomes)
    )


def find_conflicting_duplicates(trips: DataFrame) -> DataFrame:
    """Return rides with conflicting duplicates, the differing columns, and whether the latest ingestion time is tied.

    Duplicates are first detected on ride_id alone, then grouped into distinct versions. Versions are compared with
    aggregates rather than pairwise.
    """
    duplicate_ids = materialize(unique("ride_id").violations(trips).select("ride_id"))
    duplicate_groups = trips.join(duplicate_ids, "ride_id", "left_semi").groupBy(
        "ride_id", *FACT_COLUMNS
    )
    latest_load_time = F.max(F.unix_micros("ingestion_timestamp")).alias("loaded")
    versions = materialize(
        duplicate_groups.agg(F.count("*").alias("copies"), latest_load_time)
    )
    ride_stats = versions.groupBy("ride_id").agg(
        F.sum("copies").alias("copy_count"),
        F.count("*").alias("version_count"),
        F.max("loaded").alias("last_loaded"),
    )
    conflicting_versions = join_lookup(
        versions, ride_stats.where("version_count > 1"), ["ride_id"]
    )

    def name_if_conflicting(column: str) -> Column:
        partly_null = F.count(column).between(1, F.col("version_count") - 1)
        return F.when(partly_null | (F.min(column) != F.max(column)), column)

    return conflicting_versions.groupBy("ride_id", "copy_count", "version_count").agg(
        F.array_compact(F.array(*map(name_if_conflicting, sorted(FACT_COLUMNS)))).alias(
            "differing_columns"
        ),
        (F.count_if(F.col("loaded").eqNullSafe(F.col("last_loaded"))) > 1).alias(
            "tied"
        ),
    )


def find_ride_id_collisions(raw_legacy: DataFrame) -> DataFrame:
    """Return surrogate ride ids (including null) shared by multiple legacy rides. Deduplication keeps one ride per id."""
    rides = raw_legacy.select("bikeid", "starttime").distinct()
    rides_by_id = rides.groupBy(legacy_ride_id().alias("ride_id"))
    id_stats = rides_by_id.agg(
        F.count("*").alias("ride_count"), F.collect_set("bikeid").alias("bike_ids")
    )
    return id_stats.where("ride_count > 1").select(
        "ride_id",
        F.when(F.col("ride_id").isNull(), "null_id")
        .otherwise("joined_text")
        .alias("cause"),
        "ride_count",
        (F.col("ride_count") - 1).alias("lost_rides"),
        F.sort_array("bike_ids").alias("bike_ids"),
    )


def count_new_rides_per_load(trips: DataFrame) -> DataFrame:
    """Count rows, distinct rides and first-seen rides per load date.

    Rows with an unparseable ingestion timestamp form the earliest load, and rows with a null ride id count as one ride.
    """
    ride_load_counts = trips.groupBy(
        "ride_id", F.to_date("ingestion_timestamp").alias("load_date")
    ).count()
    is_new = (
        F.row_number().over(Window.partitionBy("ride_id").orderBy("load_date")) == 1
    )
    loads = ride_load_counts.withColumn("is_new", is_new).groupBy("load_date")
    return loads.agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("ride_count"),
        F.count_if("is_new").alias("new_rides"),
    )


def compare_rules(
    raw: RawTrips, proposed: SilverRules, baseline: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Compare silver row counts per era and month under two rule sets to assess the impact of a proposed change."""
    variants = {"present_trips": baseline, "proposed_trips": proposed}
    month = F.date_format("started_at", "yyyyMM").alias("trip_month")
    trips = union_all(
        build_silver(raw, rules).select(
            "schema_era", month, F.lit(variant).alias("side")
        )
        for variant, rules in variants.items()
    )
    count_exprs = [
        F.count_if(F.col("side") == variant).alias(variant) for variant in variants
    ]
    monthly_counts = trips.groupBy("schema_era", "trip_month").agg(*count_exprs)
    return monthly_counts.withColumn(
        "gained_trips", F.col("proposed_trips") - F.col("present_trips")
    )
