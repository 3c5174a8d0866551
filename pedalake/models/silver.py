"""The silver trip table: one conformed, validated row per ride, with data quality flags.

Deduplication intentionally runs before filtering. A ride whose latest record is invalid is dropped, instead of
falling back to a record that the publisher has since corrected.
"""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalake.functions.calendar import DAY_SECONDS
from pedalake.functions.geo import SERVICE_AREA, BoundingBox
from pedalake.models.conform import LEGACY_ID_PREFIX, conform
from pedalake.operators.joins import semi_join
from pedalake.operators.ranking import first_per_group
from pedalake.operators.screens import KeyScreen, key_hash
from pedalake.schemas import CURRENT, TRIP_COLUMNS, RawTrips
from pedalake.session import materialize
from pedalake.sinks.warehouse import Warehouse
from pedalake.sources.datasets import raw_trips

SILVER_TABLE = "silver.silver_trips"

# Deduplication keeps the record that sorts highest on these columns. All other columns break ties deterministically.
_DEDUP_ORDER_COLUMNS = [
    "ingestion_timestamp",
    "source_file",
    "started_at",
    "ended_at",
    "trip_duration_seconds",
    "start_station_id",
    "end_station_id",
]


@dataclass(frozen=True)
class SilverRules:
    """Parsing options and validation rules for trips.

    Three options retain rides dropped by default: ``keep_incomplete`` flags trips missing a station id instead of
    rejecting them, ``id_separator`` prevents legacy id collisions, and ``lenient_times`` accepts any ISO 8601 time.
    """

    area: BoundingBox = SERVICE_AREA
    current_era_start: date = date(CURRENT.years.start, 1, 1)
    keep_incomplete: bool = False
    id_separator: str = ""
    lenient_times: bool = False

    def conform(self, raw: RawTrips) -> DataFrame:
        return conform(raw, self.id_separator, self.lenient_times)

    def requirements(self) -> dict[str, Column]:
        """Return the validation checks, keyed by rejection reason. A null result counts as a failure."""
        starts_before_era = (
            f"schema_era = '{CURRENT.name}' AND started_at < '{self.current_era_start}'"
        )
        return {
            "bad_duration": F.expr("trip_duration_seconds > 0"),
            "missing_station": (
                F.lit(True) if self.keep_incomplete else _has_both_stations()
            ),
            "out_of_area": self.area.contains("start_lat", "start_lng")
            & self.area.contains("end_lat", "end_lng"),
            "before_era": F.expr(f"({starts_before_era}) IS NOT TRUE"),
            "bad_times": F.expr("started_at < ended_at"),
        }

    def accepts(self) -> Column:
        """Return a predicate that is true for valid trips and false otherwise, never null."""
        return reduce(and_, self.requirements().values()).eqNullSafe(True)

    def reasons(self) -> Column:
        """Return an array of all rejection reasons for a trip, empty if it is valid."""
        failures = [
            F.when(~check.eqNullSafe(True), reason)
            for reason, check in self.requirements().items()
        ]
        return F.array_compact(F.array(*failures))


DEFAULT_RULES = SilverRules()


def dedup_order() -> list[Column]:
    """Return the sort order for deduplication. The first record for each ride is kept."""
    return [
        F.desc(name) for name in dict.fromkeys(_DEDUP_ORDER_COLUMNS + TRIP_COLUMNS[1:])
    ]


def deduplicate_rides(trips: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Return the most recently ingested record for each ride, with ``within`` as optional extra key columns.

    All rows with a null ride id are treated as one ride.
    """
    return first_per_group(trips, ["ride_id", *within], dedup_order())


def with_quality_flags(trips: DataFrame) -> DataFrame:
    """Flag trips that may indicate a lost bike. They stay in silver but are excluded from the marts."""
    is_over_24h = F.expr(f"(trip_duration_seconds > {DAY_SECONDS}) IS TRUE")
    return trips.withColumns(
        {"is_complete_trip": _has_both_stations(), "is_over24hour_trip": is_over_24h}
    )


def filter_valid_trips(
    trips: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the conformed rows that pass validation and add quality flags."""
    return with_quality_flags(trips.where(rules.accepts()))


def build_silver(
    raw: RawTrips, rules: SilverRules = DEFAULT_RULES, screened: bool = False
) -> DataFrame:
    """Conform, deduplicate, filter and flag both eras, with one shuffle by ride id.

    With ``screened``, duplicate ids are found first and only their rows are shuffled. The result is the same but
    costs two extra scans, which suits stored tables with few duplicates.
    """
    trips = rules.conform(raw)
    if not screened:
        return filter_valid_trips(deduplicate_rides(trips), rules)
    duplicate_filter = KeyScreen.of_repeats(trips.select(key_hash("ride_id")))
    deduplicated = filter_valid_trips(
        deduplicate_rides(duplicate_filter.candidates(trips, "ride_id")), rules
    )
    # Depending on the flag blocks predicate pushdown past the key filter, which would repeat the parsing for each rule.
    unique_trips = duplicate_filter.mark(trips, "ride_id", "repeated").where(
        F.when(~F.col("repeated"), rules.accepts())
    )
    return deduplicated.unionByName(with_quality_flags(unique_trips.drop("repeated")))


def get_distinct_ride_ids(trips: DataFrame) -> DataFrame:
    """Return the distinct ride ids, materialized so that Spark has the size statistics to decide on a broadcast."""
    return materialize(trips.select("ride_id").distinct())


def build_silver_for_rides(
    raw: RawTrips, ride_ids: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Build silver rows for the given ride ids. Records for other rides are neither parsed nor deduplicated."""
    return filter_valid_trips(
        deduplicate_rides(semi_join(rules.conform(raw), ride_ids)), rules
    )


def build_filtered_silver(
    raw: RawTrips, predicate: Column, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Build the silver rows matching ``predicate``. Much cheaper than filtering a full build if few rows match.

    Filtering before deduplication would bring back superseded records, so the first filter only selects ride ids.
    """
    return build_silver_for_rides(
        raw, get_distinct_ride_ids(rules.conform(raw).where(predicate)), rules
    ).where(predicate)


def build_silver_with_bike_ids(
    raw: RawTrips, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Build silver rows with a bike id. All are legacy rows, so only current rows that may supersede one are read."""
    current_candidates = raw.current.where(
        f"ride_id IS NULL OR startswith(ride_id, '{LEGACY_ID_PREFIX}')"
    )
    return filter_known_bikes(
        build_silver(RawTrips(raw.legacy, current_candidates), rules)
    )


def load_silver(
    spark: SparkSession, data_dir: str, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Read the stored silver table if it exists and the default rules apply; otherwise build it lazily from raw."""
    table = Warehouse(spark, data_dir).table(SILVER_TABLE)
    if rules == DEFAULT_RULES and table.exists():
        return table.read().where("is_complete_trip")
    return build_silver(raw_trips(spark, data_dir), rules)


def exclude_over_24h_trips(silver: DataFrame) -> DataFrame:
    return silver.where("NOT is_over24hour_trip")


def filter_eligible_trips(silver: DataFrame) -> DataFrame:
    """Keep the trips used in marts and reports: both station ids present and a duration of at most 24 hours."""
    return silver.where("is_complete_trip AND NOT is_over24hour_trip")


def filter_known_bikes(trips: DataFrame) -> DataFrame:
    return trips.where("bike_id IS NOT NULL")


def exclude_round_trips(trips: DataFrame) -> DataFrame:
    """Keep the trips whose start and end stations differ."""
    return trips.where("start_station_id != end_station_id")


def station_events(
    trips: DataFrame, *attributes: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Explode each trip into a departure event and an arrival event in a single pass.

    Each event has station_id, event_at, is_departure, the trip columns in ``keep``, and the requested
    ``attributes`` of the start or end station (station_name, lat, lng).
    """

    def build_event(prefix: str, timestamp_col: str) -> Column:
        station_fields = ", ".join(
            f"{prefix}_{name} AS {name}" for name in ("station_id", *attributes)
        )
        return F.expr(
            f"struct({station_fields}, {timestamp_col} AS event_at, {prefix == 'start'} AS is_departure)"
        )

    return trips.select(
        *keep,
        F.inline(
            F.array(build_event("start", "started_at"), build_event("end", "ended_at"))
        ),
    )


def _has_both_stations() -> Column:
    return F.expr("start_station_id IS NOT NULL AND end_station_id IS NOT NULL")
