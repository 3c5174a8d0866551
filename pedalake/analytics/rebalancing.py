"""Plans bike moves that offset each day's net flow while keeping total distance low.

Spark aggregates trips to one surplus per station and day and partitions each day into districts of bounded size. A
local solver plans each district, and any remaining imbalances are planned in further rounds. For days with multiple
districts, the moves are then repeatedly repartitioned with shifted boundaries and optimized until they converge.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalake.functions.geo import (
    EARTH_RADIUS_KM,
    SERVICE_AREA,
    BoundingBox,
    distance_km,
)
from pedalake.models.gold import STATION_DAY_KEYS
from pedalake.operators.joins import union_all
from pedalake.operators.proximity import Grid
from pedalake.operators.transport import (
    TransportPlan,
    build_transport_plan,
    improve_transport_plan,
)
from pedalake.session import materialize, materialize_with_metrics, task_count

_LOCATION_COLUMNS = ["station_id", "lat", "lng"]
# A leg with a null source represents an unmet deficit; one with a null sink represents an unused surplus.
_LEG_SCHEMA = """
    activity_date date, source struct<station_id: string, lat: double, lng: double>,
    sink struct<station_id: string, lat: double, lng: double>, bikes bigint, distance_km double
"""

log = logging.getLogger(__name__)


def plan_moves(
    flow: DataFrame,
    stations: DataFrame,
    district_size: int = 2_000,
    area: BoundingBox = SERVICE_AREA,
    min_saving: float = 0.01,
) -> DataFrame:
    """Plan moves from surplus stations to deficit stations until each date's supply or demand is exhausted.

    ``flow`` has one net_flow per station and date, and ``stations`` is the station dimension. Optimization stops
    when a pass reduces the total distance by less than the fraction ``min_saving``.
    """
    surplus = flow.where("net_flow != 0").select(
        *STATION_DAY_KEYS, (-F.col("net_flow")).alias("surplus")
    )
    located = surplus.join(
        stations.select(*_LOCATION_COLUMNS, area.z_order("lat", "lng").alias("curve")),
        "station_id",
    )
    imbalances, split_days = _assign_districts(located, district_size, mix_kinds=False)
    solver = partial(_plan_district, min_saving=min_saving)
    if not split_days:
        return _legs_to_moves(
            _solve_per_district(imbalances, [*_LOCATION_COLUMNS, "surplus"], solver)
        )

    plans = []
    districts = imbalances
    unfinished = True
    while True:
        plans.append(
            materialize(
                _solve_per_district(districts, [*_LOCATION_COLUMNS, "surplus"], solver)
            )
        )
        if not unfinished:
            break
        districts, unfinished = _assign_districts(
            _remaining_imbalances(districts, plans[-1]), district_size, mix_kinds=True
        )

    legs = union_all(plans)
    is_split = F.col("activity_date").isin(split_days)
    optimized = _optimize_across_districts(
        legs.where(is_split),
        imbalances.where(is_split),
        district_size,
        area,
        min_saving,
    )
    return _legs_to_moves(legs.where(~is_split).unionByName(optimized))


def distance_lower_bound_km(
    imbalances: DataFrame, area: BoundingBox = SERVICE_AREA, radius_km: float = 0.5
) -> float:
    """Return a lower bound on bike-km: each bike on the scarcer side moves at least to its nearest counterpart."""
    grid = Grid(area, 1050 * radius_km)
    day_total = F.sum("surplus").over(Window.partitionBy("activity_date"))
    flagged = imbalances.withColumns(
        {"is_scarce": (F.col("surplus") > 0) == (day_total < 0), "cell": grid.cell()}
    )
    exploded = flagged.where("NOT is_scarce").withColumn(
        "step", F.explode(F.lit(grid.offsets(1000 * radius_km)))
    )
    candidates = exploded.selectExpr(
        "activity_date", "cell + step AS cell", "lat AS other_lat", "lng AS other_lng"
    )
    pairs = flagged.where("is_scarce").join(
        candidates, ["activity_date", "cell"], "left"
    )
    nearest_km = F.least(
        F.min(distance_km("lat", "lng", "other_lat", "other_lng")), F.lit(radius_km)
    )
    station_bounds = pairs.groupBy(*STATION_DAY_KEYS, "surplus").agg(
        (F.abs("surplus") * nearest_km).alias("km")
    )
    return station_bounds.agg(F.sum("km")).first()[0] or 0.0


def _assign_districts(
    imbalances: DataFrame, size: int, mix_kinds: bool
) -> tuple[DataFrame, list]:
    """Partition each day's stations along the Z-order curve; also return the days with multiple districts.

    With ``mix_kinds``, surplus and deficit stations are split separately, so districts get both even when far apart.
    Days without both are dropped. The windows process one row per station, regardless of trip volume.
    """
    day_window = Window.partitionBy("activity_date")
    rank_window = (
        Window.partitionBy("activity_date", F.col("surplus") > 0)
        if mix_kinds
        else day_window
    )
    relative_rank = (
        F.row_number().over(rank_window.orderBy("curve", "station_id")) - 1
    ) / F.count("*").over(rank_window)
    district = F.floor(relative_rank * F.ceil(F.count("*").over(day_window) / size))
    can_rebalance = (F.max("surplus").over(day_window) > 0) & (
        F.min("surplus").over(day_window) < 0
    )
    districts, metrics = materialize_with_metrics(
        imbalances.withColumns({"district": district, "is_open": can_rebalance})
        .where("is_open")
        .drop("is_open"),
        divided=F.collect_set(F.when(F.col("district") > 0, F.col("activity_date"))),
    )
    return districts, metrics["divided"]


def _remaining_imbalances(imbalances: DataFrame, legs: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, source.station_id, -bikes, sink.station_id, bikes) AS (station_id, gained)"
    deltas = (
        legs.selectExpr("activity_date", unpivot_expr)
        .groupBy(*STATION_DAY_KEYS)
        .agg(F.sum("gained").alias("gained"))
    )
    joined = imbalances.join(deltas, STATION_DAY_KEYS, "left").fillna(0, ["gained"])
    return (
        joined.withColumn("surplus", F.col("surplus") + F.col("gained"))
        .where("surplus != 0")
        .drop("gained")
    )


def _optimize_across_districts(
    legs: DataFrame,
    imbalances: DataFrame,
    size: int,
    area: BoundingBox,
    min_saving: float,
) -> DataFrame:
    """Optimize legs iteratively, repartitioning alternately by source and sink along a shifted Z-order curve."""
    location = F.struct(*_LOCATION_COLUMNS)
    has_surplus = F.col("surplus") > 0
    endpoints = F.when(has_surplus, location), F.when(~has_surplus, location)
    legs = legs.union(
        _remaining_imbalances(imbalances, legs).select(
            "activity_date", *endpoints, F.abs("surplus"), F.lit(0.0)
        )
    )
    solver = partial(_optimize_legs, min_saving=min_saving / 5)
    rng = np.random.default_rng(0)
    km_history = []

    for iteration in count():
        lat_shift, lng_shift = rng.random(2) * [
            area.north - area.south,
            area.east - area.west,
        ]
        shifted_area = replace(
            area, south=area.south - lat_shift.item(), west=area.west - lng_shift.item()
        )
        located = legs.withColumn(
            "at",
            (
                F.coalesce("sink", "source")
                if iteration % 2
                else F.coalesce("source", "sink")
            ),
        )
        z_order_window = Window.partitionBy("activity_date").orderBy(
            shifted_area.z_order("at.lat", "at.lng"), "source", "sink"
        )
        districts = located.withColumn(
            "district", F.ceil(2 * F.row_number().over(z_order_window) / size)
        )
        optimized = _solve_per_district(districts, ["source", "sink", "bikes"], solver)
        aggregates = F.sum("bikes").alias("bikes"), F.max("distance_km").alias(
            "distance_km"
        )
        merged = optimized.groupBy("activity_date", "source", "sink").agg(*aggregates)
        legs, metrics = materialize_with_metrics(
            merged, km=F.sum(F.col("bikes") * F.col("distance_km"))
        )
        km_history.append(metrics["km"])
        if iteration >= 2 and km_history[-1] >= (1 - min_saving) * km_history[-3]:
            break
    log.info(
        "Divided days take %.0f bike-km; no plan takes under %.0f",
        km_history[-1],
        distance_lower_bound_km(imbalances, area),
    )
    return legs.dropna(subset=["source", "sink"])


def _legs_to_moves(legs: DataFrame) -> DataFrame:
    id_exprs = (
        "source.station_id AS from_station_id",
        "sink.station_id AS to_station_id",
    )
    return legs.selectExpr("activity_date", *id_exprs, "bikes", "distance_km")


def _solve_per_district(
    df: DataFrame, columns: list[str], solver: Callable[[pa.StructArray], pa.Table]
) -> DataFrame:
    """Apply ``solver`` to each district's rows and return the resulting legs."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solutions = zip(
                batch["activity_date"],
                (solver(members.values) for members in batch["members"]),
            )
            plans = [
                legs.add_column(0, "activity_date", pa.repeat(day, len(legs)))
                for day, legs in solutions
            ]
            yield from pa.concat_tables(plans).combine_chunks().to_batches()

    keys = ["activity_date", "district"]
    groups = df.repartition(task_count(df.sparkSession), *keys).groupBy(*keys)
    return groups.agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("members")
    ).mapInArrow(solve_batches, _LEG_SCHEMA)


def _plan_district(stations: pa.StructArray, min_saving: float) -> pa.Table:
    *location_arrays, surplus = stations.flatten()
    locations = pa.StructArray.from_arrays(location_arrays, _LOCATION_COLUMNS)
    surplus = surplus.to_numpy()
    sources = locations.filter(surplus > 0)
    sinks = locations.filter(surplus < 0)
    distances = _distance_matrix_km(sources, sinks)
    return _build_legs_table(
        sources,
        sinks,
        distances,
        build_transport_plan(
            distances, surplus[surplus > 0], -surplus[surplus < 0], min_saving
        ),
    )


def _optimize_legs(legs: pa.StructArray, min_saving: float) -> pa.Table:
    sources, sinks, bikes = legs.flatten()
    distances = np.nan_to_num(_distance_matrix_km(sources, sinks))
    return _build_legs_table(
        sources,
        sinks,
        distances,
        improve_transport_plan(
            distances.astype(np.float32), bikes.to_numpy(), min_saving
        ),
    )


def _build_legs_table(
    sources: pa.StructArray,
    sinks: pa.StructArray,
    distances: np.ndarray,
    plan: TransportPlan,
) -> pa.Table:
    source_idx, sink_idx, bikes = plan
    endpoints = {"source": sources.take(source_idx), "sink": sinks.take(sink_idx)}
    return pa.table(
        endpoints | {"bikes": bikes, "distance_km": distances[source_idx, sink_idx]}
    )


def _distance_matrix_km(sources: pa.StructArray, sinks: pa.StructArray) -> np.ndarray:
    def to_cartesian(locations: pa.StructArray) -> tuple[np.ndarray, ...]:
        lat, lng = (
            np.radians(degrees.to_numpy(zero_copy_only=False))
            for degrees in locations.flatten()[1:]
        )
        return np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)

    chords = np.sqrt(
        sum(
            np.subtract.outer(a, b) ** 2
            for a, b in zip(to_cartesian(sources), to_cartesian(sinks))
        )
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(chords / 2)
