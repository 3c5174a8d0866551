"""Proximity searches as equi-joins on grid cells. Coordinates are lat and lng columns within a known bounding box."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.functions.geo import EARTH_RADIUS_KM, BoundingBox, distance_km
from pedalake.operators.joins import union_all, anti_join

_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_KM * 1000)
_CELLS_PER_ROW = 1 << 32
_LOCATIONS_PER_SLICE = 256


@dataclass(frozen=True)
class Grid:
    """A spatial grid over ``area`` whose cells are at most ``side_m`` metres in height and width."""

    area: BoundingBox
    side_m: float

    def cell(self, lat: str = "lat", lng: str = "lng") -> Column:
        """Return the id of the cell that contains the coordinates."""
        side_degrees = self.side_m / _METRES_PER_DEGREE
        return F.floor(F.col(lat) / side_degrees) * _CELLS_PER_ROW + F.floor(
            F.col(lng) * max(self._widths()) / side_degrees
        )

    def offsets(self, radius_m: float) -> list[int]:
        """Return the id offsets from a cell to every cell, itself included, that may have a point within the radius."""
        rows = math.floor(radius_m / self.side_m) + 1
        columns = (
            math.floor(
                radius_m / self.side_m * max(self._widths()) / min(self._widths())
            )
            + 1
        )
        return [
            row * _CELLS_PER_ROW + col
            for row in range(-rows, rows + 1)
            for col in range(-columns, columns + 1)
        ]

    def _widths(self) -> list[float]:
        """Return the width of a degree of longitude, relative to the equator, at the area's extreme latitudes."""
        nearest_equator = min(max(0.0, self.area.south), self.area.north)
        return [
            math.cos(math.radians(lat))
            for lat in (self.area.south, nearest_equator, self.area.north)
        ]


def find_nearest_places(
    points: DataFrame,
    places: DataFrame,
    condition: Column,
    area: BoundingBox,
    radii_m: Sequence[float],
) -> DataFrame:
    """For each point_id, find the nearest place_id satisfying ``condition`` within the last radius, and its distance_m.

    Ties are broken by smallest place_id, and unmatched points are omitted. Only points that are still unmatched are
    retried at the next radius, so dense areas are only searched at short range.
    """
    places = places.withColumnsRenamed({"lat": "place_lat", "lng": "place_lng"})
    distance = (distance_km("lat", "lng", "place_lat", "place_lng") * 1000).alias(
        "distance_m"
    )
    matches = []
    for radius in radii_m:
        grid = Grid(area, 1.05 * radius)
        place_cells = _explode_neighbours(
            places.withColumn("cell", grid.cell("place_lat", "place_lng")),
            grid.offsets(radius),
        )
        candidates = points.join(place_cells, grid.cell() == F.col("neighbour")).where(
            condition & (distance <= radius)
        )
        nearest = candidates.groupBy("point_id").agg(
            F.min(F.struct(distance, "place_id")).alias("best")
        )
        matches.append(nearest.select("point_id", "best.place_id", "best.distance_m"))
        points = anti_join(points, nearest.select("point_id"))
    return union_all(matches)


def build_cell_graph(
    points: DataFrame, keys: list[str], area: BoundingBox, radius_m: float
) -> tuple[Column, DataFrame]:
    """Build a compact graph that preserves the connected components of points with equal ``keys`` within the radius.

    Cells are small enough that all points in a cell are connected, so cells act as nodes and need no internal pairs.
    Returns the expression for a point's node id, and an edge (a, b) wherever two cells contain connected points.
    Dense cells are salted to split up the comparison with their neighbours.
    """
    grid = Grid(area, radius_m / 1.5)

    def build_node_id(cell: Column) -> Column:
        return F.concat_ws("|", F.lit(radius_m), cell, *keys)

    locations = points.select(*keys, "lat", "lng", grid.cell().alias("cell")).distinct()
    salt_counts = locations.groupBy(*keys, "cell").agg(
        F.ceil(F.count("*") / _LOCATIONS_PER_SLICE).alias("slice")
    )
    salted = locations.join(salt_counts, [*keys, "cell"]).withColumn(
        "slice", F.pmod(F.xxhash64("lat", "lng"), "slice")
    )
    salted = salted.toDF(*[f"other_{name}" for name in salted.columns])
    join_conditions = [
        F.col(key) == F.col(f"other_{key}") for key in [*keys, "slice"]
    ] + [
        F.col("neighbour") == F.col("other_cell"),
        distance_km("lat", "lng", "other_lat", "other_lng") * 1000 <= radius_m,
    ]
    forward_offsets = [offset for offset in grid.offsets(radius_m) if offset > 0]
    candidates = _explode_neighbours(locations, forward_offsets).join(
        salt_counts.withColumnRenamed("cell", "neighbour"), [*keys, "neighbour"]
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("slice") - 1))
    matches = candidates.withColumn("slice", all_salts).join(
        salted, join_conditions, "left_semi"
    )
    return build_node_id(grid.cell()), matches.select(
        build_node_id(F.col("cell")).alias("a"),
        build_node_id(F.col("neighbour")).alias("b"),
    )


def _explode_neighbours(df: DataFrame, offsets: list[int]) -> DataFrame:
    exploded = df.withColumn("neighbour", F.explode(F.lit(offsets)))
    return exploded.withColumn("neighbour", F.col("cell") + F.col("neighbour"))
