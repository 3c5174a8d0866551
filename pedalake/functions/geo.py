"""Geospatial column expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, lat: str, lng: str) -> Column:
        return F.expr(
            f"{lat} BETWEEN {self.south}D AND {self.north}D AND {lng} BETWEEN {self.west}D AND {self.east}D"
        )

    def z_order(self, lat: str, lng: str, bits: int = 12) -> Column:
        """Return a point's Z-order (Morton) index within the box. Nearby points usually have nearby indices."""
        grid_row = F.floor(
            (F.col(lat) - self.south) / (self.north - self.south) * (2**bits - 1)
        )
        grid_col = F.floor(
            (F.col(lng) - self.west) / (self.east - self.west) * (2**bits - 1)
        )
        return F.aggregate(
            F.sequence(F.lit(bits - 1), F.lit(0)),
            F.lit(0),
            lambda acc, bit: acc * 4
            + F.bit_get(grid_row, bit) * 2
            + F.bit_get(grid_col, bit),
        )


# The metropolitan area that the system serves.
SERVICE_AREA = BoundingBox(south=40.4, north=41.0, west=-74.3, east=-73.6)


def distance_km(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Return the great-circle (haversine) distance in kilometers between two points given in degrees."""
    lat_term = f"sin(radians({other_lat} - {lat}) / 2)"
    lng_term = f"sin(radians({other_lng} - {lng}) / 2)"
    haversine = f"pow({lat_term}, 2) + cos(radians({lat})) * cos(radians({other_lat})) * pow({lng_term}, 2)"
    return F.expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt({haversine}))")


def trip_km() -> Column:
    """Return the great-circle distance in kilometers between a trip's start and end."""
    return distance_km("start_lat", "start_lng", "end_lat", "end_lng")
