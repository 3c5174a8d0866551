"""Entity resolution that matches the legacy, current and malformed ids of each physical station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalake.functions.geo import SERVICE_AREA, BoundingBox
from pedalake.operators.components import label_connected_components
from pedalake.operators.joins import join_lookup, union_all
from pedalake.operators.proximity import build_cell_graph
from pedalake.session import materialize


def resolve_station_identities(
    stations: DataFrame,
    location_radius_m: float = 15,
    name_radius_m: float = 300,
    area: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """Group matching stations into connected components; return one row per station_id with group_id and group_size.

    Two stations match if they share a location, or are nearby and have the same name ignoring case, whitespace
    and punctuation. The group_id is the smallest station_id in the group.
    """
    cleaned_name = F.lower(F.regexp_replace("station_name", "[^A-Za-z0-9]", "")).alias(
        "cleaned_name"
    )
    locations = materialize(stations.select("station_id", "lat", "lng", cleaned_name))
    named_locations = locations.where(F.col("cleaned_name") != "")
    location_node, location_edges = build_cell_graph(
        locations, [], area, location_radius_m
    )
    name_node, name_edges = build_cell_graph(
        named_locations, ["cleaned_name"], area, name_radius_m
    )
    edges = union_all(
        [
            location_edges,
            name_edges,
            named_locations.select(location_node.alias("a"), name_node.alias("b")),
        ]
    )

    labelled = label_connected_components(
        locations.select("station_id", location_node.alias("component")),
        "component",
        edges,
    )
    groups = labelled.groupBy("component").agg(
        F.min("station_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(labelled, groups, ["component"]).drop("component")
