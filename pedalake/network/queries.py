"""Named queries on the station network. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pedalake.analytics.routes import trips_per_route
from pedalake.analytics.stations import build_station_dimension
from pedalake.models.silver import exclude_round_trips, load_silver
from pedalake.network.communities import detect_communities
from pedalake.network.identity import resolve_station_identities
from pedalake.network.pagerank import pagerank
from pedalake.network.paths import shortest_times_from_hub
from pedalake.sources.datasets import get_results_warehouse


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's PageRank in the trip network. Scores sum to one."""
    return pagerank(trips_per_route(exclude_round_trips(load_silver(spark, data_dir))))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping from station ids to physical stations, so station history can be tracked across eras."""
    groups = resolve_station_identities(
        build_station_dimension(load_silver(spark, data_dir))
    )
    return (
        get_results_warehouse(spark, data_dir)
        .table("gold.station_identities")
        .replace(groups)
    )


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel times from the busiest station, using routes with at least three trips."""
    return shortest_times_from_hub(load_silver(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities for use as operational areas, and report their modularity."""
    communities = detect_communities(
        trips_per_route(exclude_round_trips(load_silver(spark, data_dir)))
    )
    get_results_warehouse(spark, data_dir).report(
        "station_communities", modularity=communities.modularity
    )
    return communities.stations
