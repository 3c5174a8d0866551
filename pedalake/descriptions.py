"""Descriptions of the published tables and their columns, as stored in the catalog."""

TABLE_DESCRIPTIONS = {
    "bronze.trips_raw_legacy": "Every CSV line of every load in the layout used up to 2019, as text, with lineage.",
    "bronze.trips_raw_current": "Every CSV line of every load in the layout used since 2020, as text, with lineage.",
    "silver.silver_trips": "One typed and valid row per ride of either era: its most recently loaded copy.",
    "gold.gold_trips_by_station_hour": "Departures by station, date and hour, split into members and casual riders.",
    "gold.gold_member_vs_casual": "Trip volume, mean and median duration by day and rider type.",
    "gold.gold_popular_routes": "Trip volume and mean duration by directed route.",
    "gold.gold_station_net_flow": "Departures minus arrivals by station and day, repeated for each of its names.",
}

_ENDPOINT_EVENTS = {"start": "checked out", "end": "returned"}
_LOCATION_DESCRIPTIONS = {
    "station_id": "Id of the station",
    "station_name": "Name of the station",
    "station_latitude": "Latitude in degrees of the station",
    "station_longitude": "Longitude in degrees of the station",
    "lat": "Latitude in degrees of the place",
    "lng": "Longitude in degrees of the place",
}

# A column name has the same meaning in every table that uses it.
COLUMN_DESCRIPTIONS = {
    **{
        f"{endpoint}_{column}": f"{description} where the bike was {event}."
        for endpoint, event in _ENDPOINT_EVENTS.items()
        for column, description in _LOCATION_DESCRIPTIONS.items()
    },
    "tripduration": "Length of the trip in seconds as the publisher states it, which may disagree with its times.",
    "starttime": "Time of checkout, in one of four formats.",
    "stoptime": "Time of return, in one of four formats.",
    "bikeid": "Number of the bike.",
    "usertype": "Subscriber or Customer.",
    "birth_year": "Year in which the rider was born.",
    "gender": "Gender of the rider: 0 unknown, 1 male, 2 female.",
    "ride_id": "The publisher's id of the ride. Legacy rides get one made of their bike and start time.",
    "rideable_type": "Kind of bike; known only in the current era.",
    "started_at": "Time of checkout, read as UTC.",
    "ended_at": "Time of return, read as UTC.",
    "member_casual": "Whether the rider is a member or casual.",
    "source_file": "Landing file from which the row was loaded.",
    "ingestion_timestamp": "Time of the load that brought the row.",
    "schema_era": "Layout of the source file: legacy or current.",
    "trip_duration_seconds": "Seconds as stated for legacy trips, and end minus start for current ones.",
    "rider_type": "member or casual. Other values are kept, and fail a data test.",
    "bike_id": "Number of the bike; known only in the legacy era.",
    "is_complete_trip": "Whether both station ids are present.",
    "is_over24hour_trip": "Whether the trip took over a day. The marts leave such trips out.",
    "trip_date": "Date of checkout.",
    "trip_hour": "Hour of checkout, from 0 to 23.",
    "trip_count": "Number of trips.",
    "member_trip_count": "Number of trips by members.",
    "casual_trip_count": "Number of trips by casual riders.",
    "avg_trip_duration_seconds": "Mean duration of the trips in seconds.",
    "median_trip_duration_seconds": "Approximate median duration of the trips in seconds.",
    "station_id": "Id of the station.",
    "station_name": "Name of the station.",
    "activity_date": "Date of the departures and arrivals.",
    "departure_count": "Number of trips that began here.",
    "arrival_count": "Number of trips that ended here.",
    "net_flow": "Departures minus arrivals; positive where the station loses bikes.",
}
