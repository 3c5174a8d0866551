"""Spark SQL definitions of the four marts over ``{silver}``, since catalog views can only be stored as SQL text."""

_TRIPS_CTE = "trips AS (SELECT * FROM {silver} WHERE is_complete_trip AND NOT is_over24hour_trip)"

MART_VIEWS = {
    "gold_trips_by_station_hour": f"""
        WITH {_TRIPS_CTE}
        SELECT
            start_station_id, start_station_name, date(started_at) AS trip_date, hour(started_at) AS trip_hour,
            count(*) AS trip_count,
            count_if(rider_type = 'member') AS member_trip_count,
            count_if(rider_type = 'casual') AS casual_trip_count
        FROM trips GROUP BY ALL""",
    "gold_member_vs_casual": f"""
        WITH {_TRIPS_CTE}
        SELECT
            date(started_at) AS trip_date, rider_type,
            count(*) AS trip_count,
            avg(trip_duration_seconds) AS avg_trip_duration_seconds,
            percentile_approx(trip_duration_seconds, 0.5, 10000) AS median_trip_duration_seconds
        FROM trips WHERE rider_type IS NOT NULL GROUP BY ALL""",
    "gold_popular_routes": f"""
        WITH {_TRIPS_CTE}
        SELECT
            start_station_id, start_station_name, end_station_id, end_station_name,
            count(*) AS trip_count,
            avg(trip_duration_seconds) AS avg_trip_duration_seconds
        FROM trips GROUP BY ALL""",
    "gold_station_net_flow": f"""
        WITH {_TRIPS_CTE},
        leaving (station_id, activity_date, name, total) AS (
            SELECT start_station_id, date(started_at), start_station_name, count(*) FROM trips GROUP BY ALL
        ),
        arriving (station_id, activity_date, name, total) AS (
            SELECT end_station_id, date(ended_at), end_station_name, count(*) FROM trips GROUP BY ALL
        )
        SELECT
            station_id, coalesce(leaving.name, arriving.name) AS station_name, activity_date,
            coalesce(leaving.total, 0) AS departure_count,
            coalesce(arriving.total, 0) AS arrival_count,
            departure_count - arrival_count AS net_flow
        FROM leaving FULL JOIN arriving USING (station_id, activity_date)""",
}
