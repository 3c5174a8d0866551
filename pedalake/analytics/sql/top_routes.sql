-- needs: gold_popular_routes
SELECT
    (row_number() OVER (
        ORDER BY trip_count DESC, start_station_id, start_station_name, end_station_id, end_station_name
    ))::INT AS route_rank,
    *,
    trip_count / sum(trip_count) OVER () AS trip_share
FROM gold_popular_routes
QUALIFY route_rank <= 20
