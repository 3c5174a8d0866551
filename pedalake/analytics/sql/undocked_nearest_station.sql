-- needs: silver_trips_keep_incomplete, station_dimension
SELECT
    ride_id,
    first(station_id ORDER BY metres, station_id) FILTER (metres <= 1000) AS nearest_station_id,
    min(metres) FILTER (metres <= 1000) AS distance_m
FROM (
    SELECT
        ride_id,
        station_id,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(lat - end_lat) / 2), 2)
            + cos(radians(end_lat)) * cos(radians(lat)) * pow(sin(radians(lng - end_lng) / 2), 2)
        )) AS metres
    FROM (FROM silver_trips_keep_incomplete WHERE end_station_id IS NULL)
    LEFT JOIN station_dimension ON ended_at BETWEEN first_seen AND last_seen
)
GROUP BY ride_id
