-- needs: eligible_trips
SELECT
    start_station_id, start_station_name, end_station_id, end_station_name,
    count(*) AS trip_count,
    sum(trip_duration_seconds) / count(*) AS avg_trip_duration_seconds
FROM eligible_trips
GROUP BY ALL
