-- needs: silver_trips
SELECT
    start_station_id AS station_id, start_station_name AS station_name, start_lat AS lat, start_lng AS lng,
    started_at AS event_at, 1 AS outflow, is_over24hour_trip
FROM silver_trips
UNION ALL
SELECT end_station_id, end_station_name, end_lat, end_lng, ended_at, -1, is_over24hour_trip FROM silver_trips
