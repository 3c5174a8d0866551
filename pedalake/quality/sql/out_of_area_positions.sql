-- needs: dedup_latest_ride
WITH points (ride_id, station_id, lat, lng) AS (
    SELECT ride_id, start_station_id, start_lat, start_lng FROM dedup_latest_ride
    UNION ALL
    SELECT ride_id, end_station_id, end_lat, end_lng FROM dedup_latest_ride
)
SELECT
    floor(lat)::INT AS lat_cell,
    floor(lng)::INT AS lng_cell,
    count(*) AS point_count,
    count(DISTINCT [ride_id]) AS trip_count,
    count(DISTINCT station_id) AS station_count,
    avg(lat) AS avg_lat,
    avg(lng) AS avg_lng
FROM points
WHERE abs(lat) <= 1000 AND abs(lng) <= 1000 AND (lat < 40.4 OR lat > 41.0 OR lng < -74.3 OR lng > -73.6)
GROUP BY ALL
