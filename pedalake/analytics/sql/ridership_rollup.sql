-- needs: eligible_trips
SELECT
    (3 - grouping(trip_year) - grouping(trip_month) - grouping(rider_type))::INT AS level,
    trip_year, trip_month, rider_type,
    count(*) AS trip_count,
    sum(trip_duration_seconds)::BIGINT AS total_seconds,
    count(*) FILTER (rideable_type = 'electric_bike') AS electric_count,
    count(DISTINCT start_station_id) AS station_count
FROM (SELECT *, year(started_at)::INT AS trip_year, month(started_at)::INT AS trip_month FROM eligible_trips)
GROUP BY ROLLUP (trip_year, trip_month, rider_type)
HAVING count(*) > 0
