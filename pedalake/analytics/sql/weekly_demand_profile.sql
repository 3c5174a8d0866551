-- needs: eligible_trips
WITH slots AS (
    SELECT rider_type, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS trip_hour
    FROM (SELECT rider_type, unnest(range(168)) AS slot FROM (SELECT DISTINCT rider_type FROM eligible_trips))
)
SELECT
    slots.*,
    count(started_at) AS trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY slots.rider_type) AS trip_share,
    avg(trip_duration_seconds) AS avg_trip_duration_seconds
FROM slots
LEFT JOIN eligible_trips AS trips
    ON trips.rider_type IS NOT DISTINCT FROM slots.rider_type
    AND isodow(started_at) = weekday AND hour(started_at) = trip_hour
GROUP BY 1, 2, 3
