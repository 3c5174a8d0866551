-- needs: eligible_trips
-- The median is the exact lower one, which the mart equals for groups below 5000 trips.
SELECT
    started_at::DATE AS trip_date,
    rider_type,
    count(*) AS trip_count,
    avg(trip_duration_seconds) AS avg_trip_duration_seconds,
    quantile_disc(trip_duration_seconds, 0.5) AS median_trip_duration_seconds
FROM eligible_trips
WHERE rider_type IS NOT NULL
GROUP BY ALL
