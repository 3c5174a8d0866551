-- needs: eligible_trips
SELECT
    bike_id,
    date_trunc('month', started_at)::DATE AS month_start,
    count(*) AS trip_count,
    count(DISTINCT started_at::DATE)::INT AS active_days,
    sum(trip_duration_seconds)::BIGINT AS ride_seconds,
    (sum(ride_seconds) OVER (PARTITION BY bike_id ORDER BY month_start))::BIGINT AS lifetime_seconds
FROM eligible_trips
WHERE bike_id IS NOT NULL
GROUP BY 1, 2
