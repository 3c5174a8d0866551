-- needs: eligible_trips
WITH days AS (
    SELECT start_station_id, started_at::DATE AS trip_date, count(*) AS trip_count FROM eligible_trips GROUP BY ALL
)
SELECT *, (trip_count - expected_count) / sqrt(expected_count + 1) AS score
FROM (
    SELECT days.*, coalesce(sum(earlier.trip_count), 0) / 8 AS expected_count
    FROM days
    LEFT JOIN (SELECT *, unnest(range(7, 57, 7))::INT AS lag_days FROM days) AS earlier
        ON earlier.start_station_id = days.start_station_id AND earlier.trip_date + lag_days = days.trip_date
    GROUP BY ALL
)
WHERE score >= 3
