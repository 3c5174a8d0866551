-- needs: silver_trips
SELECT
    from_station_id,
    start_station_id AS to_station_id,
    count(*) AS move_count,
    count(DISTINCT bike_id) AS bike_count,
    avg(epoch_us(started_at) - epoch_us(left_at)) / 1e6 AS avg_gap_seconds
FROM (
    SELECT *, lag(end_station_id) OVER in_use AS from_station_id, lag(ended_at) OVER in_use AS left_at
    FROM silver_trips
    WHERE bike_id IS NOT NULL
    WINDOW in_use AS (PARTITION BY bike_id ORDER BY started_at, ride_id)
)
WHERE from_station_id <> start_station_id AND started_at >= left_at
GROUP BY 1, 2
