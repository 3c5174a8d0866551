-- needs: valid_current_copies
WITH events (ride_id, station_id, event_at, outflow) AS (
    SELECT ride_id, start_station_id, started_at, 1 FROM valid_current_copies
    UNION
    SELECT ride_id, end_station_id, ended_at, -1 FROM valid_current_copies
)
SELECT
    station_id,
    time_bucket(INTERVAL 30 MINUTES, event_at) - to_minutes(minutes_back) AS window_start,
    count(*) FILTER (outflow = 1) AS departure_count,
    count(*) FILTER (outflow = -1) AS arrival_count,
    sum(outflow)::BIGINT AS net_flow
FROM (SELECT *, unnest([0, 30]) AS minutes_back FROM events WHERE ride_id IS NOT NULL)
GROUP BY 1, 2
