-- needs: station_events
SELECT
    station_id,
    event_at::DATE AS activity_date,
    first(station_name ORDER BY event_at DESC, station_name DESC) FILTER (station_name IS NOT NULL) AS station_name,
    count(*) FILTER (outflow = 1) AS departure_count,
    count(*) FILTER (outflow = -1) AS arrival_count,
    sum(outflow)::BIGINT AS net_flow
FROM station_events
WHERE NOT is_over24hour_trip
GROUP BY 1, 2
