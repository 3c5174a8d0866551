-- needs: station_events
SELECT
    event_at::DATE AS trip_date,
    max(under_way)::BIGINT AS peak_trips,
    first(event_at ORDER BY under_way DESC, event_at) AS peak_at
FROM (SELECT *, sum(outflow) OVER (ORDER BY event_at) AS under_way FROM station_events WHERE NOT is_over24hour_trip)
WHERE outflow = 1
GROUP BY 1
