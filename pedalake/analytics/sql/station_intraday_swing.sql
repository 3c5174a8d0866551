-- needs: station_events
SELECT
    station_id,
    event_at::DATE AS activity_date,
    greatest(max(balance), 0)::BIGINT AS bikes_needed,
    greatest(-min(balance), 0)::BIGINT AS docks_needed,
    sum(outflow)::BIGINT AS net_flow
FROM (
    SELECT *, sum(outflow) OVER (PARTITION BY station_id, event_at::DATE ORDER BY event_at) AS balance
    FROM station_events
    WHERE NOT is_over24hour_trip
)
GROUP BY 1, 2
