-- needs: station_events
SELECT
    station_id,
    lag(event_at::DATE) OVER (PARTITION BY station_id ORDER BY event_at) AS last_active_date,
    event_at::DATE AS next_active_date,
    (next_active_date - last_active_date - 1)::INT AS idle_days
FROM station_events
QUALIFY idle_days >= 7
