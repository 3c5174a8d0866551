-- needs: station_events
SELECT
    station_id,
    first(station_name ORDER BY name_uses DESC, station_name) AS station_name,
    first(lat ORDER BY position_uses DESC, lat, lng) AS lat,
    first(lng ORDER BY position_uses DESC, lat, lng) AS lng,
    min(event_at) AS first_seen,
    max(event_at) AS last_seen,
    count(*) AS sighting_count,
    count(DISTINCT station_name) AS name_count
FROM (
    SELECT
        *,
        count(station_name) OVER (PARTITION BY station_id, station_name) AS name_uses,
        count(*) OVER (PARTITION BY station_id, lat, lng) AS position_uses
    FROM station_events
)
GROUP BY station_id
