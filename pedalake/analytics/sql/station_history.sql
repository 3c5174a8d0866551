-- needs: station_events
WITH monthly AS (
    SELECT station_id, date_trunc('month', event_at)::DATE AS valid_from, station_name, lat, lng
    FROM station_events
    WHERE station_name IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
    QUALIFY row_number() OVER (PARTITION BY station_id, valid_from ORDER BY count(*) DESC, station_name, lat, lng) = 1
),
changes AS (
    FROM monthly
    QUALIFY (station_name, lat, lng)
        IS DISTINCT FROM lag((station_name, lat, lng)) OVER (PARTITION BY station_id ORDER BY valid_from)
)
SELECT
    station_id,
    (row_number() OVER in_time)::INT AS version_no,
    station_name, lat, lng, valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY station_id ORDER BY valid_from)
