-- needs: station_events
WITH sides AS (
    SELECT station_id, event_at::DATE AS activity_date, station_name, outflow, count(*) AS events
    FROM station_events
    WHERE NOT is_over24hour_trip
    GROUP BY ALL
)
SELECT
    station_id,
    ifnull(leaving.station_name, arriving.station_name) AS station_name,
    activity_date,
    ifnull(leaving.events, 0) AS departure_count,
    ifnull(arriving.events, 0) AS arrival_count,
    departure_count - arrival_count AS net_flow
FROM (FROM sides WHERE outflow = 1) AS leaving
FULL JOIN (FROM sides WHERE outflow = -1) AS arriving USING (station_id, activity_date)
