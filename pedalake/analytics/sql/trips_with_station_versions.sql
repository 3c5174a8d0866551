-- needs: station_history
SELECT
    ride_id,
    origin.version_no AS start_version_no,
    origin.station_name AS start_station_name,
    destination.version_no AS end_version_no,
    destination.station_name AS end_station_name
FROM silver_trips
ASOF LEFT JOIN station_history AS origin
    ON start_station_id = origin.station_id AND started_at::DATE >= origin.valid_from
ASOF LEFT JOIN station_history AS destination
    ON end_station_id = destination.station_id AND ended_at::DATE >= destination.valid_from
