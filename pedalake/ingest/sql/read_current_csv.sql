-- needs: data_lines
SELECT
    fields[1] AS ride_id, fields[2] AS rideable_type, fields[3] AS started_at, fields[4] AS ended_at,
    fields[5] AS start_station_name, fields[6] AS start_station_id,
    fields[7] AS end_station_name, fields[8] AS end_station_id,
    fields[9] AS start_lat, fields[10] AS start_lng, fields[11] AS end_lat, fields[12] AS end_lng,
    fields[13] AS member_casual,
    file_path AS source_file, '2026-07-01T00:00:00+00:00' AS ingestion_timestamp, schema_era
FROM data_lines
WHERE schema_era = 'current'
