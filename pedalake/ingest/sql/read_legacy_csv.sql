-- needs: data_lines
SELECT
    fields[1] AS tripduration, fields[2] AS starttime, fields[3] AS stoptime,
    fields[4] AS start_station_id, fields[5] AS start_station_name,
    fields[6] AS start_station_latitude, fields[7] AS start_station_longitude,
    fields[8] AS end_station_id, fields[9] AS end_station_name,
    fields[10] AS end_station_latitude, fields[11] AS end_station_longitude,
    fields[12] AS bikeid, fields[13] AS usertype, fields[14] AS birth_year, fields[15] AS gender,
    file_path AS source_file, '2026-07-01T00:00:00+00:00' AS ingestion_timestamp, schema_era
FROM data_lines
WHERE schema_era = 'legacy'
