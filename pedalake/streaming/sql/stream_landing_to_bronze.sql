-- needs: read_legacy_csv, read_current_csv
SELECT
    source_file,
    schema_era,
    count(*) AS row_count,
    count(*) - count(start_station_id || end_station_id) AS incomplete_count,
    1::BIGINT AS load_count
FROM (FROM read_legacy_csv UNION ALL BY NAME FROM read_current_csv)
GROUP BY source_file, schema_era
