-- needs: data_lines
SELECT
    file_path,
    line_no,
    schema_era,
    fields[list_position(normalized, if(schema_era = 'legacy', 'starttime', 'startedat'))] AS start_time,
    fields[list_position(normalized, 'startstationid')] AS start_station_id,
    fields[list_position(normalized, 'startstationname')] AS start_station_name,
    fields[list_position(normalized, 'endstationid')] AS end_station_id,
    fields[list_position(normalized, 'endstationname')] AS end_station_name
FROM data_lines
WHERE normalized <> expected
    AND list_sort([name FOR name IN normalized IF list_contains(expected, name)]) = list_sort(expected)
