-- The landing files that belong to an era, with their header and the one expected of them.
SELECT
    file_path,
    regexp_split_to_array(ltrim(file_text, chr(65279)), '\r?\n') AS all_lines,
    CASE WHEN file_path < '2020' THEN 'legacy' ELSE 'current' END AS schema_era,
    CASE WHEN file_text <> '' THEN all_lines[1] END AS header_line,
    [translate(lower(trim(trim(name, E' \t'), '"')), ' _', '') FOR name IN string_split(header_line, ',')] AS normalized,
    string_split(
        CASE schema_era
            WHEN 'legacy' THEN
                'tripduration starttime stoptime startstationid startstationname startstationlatitude '
                || 'startstationlongitude endstationid endstationname endstationlatitude endstationlongitude '
                || 'bikeid usertype birthyear gender'
            ELSE
                'rideid rideabletype startedat endedat startstationname startstationid endstationname endstationid '
                || 'startlat startlng endlat endlng membercasual'
        END,
        ' '
    ) AS expected
FROM landing_files
WHERE regexp_full_match(file_path, '20(1[4-9]|2[0-6])-tripdata/[^/]+/[^/]+\.csv')
