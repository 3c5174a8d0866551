SELECT
    file_path,
    CASE
        WHEN len(string_split(file_path, '/')) <> 3 THEN 'wrong_depth'
        WHEN NOT regexp_full_match(split_part(file_path, '/', 1), '[0-9]{4}-tripdata') THEN 'no_year_folder'
        WHEN NOT ends_with(file_path, '.csv') THEN 'not_csv'
        WHEN file_path[:4] NOT BETWEEN '2014' AND '2026' THEN 'no_era'
    END AS reason,
    strlen(file_text) AS size_bytes
FROM landing_files
WHERE reason IS NOT NULL
