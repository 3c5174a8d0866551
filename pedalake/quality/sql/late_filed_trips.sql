-- needs: silver_trips
SELECT
    file_month,
    trip_month,
    date_diff('month', strptime(trip_month, '%Y%m'), strptime(file_month, '%Y%m'))::INT AS months_late,
    count(*) AS trip_count
FROM (
    SELECT
        nullif(regexp_extract(source_file, '(?:^|/)(\d{4}(?:0[1-9]|1[0-2]))[^/]*$', 1), '') AS file_month,
        strftime(started_at, '%Y%m') AS trip_month
    FROM silver_trips
)
GROUP BY ALL
