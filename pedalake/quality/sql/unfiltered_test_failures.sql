-- needs: failed_trip_tests, conformed_trips
SELECT source_file, test_name, column_name, count(*) AS failing_rows
FROM (
    SELECT source_file, test_name, column_name FROM failed_trip_tests WHERE fails
    UNION ALL
    SELECT source_file, 'unique', 'ride_id' FROM conformed_trips QUALIFY count(ride_id) OVER (PARTITION BY ride_id) > 1
)
GROUP BY ALL
