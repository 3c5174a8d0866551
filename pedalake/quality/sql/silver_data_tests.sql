-- needs: failed_trip_tests, silver_trips
SELECT *, failures = 0 AS passed
FROM (
    SELECT test_name, column_name, count(*) FILTER (fails AND in_silver) AS failures FROM failed_trip_tests GROUP BY ALL
    UNION ALL
    SELECT 'not_null', 'is_complete_trip', count(*) - count(is_complete_trip) FROM silver_trips
    UNION ALL
    SELECT 'not_null', 'is_over24hour_trip', count(*) - count(is_over24hour_trip) FROM silver_trips
    UNION ALL
    SELECT 'unique', 'ride_id', count(*) FROM (SELECT 1 FROM silver_trips GROUP BY ride_id HAVING count(ride_id) > 1)
)
