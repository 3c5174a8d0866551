-- needs: silver_data_tests, gold_data_tests
WITH sizes (model, row_count) AS (
    SELECT 'silver_trips', count(*) FROM silver_trips
    UNION ALL SELECT 'gold_trips_by_station_hour', count(*) FROM gold_trips_by_station_hour
    UNION ALL SELECT 'gold_member_vs_casual', count(*) FROM gold_member_vs_casual
    UNION ALL SELECT 'gold_popular_routes', count(*) FROM gold_popular_routes
    UNION ALL SELECT 'gold_station_net_flow', count(*) FROM gold_station_net_flow
),
tests AS (
    SELECT model, passed FROM gold_data_tests UNION ALL SELECT 'silver_trips', passed FROM silver_data_tests
)
SELECT model, row_count, count(*)::INT AS tests_run, (count(*) FILTER (NOT passed))::INT AS tests_failed
FROM sizes JOIN tests USING (model)
GROUP BY ALL
