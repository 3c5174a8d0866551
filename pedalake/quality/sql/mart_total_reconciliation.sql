-- needs: gold_trips_by_station_hour, gold_member_vs_casual, gold_popular_routes, gold_station_net_flow
WITH entries (measure, day, in_mart, in_silver) AS (
    SELECT 'hourly_trips', trip_date, trip_count, 0 FROM gold_trips_by_station_hour
    UNION ALL SELECT 'rider_trips', trip_date, trip_count, 0 FROM gold_member_vs_casual
    UNION ALL SELECT 'route_trips', NULL, trip_count, 0 FROM gold_popular_routes
    UNION ALL SELECT 'departures', activity_date, departure_count, 0 FROM gold_station_net_flow
    UNION ALL SELECT 'arrivals', activity_date, arrival_count, 0 FROM gold_station_net_flow
    UNION ALL SELECT unnest(['hourly_trips', 'rider_trips', 'departures']), started_at::DATE, 0, 1 FROM eligible_trips
    UNION ALL SELECT 'arrivals', ended_at::DATE, 0, 1 FROM eligible_trips
    UNION ALL SELECT 'route_trips', NULL, 0, 1 FROM eligible_trips
)
SELECT
    measure,
    coalesce(strftime(day, '%Y-%m'), 'all') AS period,
    sum(in_mart)::BIGINT AS mart_total,
    sum(in_silver)::BIGINT AS silver_total,
    mart_total - silver_total AS difference,
    mart_total > silver_total AS exceeds_silver
FROM entries
GROUP BY 1, 2
HAVING mart_total + silver_total > 0
