-- needs: gold_trips_by_station_hour, gold_member_vs_casual, gold_popular_routes, gold_station_net_flow
WITH counted (model, results) AS (
    SELECT 'gold_trips_by_station_hour', [
        ('not_null', 'start_station_id', count(*) - count(start_station_id)),
        ('not_null', 'trip_date', count(*) - count(trip_date)),
        ('not_null', 'trip_hour', count(*) - count(trip_hour)),
        ('not_null', 'trip_count', count(*) - count(trip_count)),
        ('not_null', 'member_trip_count', count(*) - count(member_trip_count)),
        ('not_null', 'casual_trip_count', count(*) - count(casual_trip_count)),
        ('accepted_range', 'trip_hour', count(*) FILTER (trip_hour NOT BETWEEN 0 AND 23)),
        ('accepted_range', 'trip_count', count(*) FILTER (trip_count < 0)),
        ('not_exceed_silver', 'trip_count', if(sum(trip_count) > (SELECT count(*) FROM eligible_trips), 1, 0))
    ]
    FROM gold_trips_by_station_hour
    UNION ALL
    SELECT 'gold_member_vs_casual', [
        ('not_null', 'trip_date', count(*) - count(trip_date)),
        ('not_null', 'rider_type', count(*) - count(rider_type)),
        ('not_null', 'trip_count', count(*) - count(trip_count)),
        ('not_null', 'avg_trip_duration_seconds', count(*) - count(avg_trip_duration_seconds)),
        ('not_null', 'median_trip_duration_seconds', count(*) - count(median_trip_duration_seconds)),
        ('accepted_range', 'trip_count', count(*) FILTER (trip_count < 0)),
        ('accepted_values', 'rider_type', count(*) FILTER (rider_type NOT IN ('member', 'casual')))
    ]
    FROM gold_member_vs_casual
    UNION ALL
    SELECT 'gold_popular_routes', [
        ('not_null', 'start_station_id', count(*) - count(start_station_id)),
        ('not_null', 'end_station_id', count(*) - count(end_station_id)),
        ('not_null', 'trip_count', count(*) - count(trip_count)),
        ('accepted_range', 'trip_count', count(*) FILTER (trip_count < 1))
    ]
    FROM gold_popular_routes
    UNION ALL
    SELECT 'gold_station_net_flow', [
        ('not_null', 'station_id', count(*) - count(station_id)),
        ('not_null', 'activity_date', count(*) - count(activity_date)),
        ('not_null', 'departure_count', count(*) - count(departure_count)),
        ('not_null', 'arrival_count', count(*) - count(arrival_count)),
        ('not_null', 'net_flow', count(*) - count(net_flow)),
        ('accepted_range', 'departure_count', count(*) FILTER (departure_count < 0)),
        ('accepted_range', 'arrival_count', count(*) FILTER (arrival_count < 0)),
        ('net_flow_arithmetic', 'net_flow', count(*) FILTER (net_flow + arrival_count <> departure_count))
    ]
    FROM gold_station_net_flow
)
SELECT model, result[1] AS test_name, result[2] AS column_name, result[3] AS failures, result[3] = 0 AS passed
FROM (SELECT model, unnest(results) AS result FROM counted)
