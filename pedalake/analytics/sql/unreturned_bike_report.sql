-- needs: silver_trips_keep_incomplete
SELECT
    start_station_id,
    year(started_at)::INT AS trip_year,
    count(*) AS trip_count,
    count(*) - count(end_station_id) AS undocked_count,
    count(*) FILTER (is_over24hour_trip) AS over24hour_count,
    count(*) FILTER (is_over24hour_trip OR end_station_id IS NULL) AS suspect_count,
    suspect_count / trip_count AS suspect_share
FROM silver_trips_keep_incomplete
GROUP BY 1, 2
