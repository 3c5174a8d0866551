-- needs: eligible_trips
SELECT
    start_station_id,
    start_station_name,
    started_at::DATE AS trip_date,
    hour(started_at)::INT AS trip_hour,
    count(*) AS trip_count,
    count(*) FILTER (rider_type = 'member') AS member_trip_count,
    count(*) FILTER (rider_type = 'casual') AS casual_trip_count
FROM eligible_trips
GROUP BY ALL
