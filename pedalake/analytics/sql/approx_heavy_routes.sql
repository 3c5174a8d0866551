-- needs: eligible_trips
SELECT start_station_id, end_station_id, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM eligible_trips
GROUP BY start_station_id, end_station_id
QUALIFY estimated_trips * 2000 >= total_trips
