-- needs: eligible_trips
SELECT
    start_station_id,
    (row_number() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, end_station_id))::INT AS destination_rank,
    end_station_id,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY start_station_id) AS trip_share
FROM eligible_trips
GROUP BY start_station_id, end_station_id
QUALIFY destination_rank <= 5
