-- needs: valid_current_copies
SELECT
    start_station_id,
    date_trunc('hour', started_at) AS hour_start,
    count(*) AS trip_count,
    count(*) FILTER (rider_type = 'member') AS member_trip_count,
    count(*) FILTER (rider_type = 'casual') AS casual_trip_count
FROM valid_current_copies
WHERE is_winner
GROUP BY ALL
