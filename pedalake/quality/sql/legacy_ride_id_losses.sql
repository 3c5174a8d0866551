SELECT
    ride_id,
    if(ride_id IS NULL, 'null_id', 'joined_text') AS cause,
    count(*) AS ride_count,
    count(*) - 1 AS lost_rides,
    list_sort(list_distinct(list(bikeid))) AS bike_ids
FROM (SELECT DISTINCT bikeid, starttime, 'legacy' || bikeid || starttime AS ride_id FROM trips_raw_legacy)
GROUP BY ride_id
HAVING count(*) > 1
