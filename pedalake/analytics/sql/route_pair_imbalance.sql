-- needs: eligible_trips
SELECT
    pair[1] AS station_a,
    pair[2] AS station_b,
    count(*) FILTER (start_station_id = pair[1]) AS a_to_b,
    count(*) FILTER (start_station_id = pair[2]) AS b_to_a,
    a_to_b + b_to_a AS trip_count,
    (a_to_b - b_to_a) / trip_count AS imbalance
FROM (SELECT *, list_sort([start_station_id, end_station_id]) AS pair FROM eligible_trips)
WHERE start_station_id <> end_station_id
GROUP BY pair
