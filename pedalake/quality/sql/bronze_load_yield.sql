-- needs: conformed_trips
SELECT
    load_date,
    count(*) AS row_count,
    count(DISTINCT [ride_id]) AS ride_count,
    count(DISTINCT [ride_id]) FILTER (load_no = 1) AS new_rides
FROM (
    SELECT *, ingestion_timestamp::DATE AS load_date, rank() OVER (PARTITION BY ride_id ORDER BY load_date NULLS FIRST)
        AS load_no
    FROM conformed_trips
)
GROUP BY load_date
