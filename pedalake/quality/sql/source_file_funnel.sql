-- needs: judged_copies
WITH loads AS (
    SELECT source_file, count(DISTINCT ingestion_timestamp) AS load_count
    FROM (FROM trips_raw_legacy UNION ALL BY NAME FROM trips_raw_current)
    GROUP BY ALL
)
SELECT
    source_file,
    load_count,
    count(*) AS bronze_rows,
    count(*) FILTER (copy_no > 1) AS superseded_rows,
    count(*) FILTER (copy_no = 1 AND len(reasons) > 0) AS rejected_rows,
    count(*) FILTER (copy_no = 1 AND len(reasons) = 0 AND is_over24hour_trip) AS over24hour_rows,
    count(*) FILTER (copy_no = 1 AND len(reasons) = 0 AND NOT is_over24hour_trip) AS eligible_rows
FROM judged_copies JOIN loads USING (source_file)
GROUP BY ALL
