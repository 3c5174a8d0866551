WITH copies (table_name, source_file, copy_count) AS (
    SELECT 'trips_raw_legacy', source_file, n
    FROM (SELECT * EXCLUDE (ingestion_timestamp), count(*) AS n FROM trips_raw_legacy GROUP BY ALL)
    UNION ALL
    SELECT 'trips_raw_current', source_file, n
    FROM (SELECT * EXCLUDE (ingestion_timestamp), count(*) AS n FROM trips_raw_current GROUP BY ALL)
)
SELECT table_name, source_file, sum(copy_count)::BIGINT AS rows_before, count(*) AS rows_after FROM copies GROUP BY ALL
