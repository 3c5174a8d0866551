-- needs: landing_to_bronze
WITH held (source_file, schema_era, earlier_rows) AS (
    SELECT source_file, 'legacy', count(*) FROM trips_raw_legacy GROUP BY 1
    UNION ALL
    SELECT source_file, 'current', count(*) FROM trips_raw_current GROUP BY 1
)
SELECT
    source_file,
    schema_era,
    if(earlier_rows IS NULL, 'loaded', 'skipped') AS action,
    if(earlier_rows IS NULL, row_count, 0) AS rows_added,
    coalesce(earlier_rows, row_count) AS rows_in_bronze
FROM landing_to_bronze LEFT JOIN held USING (source_file, schema_era)
