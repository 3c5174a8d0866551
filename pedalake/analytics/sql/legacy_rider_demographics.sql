WITH typed AS (
    SELECT
        year(CASE
            WHEN regexp_full_match(starttime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,4})?')
                THEN TRY_CAST(starttime AS TIMESTAMP)
            WHEN regexp_full_match(starttime, '\d\d?/\d\d?/\d{4} (\d\d:\d\d:\d\d|\d\d?:\d\d)')
                THEN try_strptime(starttime, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
        END)::INT AS trip_year,
        trip_year - if(regexp_full_match(birth_year, '\d{4}'), TRY_CAST(birth_year AS INT), NULL) AS age,
        if(regexp_full_match(tripduration, ' *[+-]?\d+ *'), TRY_CAST(tripduration AS BIGINT), NULL) AS seconds,
        CASE gender WHEN '1' THEN 'male' WHEN '2' THEN 'female' ELSE 'unknown' END AS gender
    FROM (SELECT DISTINCT * EXCLUDE (source_file, ingestion_timestamp, schema_era) FROM trips_raw_legacy)
)
SELECT
    trip_year,
    if(age BETWEEN 16 AND 99, age // 10 * 10, NULL) AS age_band,
    gender,
    count(*) AS trip_count,
    avg(seconds) AS avg_trip_duration_seconds
FROM typed
WHERE trip_year IS NOT NULL AND seconds BETWEEN 1 AND 86400
GROUP BY ALL
